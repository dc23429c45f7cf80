"""CSV exports read back byte for byte, bound by header name, and a
malformed record fails the load instead of vanishing. The rows below are
made up for the test."""

from __future__ import annotations

import pytest

from shopstar.sources.csv import read_csv_all_text

GOOD = (
    'id,zip,note\n'
    '1,01001,"said ""fine"",\r\nthen left"\n'
    '2,00200,"tab\there, emoji 🙂, açaí\nsecond line"\n'
    '3,,\n'
)


def test_quoted_values_and_header_binding(spark, tmp_path):
    path = tmp_path / "good.csv"
    path.write_bytes(GOOD.encode("utf-8"))
    rows = read_csv_all_text(spark, str(path), ["note", "id", "zip"]).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        ('said "fine",\r\nthen left', "1", "01001"),
        ("tab\there, emoji 🙂, açaí\nsecond line", "2", "00200"),
        (None, "3", None),
    ]


def test_crlf_terminated_records(spark, tmp_path):
    path = tmp_path / "crlf.csv"
    path.write_bytes(b"id,zip\r\n1,01001\r\n2,00200\r\n")
    rows = read_csv_all_text(spark, str(path), ["id", "zip"]).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", "01001"), ("2", "00200")]


def test_malformed_record_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("id,zip,note\n1,01001,ok\n2,00200,too,many,fields\n")
    with pytest.raises(Exception):
        read_csv_all_text(spark, str(path), ["id", "zip", "note"]).collect()


def test_missing_column_is_reported(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text("id,zip\n1,01001\n")
    with pytest.raises(ValueError, match="note"):
        read_csv_all_text(spark, str(path), ["id", "zip", "note"])
