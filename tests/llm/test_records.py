"""Chat formatting and web archive revisits. Conversations, URLs and headers
are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shopstar.llm import chat, revisits

TURNS = "conv_id long, turn long, role string, text string, segments string"


def test_conversations_read_back(spark):
    r, rows = random.Random(8), []
    parts = ["<|im_end|>", "<|im_start|>user\n", "<\\|im_end|>", "</s>", "[INST]", "[\\\\/INST]", "\\", "<", "[", "é\U0001f600", "\n", " a "]
    for conv in range(60):
        for turn in range(r.randint(1, 6)):
            rows.append((conv, turn, r.choice(["user", "assistant", "odd\nrole <s>", None]), "".join(r.choices(parts, k=5)), "x"))
    rows.append((None, None, None, None, None))
    template, expected = chat.Template(), defaultdict(list)
    for conv, turn, role, text, _ in rows:
        expected[conv].append((turn or 0, role or "", text or ""))
    done = chat.format_turns(spark.createDataFrame(rows, TURNS).repartition(4))
    for row in done.withColumn("turns", chat.read_turns(F.col("formatted"))).collect():
        turns = [t[1:] for t in sorted(expected[row.conv_id])]
        assert [tuple(t) for t in row.turns] == turns
        assert row.n_turns == len(turns)
        assert row.formatted == "".join(s.text for s in row.segments)
        assert sum(s.loss for s in row.segments) == sum(role == "assistant" for role, _ in turns)
        for control in template.control:
            assert row.formatted.count(control) == len(turns) * (control in template.opening + template.closing)


@pytest.mark.parametrize("roles, error", [
    ("system user assistant", None), ("user assistant user assistant", None), ("assistant user", 0), ("user user assistant", 1),
    ("user assistant system", 2), ("user assistant user", 3), ("user tool", 1)])
def test_turn_order(spark, roles, error):
    rows = [(1, i, role, "text", None) for i, role in enumerate(roles.split())]
    assert chat.format_turns(spark.createDataFrame(rows, TURNS)).first().error_turn == error
    assert chat.format_turns(spark.createDataFrame(rows[:0], TURNS)).count() == 0


RECORDS = "record_id long, record_type string, target_uri string, at timestamp, http string, payload string, url string, turn int"
OK, NOT_MODIFIED = "HTTP/1.1 200 OK\r\n", "HTTP/1.1 304 Not Modified\r\n"


@pytest.mark.parametrize("a, b", [
    ("HTTP://www.Example.com:80/a?b=2&a=1#top", "https://example.com/a?a=1&b=2"), ("http://example.com", "http://example.com/")])
def test_same_canonical_url(spark, a, b):
    row = spark.range(1).select(revisits.canonical_url(F.lit(a)).alias("a"), revisits.canonical_url(F.lit(b)).alias("b")).first()
    assert row.a == row.b is not None


def test_latest_earlier_response_matches_brute_force(spark):
    r, start, rows = random.Random(9), datetime(2024, 1, 1), []
    for i in range(600):
        full, url = r.random() < 0.3, r.choice(["http://a.example/", "http://A.example/#x", "http://b.example/", None])
        http = r.choice([OK, OK, "HTTP/1.1 404 Not Found\r\n"]) if full else NOT_MODIFIED
        at = None if r.random() < 0.05 else start + timedelta(hours=r.randint(0, 200))
        rows.append((i, "response" if full else "revisit", url, at, http, "body" if full else None, "clash", 1))
    key = lambda row: row[2] and row[2].lower().removesuffix("#x")
    found = {row.record_id: row for row in revisits.resolve(spark.createDataFrame(rows, RECORDS).repartition(5)).collect()}
    assert sorted(found) == [row[0] for row in rows if row[1] == "revisit"]
    for row in rows:
        if row[1] == "revisit":
            earlier = [(o[3], o[0]) for o in rows if o[4] == OK and row[2] and row[3] and key(o) == key(row) and o[3] and o[3] <= row[3]]
            assert found[row[0]].source_id == (max(earlier)[1] if earlier else None)
            assert found[row[0]].outcome == ("unchecked" if earlier else "no response")


@pytest.mark.parametrize("response, revisit, outcome", [
    ('ETag: "1"', 'etag: W/"1"', "matched"), ('ETag: "1"', 'ETag: "2"', "mismatched"), ("X: 1", 'ETag: "2"', "unchecked"),
    ("Last-Modified: Mon", "Last-Modified: Mon", "matched"), ("Last-Modified: Mon", "Last-Modified: Tue", "mismatched")])
def test_validators_and_headers(spark, response, revisit, outcome):
    at = datetime(2024, 1, 1)
    rows = [
        (1, "response", "http://a.example/", at, f"{OK}{response}\r\nContent-Length: 4\r\nCache-Control: no-store\r\n", "body", None, None),
        (2, "revisit", "http://a.example/", at, f"{NOT_MODIFIED}{revisit}\r\nContent-Length: 0\r\nCache-Control: max-age=5\r\n", None, None, None)]
    row = revisits.resolve(spark.createDataFrame(rows, RECORDS)).first()
    assert row.outcome == outcome
    if outcome == "mismatched":
        assert row.source_id is None and row.headers is None
    else:
        headers = dict(row.headers)
        assert headers["content-length"] == "4" and headers["cache-control"] == "max-age=5" and row.payload_chars == 4
    assert revisits.resolve(spark.createDataFrame(rows[:0], RECORDS)).count() == 0


def test_resolved_revisits_get_their_bodies(spark):
    at = datetime(2024, 1, 1)
    rows = [
        (1, "response", "http://a.example/", at, OK, "body", None, None), (2, "revisit", "http://a.example/", at, NOT_MODIFIED, None, None, None),
        (3, "revisit", "http://a.example/", at, NOT_MODIFIED, None, None, None), (4, "revisit", "http://b.example/", at, NOT_MODIFIED, None, None, None)]
    records = spark.createDataFrame(rows, RECORDS)
    resolved = revisits.resolve(records)
    found = revisits.with_bodies(resolved, records)
    assert found.columns == [*resolved.columns, "payload"]
    assert {row.record_id: row.payload for row in found.collect()} == {2: "body", 3: "body", 4: None}
