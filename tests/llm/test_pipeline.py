"""All stages of the corpus pipeline in a row, on made-up texts and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, `_row` int"


def prose(seed, n_words):
    r = random.Random(seed)
    return " ".join("".join(r.choice("etaoinshrdlu") for _ in range(r.randint(2, 9))) for _ in range(n_words))


@pytest.mark.parametrize("empty", [False, True])
def test_stages_in_a_row(spark, tmp_path, empty):
    good = {i: prose(i, 60 + 7 * i) for i in range(1, 41)} | {50: prose(50, 4000)}
    near = good[40].replace(" ", "\n", 3)  # equal but for white space
    odd = {60: None, 61: "", 62: "too short", 63: "again and " * 200, 64: good[7] + " ", 65: near}
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 5 == 0 else "ab"[i % 2], len(t or ""), "x", 1) for i, t in (good | odd).items()]
    rows.append(rows[3])  # a wholly repeated row
    spark.createDataFrame([] if empty else rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i in good] + [(63, 0, 0), (999, 0, 0)]
    spark.createDataFrame([] if empty else labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    if empty:
        assert packed == []
        return
    kept = {row.doc_id for row in packed}
    assert kept <= set(good) | {64} and len(kept & {7, 64}) <= 1 and len(kept) > 25
    used = {}
    for row in packed:
        assert len(np.frombuffer(row.ids, "u4")) == row.length <= 2048
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
