"""Importance resampling and hard negatives against plain computations."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.llm import hard_negatives, importance
from shopstar.llm.common import numbered

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    """CRCs of all runs of words, each computed on its own."""
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_crcs_of_runs_follow_from_prefixes():
    r = random.Random(1)
    for _ in range(200):
        text = "".join(r.choice("aB1 é,\n\x1c-Zz中") for _ in range(r.randint(0, 60)))
        assert importance.run_crcs(text, 3)[1].tolist() == runs(text, 3)
    long = "x" * 70_000 + " tail"
    assert importance.run_crcs(long, 2)[1].tolist() == runs(long, 2)
    assert importance.run_crcs(None)[0] == importance.run_crcs(" ,\n")[0] == 0


def test_weights_and_ranks_match_plain_counts(table, spark):
    r = random.Random(2)
    rows = [(i, " ".join(r.choice("abcdefgh") for _ in range(r.randint(0, 12)))) for i in range(200)]
    target = spark.createDataFrame([("a b a b",), ("a b c",), (None,)], "text string")
    found = importance.ranked(table(rows), target, percent=25, longest=2, least_words=5, buckets=50).collect()
    buckets = {i: [c % 50 for c in runs(t, 2)] for i, t in rows}
    corpus, wanted = Counter(b for own in buckets.values() for b in own), Counter(c % 50 for t in ("a b a b", "a b c") for c in runs(t, 2))
    gain = importance.gains(np.array([corpus[b] for b in range(50)]), np.array([wanted[b] for b in range(50)]))
    assert {row.doc_id: (row.n_features, row.weight) for row in found} == {i: (len(b), sum(gain[b])) for i, b in buckets.items()}
    eligible = sorted((-row.score, row.doc_id) for row in found if len(rows[row.doc_id][1].split()) >= 5)
    drawn = {i: n for n, (_, i) in enumerate(eligible[: len(eligible) * 25 // 100], 1)}
    assert {row.doc_id: row.rank for row in found if row.rank} == drawn


def test_resampling_prefers_the_target(table, spark):
    """Documents made up for the test: a tenth uses the target's words."""
    r = random.Random(3)
    rows = [(i, " ".join(r.choice(["one", "two", "three"] if i % 10 == 0 else ["four", "five", "six"]) for _ in range(30))) for i in range(300)]
    drawn = importance.resample(table(rows), spark.createDataFrame([("one two three " * 20,)], "text string"))
    assert drawn.columns == table(rows).columns
    assert sorted(row.doc_id for row in drawn.collect()) == list(range(0, 300, 10))


def test_resampling_odd_rows(odd_table, spark):
    ranked = importance.ranked(odd_table, spark.createDataFrame([], "text string"), percent=100, least_words=0)
    n = odd_table.count()
    assert sorted(row["rank"] for row in ranked.collect()) == list(range(1, n + 1))
    drawn = importance.resample(odd_table, odd_table, percent=100, least_words=0)
    assert drawn.count() == n and drawn.columns == odd_table.columns


def test_numbering_follows_the_order(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("x"), F.lit("kept").alias("_n")).repartition(7)
    assert all(row.place == 999 - row.x and row._n == "kept" for row in numbered(rows, F.col("x").desc()).collect())


def plain_negatives(rows, positives=5, negatives=10):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors, out = np.floor(256 * np.array([r[2] for r in rows])), []
    for a in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            near = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(ids[a], ids[p], n, ids[i], score[p], score[i]) for n, i in enumerate(near[:negatives], 1)]
    return sorted(tuple(int(x) for x in row) for row in out)


@pytest.mark.parametrize("cell", [(16, 8), (4096, 16384)])
def test_hard_negatives_match_a_full_search(spark, monkeypatch, cell):
    """A third of the vectors are equal, so that many scores tie."""
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell[0])
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", cell[1])
    r = np.random.default_rng(4)
    centers = r.normal(0, 0.3, (4, 20))
    rows = [(i, i % 4, (centers[0] if i % 3 == 0 else centers[i % 4] + r.normal(0, 0.2, 20)).astype("f4").astype("f8").tolist()) for i in range(150)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    expected = plain_negatives(rows)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 50


def test_hard_negatives_of_odd_rows(spark):
    """Rows without an id, a label or finite numbers take no part; a repeated row
    counts once, and a short vector is filled up with zeros."""
    whole = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5]), (3, 3, [0.25, 9.0]), (3, 3, [0.25, 9.0])]
    odd = [(None, 1, [1.0, 0.0]), (4, None, [1.0, 0.0]), (5, 2, None), (6, 2, [float("nan"), 0.0]), (7, 2, [float("inf"), 0.0]), (8, 2, [None, 0.0])]
    schema = "vec_id long, label int, embedding array<float>, v int, _a int"
    table = spark.createDataFrame([(*row, 1, 1) for row in whole + odd], schema)
    found = hard_negatives.mine(table, F.col("vec_id") == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") == 0).isEmpty()


def test_summaries_bound_every_product():
    r = np.random.default_rng(5)
    a, b = r.normal(0.2, 1, (40, 21)), r.normal(-0.1, 1, (40, 21))
    one, other, at = hard_negatives.segment_summaries(a), hard_negatives.segment_summaries(b), 0
    reaches = []
    for n in hard_negatives.SEGMENTS:
        mean, deviation = slice(at, at + n), slice(at + n, at + 2 * n)
        reach = one[:, deviation] @ other[:, deviation].T
        assert (np.abs(a @ b.T - one[:, mean] @ other[:, mean].T) <= reach + 1e-9).all()
        reaches.append(reach.mean())
        at += 2 * n
    assert reaches == sorted(reaches, reverse=True)
