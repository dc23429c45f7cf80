from __future__ import annotations

import random
from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.llm import rare_windows
from shopstar.llm.rare_windows import digest, likeness, overlap, with_fingerprints


def prose(seed, n_words):
    r = random.Random(seed)
    words = ["".join(r.choice("etaoinshrdlu") for _ in range(r.randint(2, 9))) for _ in range(2000)]
    return " ".join(r.choice(words) for _ in range(n_words))


def test_rarity_is_the_distance_from_typical_entropy():
    data = (prose(1, 60) + "-" * 50 + "é中").encode()
    found = rare_windows.rarities(np.frombuffer(data, np.uint8))
    most = round(32 * log2(32) * 1e6)
    for i, rarity in enumerate(found):
        repeated = sum(round(n * log2(n) * 1e6) for n in Counter(data[i : i + 32]).values())
        assert rarity == (0 if repeated > most * 0.7 else abs(repeated - round(most * 0.3)))


def test_selection_matches_a_plain_search(monkeypatch):
    data = np.frombuffer(prose(2, 300).encode(), np.uint8)
    rare = rare_windows.rarities(data).tolist()
    wins = Counter(max(range(i, i + 64), key=lambda j: (rare[j], -j)) for i in range(len(rare) - 63))
    expected = sorted(i for i, n in wins.items() if n >= 16)
    assert rare_windows.selected(data).tolist() == expected
    monkeypatch.setattr(rare_windows, "BLOCK", 50)
    assert rare_windows.selected(data).tolist() == expected


@pytest.mark.parametrize("n_words", [8, 40, 300, 5000])
def test_edited_texts_are_alike_and_others_are_not(n_words):
    text, other = prose(3, n_words), prose(4, n_words)
    edited = text[: len(text) * 3 // 4] + other[: len(text) // 4]
    assert 0.4 < overlap(digest(text), digest(edited)) < 0.95
    assert overlap(digest(text), digest(other)) < 0.1
    assert overlap(digest(text), digest(edited)) == pytest.approx(overlap(digest(edited), digest(text)))


def test_texts_of_any_length():
    assert digest(None) == digest("") == b""
    assert overlap(b"", b"") == 1 and overlap(b"", digest("a")) == 0
    for text in ("a", "é", "abcd", "x" * 31, "x" * 32, " " * 5000, "ab" * 40_000):
        assert len(digest(text)) % 128 == 0 and digest(text)
        assert overlap(digest(text), digest(text)) == 1


def test_fingerprints_of_odd_rows(odd_table):
    found = with_fingerprints(odd_table)
    assert found.columns == [*odd_table.columns, "fingerprint"]
    rows = found.withColumn("same", likeness(F.col("fingerprint"), F.col("fingerprint"))).withColumn(
        "none", likeness(F.col("fingerprint"), F.lit(None).cast("binary"))).collect()
    assert len(rows) == odd_table.count()
    assert all(row.fingerprint == digest(row.text) and row.same == 1 and row.none == float(not row.text) for row in rows)
