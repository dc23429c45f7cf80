from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstar.llm import mixing, packing
from shopstar.llm.common import stored
from shopstar.llm.tokens import WordTokenizer


def share_out_slowly(sizes, weights, total, most):
    targets, free, left = {}, set(sizes), total
    while over := {s for s in free if left * weights[s] / sum(weights[f] for f in free) > most * sizes[s]}:
        targets |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return targets | {s: left * weights[s] / sum(weights[f] for f in free) for s in free}


def test_mix_meets_targets(table):
    r = random.Random(2)
    rows = [(i, "w " * int(r.lognormvariate(3, 1)), r.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(2000)]
    taken = mixing.mix(table(rows), [5.0, 2.0, 1.0], total_times=1.5, preference=mixing.by_length()).collect()
    sizes, words = Counter(), Counter()
    for row in taken:
        sizes[row._row.source] += row.size
        words[row._row.source] += row.size * row.copies
        assert row.copies <= 2 and row.size == len((row._row.text or "").split())
    expected = share_out_slowly(sizes, {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}, 1.5 * sum(sizes.values()), 2)
    for row in taken:
        assert row.target == pytest.approx(expected[row._row.source])
    for source, target in expected.items():
        assert words[source] == pytest.approx(target, rel=0.01)
    again = mixing.mixed_documents(table(rows), [5.0, 2.0, 1.0], total_times=1.5, preference=mixing.by_length())
    assert Counter(row.doc_id for row in again.collect()) == Counter(
        {row._row.doc_id: row.copies for row in taken if row.copies})


def test_preferred_documents_are_taken_more_often(table):
    from pyspark.sql import functions as F

    rows = [(i, "one two", "a" if i % 2 else "b") for i in range(4000)]
    docs = table(rows)
    prefer = F.when(F.col("doc_id") < 2000, 4.0).otherwise(1.0)
    taken = mixing.mix(docs, [1.0], total_times=0.5, preference=prefer).where("copies = 1").collect()
    first = sum(row._row.doc_id < 2000 for row in taken) / len(taken)
    assert 0.6 < first < 0.75  # odds of 2 and 1/2 around one half


def test_mix_of_odd_rows(odd_table):
    taken = mixing.mix(odd_table, [5.0, 2.0, 1.0], total_times=1.5)
    assert taken.count() == odd_table.count()
    assert mixing.mixed_documents(odd_table, [1.0]).columns == odd_table.columns


def test_best_fit_matches_a_plain_search():
    r = np.random.default_rng(3)
    for _ in range(30):
        lengths = r.integers(1, 101, r.integers(0, 80))
        sequence, offset = packing.best_fit(lengths, 100)
        room = []
        for i in np.argsort(-lengths, kind="stable"):
            fits = [left for left in room if left >= lengths[i]]
            if fits:
                room[room.index(min(fits))] -= lengths[i]
                assert offset[i] == 100 - min(fits)
            else:
                room.append(100 - lengths[i])
                assert offset[i] == 0
        assert len(set(sequence)) == len(room)


def test_packed_tokens_lie_side_by_side(odd_table):
    file = packing.default_tokenizer()
    rows = packing.packed_documents(odd_table, file, size=64).collect()
    tokenizer, expected = Tokenizer.from_file(file), Counter()
    for doc in odd_table.collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 64):
            expected[doc.doc_id, k // 64, k, tuple(ids[k : k + 64])] += 1
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "u4").tolist())) for r in rows) == expected
    assert all(len(r.ids) == 4 * r.length for r in rows)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_checksums_are_those_of_the_ids(table, tmp_path, spark):
    table([(1, "some words"), (2, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    expected = {
        i: crc32(np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "u4").tobytes())
        for i, text in ((1, "some words"), (2, ""))}
    assert {r.doc_id: r.ids_crc32 for r in packing.packed_sequences(spark, str(tmp_path)).collect()} == expected


def test_many_tasks_keep_sequences_apart(spark):
    pieces = stored(spark.range(1000).selectExpr("id as doc_id", "id % 60 + 1 as length"), "test-pieces")
    rows = packing.pack(pieces, size=100, task_pieces=90).collect()
    total = Counter()
    for row in rows:
        total[row.sequence_id] += row.length
    assert len(rows) == 1000 and max(total.values()) <= 100
    assert len(total) <= sum(total.values()) / 100 + 12


def test_places_do_not_depend_on_the_order_of_arrival(spark):
    pieces = spark.range(300).selectExpr("id as doc_id", "id % 7 + 10 as length")
    places = [
        sorted(packing.pack(stored(pieces.orderBy(order), "test-order"), size=100).collect())
        for order in (pieces.doc_id, pieces.doc_id.desc())]
    assert places[0] == places[1]


@pytest.mark.parametrize("text", [
    "Don't SAY we'LL, it's 12½ ²³", "é ́x İstanbul ΟΔΟΣ ẞ 中文 \U0001f600﻿", "a\x1cb c\x85d\xa0e",
    "<|endoftext|> end", "x" * 3000, "", " \n"])
def test_token_ids_equal_the_tokenizers_own(text):
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = np.frombuffer(tokenizer.encode(text), "u4").tolist()
    assert ids == tokenizer.whole.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer.encode(text), "u4").tolist() == ids


@pytest.mark.parametrize("file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_are_the_tokenizers_own(file, by_word):
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    assert (tokenizer.words is not None) == by_word
    for text in ("", "Don't!!'s", "It's  a\ttest of 1234 tests", "É É \x1c x", "<|endoftext|> end", "ﬁne ½ İstanbul"):
        ids = tokenizer.whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.encode(text), "u4").tolist() == ids
