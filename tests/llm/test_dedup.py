from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from shopstar.llm import bloom, exact_dedup, simhash
from shopstar.llm.components import connected


def test_groups_match_brute_force(table, spark):
    r = random.Random(1)
    rows = [(i, "".join(r.choice("ab \n") for _ in range(r.randint(0, 5)))) for i in range(300)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"\s", "", text)].append((-len(text), i))
    found = {row.doc_id: row for row in exact_dedup.duplicate_groups(table(rows)).collect()}
    assert len(found) == 300
    for key, members in groups.items():
        for _, i in members:
            row = found[i]
            assert (row.keep_id, row.group_size, row.kept) == (min(members)[1], len(members), i == min(members)[1])
            assert row.text_sha256 == hashlib.sha256(key.encode()).hexdigest()
    kept = exact_dedup.drop_duplicates(table(rows)).collect()
    assert sorted(row.doc_id for row in kept) == sorted(min(m)[1] for m in groups.values())


def test_odd_rows(odd_table):
    n, groups = odd_table.count(), exact_dedup.duplicate_groups(odd_table)
    assert groups.count() == n
    kept = exact_dedup.drop_duplicates(odd_table)
    assert kept.columns == odd_table.columns
    texts = [re.sub("[ \n\t]", "", row.text or "") for row in kept.collect()]
    assert len(texts) == len(set(texts)) == groups.select("text_sha256").distinct().count()
    assert {(row.rank, row.size, row._h) for row in kept.collect()} <= {(7, "size", 8)}


def test_filter_has_no_false_negatives(spark):
    hashes = spark.sql("select xxhash64(id) as h from range(2000)")
    table = bloom.containing(hashes.where("h % 3 = 0"), "h")
    maybe, not_in = bloom.split(hashes, hashes.h, table)
    assert not_in.where("h % 3 = 0").isEmpty()
    assert maybe.count() + not_in.count() == 2000
    assert maybe.where("h % 3 != 0").count() < 20


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_near_fingerprints_match_brute_force(spark, radius):
    r = random.Random(radius)
    prints = {r.getrandbits(64) for _ in range(40)}
    for _ in range(120):
        near = r.choice(sorted(prints))
        for _ in range(r.randint(1, 4)):
            near ^= 1 << r.randrange(64)
        prints.add(near)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= radius:
                root[find(a)] = find(b)
    expected = defaultdict(set)
    for p in prints:
        expected[find(p)].add(signed(p))
    links = simhash.near_pairs(spark.createDataFrame([(signed(p),) for p in prints], "fp long"), radius)
    found = defaultdict(set)
    for row in connected(links).collect():
        found[row.root].add(row.node)
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {(r.node, r.root) for r in connected(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_near_duplicates_of_odd_rows(odd_table):
    groups = simhash.near_duplicate_groups(odd_table)
    assert groups.count() == odd_table.count()
    kept = simhash.drop_near_duplicates(odd_table)
    assert kept.columns == odd_table.columns
    firsts = groups.select("first").distinct().count()
    assert len({(row.doc_id, row.text) for row in kept.collect()}) == firsts


def test_fingerprint_in_blocks(monkeypatch):
    text = " ".join(str(i % 97) for i in range(1000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert simhash.fingerprint(text) == whole != 0
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One Two") == simhash.fingerprint("one  two")
