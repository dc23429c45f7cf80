"""Fingerprints of documents from their least probable byte windows.

The entropy of most windows of a text is close to a typical value. Windows far
from it are improbable, so those that are the rarest of their neighbourhood
mark a text well, and they stay the same when other parts are edited. They are
put into a chain of small Bloom filters. Two texts are alike as far as the bits
of their filters overlap beyond what chance explains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a window, and how many neighbouring windows compete. Texts of under
#: four windows use windows of half, a quarter or an eighth of that.
WINDOW, NEIGHBOURS = 32, 64
#: A window is selected if it is the rarest in at least this share of the
#: neighbourhoods that it can belong to.
POPULAR = 0.25
#: Entropy as a share of that of a window without repeated bytes: TYPICAL is the
#: most frequent one in prose. Windows below PLAIN, such as rules and padding,
#: occur anywhere and count as the least rare.
TYPICAL, PLAIN = 0.7, 0.3
#: Bits of a filter, bits set per window, and windows in a filter.
BITS, HASHES, FULL = 1024, 5, 80
#: Overlap that counts as none, as a share of what is possible beyond chance.
CHANCE = 0.3
#: Neighbourhoods looked at together, which bounds memory for very long texts.
BLOCK = 1 << 16

_COUNT = np.arange(1, WINDOW + 1)
#: count * log2(count) in millionths, from count 0 on: whole numbers, so that
#: equal windows have equal entropies wherever they are.
_PART = np.concatenate([[0], np.round(_COUNT * np.log2(_COUNT) * 1e6)]).astype("i4")
#: What a byte adds that occurs so many times in the window, itself included.
_STEP = np.diff(_PART, prepend=0).astype("i4")


def rarities(data: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """How far the entropy of every window is from the typical one."""
    ahead, behind = np.ones(len(data), "u1"), np.ones(len(data), "u1")
    for lag in range(1, window):  # equal bytes in the window that starts, and that ends, at each byte
        equal = (data[lag:] == data[:-lag]).view("u1")
        ahead[:-lag] += equal
        behind[lag:] += equal
    total = np.empty(len(data) - window + 1, "i4")
    total[0] = _PART[np.bincount(data[:window])].sum()
    total[1:] = _STEP.take(behind[window:]) - _STEP.take(ahead[: len(data) - window])
    repeated = total.cumsum(dtype="i4")
    most = int(_PART[window])
    rare = np.abs(repeated - round(most * (1 - TYPICAL)))
    rare[repeated > most * (1 - PLAIN)] = 0
    return rare


def selected(data: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Starts of the selected windows, at least one. Expects a whole window."""
    windows = len(data) - window + 1
    width = min(NEIGHBOURS, 1 + windows // 8)
    starts, wins = [], []
    for at in range(0, windows - width + 1, BLOCK):
        rare = rarities(data[at : at + BLOCK + width + window - 2], window).astype("i8")
        key = np.arange(len(rare)) - (rare << 32)  # the leftmost of equally rare ones
        span = 1
        while span < width:
            step = min(span, width - span)
            key, span = np.minimum(key[:-step], key[step:]), span + step
        rarest = key & 0xFFFFFFFF
        first = np.flatnonzero(np.diff(rarest, prepend=-1))
        starts.append(rarest[first] + at)
        wins.append(np.diff(first, append=len(rarest)))
    start, group = np.unique(np.concatenate(starts), return_inverse=True)
    n = np.bincount(group, np.concatenate(wins))
    return start[n >= min(POPULAR * width, n.max())]


def digest(text: str | None) -> bytes:
    """The chain of filters of a text, BITS / 8 bytes each. Repeated windows
    count once. A text of under four bytes is one feature, a null or empty one
    has no filters."""
    raw = (text or "").encode()
    if not raw:
        return b""
    window = next((WINDOW >> i for i in range(4) if len(raw) >= 4 * (WINDOW >> i)), min(4, len(raw)))
    starts = selected(np.frombuffer(raw, np.uint8), window).tolist()
    hashes = np.array(list(dict.fromkeys(xxhash.xxh3_64_intdigest(raw[i : i + window]) for i in starts)), "u8")
    filters = np.zeros((-(-len(hashes) // FULL), BITS), bool)
    for j in range(HASHES):
        filters[np.arange(len(hashes)) // FULL, (hashes >> np.uint64(10 * j) & np.uint64(BITS - 1)).astype("i8")] = True
    return np.packbits(filters, axis=1).tobytes()


def overlap(one: bytes, other: bytes) -> float:
    """From 0 (no more common bits than by chance) to 1 (equal).

    Each filter counts by its most similar one on the other side, and as much as
    it has bits. Two texts without filters are equal."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.unpackbits(np.frombuffer(f, np.uint8).reshape(-1, BITS // 8), axis=1).astype("f4") for f in (one, other))
    size_a, size_b = a.sum(1), b.sum(1)
    best_a, best_b = np.zeros(len(a)), np.zeros(len(b))
    for at in range(0, len(a), 1024):
        part = slice(at, at + 1024)
        by_chance = size_a[part, None] * size_b / BITS
        most = np.maximum(size_a[part, None], size_b)
        beyond = (a[part] @ b.T - by_chance) / np.maximum(most - by_chance, 1)
        beyond = np.where(beyond > CHANCE * np.minimum(size_a[part, None], size_b) / most, beyond, 0)
        best_a[part], best_b = beyond.max(1), np.maximum(best_b, beyond.max(0))
    return float(min(1.0, (best_a @ size_a + best_b @ size_b) / (size_a.sum() + size_b.sum())))


def fingerprint(text: Column) -> Column:
    """The `digest` of each text."""

    @F.pandas_udf("binary")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([digest(t) for t in texts], dtype="object")

    return digests(text)


def likeness(one: Column, other: Column) -> Column:
    """The `overlap` of two columns of fingerprints; null counts as no text."""

    @F.pandas_udf("double")
    def overlaps(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for ones, others in batches:
            yield pd.Series([overlap(a or b"", b or b"") for a, b in zip(ones, others)], dtype="float64")

    return overlaps(one, other)


def with_fingerprints(docs: DataFrame, column: str = "fingerprint") -> DataFrame:
    """`docs` with the fingerprint of each text in a new last column, replacing
    one of that name."""
    return docs.withColumn(column, fingerprint(F.col("text")))
