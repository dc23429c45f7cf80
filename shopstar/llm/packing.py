"""Pack documents into training sequences of a fixed length.

Best-fit decreasing: the longest piece first, each into the open sequence with
the least room that still holds it. A segment tree over the possible amounts
of room finds that sequence in logarithmic time.

Pieces are dealt evenly to tasks of a bounded number of pieces, and each task
packs its own, so the corpus needs at most about one sequence per task more
than one global packing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.common import documents, stored
from shopstar.llm.tokens import WordTokenizer

SEQUENCE = 2048
#: Token 0 ends each document.
END = bytes(4)
#: Pieces that one task packs.
TASK_PIECES = 50_000
#: Documents whose ids a Python worker holds at once.
AT_ONCE = 1000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class Room:
    """How many open sequences have each amount of room, as a segment tree."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def least(self, needed: int) -> int:
        """The smallest room of at least `needed` that is there, or -1."""
        node = needed + self.leaves
        if self.count[node]:
            return needed
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return -1


def best_fit(lengths: np.ndarray, size: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, packed by best-fit decreasing.
    Lengths must be from 1 to `size`."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, open_with = Room(size), [[] for _ in range(size + 1)]
    n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = tree.least(length)
        if room < 0:
            room, at, n = size, n, n + 1
        else:
            at = open_with[room].pop()
            tree.add(room, -1)
        sequence[i], offset[i] = at, size - room
        if room > length:
            open_with[room - length].append(at)
            tree.add(room - length, 1)
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE) -> DataFrame:
    """doc_id, piece, start, length, ids of each document's tokens and an end
    token. Only documents of more than `size` tokens are cut. A null or empty
    text is one piece with just the end token. `ids` are 32-bit numbers in the
    machine's byte order, as numpy.frombuffer(ids, "u4") reads them."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = WordTokenizer.shared(tokenizer_file).encode
        last, ids = None, END  # a mix holds the copies of a document in a row
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                part, out = batch[at : at + AT_ONCE], []
                for row, text in enumerate(part["text"]):
                    if text != last:
                        last, ids = text, encode(text or "") + END
                    for piece, start in enumerate(range(0, len(ids), 4 * size)):
                        own = ids[start : start + 4 * size]
                        out.append((row, piece, start // 4, len(own) // 4, own))
                made = pd.DataFrame(out, columns=["row", "piece", "start", "length", "ids"])
                made.insert(0, "doc_id", part["doc_id"].astype("Int64").take(made.pop("row")).array)
                yield made

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def pack(pieces: DataFrame, size: int = SEQUENCE, task_pieces: int = TASK_PIECES) -> DataFrame:
    """`pieces` with sequence_id and offset. Expects a stored table with a
    `length` from 1 to `size`. Equal pieces are packed one by one like others.

    Each task sorts its pieces first, so that one run again after an executor
    is lost gives every piece the same place, in whatever order they arrive.
    """
    tasks = max(1, -(-pieces.count() // task_pieces))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [b for b in batches if len(b)]
        if own:
            rows = pd.concat(own, ignore_index=True)
            sequence, offset = best_fit(rows["length"].to_numpy(), size)
            yield rows.assign(sequence_id=sequence + (TaskContext.get().partitionId() << 32), offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.repartition(tasks).sortWithinPartitions(*pieces.columns)
    return dealt.mapInPandas(fill, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE) -> DataFrame:
    """The token ids of each piece of each document, and where they lie: the
    piece's sequence and its offset there.

    Only lengths are packed, so a packing task holds no tokens; the ids join
    their places by a number that each stored piece has.
    """
    numbered = token_pieces(docs, tokenizer_file, size).withColumn("number", F.monotonically_increasing_id())
    pieces = stored(numbered, "token-pieces")
    places = pack(pieces.select("number", "length"), size).drop("length")
    return pieces.join(places, "number").drop("number")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of
    each piece's ids."""
    packed = packed_documents(documents(spark, root), default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
