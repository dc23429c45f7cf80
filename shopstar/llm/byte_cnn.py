"""A quality classifier that reads bytes: a small convolutional network.

A text is cut into overlapping chunks that cover all of it. Learned filters
slide over each chunk's bytes; a filter's feature is its highest response in
the chunk. The document's features are the means over its chunks, and a
logistic layer turns them into one probability.

A filter of WIDTH bytes is a table with one weight per place and byte value,
so applying it is a sum of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.common import documents, stored

CHUNK = 256
#: Chunks start this many bytes apart, so neighbours overlap by a filter width.
HOP = 248
WIDTH = 8
FILTERS = 16
#: The classifier is fitted on the whole texts of at most this many labelled
#: documents.
SAMPLE = 2000
#: Chunks in one training example; a longer text gives several, which share its weight.
PART = 12
#: Chunks scored at a time, so that their responses stay in the processor's cache.
BLOCK = 16

PLACES = CHUNK - WIDTH + 1


def chunks(text: str | None) -> np.ndarray:
    """The text's bytes in overlapping rows of CHUNK, the last one filled up
    with zeros. A null or empty text is one row of zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    n = max(1, -(-(len(data) - (CHUNK - HOP)) // HOP))
    padded = np.zeros((n - 1) * HOP + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::HOP]


@dataclass
class ByteCnn:
    filters: np.ndarray  # WIDTH x 256 x FILTERS
    bias: np.ndarray  # FILTERS
    weights: np.ndarray  # FILTERS
    offset: float = 0.0

    @classmethod
    def random(cls, seed: int = 1) -> ByteCnn:
        r = np.random.default_rng(seed)
        return cls(
            r.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype("f4"), np.zeros(FILTERS, "f4"),
            r.normal(0, 0.3, FILTERS).astype("f4"))

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each chunk's highest response of each filter, and its place."""
        out = self.filters[0].take(rows[:, :PLACES], 0)
        for j in range(1, WIDTH):
            out += self.filters[j].take(rows[:, j : PLACES + j], 0)
        out += self.bias
        at = out.argmax(1)
        return np.tanh(np.take_along_axis(out, at[:, None], 1)[:, 0]), at

    def score(self, text: str | None) -> float:
        rows = chunks(text)
        total = sum(self.responses(rows[i : i + BLOCK])[0].sum(0, dtype="f8") for i in range(0, len(rows), BLOCK))
        return float(1 / (1 + np.exp(-np.clip(total / len(rows) @ self.weights + self.offset, -30, 30))))


def parts(text: str | None) -> list[np.ndarray]:
    """All chunks of a text, in training examples of at most PART chunks."""
    rows = chunks(text)
    return [rows[i : i + PART] for i in range(0, len(rows), PART)]


def fit(examples: list[np.ndarray], labels: np.ndarray, shares: np.ndarray, epochs: int = 8, seed: int = 1, rate: float = 0.02) -> ByteCnn:
    """Train by gradient descent (Adam) on examples of chunks; `shares` are their
    weights within their documents. Both classes weigh the same. Every fourth
    example also gives a short piece of itself, so that short texts, which have
    fewer chances of a high response, are judged as fairly as long ones.

    Without examples of both labels there is nothing to learn, and the model
    gives every text a probability of one half."""
    model, r = ByteCnn.random(seed), np.random.default_rng(seed)
    if len(np.unique(labels)) < 2:
        model.weights[:] = 0
        return model
    pieces = []
    for rows in examples[::4]:
        piece = rows[r.integers(len(rows))][None].copy()
        piece[:, r.integers(20, 200):] = 0
        pieces.append(piece)
    examples = [*examples, *pieces]
    labels, shares = np.concatenate([labels, labels[::4]]), np.concatenate([shares, shares[::4]])
    of_class = np.where(labels == 1, shares[labels == 1].sum(), shares[labels == 0].sum())
    weight = shares / of_class / 2 * len(labels)
    params = [model.filters, model.bias, model.weights, np.zeros(1, "f4")]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for batch in np.array_split(r.permutation(len(examples)), max(1, len(examples) // 64)):
            sizes = np.array([len(examples[i]) for i in batch])
            rows, doc = np.concatenate([examples[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
            found = [model.responses(rows[i : i + BLOCK]) for i in range(0, len(rows), BLOCK)]
            top, at = (np.concatenate(x) for x in zip(*found))
            means = np.zeros((len(batch), FILTERS), "f4")
            np.add.at(means, doc, top / sizes[doc, None])
            p = 1 / (1 + np.exp(-np.clip(means @ model.weights + params[3][0], -30, 30)))
            error = ((p - labels[batch]) * weight[batch] / len(batch)).astype("f4")
            back = error[doc, None] * model.weights / sizes[doc, None] * (1 - top**2)
            grads = [np.zeros_like(model.filters), back.sum(0), means.T @ error, np.array([error.sum()], "f4")]
            f = np.broadcast_to(np.arange(FILTERS), at.shape)
            for j in range(WIDTH):
                np.add.at(grads[0][j], (np.take_along_axis(rows, at + j, 1), f), back)
            step += 1
            for param, grad, m, v in zip(params, grads, first, second):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    model.offset = float(params[3][0])
    return model


def fit_on(labelled: DataFrame, sample: int = SAMPLE) -> ByteCnn:
    """Fit on the whole texts of at most `sample` rows of `labelled` (text,
    label), half of them of either label where there are enough, chosen by a hash
    of the text. Tasks cut the texts; the driver gets the examples."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                own = parts(text)
                yield pd.DataFrame({"label": label, "share": 1 / len(own), "rows": [rows.tobytes() for rows in own]})

    rows = [
        row for label in (0, 1)
        for row in labelled.where(F.col("label") == label).orderBy(F.xxhash64("text"), "text").limit(sample // 2)
        .select("text", "label").mapInPandas(cut, "label long, share double, rows binary").collect()]
    return fit(
        [np.frombuffer(row["rows"], np.uint8).reshape(-1, CHUNK) for row in rows], np.array([row.label for row in rows], "i8"),
        np.array([row.share for row in rows]))


def score(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """doc_id and score: the probability of label 1, for null and empty texts too."""

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.select("doc_id", probability("text").alias("score"))


def held_out_fold():
    """Whether a document is kept from training, by a hash of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, learned from labels
    outside of the held-out third."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out_fold()).where("quality in (0, 1)")
    picked = stored(
        labels.select("doc_id", F.col("quality").alias("label")).withColumn(
            "turn", F.xxhash64("doc_id")), "training-labels")
    chosen = picked.where("label = 0").orderBy("turn").limit(SAMPLE // 2).union(
        picked.where("label = 1").orderBy("turn").limit(SAMPLE // 2))
    model = fit_on(docs.join(F.broadcast(chosen), "doc_id").select("text", "label"))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
