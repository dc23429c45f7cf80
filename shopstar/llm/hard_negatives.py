"""Mine hard negatives: vectors that score high for an anchor, but bear another
label and stay clearly below its positives.

Every vector is cut into segments, at first one and then ever shorter ones, and
the mean and deviation of each are stored. The product of two vectors lies
within the products of their means plus or minus the products of their
deviations. These bounds rule out most candidates before any is scored exactly.

Anchors and rows are dealt to cells of bounded size, and each cell compares its
anchors with its rows. So no task holds all anchors or all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.common import stored

#: Segments of a vector in each pass over the candidates.
SEGMENTS = (1, 4, 16)
#: Rows and anchors that one cell compares.
CELL_ROWS, CELL_ANCHORS = 4096, 16384

FOUND = "anchor_id long, band int, found_id long, score long"


def segment_summaries(vectors: np.ndarray) -> np.ndarray:
    """Means, then deviations, of the segments of each pass, one after another.
    Both are scaled by the root of the segment's length, so that products of
    two vectors' summaries need no further factor."""
    out = []
    for n in SEGMENTS:
        parts = np.array_split(vectors, n, axis=1)
        sizes = np.array([max(1, p.shape[1]) for p in parts])
        means = np.stack([p.sum(1) for p in parts], 1) / sizes
        rest = np.stack([((p - m[:, None]) ** 2).sum(1) for p, m in zip(parts, means.T)], 1)
        out += [means * np.sqrt(sizes), np.sqrt(rest)]
    return np.concatenate(out, 1)


class Cell:
    """Vectors of one cell, with their summaries."""

    def __init__(self, frame: pd.DataFrame):
        table = np.frombuffer(b"".join(frame["v"]), "<f4").reshape(len(frame), -1).astype("f8")
        width = table.shape[1] - 2 * sum(SEGMENTS)
        self.ids, self.labels = frame["vec_id"].to_numpy(), frame["label"].to_numpy()
        self.vectors, self.passes = table[:, :width], []
        for n in SEGMENTS:
            self.passes.append((table[:, width : width + n], table[:, width + n : width + 2 * n]))
            width += 2 * n
        self.longest = float(np.sqrt((self.vectors**2).sum(1).max(initial=0)))

    def best(self, anchors: Cell, i: int, rows: np.ndarray, bands: list[tuple[float, float]], k: int) -> list[np.ndarray]:
        """For each band (lowest, highest score): (id, score) of the first `k`
        of `rows` within it, by score for anchor `i` and then by id."""
        slack = 0.5 + 1e-6 * self.longest * anchors.longest  # for rounded summaries
        for (mean, deviation), (own_mean, own_deviation) in zip(self.passes, anchors.passes):
            middle, reach = mean[rows] @ own_mean[i], deviation[rows] @ own_deviation[i] + slack
            low, high = middle - reach, middle + reach
            possible = np.zeros(len(rows), bool)
            for least, most in bands:
                near = (high >= least) & (low <= most)
                sure = low[(low >= least) & (high <= most)]
                if len(sure) >= k:
                    near &= high >= np.partition(sure, -k)[-k]
                possible |= near
            rows = rows[possible]
        score, out = self.vectors[rows] @ anchors.vectors[i], []
        for least, most in bands:
            inside = np.flatnonzero((score >= least) & (score <= most))
            if len(inside) > k:
                inside = inside[score[inside] >= np.partition(score[inside], -k)[-k]]
            inside = inside[np.lexsort((self.ids[rows[inside]], -score[inside]))[:k]]
            out.append(np.stack([self.ids[rows[inside]], score[inside].astype("i8")], 1))
        return out


def search(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """FOUND: for each anchor and each of its bands (`least` and `most`, arrays
    of scores), the first `k` other rows within the band, of the anchor's label
    or of another one."""

    def compare(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(others):
            a, cell = Cell(own), Cell(others)
            for i, (least, most) in enumerate(zip(own["least"], own["most"])):
                rows = np.flatnonzero(((cell.labels == a.labels[i]) == same_label) & (cell.ids != a.ids[i]))
                for band, best in enumerate(cell.best(a, i, rows, list(zip(least, most)), k)):
                    found += [(a.ids[i], band, other, score) for other, score in best.tolist()]
        return pd.DataFrame(found, columns=["anchor_id", "band", "found_id", "score"])

    n_rows, n_anchors = (max(1, -(-df.count() // size)) for df, size in ((rows, CELL_ROWS), (anchors, CELL_ANCHORS)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = anchors.withColumns({"_a": deal(n_anchors)}).withColumn("_r", each(n_rows))
    others = rows.withColumns({"_r": deal(n_rows)}).withColumn("_a", each(n_anchors))
    found = own.groupBy("_a", "_r").cogroup(others.groupBy("_a", "_r")).applyInPandas(compare, FOUND)
    order = Window.partitionBy("anchor_id", "band").orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def summarised(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id, label and v: whole-number components, then the segment summaries.

    One row for each vec_id that has a label and finite components; of rows that
    repeat an id, the one with the smallest label and vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
    rows = stored(rows.select("vec_id", "row.label", "row.vector"), "whole-vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = np.zeros((len(batch), width))
            for row, vector in zip(table, batch["vector"]):
                row[: len(vector)] = vector
            table = np.concatenate([table, segment_summaries(table)], 1).astype("<f4")
            yield pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"], "v": [r.tobytes() for r in table]})

    return stored(rows.mapInPandas(summarise, "vec_id long, label long, v binary"), "vector-summaries")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         least_percent: int = 30, most_percent: int = 90, scale: float = 256.0) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `vectors` has vec_id, label and embedding; `is_anchor` picks the anchors.
    Components are rounded down to whole multiples of 1 / `scale`, which must
    stay below 2^24, and a score is the inner product of these numbers. An anchor's positives are the
    first `positives` other rows of its label. For each, rank 1, 2, ... are the
    first `negatives` rows of other labels that score from `least_percent` to
    `most_percent` of it. Higher scores come first, then smaller ids.

    Rows without an id, a label or finite components take no part, and a
    repeated id counts once. A shorter vector is filled up with zeros. Anchors
    without positives, and positives without such negatives, have no rows.
    """
    rows = summarised(vectors, scale)
    anchors = stored(rows.where(is_anchor), "anchors")
    everything = {"least": F.array(F.lit(float("-inf"))), "most": F.array(F.lit(float("inf")))}
    found = search(anchors.withColumns(everything), rows, True, positives)
    best = stored(found.select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("band")), "positives")
    in_turn = F.array_sort(F.collect_list(F.struct("band", "positive_score")))
    share = lambda percent: F.transform("scores", lambda s: s["positive_score"] * percent / 100)
    bands = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(in_turn.alias("scores")).select(
        "vec_id", share(least_percent).alias("least"), share(most_percent).alias("most"))
    hard = search(anchors.join(bands, "vec_id"), rows, False, negatives)
    return hard.join(best, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
