"""Mix document sources to target weights by Pareto order sampling.

A source's target, as a multiple of its size, says how often each document is
taken: its whole part is certain, and for the rest documents are ranked by
random odds divided by inclusion odds and taken in this order until the
source's target is met. All randomness is a hash of the row, so reruns agree.

Only sizes per source and a histogram of the ranks are gathered; the documents
themselves are never sorted or shuffled, whatever share one source holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.common import documents, n_words, stored, whole_row

#: Histogram bins of the rank within a source.
BINS = 1 << 12


def source_key(source: Column) -> Column:
    """A join key that is never null; null sources share one of their own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Weights dealt to the sources in turn, by code point of their names with
    null last. Expects one row per source."""
    order = Window.orderBy(F.col("source_key") == "", "source_key")
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))


def share_out(sources: DataFrame, total_times: float, most_times: float) -> DataFrame:
    """`target` words of each source: `total_times` the words of all sources,
    shared by weight, but at most `most_times` the source's own words; what a
    source can't take is shared among the others by weight.

    Going through sources from the smallest limit per weight, a source is at
    its limit if an equal share of what is left would exceed it.
    """
    before = Window.orderBy("_room", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    limit = F.col("source_size") * most_times
    return (
        sources.withColumn("_room", limit / F.col("weight"))
        .withColumn("_left", F.sum("source_size").over(whole) * total_times - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        .withColumn("_weights", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.col("_weights"))
        .withColumn("_level", F.max(F.when(F.col("_room") > F.col("_level"), F.col("_level"))).over(whole))
        .withColumn("target", F.when(F.col("_room") <= F.coalesce("_level", "_room"), limit)
                    .otherwise(F.col("_level") * F.col("weight")))
        .drop("_room", "_left", "_weights", "_level")
    )


def pareto_rank(seed: int, preference: Column) -> Column:
    """Random odds over `preference`, mapped to 0..1 without changing the order.

    The inclusion odds of a document are those of its source times its
    preference; the source's part is the same for all that are ranked together.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    u = (bits + 0.5) / float(1 << 52)
    odds = u / (1 - u) / preference
    return odds / (1 + odds)


def first_to_meet(ranked: DataFrame, budget: DataFrame) -> DataFrame:
    """For each source of `budget` (source_key, budget), the `cut`: rows with a
    rank up to it have a total size as near to the budget as rows in rank
    order can have. `taken` is that size.

    A histogram finds the bin in which the budget ends; only rows in that bin
    are put in order. Rows of equal rank are taken or left together.
    """
    bin_of = F.floor(F.col("rank") * BINS)
    bins = ranked.groupBy("source_key", bin_of.alias("bin")).agg(F.sum("size").alias("size"))
    so_far = Window.partitionBy("source_key").orderBy("bin")
    edge = (
        bins.withColumn("upto", F.sum("size").over(so_far)).join(budget, "source_key")
        .where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("size") <= F.col("budget")))
        .select("source_key", "bin", "budget", (F.col("upto") - F.col("size")).alias("below"))
    )
    edge = stored(edge, "mix-edges")
    in_order = Window.partitionBy("source_key").orderBy("rank")
    inside = (
        ranked.withColumn("bin", bin_of).join(edge, ["source_key", "bin"])
        .groupBy("source_key", "budget", "below", "rank").agg(F.sum("size").alias("size"))
        .withColumn("upto", F.col("below") + F.sum("size").over(in_order))
        .where(F.col("upto") - F.col("size") / 2 <= F.col("budget"))
        .groupBy("source_key").agg(F.max("rank").alias("cut"), F.max("upto").alias("taken"))
    )
    all_sizes = bins.groupBy("source_key").agg(F.sum("size").alias("all"))
    return (
        budget.join(all_sizes, "source_key").join(edge.drop("budget"), "source_key", "left").join(inside, "source_key", "left")
        .select(
            "source_key",
            F.when(F.col("bin").isNull(), F.lit(1.0)).otherwise(F.coalesce("cut", F.col("bin") / BINS * (1 - 2.0**-53))).alias("cut"),
            F.when(F.col("bin").isNull(), F.col("all")).otherwise(F.coalesce("taken", "below")).alias("taken"),
        )
    )


def mix(docs: DataFrame, weights: list[float], total_times: float = 1.0, most_times: float = 2.0,
        seed: int = 7, preference: Column | None = None) -> DataFrame:
    """One row per row of `docs`: _row (all its columns), size, source_size,
    target (of its source, in words) and copies: how often the mix takes it.

    Sources get targets by `cyclic_weights` and `share_out`. Within a source,
    `preference` makes documents likelier to be taken (all alike by default; a
    positive number). Documents of over twice the mean size are chosen first
    and the others fill what is left, so that a source misses its target by
    about half a short document. Null texts have size 0; null sources are one
    source; rows equal in id and text are taken or left together.
    """
    preference = F.lit(1.0) if preference is None else preference
    scratch = {"size": n_words(F.col("text")), "source_key": source_key(F.col("source")), "rank": pareto_rank(seed, preference)}
    rows = stored(docs.select(*[c.alias(name) for name, c in scratch.items()]), "mix-sizes")
    totals = rows.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), (2 * F.avg("size")).alias("long_from"))
    sources = share_out(cyclic_weights(totals, weights), total_times, most_times)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = stored(
        sources.withColumn("whole", F.floor(times + 1e-9)).withColumn("part", F.greatest(times - F.col("whole"), F.lit(0.0))),
        "mix-sources")

    rows = rows.join(sources.select("source_key", "long_from"), "source_key")
    is_long = F.col("size") > F.col("long_from")
    long_size = rows.where(is_long).groupBy("source_key").agg(F.sum("size").alias("size"))
    long_cut = stored(first_to_meet(rows.where(is_long), long_size.join(sources, "source_key").select(
        "source_key", (F.col("size") * F.col("part")).alias("budget"))), "mix-long")
    left = F.col("source_size") * F.col("part") - F.coalesce("taken", F.lit(0))
    short_cut = first_to_meet(rows.where(~is_long), sources.join(long_cut, "source_key", "left").select(
        "source_key", F.greatest(left, F.lit(0.0)).alias("budget")))
    plan = stored(
        sources.join(long_cut.select("source_key", F.col("cut").alias("long_cut")), "source_key", "left")
        .join(short_cut.select("source_key", F.col("cut").alias("short_cut")), "source_key", "left")
        .select("source_key", "source_size", "target", "long_from", "whole", "part", "long_cut", "short_cut"),
        "mix-plan")

    cut = F.when(F.col("size") > F.col("long_from"), F.col("long_cut")).otherwise(F.col("short_cut"))
    extra = (F.col("part") > 0) & (F.col("rank") <= cut)
    rows = docs.select(whole_row(docs), *[c.alias(name) for name, c in scratch.items()])
    return rows.join(plan, "source_key").select(
        "_row", "size", "source_size", "target", (F.col("whole") + F.coalesce(extra.cast("long"), F.lit(0))).alias("copies"))


def by_length() -> Column:
    """A preference that makes long documents somewhat likelier than short ones."""
    return F.log2(n_words(F.col("text")) + 2)


def mixed_documents(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mix itself: each row of `docs` as often as the mix takes it."""
    taken = mix(docs, weights, **options).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("_row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes,
    with sources weighing 5, 2 and 1 in turn and none taken more than twice."""
    taken = mix(documents(spark, root), [5.0, 2.0, 1.0], total_times=1.5, most_times=2.0, preference=by_length())
    return taken.select("_row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
