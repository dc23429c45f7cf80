"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects documents whose signal exceeds a cutoff. One half of the
labelled documents proposes cutoffs for each stratum (language). On the other
half, the holdout, an exact binomial test decides how strict they may be: in
every stratum that rejects anything, at most MOST_REJECTED of the good
documents are rejected, and that holds for all strata at once with probability
1 - RISK.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import bloom
from shopstar.llm.common import documents, stored, whole_row

MOST_REJECTED = 0.05
RISK = 0.05
#: Cutoffs are multiples of 1 / LEVELS.
LEVELS = 50
#: The proposed cutoffs are loosened by these factors, from the loosest on.
SLACK = [4.0, 3.0, 2.0, 1.5, 1.25, 1.0]
#: A rejected good document weighs as much as this many caught bad ones.
COST = 5.0

COUNTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_upper long, n_letters long"
SPACE = " \t\n\x0b\x0c\r"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
UPPER = re.compile(r"[^\W\d_a-zß-öø-ÿ]+")
LETTERS = re.compile(r"[^\W\d_]+")


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for one whole text; all 0 for null.

    Repeated words are those in any 3-word window that the text has more than
    once, the first time included. Repeated lines have a word and equal an
    earlier line.
    """
    text = text or ""
    words = WORDS.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = 0
    if len(times) < len(windows):
        covered = 0  # words before this one are counted
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (
        len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
        repeated, sum(map(len, UPPER.findall(text))), sum(map(len, LETTERS.findall(text))),
    )


def counts(text: Column) -> Column:
    """`text_counts` of each text, as a struct."""
    names = [c.split()[0] for c in COUNTS.split(", ")]

    @F.pandas_udf(f"struct<{COUNTS.replace(' long', ':long')}>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t) for t in texts], columns=names)

    return count(text)


def base_failed(c: str = "c") -> Column:
    """Too short, or mostly repeated."""
    n = F.col(f"{c}.n_words")
    return (n < 50) | (100 * F.col(f"{c}.n_repeat_words") > 50 * n)


def signals(c: str = "c") -> dict[str, Column]:
    """The rules: shares from 0 to 1, higher for worse texts."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{c}.{part}"), F.col(f"{c}.{whole}")), F.lit(0.0))

    return {
        "symbols": share("n_symbols", "word_chars"),
        "capitals": share("n_upper", "n_letters"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
    }


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Chance of at most k hits in n tries, exactly summed."""
    return sum(
        exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p)) for i in range(k + 1))


def certified_slack(rejected: list[int], n: int, risk: float, most: float = MOST_REJECTED) -> float | None:
    """The strictest factor of SLACK that is safe, or None.

    `rejected` counts the good holdout documents that each factor rejects, of
    n. The factors are tested from the loosest on, up to the first failure, so
    the whole row costs a single share of the risk.
    """
    best = None
    for slack, k in zip(SLACK, rejected):
        if binomial_cdf(k, n, most) > risk:
            break
        best = slack
    return best


def propose(levels: pd.DataFrame) -> dict[tuple[str, str], float]:
    """(stratum, rule) -> the cutoff that best tells bad from good documents.

    `levels` counts documents by stratum, rule, level (the signal rounded up)
    and quality. Of equally good cutoffs the middle one is taken; a rule that
    catches nothing worth its cost gets none. A cutoff of 0 becomes half a
    level, so that a slack can loosen it.
    """
    cutoffs = {}
    for key, rows in levels.groupby(["stratum", "rule"]):
        table = rows.pivot_table(index="level", columns="quality", values="n", aggfunc="sum", fill_value=0)
        table = table.reindex(index=range(LEVELS + 1), columns=[0, 1], fill_value=0)
        above = table.iloc[::-1].cumsum().iloc[::-1].shift(-1, fill_value=0)
        gain = above[0] - COST * above[1]
        if gain.max() > 0:
            best = gain.index[gain == gain.max()]
            cutoffs[key] = max(float(best[len(best) // 2]), 0.5) / LEVELS
    return cutoffs


def excess(cutoffs: dict[tuple[str, str], float], stratum: Column, c: str = "c") -> Column:
    """By which factor a document exceeds the cutoffs of its stratum; null if
    there are none."""
    over = []
    for rule, signal in signals(c).items():
        own = {s: cut for (s, r), cut in cutoffs.items() if r == rule}
        if own:
            table = F.create_map(*[F.lit(x) for pair in own.items() for x in pair])
            over.append(signal / F.element_at(table, stratum))
    return F.greatest(*over, F.lit(0.0)) if over else F.lit(None).cast("double")


def choose_cutoffs(labelled: DataFrame) -> dict[tuple[str, str], float]:
    """(stratum, rule) -> certified cutoff.

    `labelled` is a stored table with stratum, text_key, c (counts) and quality
    of documents that pass the base rules. Copies of a text count once, as
    they say nothing new. Only counts per stratum, rule and level reach the
    driver; strata without labels get no cutoffs, so nothing is rejected there.
    """
    texts = labelled.where("quality in (0, 1)").groupBy("stratum", "text_key").agg(
        F.first("c").alias("c"), F.max("quality").alias("quality"))
    proposing, holdout = texts.where("text_key % 2 = 0"), texts.where("text_key % 2 != 0 and quality = 1")
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.ceil(signal * LEVELS).cast("int").alias("level")) for rule, signal in signals().items()]))
    levels = proposing.select("stratum", "quality", rules.alias("r")).groupBy("stratum", "quality", "r.rule", "r.level")
    cutoffs = propose(levels.agg(F.count("*").alias("n")).toPandas())
    if not cutoffs:
        return {}
    tested = holdout.withColumn("excess", excess(cutoffs, F.col("stratum"))).groupBy("stratum").agg(
        F.count("*").alias("n"), F.array(*[F.count_if(F.col("excess") > s) for s in SLACK]).alias("rejected")).collect()
    slack = {}
    strata = {s for s, _ in cutoffs}
    for row in tested:
        if row.stratum in strata and (best := certified_slack(row.rejected, row.n, RISK / len(strata))):
            slack[row.stratum] = best
    return {(s, r): cut * slack[s] for (s, r), cut in cutoffs.items() if s in slack}


def stratum_of(lang: str = "lang") -> Column:
    return F.coalesce(F.col(lang), F.lit(""))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, stratum, text_key and counts of every document, stored."""
    return stored(
        docs.select("doc_id", stratum_of().alias("stratum"), F.xxhash64("text").alias("text_key"), counts(F.col("text")).alias("c")),
        "text-counts")


def cutoffs_for(rows: DataFrame, labels: DataFrame) -> dict[tuple[str, str], float]:
    """Certified cutoffs from `measured` rows and labels (doc_id, quality)."""
    good = rows.where(~base_failed()).join(labels.select("doc_id", "quality"), "doc_id")
    return choose_cutoffs(stored(good, "labelled-counts"))


def verdict(cutoffs: dict[tuple[str, str], float], stratum: Column, c: str = "c") -> Column:
    """Whether a document stays: the base rules, then its stratum's cutoffs."""
    return ~base_failed(c) & (F.coalesce(excess(cutoffs, stratum, c), F.lit(0.0)) <= 1)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that stay, with their columns. Null and empty texts go;
    null languages are a stratum of their own.

    Cutoffs need the counts of labelled documents only. A Bloom filter of their
    ids finds these where they are, so no text is shuffled; the few others
    that it lets through have no label and fall out.
    """
    doc_key = F.xxhash64("doc_id")
    labelled_ids = stored(bloom.containing(labels.select(doc_key.alias("h")), "h"), "labelled-ids")
    maybe_labelled, _ = bloom.split(docs, doc_key, labelled_ids)
    cutoffs = cutoffs_for(measured(maybe_labelled), labels)
    rows = docs.select(whole_row(docs), counts(F.col("text")).alias("c"))
    return rows.where(verdict(cutoffs, stratum_of("_row.lang"))).select("_row.*")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document, and whether it passes the quality rules."""
    rows = measured(documents(spark, root))
    cutoffs = cutoffs_for(rows, spark.read.parquet(f"{root}/labels.parquet"))
    return rows.select(
        "doc_id", "c.n_words", "c.word_chars", "c.n_symbols", "c.n_dup_lines", "c.n_repeat_words",
        base_failed().alias("base_failed"), verdict(cutoffs, F.col("stratum")).alias("kept"))
