"""One spelling for every city."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Texts without the combining marks of their canonical decomposition."""
    return texts.map(lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c)))


def city_spellings(*columns: DataFrame) -> DataFrame:
    """city_raw, city and rows for every distinct text in the one-column tables.

    Spellings that differ only in case, white space or accents name the same
    city, and `city` is the one with the most rows. Texts are counted first, so
    all other steps handle one row per text; the largest city is no larger there.
    """
    cities = reduce(DataFrame.union, columns).toDF("city_raw").where("city_raw is not null")
    texts = cities.groupBy("city_raw").agg(F.count(F.lit(1)).alias("rows"))
    spelling = F.lower(F.regexp_replace(F.regexp_replace("city_raw", r"(?U)\s+", " "), "^ | $", ""))
    texts = texts.withColumn("spelling", F.nullif(spelling, F.lit("")))
    spellings = texts.where("spelling is not null").groupBy("spelling").agg(F.sum("rows").alias("n"))
    name = Window.partitionBy("name").orderBy(F.col("n").desc(), "spelling")
    standard = spellings.withColumn("name", without_accents("spelling")).select("spelling", F.first("spelling").over(name).alias("city"))
    return texts.join(standard, "spelling", "left").select("city_raw", "city", "rows")
