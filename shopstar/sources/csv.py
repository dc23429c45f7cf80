"""Reading headed CSV exports with every column as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.sources.raw import RAW_COLUMNS


def read_csv_all_text(
    spark: SparkSession,
    path: str | list[str],
    columns: tuple[str, ...] | list[str],
    multiline: bool = True,
) -> DataFrame:
    """Read headed CSV files with every column as text, binding by header name.

    Quoted values may hold commas, doubled quotes and CR/LF line breaks; text
    is kept byte for byte (no trimming, leading zeros kept) and an empty field
    reads as NULL. A record that cannot be parsed fails the job (FAILFAST)
    rather than being dropped. Columns are bound by the header, so files may
    list them in any order; the result has `columns` in the given order.

    `multiline=True` is needed when quoted values contain line breaks; it
    reads each file in one task. For large exports without embedded line
    breaks, pass `multiline=False` so files split across tasks.

    The record separator is detected from the first line. With LF-separated
    records, CR/LF line breaks inside quoted values are kept as they are;
    with CRLF-separated records the parser reads such breaks as LF.
    """
    paths = [path] if isinstance(path, str) else list(path)
    header = spark.read.option("header", True).option("multiLine", multiline).csv(paths[0]).columns
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .csv(paths)
    )
    # A quoted empty field ("") reads as an empty string; treat it as NULL too.
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])


def read_raw_csv(spark: SparkSession, path: str | list[str], table: str, multiline: bool = True) -> DataFrame:
    """Read one raw shop export from CSV with its known column list."""
    return read_csv_all_text(spark, path, RAW_COLUMNS[table], multiline=multiline)
