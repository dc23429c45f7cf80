"""Fill in "not modified" revisits of a web archive.

A crawler that gets a 304 answer stores a revisit record without a body. Each
one is resolved with the latest earlier full response of the same canonical
URL, provided that their validators agree, and the headers that a 304 answer
may update are merged into that response's headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that say nothing about the stored response.
NOT_MERGED = (
    "connection", "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding",
    "upgrade", "content-encoding", "content-length", "content-range", "content-type", "content-md5", "set-cookie")


def canonical_url(url: Column) -> Column:
    """Host in lower case without "www." and a default port, path, and sorted
    query; no scheme and fragment. Null for what isn't an absolute URL."""
    part = lambda i: F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]+)([^?#]*)(?:\?([^#]*))?", i)
    host = F.regexp_replace(F.lower(part(1)), r"^www\.|\.?(:80|:443)?$", "")
    query = F.array_join(F.array_sort(F.split(part(3), "&")), "&")
    path = F.when(part(2) == "", "/").otherwise(part(2))
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def status(block: Column) -> Column:
    """The status code of an HTTP header block, or null."""
    return F.regexp_extract(block, r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")


def headers(block: Column) -> Column:
    """Name (lower case) and value of each header line, in order."""
    lines = F.filter(F.split(block, r"\r?\n"), lambda line: line.rlike(r"^[^\s:]+:"))
    return F.transform(lines, lambda line: F.struct(
        F.lower(F.substring_index(line, ":", 1)).alias("name"), F.trim(F.regexp_replace(line, "^[^:]*:", "")).alias("value")))


def header(of: Column, name: str) -> Column:
    return F.get(F.filter(of, lambda h: h["name"] == name), F.lit(0))["value"]


def merged(stored: Column, update: Column) -> Column:
    """`stored` headers, those that `update` may and does replace replaced."""
    new = F.filter(update, lambda h: ~h["name"].isin(*NOT_MERGED))
    names = F.transform(new, lambda h: h["name"])
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, h["name"])), new)


def validators(response: Column, revisit: Column) -> Column:
    """"matched", "mismatched" or "unchecked": by entity tags (weakly
    compared) if both have one, else by modification dates."""
    tag = lambda h: F.regexp_replace(header(h, "etag"), "^W/", "")
    same = F.coalesce(
        tag(response) == tag(revisit), header(response, "last-modified") == header(revisit, "last-modified"))
    return F.when(same, "matched").when(~same, "mismatched").otherwise("unchecked")


def resolve(records: DataFrame, period: str = "day") -> DataFrame:
    """One row per revisit: record_id, target_uri, at, source_id (the response
    that it stands for, null if none), outcome, headers (merged), and
    payload_sha256 and payload_chars of the source.

    `records` has record_id, record_type ("response" or "revisit"), target_uri,
    at (a timestamp), http (header block) and payload. Only responses with
    status 200 are full. outcome is "matched" or "unchecked" if resolved, else
    "mismatched" or "no response". Records without a URL or time resolve to "no
    response". At equal times a response comes before a revisit, and the
    greatest record_id is the latest.

    A URL captured again and again is split by `period`: the last full response
    of each period is carried on to the next ones, and only records of one
    period are put in order together. Payloads themselves are not moved.
    """
    full = (F.col("record_type") == "response") & (status(F.col("http")) == 200)
    events = records.where(full | (F.col("record_type") == "revisit")).select(
        canonical_url(F.col("target_uri")).alias("url"), F.date_trunc(period, "at").alias("period"), "at",
        F.when(full, 0).otherwise(1).alias("turn"), "record_id", "target_uri", headers(F.col("http")).alias("headers"),
        F.when(full, F.struct(
            "record_id", headers(F.col("http")).alias("headers"),
            F.sha2(F.coalesce("payload", F.lit("")).cast("binary"), 256).alias("sha"),
            F.coalesce(F.length("payload"), F.lit(0)).alias("chars"))).alias("response"))
    placed = F.col("url").isNotNull() & F.col("at").isNotNull()
    known = events.where(placed)

    earlier = Window.partitionBy("url").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    last = known.groupBy("url", "period").agg(F.max_by("response", F.when(
        F.col("turn") == 0, F.struct("at", "record_id"))).alias("last"))
    carried = last.withColumn("carried", F.last("last", ignorenulls=True).over(earlier)).drop("last")
    so_far = Window.partitionBy("url", "period").orderBy("at", "turn", "record_id")
    own = known.withColumn("own", F.last("response", ignorenulls=True).over(so_far)).where("turn = 1")
    found = own.join(carried, ["url", "period"]).withColumn("source", F.coalesce("own", "carried"))
    lost = events.where(~placed & (F.col("turn") == 1)).withColumn("source", F.col("response"))

    check = validators(F.col("source.headers"), F.col("headers"))
    outcome = F.when(F.col("source").isNull(), "no response").otherwise(check)
    usable = outcome.isin("matched", "unchecked")
    return found.select(*lost.columns).unionByName(lost).select(
        "record_id", "target_uri", "at", F.when(usable, F.col("source.record_id")).alias("source_id"), outcome.alias("outcome"),
        F.when(usable, merged(F.col("source.headers"), F.col("headers"))).alias("headers"),
        F.when(usable, F.col("source.sha")).alias("payload_sha256"), F.when(usable, F.col("source.chars")).alias("payload_chars"))


def with_bodies(resolved: DataFrame, records: DataFrame) -> DataFrame:
    """`resolved` revisits with the payload of the response that each stands for;
    null where there is none. Expects one record per record_id.

    Only responses that a revisit needs are moved with their payloads. A page that
    was revisited often has its rows spread over tasks by adaptive execution."""
    bodies = records.where(F.col("record_type") == "response").select(F.col("record_id").alias("source_id"), "payload")
    needed = bodies.join(resolved.select("source_id").distinct(), "source_id", "left_semi")
    return resolved.join(needed, "source_id", "left").select(*resolved.columns, "payload")
