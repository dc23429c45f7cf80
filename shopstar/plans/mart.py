"""Stored builds: staging, typed views, the mart, the quality gate, KPI
refresh, dashboard export and the skip-friendly fact layout.

Layers, as namespaces in the session catalog:

- `stg`   raw exports stored as all-text tables
- `stg_t` typed projections, published as views over `stg` (no rows stored)
- `mart`  five dimensions and the order-item fact
- `qa`    one result row per data check
- `kpi`   chart datasets

Every stored table is written to a fresh version folder and then published
(see `shopstar.sources.store`), so a rerun, or a restart after a failure at
any point, leaves the same tables as one clean run. Reading stored tables
back also cuts the lineage: later steps start from Parquet, not from the raw
plan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators import dashboard, kpi, model, profiling, quality, staging
from shopstar.plans.shop import Shop
from shopstar.sources import store
from shopstar.sources.csv import read_raw_csv
from shopstar.sources.raw import RAW_TABLES

STAGING, TYPED, MART, QA, KPI = "stg", "stg_t", "mart", "qa", "kpi"
RESULTS_TABLE = "test_results"
DIMENSIONS = ("dim_category", "dim_product", "dim_seller", "dim_customer", "dim_date")


@dataclass
class MartBuild:
    """Handles on a stored mart and the load report of the build."""

    fact: DataFrame
    dims: dict[str, DataFrame]
    typed: dict[str, DataFrame]
    report: dict[str, DataFrame] = field(default_factory=dict)


def stage_raw(spark: SparkSession, raw: dict[str, DataFrame], root: str | None = None) -> dict[str, DataFrame]:
    """Store each raw table as `stg.<entity>` (all text), replacing earlier
    copies; the nine writes run as concurrent jobs."""
    names = {table: staging.TYPED_VIEW_NAMES[table] for table in raw}
    stored = store.replace_tables({names[t]: df for t, df in raw.items()}, STAGING, root)
    return {table: stored[names[table]] for table in raw}


def stage_csv_exports(
    spark: SparkSession, paths: dict[str, str | list[str]],
    with_line_breaks: tuple[str, ...] = ("order_reviews",),
) -> DataFrame:
    """Load raw exports from headed CSV files (every column as text, bound by
    header name, malformed records failing the job), store them as `stg`
    tables in place of earlier copies, and return their row counts.

    Only tables `with_line_breaks` inside values read each file in one task;
    large files of the others are split."""
    return profiling.staging_row_counts(stage_raw(spark, read_csv_exports(spark, paths, with_line_breaks)))


def read_csv_exports(
    spark: SparkSession, paths: dict[str, str | list[str]], with_line_breaks: tuple[str, ...]
) -> dict[str, DataFrame]:
    return {t: read_raw_csv(spark, p, t, multiline=t in with_line_breaks) for t, p in paths.items()}


def build_mart_from_csv(
    spark: SparkSession, paths: dict[str, str | list[str]],
    with_line_breaks: tuple[str, ...] = ("order_reviews",),
) -> DataFrame:
    """From CSV exports of the nine tables to the stored fact, in one run: see
    `build_from_raw`. A malformed record fails the run."""
    return build_from_raw(spark, read_csv_exports(spark, paths, with_line_breaks)).fact


def csv_to_mart(
    spark: SparkSession, raw_root: str, with_line_breaks: tuple[str, ...] = ("order_reviews",)
) -> DataFrame:
    """`build_mart_from_csv` for a folder with one file or folder `<table>.csv`
    for each raw table."""
    return build_mart_from_csv(spark, {t: f"{raw_root.rstrip('/')}/{t}.csv" for t in RAW_TABLES}, with_line_breaks)


def publish_typed_views(spark: SparkSession, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """Publish the typed projections as `stg_t.<entity>` views over `stg`."""
    out = {}
    for table in tables:
        name = staging.TYPED_VIEW_NAMES[table]
        sql = staging.typed_select_sql(table, f"{STAGING}.{name}")
        out[table] = store.replace_view(spark, TYPED, name, sql)
    return out


def build_star(spark: SparkSession, typed: dict[str, DataFrame], root: str | None = None) -> MartBuild:
    """Build and store the five dimensions and the fact from typed views
    (six independent writes, run as concurrent jobs)."""
    orders, items = typed["shop_orders"], typed["order_lines"]
    products, translation = typed["shop_products"], typed["category_translation"]
    fact = model.fact_order_item(
        items,
        orders,
        model.order_payment_rollup(typed["order_payments"]),
        model.order_review_rollup(typed["order_reviews"]),
    )
    stored = store.replace_tables({
        "dim_category": model.dim_category(products, translation),
        "dim_product": model.dim_product(products, translation),
        "dim_seller": model.dim_seller(typed["shop_sellers"]),
        "dim_customer": model.dim_customer(typed["shop_customers"]),
        "dim_date": model.dim_date(orders),
        "fact_order_item": fact,
    }, MART, root)
    dims = {n: stored[n] for n in DIMENSIONS}
    return MartBuild(fact=stored["fact_order_item"], dims=dims, typed=typed)


def build_and_store_mart(
    spark: SparkSession, raw_root: str, show_report: bool = True, root: str | None = None
) -> MartBuild:
    """Whole build from the raw tables in `raw_root`: see `build_from_raw`."""
    shop = Shop(spark, raw_root)
    return build_from_raw(spark, {t: shop.raw(t) for t in RAW_TABLES}, show_report, root)


def build_from_raw(
    spark: SparkSession, raw: dict[str, DataFrame], show_report: bool = True, root: str | None = None
) -> MartBuild:
    """Stage the nine raw tables as text, publish the typed
    views, store the dimensions and the fact, and report load numbers
    (staging counts, purchase-time parse profile, reconciliation, NULL keys).
    Files go below `root` if given, else below the session's storage root.
    """
    staged = stage_raw(spark, raw, root)
    typed = publish_typed_views(spark)
    built = build_star(spark, typed, root)
    built.report = {
        "staging_row_counts": profiling.staging_row_counts(staged),
        "timestamp_parse_profile": profiling.timestamp_parse_profile(typed["shop_orders"]),
        "fact_row_reconciliation": profiling.fact_row_reconciliation(staged["order_lines"], built.fact),
        "fact_null_key_profile": profiling.fact_null_key_profile(built.fact),
    }
    if show_report:
        for df in built.report.values():
            df.show(truncate=False)
    return built


def build_mart(spark: SparkSession, raw_root: str) -> DataFrame:
    """Run the whole build and return the stored fact, read back by name."""
    return build_and_store_mart(spark, raw_root).fact


def stored_mart(spark: SparkSession) -> MartBuild:
    """Handles on the mart that the latest build stored, also one of another
    process with the same storage root."""
    tables = {n: store.stored_table(spark, MART, n) for n in (*DIMENSIONS, "fact_order_item")}
    for table in RAW_TABLES:
        store.stored_table(spark, STAGING, staging.TYPED_VIEW_NAMES[table])
    return MartBuild(fact=tables.pop("fact_order_item"), dims=tables, typed=publish_typed_views(spark))


def mart_catalogue(spark: SparkSession) -> DataFrame:
    """Every column of the stored dimensions and the stored fact, with its type
    and how it is filled."""
    built = stored_mart(spark)
    return profiling.column_catalogue(built.dims | {"fact_order_item": built.fact})


def stored_tables(spark: SparkSession, storage: str | None = None) -> DataFrame:
    """Per stored table of the build: rows, read by name, and the number of its
    versions that still take up space below the `storage` root. Staging tables
    go by the names of their raw tables."""
    names = {t: (STAGING, staging.TYPED_VIEW_NAMES[t]) for t in RAW_TABLES} | {
        t: (MART, t) for t in (*DIMENSIONS, "fact_order_item")}
    counts = [
        spark.table(f"{layer}.{name}").agg(
            F.lit(shown).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.lit(store.stored_versions(spark, layer, name, storage)).cast("long").alias("copies"))
        for shown, (layer, name) in names.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def failing_items(spark: SparkSession) -> DataFrame:
    """Run the seven checks on the stored mart, store their results as
    `qa.test_results`, and name every order item that fails one."""
    built = stored_mart(spark)
    store_qa_results(built)
    d = built.dims
    return quality.failing_items(built.fact, d["dim_date"], d["dim_customer"], d["dim_product"], d["dim_seller"])


def stored_gate(spark: SparkSession) -> DataFrame:
    """The gate over the check results that are stored: one row ok = 1, or the
    gate error when the row is computed and any check failed."""
    return quality.qa_gate(store.stored_table(spark, QA, RESULTS_TABLE))


def store_qa_results(built: MartBuild) -> DataFrame:
    """Evaluate the seven checks on the stored mart and store `qa.test_results`."""
    d = built.dims
    results = quality.qa_results(built.fact, d["dim_date"], d["dim_customer"], d["dim_product"], d["dim_seller"])
    return store.replace_table(results.coalesce(1), QA, RESULTS_TABLE)


def qa_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Evaluate the seven checks on the mart of `raw_root` and store them as
    `qa.test_results`, replacing earlier results; returns the stored rows."""
    shop = Shop(spark, raw_root)
    fact = store.materialized(shop.fact, "checked-fact")  # five of the checks scan it on their own
    results = quality.qa_results(fact, shop.dim_date, shop.dim_customer, shop.dim_product, shop.dim_seller)
    return store.replace_table(results.coalesce(1), QA, RESULTS_TABLE)


def qa_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """The stored check results with PASS/FAIL, in report order."""
    return quality.qa_report(qa_results(spark, raw_root))


def qa_gate(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gate over the stored check results: one row ok = 1, or the gate error
    when the row is computed and any check failed."""
    return quality.qa_gate(qa_results(spark, raw_root))


def quarantine_bad_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Split raw order lines into accepted rows (`stg.order_items_accepted`)
    and quarantined rows with their reason (`qa.order_items_quarantine`);
    returns the stored quarantined rows."""
    shop = Shop(spark, raw_root)
    classified = store.materialized(
        profiling.classify_lines(shop.raw("order_lines"), shop.raw("shop_orders")), "classified-lines")
    store.replace_table(profiling.accepted_lines(classified), STAGING, "order_items_accepted")
    return store.replace_table(profiling.quarantined_lines(classified), QA, "order_items_quarantine")


def gated(report: DataFrame, results: DataFrame) -> DataFrame:
    """`report` rows, computed only through the gate: acting on the result
    raises the gate error when any check failed."""
    gate = quality.qa_gate(results)
    return report.crossJoin(gate).where(F.col("ok") == 1).drop("ok")


def quality_gate_run(spark: SparkSession, raw_root: str | None = None) -> DataFrame:
    """Check the stored mart (building it first when `raw_root` is given),
    store the check results, print the ordered report, then return the report
    behind the gate. The results are stored before the gate
    is evaluated, so they survive a failed gate; acting on the returned rows
    raises 'QA tests failed. See qa.test_results.' when any check failed."""
    built = build_and_store_mart(spark, raw_root, show_report=False) if raw_root else stored_mart(spark)
    results = store_qa_results(built)
    report = quality.qa_report(results)
    report.show(truncate=False)
    return gated(report, results)


def kpi_refresh(spark: SparkSession, raw_root: str | None = None, max_month: int = 12) -> DataFrame:
    """Compute the three chart datasets from the stored mart (building it
    first when `raw_root` is given), store them in the `kpi` layer, and
    return one row per dataset with its row count."""
    built = build_and_store_mart(spark, raw_root, show_report=False) if raw_root else stored_mart(spark)
    fact, d = built.fact, built.dims
    datasets = {
        "revenue_by_month": kpi.revenue_rolling_3m(kpi.revenue_by_month(fact, d["dim_date"])),
        "top_categories": kpi.top_categories(fact, d["dim_product"]),
        "cohort_pivot": kpi.cohort_pivot(kpi.cohort_activity(fact, max_month), max_month),
    }
    stored = store.replace_tables({name: df.coalesce(1) for name, df in datasets.items()}, KPI)
    parts = [
        table.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"))
        for name, table in stored.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DASHBOARD_DOCUMENTS = ("state_totals", "delivery_hist", "cohort_matrix", "top_categories")


def export_folder(spark: SparkSession, folder: str | None) -> str:
    """`folder` if given, else one for the exports of this application."""
    return folder.rstrip("/") if folder else f"{store.storage_root(spark)}/exports/{spark.sparkContext.applicationId}"


def dashboard_inputs(shop: Shop) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the dashboard documents share: distinct orders and those of known
    customers, both stored, and the fact's rows with product and price only, which
    need no payments or reviews."""
    orders = store.materialized(shop.distinct_orders.select(
        "order_id", "customer_id", "order_purchase_ts", "order_delivered_customer_ts"), "dashboard-orders")
    placed = store.materialized(dashboard.orders_of_people(orders, shop.customers), "dashboard-buyers")
    sold = shop.items.join(shop.orders.select("order_id"), "order_id").select("product_id", F.col("price").alias("item_price"))
    return orders, placed, sold


def dashboard_export(spark: SparkSession, raw_root: str, folder: str | None = None) -> DataFrame:
    """Write the four dashboard documents as JSON files with fixed names into
    `folder` and return (document, records): the number of top-level elements
    of each document as read back from storage.

    Exporting again replaces the files, each in one step, so a page always
    finds complete documents. That also holds for documents of an earlier run;
    files from elsewhere are left alone and raise FileExistsError. The four
    documents are independent, so they are written as concurrent jobs.
    """
    shop = Shop(spark, raw_root)
    base = export_folder(spark, folder)
    orders, placed, sold = dashboard_inputs(shop)
    writes = [
        lambda: store.write_json_document(
            dashboard.state_totals_of(placed, shop.payment_rollup),
            f"{base}/state_totals.json"),
        lambda: store.write_json_document(
            dashboard.delivery_histogram(spark, orders),
            f"{base}/delivery_hist.json", order_by=[F.col("bin_start")]),
        lambda: store.write_json_record(
            dashboard.cohort_matrix_of(placed), f"{base}/cohort_matrix.json"),
        lambda: store.write_json_value(
            dashboard.top_category_names(sold, shop.dim_product), "categories",
            f"{base}/top_categories.json"),
    ]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()
    return read_dashboard_counts(spark, base)


def read_dashboard_counts(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for doc in DASHBOARD_DOCUMENTS:
        text = spark.read.text(f"{base}/{doc}.json")
        records = F.when(F.col("value").startswith("["), F.json_array_length("value")).otherwise(F.lit(1))
        parts.append(text.select(F.lit(doc).alias("document"), records.cast("long").alias("records")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every number that a page shows from the documents in `folder`, as
    (document, item, field, value): item is the state, bin start, cohort month
    or category, and field names the number."""

    def document(name: str, schema: str) -> DataFrame:
        return spark.read.text(f"{folder}/{name}.json").select(F.from_json("value", schema).alias("d"))

    def number(item: Column, field: Column, value: Column) -> list[Column]:
        return [item.cast("string").alias("item"), field.cast("string").alias("field"), value.cast("double").alias("value")]

    fields = ("revenue", "orders", "customers", "aov", "delivery_days")
    states = document("state_totals", f"array<struct<customer_state:string,{','.join(f'{f}:double' for f in fields)}>>")
    shown = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"s.{f}").alias("value")) for f in fields]))
    cohorts = document("cohort_matrix", "struct<cohort_months:array<string>,months_since:array<int>,matrix:array<array<double>>>")
    cells = cohorts.select("d.months_since", F.explode(F.arrays_zip("d.cohort_months", "d.matrix")).alias("c")).select(
        "c.cohort_months", F.explode(F.arrays_zip("months_since", "c.matrix")).alias("cell"))
    numbers = {
        "state_totals": states.select(F.explode("d").alias("s")).select("s.customer_state", shown.alias("n")).select(
            *number(F.col("customer_state"), F.col("n.field"), F.col("n.value"))),
        "delivery_hist": document("delivery_hist", "array<struct<bin_start:double,orders:double>>").select(
            F.explode("d").alias("b")).select(*number(F.col("b.bin_start").cast("long"), F.lit("orders"), F.col("b.orders"))),
        "cohort_matrix": cells.select(*number(F.col("cohort_months"), F.col("cell.months_since"), F.col("cell.matrix"))),
        "top_categories": document("top_categories", "array<string>").select(F.posexplode("d")).select(
            *number(F.col("col"), F.lit("rank"), F.col("pos") + 1)),
    }
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(f"{name}.json").alias("document"), "*") for name, df in numbers.items()])


def json_export(spark: SparkSession, raw_root: str, folder: str | None = None) -> DataFrame:
    """Write state totals as one JSON document (array of objects, NULLs kept,
    rows in order), replacing an earlier one, and return it
    read back: position plus the fields."""
    shop = Shop(spark, raw_root)
    st = dashboard.state_totals(shop.distinct_orders, shop.customers, shop.payment_rollup)
    path = export_folder(spark, folder) + "/state_totals.json"
    store.write_json_document(st, path)
    schema = "array<struct<customer_state:string,revenue:double,orders:bigint,customers:bigint,aov:double,delivery_days:double>>"
    doc = spark.read.text(path).select(F.from_json("value", schema).alias("a"))
    return doc.select(F.posexplode("a").alias("position", "r")).select(
        F.col("position").cast("long").alias("position"), "r.*"
    )


# ------------------------------------------------------------ fact layout

LAYOUT_PARTITION = "purchase_year"
BLOOM_COLUMNS = ("customer_id", "product_id", "seller_id")


def write_fact_layout(fact: DataFrame, layer: str = MART, name: str = "fact_order_item_by_date") -> DataFrame:
    """Store the fact grouped by purchase year and ordered by purchase date
    within its files, with Parquet bloom filters on the customer, product and
    seller keys, and return it read back (same rows and columns as `fact`).

    The returned table keeps the `purchase_year` partition column, so that
    queries can filter on it and skip whole years.

    Range partitioning on (date, order id) gives tasks of even size even when
    one day or one year holds much of the data; sorting within each task makes
    row-group min/max statistics on the date tight, so a date-range filter
    skips row groups, and a year filter prunes whole partitions. Bloom
    filters let equality filters on the three ids skip row groups.
    """
    spark = fact.sparkSession
    laid = (
        fact.withColumn(LAYOUT_PARTITION, F.year("purchase_date_key"))
        .repartitionByRange(F.col("purchase_date_key").asc_nulls_last(), F.col("order_id"))
        .sortWithinPartitions(LAYOUT_PARTITION, "purchase_date_key")
    )
    store.ensure_layer(spark, layer)
    path = store.new_version_path(spark, layer, name)
    writer = laid.write.mode("errorifexists").partitionBy(LAYOUT_PARTITION)
    for c in BLOOM_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)
    return store.publish_partitioned(spark, layer, name, path, [LAYOUT_PARTITION])


CLUSTER_KEYS = ("purchase_date_key", "seller_id", "product_id")
#: Each key is cut into at most 2 ** CLUSTER_BITS ranges with about as many rows.
CLUSTER_BITS = 6


def _cuts_up_to(number: Column, cuts: list[int], bits: int) -> Column:
    """How many of the sorted `cuts`, none or 2 ** `bits` - 1, are at most `number`;
    0 for NULL. Halves the range `bits` times."""
    if not cuts:
        return F.lit(0)
    edges = F.array(*map(F.lit, cuts)).cast("array<long>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(bits))])

    def search(n: Column) -> Column:
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) <= n, at + step).otherwise(at))

    # As an element, the number is worked out once for a row, not at every step.
    return F.transform(F.array(number), search)[0]


def curve_position(df: DataFrame, keys: tuple[str, ...], bits: int = CLUSTER_BITS) -> Column:
    """Place of each row of `df` on a curve through the ranges of all `keys`
    (Z-order): rows close on it are close in every key. NULL keys come first.

    Dates and the first six bytes of texts are compared as numbers. A value that
    holds many rows takes up as many ranges, which sets it apart from the others.
    Only the cuts between ranges, fewer than 2 ** `bits` per key, are gathered.
    """
    kinds = dict(df.dtypes)
    numbers = {
        k: F.unix_date(k) if kinds[k] == "date" else F.conv(F.hex(F.rpad(F.substring(k, 1, 6), 6, "\0")), 16, 10).cast("long")
        for k in keys}
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(number, shares, 10_000).alias(k) for k, number in numbers.items()]).first()
    place = F.lit(0).cast("long")
    for turn, (key, number) in enumerate(numbers.items()):
        at = _cuts_up_to(number, cuts[key] or [], bits)
        for bit in range(bits):
            one = F.shiftright(at, bit).bitwiseAND(F.lit(1)).cast("long")
            place = place.bitwiseOR(F.shiftleft(one, bit * len(keys) + turn))
    return place


def write_fact_clustered(fact: DataFrame, keys: tuple[str, ...] = CLUSTER_KEYS, layer: str = MART,
                         name: str = "fact_order_item_clustered") -> DataFrame:
    """Store the fact so that a filter on any of `keys` skips most row groups,
    and return it read back (same rows and columns). `write_fact_layout` is better
    for filters on dates alone.

    Expects a stored fact, as it is read twice. Tasks take stretches of the curve
    of even size, also where one seller holds much of the data.
    """
    spark = fact.sparkSession
    laid = fact.withColumn("_place", curve_position(fact, keys)).repartitionByRange("_place", "order_id").sortWithinPartitions(
        "_place", *keys).drop("_place")
    store.ensure_layer(spark, layer)
    path = store.new_version_path(spark, layer, name)
    laid.write.parquet(path)
    return store.publish_path(spark, layer, name, path, fact.schema)


def fact_clustered(spark: SparkSession, raw_root: str) -> DataFrame:
    """The fact clustered by purchase date, seller and product, read back."""
    return write_fact_clustered(store.materialized(Shop(spark, raw_root).fact, "fact"))


def fact_layout(spark: SparkSession, raw_root: str) -> DataFrame:
    """The fact rewritten in the skip-friendly layout and read back, with the
    fact's own columns."""
    return write_fact_layout(Shop(spark, raw_root).fact).select(*model.FACT_COLUMNS)


def benchmark_rollup_with_layout(spark: SparkSession, raw_root: str, year: int = 2020) -> DataFrame:
    """Store the laid-out fact, then run the year-month rollup on it."""
    shop = Shop(spark, raw_root)
    laid = write_fact_layout(shop.fact)
    calendar = store.replace_table(shop.dim_date, MART, "dim_date")
    return kpi.year_month_rollup(laid, calendar, year)


# ------------------------------------------------------ incremental merge

MERGE_MONTH, MERGE_BUCKET = "purchase_month", "order_bucket"
#: The number of buckets, and a merge key that is a partition of its own, as they
#: are kept with the stored fact.
MERGE_BUCKETS, MERGE_APART = "merge_buckets", "merge_apart"


def with_merge_partition(fact: DataFrame, buckets: int) -> DataFrame:
    """Adds the purchase month ('none' without a date) and a hash bucket of the
    order id."""
    return fact.withColumns({
        MERGE_MONTH: F.coalesce(F.date_format("purchase_date_key", "yyyy-MM"), F.lit("none")),
        MERGE_BUCKET: order_bucket(buckets),
    })


def order_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def _by_merge_partition(df: DataFrame) -> DataFrame:
    """Range partitioning on (month, bucket, order, item) keeps each task to a few
    partitions (few files) and splits a hot order across tasks by item."""
    return df.repartitionByRange(MERGE_MONTH, MERGE_BUCKET, "order_id", "order_item_id")


def store_mergeable_fact(fact: DataFrame, layer: str = MART, name: str = "fact_order_item",
                         buckets: int = 4, facts: dict[str, str] | None = None, apart: str | None = None) -> DataFrame:
    """Store the fact partitioned by purchase month and a hash bucket of order
    id, so later merges rewrite only the partitions their rows fall into.
    Choose `buckets` so that a month's bucket is a few GB. `facts` are kept with
    the table. Rows with different values in `apart`, a column that every merge has
    among its keys, are in partitions of their own: no merge rewrites rows of
    values that it doesn't bring."""
    spark = fact.sparkSession
    path = store.new_version_path(spark, layer, name)
    laid = _by_merge_partition(with_merge_partition(fact, buckets))
    partition = [*([apart] if apart else []), MERGE_MONTH, MERGE_BUCKET]
    laid.write.partitionBy(*partition).parquet(path)
    known = {MERGE_BUCKETS: str(buckets)} | ({MERGE_APART: apart} if apart else {})
    return store.publish_partitioned(spark, layer, name, path, partition, laid.schema, known | (facts or {}))


def _within_range(stored: DataFrame, batch: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows of `stored` whose keys lie between the least and the greatest of
    `batch`, or are missing. The scan skips row groups outside."""
    ends = batch.agg(*[f(k).alias(f"{n}_{k}") for k in keys for n, f in (("least", F.min), ("most", F.max))]).first()
    for k in keys:
        inside = F.col(k).isNull()
        if ends[f"least_{k}"] is not None:
            inside = inside | F.col(k).between(F.lit(ends[f"least_{k}"]), F.lit(ends[f"most_{k}"]))
        stored = stored.where(inside)
    return stored


def merge_into_fact(
    spark: SparkSession,
    updates: DataFrame,
    layer: str = MART,
    name: str = "fact_order_item",
    keys: tuple[str, ...] = ("order_id", "order_item_id"),
) -> DataFrame:
    """Upsert `updates` into a fact stored by `store_mergeable_fact`: every
    stored row whose key appears in `updates` is replaced by the rows
    `updates` has for it, and new keys are added. `keys` include the order id.

    The fact may have been stored by another process. Only the partitions that
    hold such rows, before or after the merge, are rewritten: the usual batch of recent orders leaves earlier months alone. To
    find them, the keys and dates of the stored rows are read, not the rest.
    The merged partitions are stored first and then take the place of the old
    ones, so a merge that is stopped can be run again. Merging the same batch
    again gives the same table, because a partition is always rebuilt as
    (stored rows without the batch's keys) + (batch rows).
    """
    qualified = f"{layer}.{name}"
    current = store.stored_table(spark, layer, name)
    facts = store.facts_about(spark, layer, name)
    buckets, apart = int(facts[MERGE_BUCKETS]), facts.get(MERGE_APART)
    partition = [*([apart] if apart else []), MERGE_MONTH, MERGE_BUCKET]
    columns = [c for c in current.columns if c not in (MERGE_MONTH, MERGE_BUCKET)]
    batch = store.materialized(with_merge_partition(updates.select(*columns), buckets), "merge-batch")
    new_keys = batch.select(*[F.col(k).alias(f"_u_{k}") for k in keys]).distinct()
    same_key = reduce(Column.__and__, [current[k].eqNullSafe(new_keys[f"_u_{k}"]) for k in keys])
    near = _within_range(current, batch, keys)
    landing = batch.select(*partition)
    if not near.isEmpty():
        landing = landing.union(near.join(new_keys, same_key, "left_semi").select(*partition))
    # At most months x buckets rows, for each value set apart, reach the driver.
    touched = {tuple(r) for r in landing.distinct().collect()}
    if not touched:
        return current
    folders: dict[tuple, list[int]] = {}
    for *outer, bucket in touched:
        folders.setdefault(tuple(outer), []).append(bucket)
    affected = reduce(Column.__or__, [
        reduce(Column.__and__, [F.col(c) == v for c, v in zip(partition, outer)]) & F.col(MERGE_BUCKET).isin(own)
        for outer, own in sorted(folders.items())])
    stored = current.where(affected)
    # The merged rows can't take the place of files that they are still read from.
    merged = batch if stored.isEmpty() else store.materialized(
        stored.join(new_keys, same_key, "left_anti").unionByName(batch), "merged-partitions")
    mode = "spark.sql.sources.partitionOverwriteMode"
    writing = merged.sparkSession.conf  # a stream's batch has a session of its own
    before = writing.get(mode)
    writing.set(mode, "dynamic")  # partitions that get no rows stay as they are
    try:
        _by_merge_partition(merged).select(*current.columns).write.insertInto(qualified, overwrite=True)
    finally:
        writing.set(mode, before)
    for emptied in touched - {tuple(r) for r in merged.select(*partition).distinct().collect()}:
        # All of its rows moved to other months.
        nothing = ", ".join(f"CAST(NULL AS {current.schema[c].dataType.simpleString()})" for c in columns if c != apart)
        folder = ", ".join(f"{c} = {v!r}" for c, v in zip(partition, emptied))
        spark.sql(f"INSERT OVERWRITE {qualified} PARTITION ({folder}) SELECT {nothing} WHERE false")
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)


def fact_from_batch(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fact rows of one batch of typed orders and lines, with complete
    payment and review rollups."""
    return model.fact_order_item(
        items, orders, model.order_payment_rollup(payments), model.order_review_rollup(reviews)
    )
