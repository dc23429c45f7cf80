"""Stored tables, views and layouts under a shared storage root.

Tables live under the cluster's shared folder named by `spark.checkpoint.dir`
(or a root passed explicitly) and are registered in the session catalog as
`<layer>.<name>`. Every write goes to a fresh version folder and the catalog
entry is then pointed at it: a reader never sees a half-written table, a
rerun or a restart after a failure simply publishes a new complete version.
A small record beside the versions names the current one, so a process with a
catalog of its own finds the tables too (`stored_table`). What an earlier run
wrote is never deleted; `remove_superseded` frees the space of versions that this
run has replaced.
"""

from __future__ import annotations

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

#: (layer, name, path) of the table versions that this process has written.
#: Only these are ever removed.
_versions: set[tuple[str, str, str]] = set()


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Root folder for stored tables: `root` if given, else the shared folder
    the session names in `spark.checkpoint.dir`."""
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/") + "/shopstar"
    try:
        ck = spark.sparkContext.getCheckpointDir()
    except Exception:
        ck = None
    if ck:
        return ck.rstrip("/") + "/shopstar"
    raise RuntimeError(
        "no storage root: pass one explicitly or set spark.checkpoint.dir to a shared folder"
    )


def _check(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def ensure_layer(spark: SparkSession, layer: str, root: str | None = None) -> None:
    """Create the layer's namespace if it does not exist yet."""
    base = storage_root(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check(layer)} LOCATION '{base}/{layer}'")


def new_version_path(spark: SparkSession, layer: str, name: str, root: str | None = None) -> str:
    """A folder for a new version of the table, which `remove_superseded` may
    remove once another one has replaced it."""
    path = f"{storage_root(spark, root)}/{_check(layer)}/{_check(name)}/v-{uuid.uuid4().hex}"
    _versions.add((layer, name, path))
    return path


def _drop_entry(spark: SparkSession, layer: str, name: str) -> None:
    """Remove the catalog entry `<layer>.<name>` if present. Entries made here
    are external (explicit location), so this drops metadata only."""
    qualified = f"{_check(layer)}.{_check(name)}"
    if spark.catalog.tableExists(qualified):
        kind = "VIEW" if _is_view(spark, layer, name) else "TABLE"
        spark.sql(f"DROP {kind} {qualified}")


def _is_view(spark: SparkSession, layer: str, name: str) -> bool:
    return spark.catalog.getTable(f"{_check(layer)}.{_check(name)}").tableType == "VIEW"


def _has_columns(spark: SparkSession, layer: str, name: str, schema: T.StructType) -> bool:
    """Whether `<layer>.<name>` is an unpartitioned table with these columns."""
    qualified = f"{_check(layer)}.{_check(name)}"
    if not spark.catalog.tableExists(qualified) or _is_view(spark, layer, name):
        return False
    columns = spark.catalog.listColumns(qualified)
    return not any(c.isPartition for c in columns) and [(c.name, c.dataType) for c in columns] == [
        (f.name, f.dataType.simpleString()) for f in schema]


def publish_path(
    spark: SparkSession, layer: str, name: str, path: str, schema: T.StructType | None = None,
    root: str | None = None,
) -> DataFrame:
    """Point `<layer>.<name>` at the complete table stored at `path`. Passing
    the schema that was written saves reading it back from the files.

    An entry with the same columns is repointed, so that readers find a table
    at any moment; one with other columns is made anew."""
    ensure_layer(spark, layer, root)
    _remember(spark, path, [])
    if schema is not None and _has_columns(spark, layer, name, schema):
        spark.sql(f"ALTER TABLE {layer}.{name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{layer}.{name}")
        return spark.table(f"{layer}.{name}")
    _drop_entry(spark, layer, name)
    if schema is None:
        spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")
    else:
        spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet", schema=schema)
    return spark.table(f"{layer}.{name}")


def publish_partitioned(
    spark: SparkSession, layer: str, name: str, path: str, partition_cols: list[str],
    schema: T.StructType | None = None, facts: dict[str, str] | None = None,
) -> DataFrame:
    """Point `<layer>.<name>` at a Hive-style partitioned Parquet folder,
    declaring its partition columns so that filters on them prune folders.

    A table without rows has no files to read the schema from, so pass it where
    that can happen. `facts` are kept with the table for `facts_about`."""
    ensure_layer(spark, layer)
    schema = schema or spark.read.parquet(path).schema
    _remember(spark, path, partition_cols, schema, facts)
    _drop_entry(spark, layer, name)
    cols = ", ".join(f"`{_check(c)}`" for c in partition_cols)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(
        f"CREATE TABLE {layer}.{name} ({ddl}) USING parquet PARTITIONED BY ({cols}) LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {layer}.{name} RECOVER PARTITIONS")
    return spark.table(f"{layer}.{name}")


def replace_table(df: DataFrame, layer: str, name: str, root: str | None = None) -> DataFrame:
    """Store `df` as `<layer>.<name>`, replacing any earlier content, and return
    the table read back by name. The layer is created if missing."""
    spark = df.sparkSession
    ensure_layer(spark, layer, root)
    path = new_version_path(spark, layer, name, root)
    df.write.mode("errorifexists").parquet(path)
    return publish_path(spark, layer, name, path, df.schema, root)


def replace_tables(frames: dict[str, DataFrame], layer: str, root: str | None = None,
                   max_parallel: int = 8) -> dict[str, DataFrame]:
    """Store several independent results as `<layer>.<name>` tables.

    The writes are submitted as concurrent Spark jobs from a small thread
    pool, so small tables do not wait on each other and large ones share the
    cluster under the scheduler's policy; the catalog entries are published
    afterwards, one by one.
    """
    if not frames:
        return {}
    spark = next(iter(frames.values())).sparkSession
    ensure_layer(spark, layer, root)
    paths = {name: new_version_path(spark, layer, name, root) for name in frames}

    def write(name: str) -> None:
        frames[name].write.mode("errorifexists").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(frames)))) as pool:
        for future in [pool.submit(write, name) for name in frames]:
            future.result()
    return {name: publish_path(spark, layer, name, paths[name], frames[name].schema, root) for name in frames}


def materialized(df: DataFrame, name: str, partition: str | None = None) -> DataFrame:
    """Write `df` to a new folder under the storage root and read it back, for
    results that several later steps use. Later filters on the column `partition`
    read only the values that they ask for."""
    path = f"{storage_root(df.sparkSession)}/scratch/{name}-{uuid.uuid4().hex}"
    if partition:
        df.repartitionByRange(partition, *df.columns[:1]).write.partitionBy(partition).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _files(spark: SparkSession, path: str):
    """The file system that holds `path`, and `path` as it names it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def _move(spark: SparkSession, source, path: str) -> None:
    """Give the file `source` the name `path` in one step, replacing a file there."""
    files, target = _files(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(source, files.makeQualified(target), overwrite)


def _write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a few words to the file `path`, replacing it in one step."""
    files, part = _files(spark, f"{path}-{uuid.uuid4().hex}")
    out = files.create(part)
    out.write(bytearray(text.encode()))
    out.close()
    _move(spark, part, path)


def _read_note(spark: SparkSession, path: str) -> str | None:
    files, at = _files(spark, path)
    if not files.exists(at):
        return None
    stream = files.open(at)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _remember(spark: SparkSession, path: str, partition_cols: list[str], schema: T.StructType | None = None,
              facts: dict[str, str] | None = None) -> None:
    """Record that the version stored at `path` is the current one of its table."""
    folder, version = path.rsplit("/", 1)
    _write_note(spark, f"{folder}/_current", json.dumps({
        "version": version, "partitions": partition_cols, "schema": schema and schema.jsonValue(), "facts": facts or {}}))


def _recorded(spark: SparkSession, layer: str, name: str, root: str | None = None) -> dict | None:
    """What `_remember` has written about a table, if anything."""
    note = _read_note(spark, f"{storage_root(spark, root)}/{_check(layer)}/{_check(name)}/_current")
    return json.loads(note) if note else None


def facts_about(spark: SparkSession, layer: str, name: str) -> dict[str, str]:
    """What was kept with a partitioned table when it was stored, by whichever
    process; nothing for an unknown table."""
    return (_recorded(spark, layer, name) or {}).get("facts", {})


def exists(spark: SparkSession, path: str) -> bool:
    files, at = _files(spark, path)
    return files.exists(at)


def _location(spark: SparkSession, layer: str, name: str) -> str | None:
    """The folder that the catalog has for a table, if it has one."""
    if not spark.catalog.tableExists(f"{layer}.{name}"):
        return None
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {layer}.{name}").where("col_name = 'Location'").first()
    return details.data_type if details else None


def stored_table(spark: SparkSession, layer: str, name: str, root: str | None = None) -> DataFrame:
    """`<layer>.<name>` as the latest run has stored it, whichever process that
    was. Where this session's catalog lacks the table or has an older version of
    it, the entry is made anew; stored files don't change."""
    current = _recorded(spark, layer, name, root)
    if current:
        path = f"{storage_root(spark, root)}/{layer}/{name}/{current['version']}"
        if not (_location(spark, layer, name) or "").endswith(current["version"]):
            if current["partitions"]:
                schema = current.get("schema") and T.StructType.fromJson(current["schema"])
                return publish_partitioned(spark, layer, name, path, current["partitions"], schema, current.get("facts"))
            return publish_path(spark, layer, name, path, spark.read.parquet(path).schema, root)
    return spark.table(f"{layer}.{name}")


def stored_versions(spark: SparkSession, layer: str, name: str, root: str | None = None) -> int:
    """Number of versions of `<layer>.<name>` whose files are still there."""
    files, folder = _files(spark, f"{storage_root(spark, root)}/{_check(layer)}/{_check(name)}")
    return sum(f.isDirectory() for f in files.listStatus(folder)) if files.exists(folder) else 0


def remove_superseded(spark: SparkSession, root: str | None = None) -> list[str]:
    """Delete the table versions below the storage root that this process wrote
    and has replaced since, and return their folders. The version that the
    catalog names stays, and so does everything that another run wrote.

    Run it when no query still reads an older version."""
    base = storage_root(spark, root) + "/"
    removed = []
    for layer, name, path in sorted(v for v in _versions if v[2].startswith(base)):
        current = _location(spark, layer, name)
        if current and not current.endswith(path.rsplit("/", 1)[1]):
            files, folder = _files(spark, path)
            files.delete(folder, True)
            _versions.discard((layer, name, path))
            removed.append(path)
    return removed


def replace_view(spark: SparkSession, layer: str, name: str, select_sql: str) -> DataFrame:
    """Publish `select_sql` as the persistent view `<layer>.<name>`, replacing
    an earlier definition. Rows are not stored: readers always see the
    current content of the tables the query names."""
    ensure_layer(spark, layer)
    qualified = f"{_check(layer)}.{_check(name)}"
    if spark.catalog.tableExists(qualified) and not _is_view(spark, layer, name):
        spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {select_sql}")
    return spark.table(qualified)


def _write_document(document: DataFrame, path: str) -> str:
    """Store the one row of `document` as the plain text file `path`.

    The finished file takes its name in one step, so readers find either the
    earlier document or the new one. A mark beside it says which file this
    library wrote, in whatever process. Only that one is replaced; any other
    file at `path`, or one changed since, raises FileExistsError.
    """
    spark = document.sparkSession
    files, target = _files(spark, path)
    folder, name = path.rsplit("/", 1)
    mark = f"{folder}/_{name}.written"

    def state() -> str:
        file = files.getFileStatus(target)
        return f"{file.getLen()} {file.getModificationTime()}"

    if files.exists(target) and state() not in (_read_note(spark, mark), _read_note(spark, f"{mark}.next")):
        raise FileExistsError(f"{path} was not written by this library, or was changed since; choose another folder")
    parts = f"{folder}/_{name}-{uuid.uuid4().hex}"
    document.coalesce(1).write.text(parts)
    part = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{parts}/part-*"))[0]
    # A renamed file keeps its time, so what comes next can be marked first: after
    # a stop at any point, one of the two marks fits the file.
    _write_note(spark, f"{mark}.next", f"{part.getLen()} {part.getModificationTime()}")
    _move(spark, part.getPath(), path)
    _write_note(spark, mark, state())
    files.delete(spark._jvm.org.apache.hadoop.fs.Path(parts), True)
    return path


def write_json_document(df: DataFrame, path: str, order_by: list | None = None) -> str:
    """Write a small aggregate as one JSON array of objects, in row order,
    with NULL fields written as null. Returns the path.

    The rows are gathered into one array by a single aggregate, which is
    meant for dashboard-sized results only; the document is written by one
    task as one text file.
    """
    cols = df.columns
    ordered = df.withColumn("_pos", F.monotonically_increasing_id()) if order_by is None else df
    keys = [F.col("_pos")] if order_by is None else list(order_by)
    doc = ordered.agg(
        F.to_json(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.struct(*keys).alias("_k"), F.struct(*cols).alias("_v")))),
                lambda e: e["_v"],
            ),
            {"ignoreNullFields": "false"},
        ).alias("value")
    )
    return _write_document(doc, path)


def write_json_value(df: DataFrame, column: str, path: str) -> str:
    """Write the single value of `column` (one row) as a JSON document."""
    return _write_document(df.select(F.to_json(F.col(column), {"ignoreNullFields": "false"}).alias("value")), path)


def write_json_record(df: DataFrame, path: str) -> str:
    """Write a one-row DataFrame as a single JSON object."""
    return _write_document(df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")), path)
