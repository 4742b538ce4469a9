"""Publishing results to the session catalog: views, whole tables and stored failures.

Tables are written as external parquet tables under the warehouse root.  A
write never deletes or overwrites files: each one goes to a fresh versioned
folder and the catalog entry is then pointed at it, so readers see either the
old or the new contents, and a job stopped half-way leaves the previous
version in place for a rerun to replace.  Old versions stay on storage for a
retention policy to expire.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.config import checkpoint_root, run_id, warehouse_root
from playpulse.operators.among_tasks import among_tasks
from playpulse.sources.schemas import RAW_SCHEMAS
from playpulse.sources.tables import table_path

#: Table property naming the input that a raw table was registered from.
SOURCE_PROPERTY = "playpulse.source"


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def layered_name(name: str, layer: str | None = None) -> str:
    """``layer.name`` in the layer's namespace, or the bare name in the default namespace."""
    return f"{layer}.{name}" if layer else name


def schema_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _table_type(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()
    for r in rows:
        if r["col_name"] == "Type":
            return r["data_type"].strip().upper()
    return ""


def point_table(
    spark: SparkSession, name: str, location: str, schema: T.StructType, fmt: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """Make catalog table ``name`` an external table reading ``location`` with ``schema`` and the format's ``options``."""
    if "." in name:
        ensure_namespace(spark, name.split(".")[0])
    if table_exists(spark, name):
        kind = _table_type(spark, name)
        if kind == "VIEW":
            spark.sql(f"DROP VIEW {quote(name)}")
        elif kind != "EXTERNAL":
            raise RuntimeError(f"{name} is a managed table; refusing to replace it")
        elif _shape(spark.table(name).schema) != _shape(schema) or _is_partitioned(spark, name):
            spark.sql(f"DROP TABLE {quote(name)}")
        else:
            # Same schema: repoint the table in one catalog step, so readers
            # never find it missing.
            spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
    given = f" OPTIONS ({', '.join(f"'{k}' '{v}'" for k, v in options.items())})" if options else ""
    spark.sql(f"CREATE TABLE {quote(name)} ({schema_ddl(schema)}) USING {fmt}{given} LOCATION '{location}'")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    """Column names and types, ignoring nullability (catalog columns are always nullable)."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()
    return any(r["col_name"] == "# Partition Information" for r in rows)


def version_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    namespace, _, table = name.rpartition(".")
    base = root or warehouse_root(spark)
    return f"{base.rstrip('/')}/{namespace or 'default'}.db/{table}/v={run_id()}"


def publish_table(df: DataFrame, name: str, root: str | None = None) -> str:
    """Replace table ``name`` whole with ``df``; returns the new version's folder."""
    spark = df.sparkSession
    location = version_folder(spark, name, root)
    df.write.mode("errorifexists").parquet(location)
    point_table(spark, name, location, df.schema)
    return location


#: A header line, quotes doubled inside quoted fields, as spreadsheets write them, and spaces kept.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def publish_csv(df: DataFrame, name: str, order: str, root: str | None = None) -> str:
    """Replace the export ``name`` whole with CSV files of ``df``; returns their folder.

    Rows stand in the order of column ``order``, which is left out, within each
    file and from one file name to the next.  The catalog table ``name`` reads
    the newest export.
    """
    spark = df.sparkSession
    location = version_folder(spark, name, root)
    rows = df.orderBy(order).drop(order)
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(location)
    point_table(spark, name, location, rows.schema, "csv", CSV_OPTIONS)
    return location


def publish_layered(df: DataFrame, name: str, layer: str | None = None, root: str | None = None) -> str:
    return publish_table(df, layered_name(name, layer), root)


def publish_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """A persistent view over catalog tables; it reads its sources at query time."""
    if "." in name:
        ensure_namespace(spark, name.split(".")[0])
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {select_sql}")


def store_failures(violations: DataFrame, name: str, root: str | None = None) -> str:
    """Keep a check's violating rows as a table, replacing the previous ones."""
    return publish_table(violations, name, root)


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """Property ``key`` of table ``name``, None where either is missing."""
    if not table_exists(spark, name):
        return None
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()}.get(key)


def set_table_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {quote(name)} SET TBLPROPERTIES ('{key}' = '{value}')")


def register_raw_tables(
    spark: SparkSession, tables_dir: str, namespace: str = "raw", names=None, fmt: str = "parquet", restore: bool = False
) -> None:
    """Expose raw tables of a folder as external catalog tables with their fixed schemas.

    A table already registered from this folder keeps its present contents,
    such as merged events, unless ``restore`` asks for the folder's own rows.
    """
    ensure_namespace(spark, namespace)
    for name in names or ["raw_players", "raw_sessions", "raw_game_events"]:
        table, source = f"{namespace}.{name}", table_path(tables_dir, name, fmt)
        if not restore and table_property(spark, table, SOURCE_PROPERTY) == source:
            spark.catalog.refreshTable(table)
            continue
        point_table(spark, table, source, RAW_SCHEMAS[name], fmt)
        set_table_property(spark, table, SOURCE_PROPERTY, source)


# ---------------------------------------------------------------------------
# Partitioned tables maintained in place
# ---------------------------------------------------------------------------


def _partition_spec(column: str, value: str) -> str:
    escaped = value.replace("'", "\\'")
    return f"PARTITION (`{column}` = '{escaped}')"


def publish_partitioned(df: DataFrame, name: str, partition_col: str, root: str | None = None) -> str:
    """Replace table ``name`` whole with ``df`` stored in one folder per ``partition_col`` value.

    The partition column must be a non-NULL string.  Each partition is a
    catalog entry with its own location, so later updates can repoint single
    partitions without touching the others.
    """
    spark = df.sparkSession
    location = version_folder(spark, name, root)
    # Rebalancing on the partition column lets adaptive execution write few
    # files per partition and still split a partition that is very large.
    df.hint("rebalance", partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(location)
    if "." in name:
        ensure_namespace(spark, name.split(".")[0])
    if table_exists(spark, name):
        if _table_type(spark, name) != "EXTERNAL":
            raise RuntimeError(f"{name} is not an external table; refusing to replace it")
        spark.sql(f"DROP TABLE {quote(name)}")
    data_fields = [f for f in df.schema.fields if f.name != partition_col]
    part_field = df.schema[partition_col]
    spark.sql(
        f"CREATE TABLE {quote(name)} ({schema_ddl(T.StructType(data_fields + [part_field]))}) USING parquet "
        f"PARTITIONED BY (`{partition_col}`) LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {quote(name)} RECOVER PARTITIONS")
    return location


def replace_partitions(df: DataFrame, name: str, partition_col: str, touched: list[str], root: str | None = None) -> None:
    """Make ``df`` the complete new contents of the ``touched`` partitions of ``name``.

    The rows go to a fresh version folder; each touched partition is then
    pointed at its new folder, added, or dropped from the catalog when it has
    no rows left.  Files of earlier versions stay where they are.
    """
    spark = df.sparkSession
    if not touched:
        return
    location = version_folder(spark, name, root)
    df.hint("rebalance", partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(location)
    # Partition values come back from the folder names; a string schema keeps
    # them as written instead of inferring dates or numbers.
    part_schema = T.StructType([T.StructField(partition_col, T.StringType(), True)])
    written = {r[0] for r in spark.read.schema(part_schema).parquet(location).distinct().collect()}
    existing = {unquote(r["partition"].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {quote(name)}").collect()}
    for value in touched:
        spec = _partition_spec(partition_col, value)
        if value in written:
            folder = f"{location}/{partition_col}={value}"
            if value in existing:
                spark.sql(f"ALTER TABLE {quote(name)} {spec} SET LOCATION '{folder}'")
            else:
                spark.sql(f"ALTER TABLE {quote(name)} ADD {spec} LOCATION '{folder}'")
        elif value in existing:
            spark.sql(f"ALTER TABLE {quote(name)} DROP IF EXISTS {spec}")
    spark.catalog.refreshTable(name)


#: More keys than this take tens of MB in memory, however small their files are.
MOST_KEYS_SENT = 100_000


def changed_keys(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``keys`` of stored ``updates``, to find their rows in a large table.

    Spark may send a few of them to the table's tasks, so that the table isn't
    shuffled.  Many are joined among the tasks.
    """
    found = updates.select(*keys).distinct()
    return among_tasks(found) if updates.count() > MOST_KEYS_SENT else found


def upsert_by_key(
    updates: DataFrame, name: str, keys: list[str], partition_col: str, root: str | None = None, keys_move: bool = True
) -> None:
    """Replace the rows of ``name`` whose keys appear in ``updates`` with the update rows.

    Keys compare NULL-safely.  Only partitions holding an old row of an
    updated key, or receiving a new row, are rewritten; their untouched rows
    are carried over unchanged.  To find old rows, the keys of the whole table
    are read.  With ``keys_move=False`` the caller states that no old row stands
    in a partition without an update row, and no other partition is read.
    """
    spark = updates.sparkSession
    # The updates are read three times below (keys, touched partitions and
    # the rewrite); write them once so their plan runs a single time.
    updates = materialize(updates, "upsert")
    current = spark.table(name)
    changed = changed_keys(updates, keys)
    cond = [current[k].eqNullSafe(changed[k]) for k in keys]
    parts = updates.select(partition_col)
    if keys_move:
        parts = parts.union(current.join(changed, cond, "left_semi").select(partition_col))
    touched = sorted({r[0] for r in parts.distinct().collect()})
    if not touched:
        return
    in_touched = current.where(F.col(partition_col).isin(touched))
    keep_cond = [in_touched[k].eqNullSafe(changed[k]) for k in keys]
    keep = in_touched.join(changed, keep_cond, "left_anti")
    replacement = keep.unionByName(updates.select(*current.columns))
    # The replacement is written to a new folder before any partition is
    # repointed, so reading the old partitions while writing is safe.
    replace_partitions(replacement, name, partition_col, touched, root)


def replace_rows(df: DataFrame, name: str, root: str | None = None) -> None:
    """Replace the rows of an existing table, keeping its partition column if it has one."""
    parts = [c.name for c in df.sparkSession.catalog.listColumns(name) if c.isPartition]
    if parts:
        publish_partitioned(df, name, parts[0], root)
    else:
        publish_table(df, name, root)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the cluster's checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the rows a
    single time (an eager checkpoint counts them in one job and writes them
    in another).
    """
    spark = df.sparkSession
    location = f"{checkpoint_root(spark)}/playpulse-materialized/{label}-{run_id()}"
    df.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)
