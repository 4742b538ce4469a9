"""Scans of the raw tables (parquet, CSV or catalog tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.sources.schemas import RAW_SCHEMAS


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of one raw table inside a folder of tables."""
    suffix = {"parquet": ".parquet", "csv": ".csv"}.get(fmt, "")
    return f"{location.rstrip('/')}/{name}{suffix}"


def scan_raw(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its fixed schema.

    ``fmt`` is ``parquet``, ``csv`` (header line, RFC 4180 quoting) or
    ``table``, in which case ``location`` is a catalog namespace.
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "table":
        return spark.table(f"{location}.{name}").select(*schema.fieldNames())
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("quote", '"').option("escape", '"').option("multiLine", "false")
        return reader.csv(table_path(location, name, fmt))
    return reader.format(fmt).load(table_path(location, name, fmt))


def spread_scan(df: DataFrame, columns: list[str]) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session has cores.

    A file written as one large row group is read by a single task, and the
    parsing after it would run on one core.  Rows are hashed on ``columns``
    (ones every consumer reads anyway, so column pruning is kept), which is
    deterministic under retries and needs no sort.  Inputs split into at
    least as many partitions as there are cores, the usual case for large
    tables, are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, F.xxhash64(*columns))


def scan_players(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    return scan_raw(spark, location, "raw_players", fmt)


def scan_sessions(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    return scan_raw(spark, location, "raw_sessions", fmt)


def scan_events(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    return scan_raw(spark, location, "raw_game_events", fmt)


def scan_event_files(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    return scan_raw(spark, location, "raw_event_files", fmt)


class RawTables:
    """The raw telemetry tables of one location, read lazily with fixed schemas."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt

    @property
    def players(self) -> DataFrame:
        return scan_players(self.spark, self.location, self.fmt)

    @property
    def sessions(self) -> DataFrame:
        return scan_sessions(self.spark, self.location, self.fmt)

    @property
    def events(self) -> DataFrame:
        return spread_scan(scan_events(self.spark, self.location, self.fmt), ["player_id", "event_time"])

    @property
    def event_files(self) -> DataFrame:
        return scan_event_files(self.spark, self.location, self.fmt)
