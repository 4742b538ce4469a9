"""Landed CSV event files ingested as their lines stream in.

Lines are deduplicated by (file name, line number) in the state store, so a
file delivered again adds nothing, then split into accepted event rows and
quarantined lines with the batch rules.  Both outputs are append-only logs;
readers take one row per line, which also absorbs a batch replayed after a
failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playpulse.streaming.common import settle, starts_empty

from playpulse.sources.landed import LANDED_COLUMNS, classify_lines, parse_event_lines, quarantined_lines
from playpulse.sources.publish import point_table, version_folder

ACCEPTED_SCHEMA = ", ".join(
    [f"{c} {'bigint' if c == 'line_number' else 'string'}" for c in LANDED_COLUMNS]
)
REJECTED_SCHEMA = "file_name string, line_number bigint, line string"


def _log_location(spark: SparkSession, table: str, schema: str, create: bool) -> str:
    if create:
        location = version_folder(spark, table)
        empty = spark.createDataFrame([], schema)
        empty.write.parquet(location)
        point_table(spark, table, location, empty.schema)
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def one_row_per_line(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["file_name", "line_number"])


def start_event_files_stream(
    spark: SparkSession,
    raw_files_stream: DataFrame,
    accepted_table: str,
    rejected_table: str,
    checkpoint: str,
    reset: bool = True,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append accepted event rows and rejected lines as landed lines arrive."""
    create = starts_empty(spark, checkpoint, reset, [accepted_table, rejected_table])
    accepted_at = _log_location(spark, accepted_table, ACCEPTED_SCHEMA, create)
    rejected_at = _log_location(spark, rejected_table, REJECTED_SCHEMA, create)
    lines = raw_files_stream.dropDuplicates(["file_name", "line_number"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = settle(batch)
        classified = classify_lines(batch)
        parse_event_lines(classified).write.mode("append").parquet(accepted_at)
        quarantined_lines(classified).write.mode("append").parquet(rejected_at)
        spark.catalog.refreshTable(accepted_table)
        spark.catalog.refreshTable(rejected_table)

    writer = lines.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def accepted_rows(spark: SparkSession, accepted_table: str) -> DataFrame:
    return one_row_per_line(spark.table(accepted_table)).select(*LANDED_COLUMNS)


def rejected_lines(spark: SparkSession, rejected_table: str) -> DataFrame:
    return one_row_per_line(spark.table(rejected_table))


