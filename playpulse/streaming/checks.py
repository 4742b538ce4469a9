"""The raw event table's source checks, kept current as events stream in.

All eight checks come from one streaming aggregation keyed by
(check, column, value): the key is the event id for uniqueness, the
offending value for accepted values, and a single counter key for the
not-null and relationship checks.  The state store keeps the exact running
counts; each micro-batch appends the changed counts to a log.  Counts only
grow, so the report reads the largest count per key, and a replayed batch,
which appends the same counts again, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playpulse.config import run_id
from playpulse.operators.checks import REPORT_COLUMNS, with_status
from playpulse.plans.quality import SOURCE_CHECKS
from playpulse.sources.publish import point_table, version_folder
from playpulse.streaming.common import starts_empty

EVENT_CHECKS = [c for c in SOURCE_CHECKS if c.relation == "raw_game_events"]
LOG_SCHEMA = "check_kind string, column_name string, value string, n bigint, batch_id bigint"


def check_keys_stream(raw_events_stream: DataFrame, players: DataFrame) -> DataFrame:
    """Running row counts per (check kind, column, value) for the event checks."""
    parents = players.where(F.col("player_id").isNotNull()).select(F.col("player_id").alias("_parent")).distinct()
    flagged = raw_events_stream.join(parents, raw_events_stream["player_id"] == parents["_parent"], "left")
    keys = []
    for c in EVENT_CHECKS:
        col = F.col(c.column)
        if c.kind == "unique":
            cond, value = col.isNotNull(), col
        elif c.kind == "not_null":
            cond, value = col.isNull(), F.lit("")
        elif c.kind == "accepted_values":
            cond, value = col.isNotNull() & ~col.isin(list(c.values)), col
        else:
            cond, value = col.isNotNull() & F.col("_parent").isNull(), F.lit("")
        keys.append(F.when(cond, F.struct(F.lit(c.kind).alias("check_kind"), F.lit(c.column).alias("column_name"), value.alias("value"))))
    exploded = flagged.select(F.explode(F.array(*keys)).alias("k")).where(F.col("k").isNotNull()).select("k.*")
    return exploded.groupBy("check_kind", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def event_check_report(log: DataFrame) -> DataFrame:
    """The eight check rows from the count log."""
    latest = log.groupBy("check_kind", "column_name", "value").agg(F.max("n").alias("n"))
    per_check = latest.groupBy("check_kind", "column_name").agg(
        F.count_if(F.col("n") >= 2).alias("_repeated"), F.count(F.lit(1)).alias("_values"), F.max("n").alias("_rows")
    )
    spark = log.sparkSession
    declared = spark.createDataFrame([(c.kind, c.column) for c in EVENT_CHECKS], "check_kind string, column_name string")
    joined = declared.join(per_check, ["check_kind", "column_name"], "left")
    failures = (
        F.when(F.col("check_kind") == "unique", F.col("_repeated"))
        .when(F.col("check_kind") == "accepted_values", F.col("_values"))
        .otherwise(F.col("_rows"))
    )
    report = joined.select(
        F.lit("raw_game_events").alias("relation"),
        "check_kind",
        "column_name",
        F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"),
    )
    return with_status(report).select(*REPORT_COLUMNS)


def start_event_checks_stream(
    spark: SparkSession,
    raw_events_stream: DataFrame,
    players: DataFrame,
    log_table: str,
    checkpoint: str,
    reset: bool = True,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append changed check counts to ``log_table`` as events stream in."""
    if starts_empty(spark, checkpoint, reset, [log_table]):
        location = version_folder(spark, log_table)
        spark.createDataFrame([], LOG_SCHEMA).write.parquet(location)
        point_table(spark, log_table, location, spark.createDataFrame([], LOG_SCHEMA).schema)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {log_table}").where("col_name = 'Location'").first()["data_type"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(location)
        spark.catalog.refreshTable(log_table)

    writer = (
        check_keys_stream(raw_events_stream, players)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .queryName(f"event_checks_{run_id()[-8:]}")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
