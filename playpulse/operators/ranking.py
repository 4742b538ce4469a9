"""Top-1 per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first_match(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; NULL keys form one group.

    Written as ``row_number() = 1`` so Catalyst adds a partial group limit
    before the shuffle: a key held by very many rows is cut to one row per
    map task before it moves.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def is_repeat(df: DataFrame, key: Column, order: list[Column], name: str) -> DataFrame:
    """``df`` with a column ``name`` that is true for all but the first row of each key under ``order``.

    Rows with a NULL key are no repeats.  Each input task's rows are ranked
    among themselves, and only the first of them against those of other tasks,
    so a key held by very many rows is spread over as many groups as there are
    tasks.
    """
    keyed = df.withColumns({"_key": key, "_task": F.spark_partition_id()})
    own = keyed.withColumn("_own", F.row_number().over(Window.partitionBy("_key", "_task").orderBy(*order)))
    heat = F.when(F.col("_key").isNotNull() & (F.col("_own") == 1), -1).otherwise(F.col("_task"))
    final = own.withColumn("_heat", heat).withColumn("_rank", F.row_number().over(Window.partitionBy("_key", "_heat").orderBy(*order)))
    repeat = F.col("_key").isNotNull() & ((F.col("_own") > 1) | (F.col("_rank") > 1))
    return final.withColumn(name, repeat).drop("_key", "_task", "_own", "_heat", "_rank")
