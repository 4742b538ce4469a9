"""Equi-joins whose smaller side stays among the tasks.

Spark estimates a side by its compressed files, without the rows that an explode
adds.  A side of ids that is many times larger in memory can so pass for small, and
would be gathered in the Spark driver and sent to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def among_tasks(side: DataFrame) -> DataFrame:
    """``side``, to be joined by a shuffle, whatever size Spark takes it for."""
    return side.hint("merge")
