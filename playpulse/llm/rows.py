"""Judging the rows of a table by their text while all their columns travel along."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_rows(docs: DataFrame, judge: Callable[[], Callable[[list[str]], tuple[list[bool], dict[str, list]]]]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, whatever their columns are called.

    ``judge()`` is called once for each task.  It gives a function that takes
    texts, null ones as empty, and returns which of them to keep and new values
    for columns that the table has.  No row is shuffled or joined.
    """

    def work(batches):
        decide = judge()
        for batch in batches:
            row = batch.column(0)
            keep, changed = decide([t or "" for t in row.field("text").cast(pa.string()).to_pylist()])
            fields = list(row.type)
            columns = [pa.array(changed[f.name], f.type) if f.name in changed else row.field(i) for i, f in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(columns, fields=fields).filter(pa.array(keep, pa.bool_()))], ["row"])

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return packed.mapInArrow(work, T.StructType([T.StructField("row", docs.schema)])).select("row.*")
