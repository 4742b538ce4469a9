"""Data-quality checks: each finds violating rows, and a suite counts them per check.

A check passes when it finds nothing.  The single-check functions return the
violations themselves, for inspection or storage.  ``run_checks`` evaluates a
whole suite with as few passes as possible: all row-level checks of one
relation share one aggregation, and only the keyed checks (uniqueness,
relationships) add a grouped aggregation or an anti-join each.  Only one
small row per check leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.operators.among_tasks import among_tasks

REPORT_COLUMNS = ["relation", "check_kind", "column_name", "failures", "status"]


@dataclass(frozen=True)
class Check:
    """One declared check of one relation."""

    relation: str
    kind: str
    column: str | None = None
    values: tuple = field(default_factory=tuple)
    parent: str | None = None
    parent_column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    inclusive: bool = True

    @property
    def reads(self) -> set[str]:
        return {self.relation} | ({self.parent} if self.parent else set())


def not_null(relation: str, *columns: str) -> list[Check]:
    return [Check(relation, "not_null", c) for c in columns]


def unique(relation: str, column: str) -> Check:
    return Check(relation, "unique", column)


def accepted_values(relation: str, column: str, values) -> Check:
    return Check(relation, "accepted_values", column, values=tuple(values))


def relationships(relation: str, column: str, parent: str, parent_column: str) -> Check:
    return Check(relation, "relationships", column, parent=parent, parent_column=parent_column)


def accepted_range(relation: str, column: str, min_value=None, max_value=None, inclusive: bool = True) -> Check:
    return Check(relation, "accepted_range", column, min_value=min_value, max_value=max_value, inclusive=inclusive)


# -- violations of single checks ----------------------------------------------


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, one row per value with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def _outside(column: str, values) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(values))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside the list (compared exactly), one row per value with its count."""
    return df.where(_outside(column, values)).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key has no equal parent key."""
    keys = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias("_parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row ``_n``: child rows whose non-NULL key has no parent.

    Child keys are counted first, so a key held by very many rows crosses the
    shuffle as one partial count per task rather than row by row.
    """
    per_key = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    keys = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias("_parent_key")).distinct()
    missing = per_key.join(among_tasks(keys), F.col("_k") == F.col("_parent_key"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_n"))


def _out_of_range(column: str, min_value, max_value, inclusive: bool) -> Column:
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return c.isNotNull() & bad


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows whose non-NULL value lies outside the bounds; NULL passes."""
    return df.where(_out_of_range(column, min_value, max_value, inclusive))


def violations(check: Check, relations: dict[str, DataFrame]) -> DataFrame:
    """The violating rows (or values) of one check."""
    df = relations[check.relation]
    if check.kind == "not_null":
        return check_not_null(df, check.column)
    if check.kind == "unique":
        return check_unique(df, check.column)
    if check.kind == "accepted_values":
        return check_accepted_values(df, check.column, check.values)
    if check.kind == "relationships":
        return check_relationships(df, check.column, relations[check.parent], check.parent_column)
    if check.kind == "accepted_range":
        return check_accepted_range(df, check.column, check.min_value, check.max_value, check.inclusive)
    raise ValueError(f"unknown check kind {check.kind}")


# -- suites ---------------------------------------------------------------------


def _row_failure_expr(check: Check) -> Column:
    if check.kind == "not_null":
        return F.count_if(F.col(check.column).isNull())
    if check.kind == "accepted_range":
        return F.count_if(_out_of_range(check.column, check.min_value, check.max_value, check.inclusive))
    if check.kind == "accepted_values":
        return F.count_distinct(F.when(_outside(check.column, check.values), F.col(check.column)))
    raise ValueError(check.kind)


def _report_row(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.relation).alias("relation"),
        F.lit(check.kind).alias("check_kind"),
        F.lit(check.column).cast("string").alias("column_name"),
        failures.cast("bigint").alias("failures"),
    )


def with_status(report: DataFrame) -> DataFrame:
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")).select(*REPORT_COLUMNS)


def run_checks(checks: list[Check], relations: dict[str, DataFrame]) -> DataFrame:
    """One report row per check: relation, check_kind, column_name, failures, status."""
    parts: list[DataFrame] = []
    by_relation: dict[str, list[Check]] = {}
    for check in checks:
        by_relation.setdefault(check.relation, []).append(check)
    for relation, group in by_relation.items():
        df = relations[relation]
        row_checks = [c for c in group if c.kind in ("not_null", "accepted_range", "accepted_values")]
        if row_checks:
            aggregated = df.agg(*[_row_failure_expr(c).alias(f"_f{i}") for i, c in enumerate(row_checks)])
            rows = F.array(*[_report_row(c, F.col(f"_f{i}")) for i, c in enumerate(row_checks)])
            parts.append(aggregated.select(F.explode(rows).alias("r")).select("r.*"))
        for c in group:
            if c.kind == "unique":
                counted = violations(c, relations).agg(F.count(F.lit(1)).alias("_n"))
            elif c.kind == "relationships":
                counted = orphan_count(df, c.column, relations[c.parent], c.parent_column)
            else:
                continue
            parts.append(counted.select(_report_row(c, F.col("_n")).alias("r")).select("r.*"))
    report = reduce(DataFrame.unionByName, parts)
    return with_status(report)


def single_result(relation: str, kind: str, column: str | None, failures: DataFrame) -> DataFrame:
    """A report row for a check whose violations are given as a DataFrame (its row count)."""
    counted = failures.agg(F.count(F.lit(1)).alias("_n"))
    return with_status(counted.select(_report_row(Check(relation, kind, column), F.col("_n")).alias("r")).select("r.*"))


def collect_checks(checks: list[Check], relations: dict[str, DataFrame], parallelism: int = 6) -> DataFrame:
    """``run_checks`` evaluated eagerly, one concurrent Spark job per relation.

    Only one small row per check reaches the Spark driver; the rows are
    returned as a DataFrame in the same shape as ``run_checks``.
    """
    from playpulse.config import run_concurrently

    by_relation: dict[str, list[Check]] = {}
    for check in checks:
        by_relation.setdefault(check.relation, []).append(check)
    tasks = {rel: (lambda group=group: run_checks(group, relations).collect()) for rel, group in by_relation.items()}
    results = run_concurrently(tasks, parallelism)
    rows = [tuple(r[c] for c in REPORT_COLUMNS) for rel in by_relation for r in results[rel]]
    spark = next(iter(relations.values())).sparkSession
    schema = "relation string, check_kind string, column_name string, failures bigint, status string"
    return spark.createDataFrame(rows, schema)
