"""playpulse: game-telemetry warehouse jobs on Spark.

Raw player, session and event tables are cleaned into staging relations,
joined into a player dimension and session/event facts, rolled up into daily
reports, funnels and cohort retention, and checked for data quality at every
layer.  Every step is a function over DataFrames built from Spark's own
expressions, so Catalyst plans it and the same code runs on a laptop or a
cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
