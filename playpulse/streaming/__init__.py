"""Keeping marts and checks current while raw rows stream in.

Streams read the raw tables with their fixed schemas; no row is dropped as
late, so there is no watermark and the state grows with the keys it tracks.
Per-key results live in Spark's state store (checkpointed, so a restart
neither loses nor repeats rows) and reach storage through ``foreachBatch``
sinks that upsert by key, which makes a replayed batch harmless.
"""
