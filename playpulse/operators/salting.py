"""Equi-joins to a small dimension that spread every key over several partitions.

A fact row gets a salt from a hash of its own columns, and each dimension row is
repeated once per salt value, so every fact row still meets every dimension row
of its key exactly once.  All keys are treated alike, NULL included: a key that
holds a third of the fact needs no list of hot keys to be found on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.operators.among_tasks import among_tasks

SALTS = 16
_SALT = "_salt"


def salted_join(fact: DataFrame, dim: DataFrame, key: str, spread_by: list[str], how: str = "left", salts: int = SALTS) -> DataFrame:
    """``fact.join(dim, key, how)`` with each key spread over ``salts`` partitions.

    The repeated dimension is joined among the tasks, as Spark takes it for as
    small as the plain one.
    """
    salted_fact = fact.withColumn(_SALT, F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int"))
    salted_dim = dim.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_fact.join(among_tasks(salted_dim), [key, _SALT], how).drop(_SALT)
