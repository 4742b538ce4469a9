"""Event payloads: strict JSON validation, top-level keys and typed fields.

Spark's JSON readers are lenient where the JSON standard is strict (they
accept trailing text after a value, single quotes or NaN) or strict where it
is lenient (repeated keys), so validity is decided by Python's standard
parser in an Arrow-batched pandas UDF.  Typed extraction, which only needs a
best-effort read, stays in the JVM with ``from_json``.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _object_keys(text):
    if text is None:
        return None
    try:
        # Integers stay text: turning a very long one into a number is refused.
        value = json.loads(text, parse_constant=_reject_constant, parse_int=str)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    return list(value.keys())


@F.pandas_udf(T.ArrayType(T.StringType()))
def json_object_keys_strict(payloads: pd.Series) -> pd.Series:
    """Top-level keys (unescaped, each once) of a text that is one valid JSON object; NULL otherwise."""
    return payloads.map(_object_keys)


def is_json_object(payload: str | Column) -> Column:
    """True when the text is valid JSON with an object at the top; NULL for NULL text."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.when(col.isNotNull(), json_object_keys_strict(col).isNotNull())


class _Number(str):
    """A JSON number as it is written."""


def _number_texts(text, keys):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant, parse_int=_Number, parse_float=_Number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    return [None if k not in value else str(value[k]) if isinstance(value[k], _Number) else "" for k in keys]


def json_number_texts(payload: str | Column, keys: list[str]) -> Column:
    """The top-level numbers under ``keys`` as they are written, if the text is one valid JSON object; else NULL.

    A key that is absent gives NULL, and one that holds no number the empty text.
    """

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def read(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda text: _number_texts(text, keys))

    return read(payload)


def digits_as_long(text: Column) -> Column:
    """A number written in digits only; anything else, or one beyond 64 bits, is NULL."""
    return F.when(text.rlike("^[0-9]+\\z"), text.try_cast("bigint"))


# Documented payload fields per event name with the types they are read as.
PAYLOAD_FIELDS: dict[str, list[tuple[str, T.DataType]]] = {
    "game_started": [
        ("load_time_ms", T.LongType()),
        ("resolution", T.StringType()),
        ("fps_target", T.LongType()),
        ("audio_quality", T.StringType()),
    ],
    "chapter_started": [
        ("chapter_name", T.StringType()),
        ("location", T.StringType()),
        ("weather", T.StringType()),
        ("time_of_day", T.StringType()),
    ],
    "checkpoint_reached": [
        ("checkpoint_id", T.StringType()),
        ("time_since_chapter_start_seconds", T.LongType()),
        ("health_percentage", T.DoubleType()),
        ("ammo_count", T.LongType()),
        ("inventory_items", T.ArrayType(T.StringType())),
    ],
    "enemy_killed": [
        ("enemy_type", T.StringType()),
        ("enemy_name", T.StringType()),
        ("weapon_type", T.StringType()),
        ("weapon_name", T.StringType()),
        ("damage_dealt", T.DoubleType()),
        ("headshot", T.BooleanType()),
        ("distance_meters", T.DoubleType()),
        ("xp_gained", T.LongType()),
        ("stealth_kill", T.BooleanType()),
    ],
    "player_died": [
        ("death_reason", T.StringType()),
        ("health_at_death", T.DoubleType()),
        ("time_survived_seconds", T.LongType()),
        ("last_enemy_type", T.StringType()),
        ("location", T.StringType()),
        ("death_count_in_chapter", T.LongType()),
    ],
    "item_crafted": [
        ("item_type", T.StringType()),
        ("materials_used", T.ArrayType(T.StringType())),
        ("crafting_time_seconds", T.DoubleType()),
        ("success", T.BooleanType()),
        ("workbench_used", T.BooleanType()),
    ],
    "chapter_completed": [
        ("completion_time_seconds", T.LongType()),
        ("score", T.LongType()),
        ("collectibles_found", T.LongType()),
        ("deaths_count", T.LongType()),
        ("enemies_killed", T.LongType()),
        ("accuracy_percentage", T.DoubleType()),
    ],
    "game_closed": [
        ("session_duration_seconds", T.LongType()),
        ("reason", T.StringType()),
        ("total_deaths", T.LongType()),
        ("total_enemies_killed", T.LongType()),
        ("chapters_completed", T.LongType()),
        ("achievements_unlocked", T.ArrayType(T.StringType())),
        ("final_score", T.LongType()),
    ],
}

# The chapter id is shared by most events; some clients send it as chapterId.
CHAPTER_KEYS = ["chapter_id", "chapterId"]


def payload_read_schema() -> T.StructType:
    """One struct holding every documented field once (types agree where names repeat)."""
    fields: dict[str, T.DataType] = {k: T.LongType() for k in CHAPTER_KEYS}
    for specs in PAYLOAD_FIELDS.values():
        for name, dtype in specs:
            fields.setdefault(name, dtype)
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])
