"""Groups of players who play alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.sources.publish import materialize

PLAY_EVENTS = ["chapter_started", "checkpoint_reached", "enemy_killed", "player_died", "item_crafted", "chapter_completed"]
SHARES = [f"{name}_share" for name in PLAY_EVENTS]
SEGMENTS = 5
#: Share of players that may end nearer to another segment's centre than to their own, by more than NEARER.
STRAY_SHARE = 0.001
NEARER = 1e-7
MAX_ROUNDS = 200


def play_shares(event_fact: DataFrame) -> DataFrame:
    """``player_id`` and what part each kind of play has in the player's events."""
    played = event_fact.where(F.col("player_id").isNotNull() & F.col("event_name").isin(PLAY_EVENTS))
    counts = played.groupBy("player_id").agg(F.count("*").alias("n"), *[F.count_if(F.col("event_name") == name).alias(name) for name in PLAY_EVENTS])
    return counts.select("player_id", *[(F.col(name) / F.col("n")).alias(share) for name, share in zip(PLAY_EVENTS, SHARES)])


def _distance(centre: list[float]) -> Column:
    return F.sqrt(sum(((F.col(share) - x) * (F.col(share) - x) for share, x in zip(SHARES, centre)), F.lit(0.0)))


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre, the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]))["i"]


def settle_centres(points: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """Centres whose segments have their mean so close to them that hardly any player strays.

    ``points`` has each set of shares once, with its number of ``players``.  A
    segment left empty starts again at the set farthest from all centres.
    """
    before = None
    for _ in range(MAX_ROUNDS):
        own = F.element_at(F.array(*map(_distance, centres)), _nearest(before or centres) + 1)
        closest = F.array_min(F.array(*map(_distance, centres)))
        strays = F.sum(F.when(own - closest > NEARER, F.col("players")).otherwise(0))
        sums = [F.sum(F.col(s) * F.col("players")) / F.sum("players") for s in SHARES]
        farthest = F.max(F.struct(closest.alias("d"), *SHARES))
        rows = points.groupBy(_nearest(centres).alias("i")).agg(F.sum("players"), strays, farthest, *sums).collect()
        if before and len(rows) == len(centres) and sum(r[2] for r in rows) <= STRAY_SHARE * sum(r[1] for r in rows):
            return before
        means = {r[0]: list(r[4:]) for r in rows}
        lonely = sorted((tuple(r[3]) for r in rows), reverse=True)
        complete = len(means) == len(centres)
        before = centres if complete else None
        centres = [means.get(i) or list(lonely.pop(0)[1:]) for i in range(len(centres))]
    raise RuntimeError(f"segments did not settle in {MAX_ROUNDS} rounds")


def player_segments(event_fact: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """``player_id, segment`` and the six shares; segment 1 has the most players.

    Players with equal shares are in one segment.  With no more distinct sets of
    shares than segments, each set is one.
    """
    shares = materialize(play_shares(event_fact), "play-shares")
    points = materialize(shares.groupBy(*SHARES).agg(F.count("*").alias("players")), "distinct-shares")
    few = points.limit(segments + 1).collect()
    if len(few) <= segments:
        centres = [[r[s] for s in SHARES] for r in few]
    else:
        vectors = points.select(array_to_vector(F.array(*SHARES)).alias("features"), F.col("players").cast("double").alias("players"))
        start = KMeans(k=segments, seed=1, weightCol="players", maxIter=50).fit(vectors).clusterCenters()
        centres = [[float(x) for x in c] for c in start]
        # Fewer may come back where centres fell together.
        centres = settle_centres(points, centres + [[r[s] for s in SHARES] for r in few][: segments - len(centres)])
    if not centres:
        return shares.select("player_id", F.lit(None).cast("int").alias("segment"), *SHARES)
    grouped = shares.withColumn("group", _nearest(centres))
    # One row for each segment.
    sizes = grouped.groupBy(F.col("group").alias("of")).agg(F.count("*").alias("n"))
    named = sizes.select("of", F.row_number().over(Window.orderBy(F.desc("n"), "of")).alias("segment"))
    return grouped.join(named, F.col("group") == F.col("of")).select("player_id", "segment", *SHARES)
