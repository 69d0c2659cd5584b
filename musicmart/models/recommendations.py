"""Recommend the tracks that are likely to enter a region's chart next.

Regions that have charted the same rare tracks are clustered by weighted MinHash over all their tracks, which avoids
pairwise comparisons (Das, Datar, Garg and Rajaram, "Google news personalization", 2007). Each group ranks its regions'
tracks by recency of chart entry, and a region's candidates are scored by summing over the groups it belongs to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.models.kmeans import exponential_draw
from musicmart.operators.batching import explode_range
from musicmart.operators.frames import scalar_aggregate
from musicmart.operators.numbering import number_rows, rank_within
from musicmart.operators.selection import top_n_per_group
from musicmart.operators.skew import salted_join
from musicmart.plans.measures import first_entry_dates
from musicmart.sources.tables import TableReader
from musicmart.storage.scratch import checkpoint

HALF_LIFE_DAYS = 14
# Added to each group's size to shrink the scores of small groups, which provide less evidence.
SHRINKAGE = 2
MIN_TRACKS_FOR_HOLDOUT = 5

REGION_TRACK_KEY = ["region", "track_id"]


def recommend_tracks_for_regions(
    spark: SparkSession,
    folder: str,
    size: int = 10,
    hold_out: bool = True,
    groupings: int = 16,
) -> DataFrame:
    """Return each region's top-scoring tracks among those that have only charted in other regions.

    Regions are grouped by ``groupings`` independent hashes. For a region with ``n`` charted tracks, the top
    ``n + size`` tracks of each of its groups are candidates, which covers that group's best ``size`` unseen tracks.
    These score above 0. All other tracks score below 0, ordered by global trend, so every region gets a full list.

    With ``hold_out``, each region's latest track is excluded from training for evaluation. Disable it for production
    recommendations.
    """
    entries = checkpoint(first_entry_dates(TableReader(spark, folder)))
    if hold_out:
        entries = entries.join(
            select_holdout_tracks(entries), REGION_TRACK_KEY, "left_anti"
        )
    days_ago = F.datediff(scalar_aggregate(entries, F.max("entered")), "entered")
    history = checkpoint(
        entries.select(
            *REGION_TRACK_KEY, F.pow(0.5, days_ago / HALF_LIFE_DAYS).alias("recency")
        )
    )
    track_trends = history.groupBy("track_id").agg(
        F.count("*").alias("regions"), F.sum("recency").alias("trend")
    )
    tracks, _ = number_rows(
        track_trends.orderBy(F.desc("trend"), "track_id"), "trend_rank"
    )

    rank_limits = history.groupBy("region").agg((F.count("*") + size).alias("depth"))
    fallback_tracks = salted_join(
        explode_range(rank_limits, "depth", "trend_rank"), tracks, ["trend_rank"]
    )
    scores = (
        _score_candidates(
            history, _group_regions(history, tracks, groupings), rank_limits
        )
        .unionByName(
            fallback_tracks.selectExpr(
                *REGION_TRACK_KEY, "double(-trend_rank) AS score"
            )
        )
        .groupBy(*REGION_TRACK_KEY)
        .agg(F.max("score").alias("score"))
        .join(history, REGION_TRACK_KEY, "left_anti")
    )
    recommendations = top_n_per_group(
        scores, ["region"], [F.desc("score"), "track_id"], size
    )
    return recommendations.select("region", "place", "track_id", "score")


def select_holdout_tracks(entries: DataFrame) -> DataFrame:
    """Return the latest chart entry of each region with at least ``MIN_TRACKS_FOR_HOLDOUT`` tracks."""
    return (
        entries.groupBy("region")
        .agg(
            F.max(F.struct("entered", "track_id"))["track_id"].alias("track_id"),
            F.count("*").alias("tracks"),
        )
        .filter(F.col("tracks") >= MIN_TRACKS_FOR_HOLDOUT)
        .select(*REGION_TRACK_KEY)
    )


def _group_regions(history: DataFrame, tracks: DataFrame, groupings: int) -> DataFrame:
    """Group regions by IDF-weighted MinHash over their shared tracks. ``group`` is the id of the sampled track."""
    idf = F.log(
        (scalar_aggregate(history, F.count_distinct("region")) + 1) / F.col("regions")
    )
    shared = salted_join(
        history,
        tracks.filter("regions > 1").select("track_id", idf.alias("rarity")),
        ["track_id"],
    )
    samples = (
        F.min_by("track_id", exponential_draw(F.lit(n), "track_id") / F.col("rarity"))
        for n in range(groupings)
    )
    signatures = shared.groupBy("region").agg(
        F.array_distinct(F.array(*samples)).alias("groups")
    )
    return checkpoint(signatures.select("region", F.explode("groups").alias("group")))


def _score_candidates(
    history: DataFrame, members: DataFrame, rank_limits: DataFrame
) -> DataFrame:
    trends = (
        salted_join(history, members, ["region"])
        .groupBy("group", "track_id")
        .agg(F.sum("recency").alias("trend"))
    )
    rankings = rank_within(trends, ["group"], [F.desc("trend"), "track_id"], "place")
    sizes = members.groupBy("group").agg((F.count("*") + SHRINKAGE).alias("size"))
    rank_keys = explode_range(
        checkpoint(salted_join(members, sizes, ["group"]).join(rank_limits, "region")),
        "depth",
        "place",
    )
    return (
        salted_join(rank_keys, rankings, ["group", "place"])
        .groupBy(*REGION_TRACK_KEY)
        .agg(F.expr("sum(trend / size) AS score"))
    )
