"""Reports that compare regions by their charting tracks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.operators.frames import scalar_aggregate
from musicmart.operators.similarity import find_similar_sets
from musicmart.operators.skew import salted_join
from musicmart.plans.measures import first_entry_dates
from musicmart.sources.tables import TableReader
from musicmart.storage.scratch import checkpoint


def similar_regions(
    spark: SparkSession, folder: str, threshold: float = 0.5
) -> DataFrame:
    """Return all region pairs whose sets of charted tracks have a Jaccard similarity of at least ``threshold``."""
    region_tracks = TableReader(spark, folder).chart_with_repeats.selectExpr(
        "region AS set_id", "track_id AS item"
    )
    return find_similar_sets(region_tracks, threshold).toDF(
        "region_a", "region_b", "shared_tracks", "similarity"
    )


def trendsetting_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return how often each region is first to chart a track, and its mean lag in days behind a track's debut.

    Only tracks that charted in multiple regions are counted. Tracks already present on the earliest chart date are
    excluded, since their region of origin is unknown.
    """
    first_entries = checkpoint(first_entry_dates(TableReader(spark, folder)))
    debuts = (
        first_entries.groupBy("track_id")
        .agg(F.min("entered").alias("debut"), F.count("*").alias("regions"))
        .filter(
            (F.col("regions") > 1)
            & (F.col("debut") > scalar_aggregate(first_entries, F.min("entered")))
        )
    )
    return (
        salted_join(first_entries, debuts, ["track_id"])
        .groupBy("region")
        .agg(
            F.count("*").alias("track_count"),
            F.expr("count_if(entered = debut) AS times_first"),
            F.avg(F.datediff("entered", "debut")).alias("mean_days_behind"),
        )
    )
