"""Track chart trends over time.

Rows are aggregated to one per day before applying time-series windows, which are partitioned by track or region. Window
partition size is therefore bounded by the number of days, regardless of track popularity or region size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musicmart.operators.frames import scalar_aggregate
from musicmart.operators.numbering import rank_within
from musicmart.operators.selection import top_n_per_group
from musicmart.plans import measures
from musicmart.sources.tables import TableReader

# Sentinel that charts report as the previous rank of a track that was not previously listed.
NOT_LISTED = -1


def weekly_track_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Build a full weekly chart across all regions, with each track's previous rank, peak rank and weeks on chart."""
    weekly_streams = measures.sum_streams_by(
        TableReader(spark, folder).track_chart, measures.chart_week(), "track_id"
    )
    ranked = rank_within(
        weekly_streams, ["week_start"], [F.desc("streams"), "track_id"], "now_rank"
    )
    track_window = Window.partitionBy("track_id").orderBy("week_start")
    listed_last_week = (
        F.datediff("week_start", F.lag("week_start").over(track_window)) == 7
    )
    return ranked.select(
        "week_start",
        "track_id",
        "streams",
        "now_rank",
        F.when(listed_last_week, F.lag("now_rank").over(track_window))
        .otherwise(NOT_LISTED)
        .alias("previous_rank"),
        F.min("now_rank").over(track_window).alias("peak_rank"),
        F.count("*").over(track_window).alias("weeks_on_chart"),
    )


def chart_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive chart days per track and region. Days without a regional chart do not end a run."""
    entries = (
        TableReader(spark, folder)
        .track_chart.groupBy("region", "track_id", "chart_date")
        .agg(
            F.min("now_rank").alias("best_rank"), F.sum("stream_count").alias("streams")
        )
    )
    day_no = F.row_number().over(Window.partitionBy("region").orderBy("chart_date"))
    chart_days = (
        entries.select("region", "chart_date").distinct().withColumn("day_no", day_no)
    )
    region_track_window = Window.partitionBy("region", "track_id").orderBy("chart_date")
    return (
        entries.join(chart_days, ["region", "chart_date"])
        .withColumn(
            "starts_run",
            ~F.equal_null(
                F.lag("day_no").over(region_track_window), F.col("day_no") - 1
            ),
        )
        .withColumn(
            "run_no", F.count_if("starts_run").over(region_track_window).cast("int")
        )
        .groupBy("region", "track_id", "run_no")
        .agg(
            F.min("chart_date").alias("start_date"),
            F.max("chart_date").alias("end_date"),
            F.count("*").alias("chart_days"),
            F.min("best_rank").alias("best_rank"),
            F.sum("streams").alias("streams"),
        )
    )


def chart_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Count retained tracks, debuts, re-entries and dropouts for each daily chart."""
    entries = (
        TableReader(spark, folder)
        .chart_with_repeats.select("region", "track_id", "chart_date")
        .distinct()
    )
    last_listed = F.lag("chart_date").over(
        Window.partitionBy("region", "track_id").orderBy("chart_date")
    )
    cohorts = (
        entries.withColumn("last_listed", last_listed)
        .groupBy("region", "chart_date", "last_listed")
        .count()
    )
    # Only the most recently listed cohort can have been in the previous chart, so no join is needed.
    chart_stats = cohorts.groupBy("region", "chart_date").agg(
        F.sum("count").alias("size"),
        F.sum(F.when(F.isnull("last_listed"), F.col("count")).otherwise(0)).alias(
            "debuts"
        ),
        F.max("last_listed").alias("recent_date"),
        F.max_by("count", "last_listed").alias("recent_tracks"),
    )
    region_window = Window.partitionBy("region").orderBy("chart_date")
    return (
        chart_stats.withColumn("previous_date", F.lag("chart_date").over(region_window))
        .withColumn("previous_size", F.lag("size").over(region_window))
        .withColumn(
            "stayed", F.expr("if(recent_date = previous_date, recent_tracks, 0)")
        )
        .selectExpr(
            "region",
            "chart_date",
            "previous_date",
            "stayed",
            "debuts",
            "size - stayed - debuts AS reentries",
            "coalesce(previous_size, 0) - stayed AS dropped",
        )
    )


def daily_top_climbers(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Return each day's largest reported rank gains across all regions, excluding new entries."""
    gains = (
        TableReader(spark, folder)
        .chart_with_repeats.filter("now_rank >= 1 AND previous_rank > now_rank")
        .select("chart_date", "region", "track_id", "previous_rank", "now_rank")
        .distinct()
        .withColumn("places_gained", F.expr("previous_rank - now_rank"))
    )
    top_gains = top_n_per_group(
        gains,
        ["chart_date"],
        [F.desc("places_gained"), "now_rank", "region", "track_id"],
        size,
    )
    return top_gains.select("chart_date", "place", *gains.columns[1:])


def track_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Compare streams over the last seven calendar days with the prior seven, per track and chart date."""
    daily_streams = measures.sum_streams_by(
        TableReader(spark, folder).track_chart, "track_id", "chart_date"
    )
    track_window = Window.partitionBy("track_id").orderBy("day")
    return (
        daily_streams.withColumn("day", F.unix_date("chart_date"))
        .select(
            *daily_streams.columns,
            F.sum("streams")
            .over(track_window.rangeBetween(-6, 0))
            .alias("last_7_days"),
            F.zeroifnull(
                F.sum("streams").over(track_window.rangeBetween(-13, -7))
            ).alias("prior_7_days"),
        )
        .withColumn("growth", F.try_divide("last_7_days", "prior_7_days"))
    )


def track_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each track's chart lifecycle: debut region, region count, peak and decay.

    ``days_to_half`` is the number of days from the peak to the first day with at most half the peak streams. Days off
    the charts count as zero streams. The value is null if that day has not occurred by the latest chart date.
    """
    chart = TableReader(spark, folder).track_chart
    daily_streams = chart.groupBy("track_id", "chart_date").agg(
        F.sum("stream_count").alias("streams"),
        F.min(F.struct("now_rank", "region"))["region"].alias("best_region"),
    )
    region_counts = chart.groupBy("track_id").agg(
        F.count_distinct("region").alias("region_count")
    )
    track_window = Window.partitionBy("track_id")
    daily_with_peak = daily_streams.withColumns(
        {
            "peak_streams": F.max("streams").over(track_window),
            "next_date": F.lead("chart_date").over(track_window.orderBy("chart_date")),
        }
    ).withColumn(
        "peak_date",
        F.min(F.expr("if(streams = peak_streams, chart_date, NULL)")).over(
            track_window
        ),
    )
    candidate_half_date = F.expr(
        """CASE WHEN chart_date > peak_date AND streams <= peak_streams - streams THEN chart_date
                WHEN chart_date >= peak_date AND peak_streams >= 0 AND NOT next_date <=> date_add(chart_date, 1)
                THEN date_add(chart_date, 1) END"""
    )
    lifecycles = daily_with_peak.groupBy("track_id", "peak_date", "peak_streams").agg(
        F.min("chart_date").alias("first_date"),
        F.max("chart_date").alias("last_date"),
        F.min_by("best_region", "chart_date").alias("first_region"),
        F.min(candidate_half_date).alias("half_date"),
    )
    half_date_reached = F.col("half_date") <= scalar_aggregate(
        chart, F.max("chart_date")
    )
    return lifecycles.join(region_counts, "track_id").select(
        "track_id",
        "first_date",
        "last_date",
        "first_region",
        "region_count",
        "peak_date",
        "peak_streams",
        F.when(half_date_reached, F.datediff("half_date", "peak_date")).alias(
            "days_to_half"
        ),
    )
