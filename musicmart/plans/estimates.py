"""Approximate metrics from fixed-size sketches, for when an exact result does not justify the shuffle cost."""

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.functions.dates import is_in_dates
from musicmart.plans import measures
from musicmart.sources.tables import TableReader
from musicmart.storage.scratch import resolve_output_folder
from musicmart.storage.table import KeyedTable

# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size has a normalized rank error of at most about 0.07%.
KLL_SIZE = 4_096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_tracks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_dates: Collection[date] | None = None,
) -> DataFrame:
    """Estimate the number of distinct charted tracks per week, per region and overall.

    The given dates (all by default) are merged into HyperLogLog sketches stored under ``marts/track_sketches``. The
    merge is incremental and idempotent: earlier dates need not be reread, and reprocessing does not double-count.
    """
    chart = TableReader(spark, input_dir).chart_with_repeats
    if run_dates is not None:
        chart = chart.filter(is_in_dates(F.col("chart_date"), run_dates))
    new_sketches = (
        chart.groupBy("region", measures.chart_week())
        .agg(F.hll_sketch_agg("track_id", HLL_PRECISION).alias("sketch"))
        .selectExpr(
            "stack(3, 'week', string(week_start), 'region', region, 'total', 'ALL')",
            "sketch",
        )
        .toDF("grain", "group_key", "sketch")
    )
    key_columns = ["grain", "group_key"]
    location = resolve_output_folder(spark, output_dir) / "marts/track_sketches"
    sketches = KeyedTable(
        location, "grain string, group_key string, sketch binary", key_columns
    )
    sketches.upsert(
        new_sketches,
        lambda df: df.groupBy(*key_columns).agg(
            F.hll_union_agg("sketch").alias("sketch")
        ),
    )
    return sketches.read().select(
        *key_columns, F.hll_sketch_estimate("sketch").alias("track_estimate")
    )


def approx_stream_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of streams per chart entry.

    The sketch stores exact integer values, so each estimate is a stream count observed on that day.
    """
    sketch = F.kll_sketch_agg_bigint("stream_count", KLL_SIZE)
    quantiles = (
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    )
    return (
        TableReader(spark, folder)
        .track_chart.groupBy("chart_date")
        .agg(F.count("*").alias("entry_count"), *quantiles)
    )


def approx_frequent_tracks(
    spark: SparkSession, folder: str, min_share: float = 0.001
) -> DataFrame:
    """Return tracks that account for at least ``min_share`` of all chart entries, with estimated counts.

    The sketch is sized to keep the count error below a quarter of that share. Filtering at ``0.75 * min_share``
    therefore gives no false negatives and excludes all tracks below ``0.5 * min_share``.
    """
    top_k = math.ceil(2 / min_share)
    summary = TableReader(spark, folder).track_chart.agg(
        F.expr(f"approx_top_k(track_id, {top_k}, {6 * top_k})").alias("frequent"),
        F.count("*").alias("total_entries"),
    )
    return summary.select(
        F.inline("frequent").alias("track_id", "entry_estimate"), "total_entries"
    ).filter(F.col("entry_estimate") >= F.col("total_entries") * (0.75 * min_share))
