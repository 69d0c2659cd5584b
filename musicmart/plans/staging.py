"""Flatten raw feeds into CSV staging tables that any warehouse can load."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart import schemas
from musicmart.functions import values
from musicmart.functions.dates import is_in_dates
from musicmart.operators.frames import union_all, anti_join
from musicmart.operators.validation import get_valid_rows, typed_value
from musicmart.plans.quality import judged_documents
from musicmart.schemas import TableSpec
from musicmart.session import run_concurrently
from musicmart.sources import charts, documents
from musicmart.sources.feeds import FeedReader
from musicmart.sources.tables import flatten
from musicmart.storage.location import Location
from musicmart.storage.run_log import record_counts
from musicmart.storage.scratch import checkpoint, resolve_output_folder
from musicmart.storage.stage import (
    get_review_versions_table,
    get_staging_table,
    get_pending_deletes_table,
)
from musicmart.storage.table import CSV, Table

SNAPSHOT_SCHEMA = (
    "track_id string, track_name string, now_rank int, peak_rank int, previous_rank int, "
    "total_days_on_chart int, stream_count bigint, region string, chart_date date"
)


def chart_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_dates: Collection[date] | None = None,
) -> DataFrame:
    """Combine regional chart files into one CSV snapshot per day and return the rows read back from storage.

    All rows are kept, including duplicates, and unparseable fields are null. Other date partitions are unchanged.
    """
    feeds = FeedReader(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)
    snapshot_table(root).replace_partitions(
        build_snapshot_rows(feeds.read("chart_rows", run_dates))
    )
    snapshot_df = snapshot_table(root).read(run_dates)
    source_df = feeds.read("chart_rows", run_dates)
    record_counts(
        root,
        "chart_snapshot",
        "write",
        {"rows_read": source_df.count(), "rows_written": snapshot_df.count()},
    )
    return snapshot_df


def stage_music_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_dates: Collection[date] | None = None,
) -> DataFrame:
    """Stage tracks, albums, artists, track artists and chart rows, and return counts per table and run date."""
    return _stage_and_count(
        spark, schemas.MUSIC_TABLES, input_dir, output_dir, run_dates
    )


def stage_page_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_dates: Collection[date] | None = None,
) -> DataFrame:
    """Stage scraped information, tags and reviews, and return counts per table and run date."""
    counts_df = _stage_and_count(
        spark, schemas.PAGE_TABLES, input_dir, output_dir, run_dates
    )
    return counts_df.withColumnRenamed("entity_count", "track_count")


def stage_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List uploaded CSV files with their table, run date, size and upload time for inspection before a load."""
    path_parts = F.split("file_path", "/")
    return (
        FeedReader(spark, folder)
        .read("stage_files")
        .select(
            "file_path",
            F.get(path_parts, 1).alias("table_name"),
            values.to_date(F.get(path_parts, 2)).alias("run_date"),
            F.octet_length("body").cast("bigint").alias("size_bytes"),
            "uploaded_at",
        )
    )


def snapshot_table(root: Location) -> Table:
    return Table(
        root / "snapshots/charts",
        SNAPSHOT_SCHEMA,
        partition_by="chart_date",
        file_format=CSV,
    )


def build_snapshot_rows(lines_df: DataFrame) -> DataFrame:
    return charts.extract_chart_records(lines_df).select(
        values.blank_to_null(F.col("track_name")).alias("track_name"),
        *(typed_value(field).alias(field.name) for field in schemas.TRACK_CHART.fields),
    )


def read_feed_for_staging(
    feeds: FeedReader, feed: str, run_dates: Collection[date] | None
) -> DataFrame:
    """Return raw chart rows, or documents that are parsed, checked and checkpointed for reuse across tables."""
    raw_df = feeds.read(feed, run_dates)
    return (
        raw_df if feed == "chart_rows" else checkpoint(judged_documents(raw_df, feed))
    )


def stage_dates(
    raw_df: DataFrame,
    root: Location,
    spec: TableSpec,
    run_dates: Collection[date] | None,
) -> None:
    """Overwrite staging partitions for ``run_dates`` (default: all in ``raw_df``) and record pending deletes.

    Invalid values are staged unchanged so that the load can report why they fail validation.
    """
    staging_table = get_staging_table(root, spec)
    records_df = flatten(raw_df, spec)
    if spec is not schemas.TRACK_CHART:
        records_df = records_df.distinct()
    if schemas.MISTYPED not in records_df.columns:
        records_df = records_df.withColumn(schemas.MISTYPED, F.lit(None).cast("string"))
    if run_dates is None:
        run_dates = (
            staging_table.partitions_of(records_df) if staging_table.exists() else []
        )
    existing_partitions = staging_table.written_partitions(run_dates)
    if existing_partitions:
        old_df = get_valid_rows(
            staging_table.read(existing_partitions), spec
        ).distinct()
        new_df = get_valid_rows(records_df, spec)
        get_pending_deletes_table(root, spec).append(
            anti_join(old_df, new_df, spec.optional_columns)
        )
    staging_table.replace_partitions(records_df, also=existing_partitions)


def stage_reviews(raw_df: DataFrame, root: Location) -> DataFrame:
    """Replace staged reviews for tracks whose latest document is in ``raw_df``, and return their track IDs."""
    review_lists_df = documents.get_latest_review_lists(raw_df)
    latest_df = get_review_versions_table(root).replace_unless_newer(
        review_lists_df, documents.VERSION
    )
    get_staging_table(root, schemas.REVIEWS).replace_keys(
        latest_df,
        documents.extract_review_records(latest_df).drop("file_path").distinct(),
    )
    return latest_df.select("track_id")


def _stage_and_count(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    input_dir: str,
    output_dir: str | None,
    run_dates: Collection[date] | None,
) -> DataFrame:
    feeds = FeedReader(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)
    feed_names = sorted({spec.feed for spec in specs})
    feed_dfs = dict(
        zip(
            feed_names,
            run_concurrently(
                spark,
                lambda feed: read_feed_for_staging(feeds, feed, run_dates),
                feed_names,
            ),
        )
    )

    def stage_table(spec: TableSpec) -> DataFrame:
        if spec is schemas.REVIEWS:
            stage_reviews(feed_dfs[spec.feed], root)
        else:
            stage_dates(feed_dfs[spec.feed], root, spec, run_dates)
        written_df = get_staging_table(root, spec).read()
        return written_df.withColumns(
            {"table_name": F.lit(spec.name), "entity_id": F.col(spec.entity_id)}
        ).select("table_name", "run_date", "entity_id")

    staged_df = union_all(run_concurrently(spark, stage_table, specs))
    if run_dates is not None:
        staged_df = staged_df.filter(is_in_dates(F.col("run_date"), run_dates))
    return staged_df.groupBy("table_name", "run_date").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("entity_id").alias("entity_count"),
    )
