"""Current-state tables maintained by merges, unlike the warehouse tables, which keep every version."""

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musicmart.operators.frames import broadcast_if_small, union_all
from musicmart.operators.selection import latest_per_key
from musicmart.operators.validation import get_valid_rows
from musicmart.schemas import CATALOG_KINDS, TRACK, TRACK_CHART, TableSpec
from musicmart.session import parallelism, run_concurrently
from musicmart.sources import charts, documents, responses
from musicmart.sources.feeds import FeedReader
from musicmart.storage.location import Location
from musicmart.storage.scratch import ScratchTables, checkpoint, resolve_output_folder
from musicmart.storage.table import ID, KeyedTable, Table

CHART_KEY = ["region", "chart_date"]
# Sort key that orders the deliveries of a chart from oldest to newest.
VERSION_COLUMNS = ["landed_at", "file_path"]
# Approximate number of chart rows that one task can join and deduplicate in memory.
LINES_PER_TASK = 300_000


def merge_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fetched_since: date | None = None,
) -> DataFrame:
    """Upsert fetched tracks, albums and artists by id into ``current/TABLE``, and return the merge action per id.

    A missing table is initialized from the latest stored document for each id. Updated rows keep their surrogate ids,
    and nothing is deleted.
    """
    feeds = FeedReader(spark, input_dir, fetched_since)
    root = resolve_output_folder(spark, output_dir)
    return union_all(
        run_concurrently(
            spark, lambda kind: _merge_catalog_kind(feeds, root, kind), CATALOG_KINDS
        )
    )


def replace_chart_partitions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_dates: Collection[date] | None = None,
) -> DataFrame:
    """Keep ``current/track_chart`` at the newest delivered file of every region and date, and return it.

    The first delivery of each chart is published before corrections are applied, which then rewrite only their dates.
    Rows remember their file, so files may come in any order, over several runs, or twice.
    """
    table = current_chart_table(resolve_output_folder(spark, output_dir))
    raw_rows = FeedReader(spark, input_dir).read("chart_rows", run_dates)
    with ScratchTables(spark) as scratch:
        chart_rows = scratch.save(
            charts.get_valid_chart_rows(raw_rows, carry=VERSION_COLUMNS)
        )
        files = scratch.save(_get_landed_files(chart_rows))
        earliest_files = (
            files.groupBy(*CHART_KEY)
            .agg(F.min(F.struct(*VERSION_COLUMNS)).alias("first"))
            .select(*CHART_KEY, "first.*")
        )
        for batch in (
            earliest_files,
            latest_per_key(files, CHART_KEY, VERSION_COLUMNS),
        ):
            _replace_charts(
                table, scratch.save(_filter_newer_files(table, batch)), chart_rows
            )
    return table.read().select(*TRACK_CHART.columns)


def track_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each track's SCD Type 2 history by run date. Reverting to earlier values creates a new version."""
    track_docs = get_valid_documents(FeedReader(spark, folder).read(TRACK.feed), TRACK)
    # Deduplicate first to limit the window's input to one row per track and day.
    daily_snapshots = latest_per_key(
        track_docs, ["track_id", "run_date"], ["file_path"]
    )
    attributes = F.struct(*TRACK.columns[1:])
    track_window = Window.partitionBy("track_id").orderBy("run_date")
    versions = daily_snapshots.withColumn(
        "is_new", ~F.equal_null(attributes, F.lag(attributes).over(track_window))
    ).filter("is_new")
    return versions.select(
        "track_id",
        F.row_number().over(track_window).alias("version_no"),
        *TRACK.columns[1:],
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(track_window).alias("valid_to"),
    )


def get_valid_documents(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a typed row for each valid track, album or artist document, with its run date and path."""
    return get_valid_rows(
        documents.extract_entity_records(files, spec), spec, carry=documents.VERSION
    )


def current_catalog_table(root: Location, spec: TableSpec) -> KeyedTable:
    return KeyedTable(
        root / "current" / spec.name, spec.schema, [spec.entity_id], numbered=True
    )


def current_chart_table(root: Location) -> Table:
    schema = f"{TRACK_CHART.schema}, landed_at timestamp_ntz, file_path string"
    return Table(root / "current" / TRACK_CHART.name, schema, partition_by="chart_date")


def _get_landed_files(chart_rows: DataFrame) -> DataFrame:
    return chart_rows.groupBy(*CHART_KEY, "file_path").agg(
        F.max("landed_at").alias("landed_at")
    )


def _filter_newer_files(table: Table, files: DataFrame) -> DataFrame:
    """Return the files whose chart is missing from the table or was loaded from an older file."""
    if not table.exists():
        return files
    loaded_versions = _get_landed_files(table.read(table.partitions_of(files))).select(
        *CHART_KEY, F.struct(*VERSION_COLUMNS).alias("held")
    )
    return (
        files.join(loaded_versions, CHART_KEY, "left")
        .filter(F.isnull("held") | (F.struct(*VERSION_COLUMNS) > F.col("held")))
        .drop("held")
    )


def _replace_charts(table: Table, files: DataFrame, chart_rows: DataFrame) -> None:
    """Overwrite each chart with the rows from its file. ``files`` must contain one file per chart."""
    dates = table.partitions_of(files)
    unchanged_rows = _join_files(
        table.read(dates), files.select(*CHART_KEY), CHART_KEY, "left_anti"
    )
    incoming_rows = _join_files(
        chart_rows.drop("landed_at"),
        files.select(*VERSION_COLUMNS),
        ["file_path"],
        "inner",
    )
    table.rewrite_partitions(
        dates,
        unchanged_rows.unionByName(
            incoming_rows.repartition(
                _estimate_partition_count(chart_rows), "file_path"
            ).distinct()
        ),
    )


def _join_files(
    chart_rows: DataFrame, files: DataFrame, key: list[str], how: str
) -> DataFrame:
    if (broadcast_files := broadcast_if_small(files)) is not files:
        return chart_rows.join(broadcast_files, key, how)
    return chart_rows.repartition(_estimate_partition_count(chart_rows), *key).join(
        files.hint("shuffle_hash"), key, how
    )


def _estimate_partition_count(chart_rows: DataFrame) -> int:
    """Size partitions by row count: saved rows compress so well that sizing by bytes would give each task millions."""
    return max(
        parallelism(chart_rows.sparkSession),
        math.ceil(chart_rows.count() / LINES_PER_TASK),
    )


def _merge_catalog_kind(feeds: FeedReader, root: Location, kind: str) -> DataFrame:
    spec = CATALOG_KINDS[kind]
    key = spec.entity_id
    table = current_catalog_table(root, spec)
    if not table.exists():
        stored_docs = latest_per_key(
            get_valid_documents(feeds.read(spec.feed), spec), [key], documents.VERSION
        )
        table.replace(stored_docs.select(*spec.columns))

    entries = responses.explode_response_entries(feeds.read("api_responses"))
    source = latest_per_key(
        responses.get_valid_entries(entries, kind, responses.VERSION),
        [key],
        responses.VERSION,
    )
    target = table.read().select(key, ID, F.struct(*spec.columns).alias("before"))
    action = (
        F.when(F.isnull(ID), "inserted")
        .when(F.col("before") == F.struct(*spec.columns), "unchanged")
        .otherwise("updated")
    )
    merge_actions = checkpoint(
        source.join(target, key, "left").select(
            ID, *spec.columns, action.alias("action")
        )
    )

    upserts = merge_actions.filter("action != 'unchanged'")
    table.replace_keys(upserts, upserts)
    return (
        table.read()
        .join(merge_actions.select(key, "action"), key, "left")
        .select(
            F.lit(kind).alias("kind"), F.col(key).alias("entity_id"), "action", "name"
        )
        .fillna({"action": "kept"})
    )
