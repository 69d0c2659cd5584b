"""Daily pipeline that loads raw chart files and documents through staging into the eight warehouse tables.

Every step is idempotent, so the only required state is a checkpoint of the fingerprint of each feed and run date at
load time. The checkpoint is written last, so if a run is interrupted at any point, the next run reprocesses the same
dates.
"""

import operator
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart import schemas
from musicmart.operators.frames import (
    broadcast_if_small,
    create_local_df,
    union_all,
    anti_join,
)
from musicmart.operators.validation import get_valid_rows, get_rejected_records
from musicmart.plans.quality import rejected_chart_lines, rejected_documents
from musicmart.plans.staging import read_feed_for_staging, stage_dates, stage_reviews
from musicmart.schemas import TableSpec
from musicmart.session import run_concurrently
from musicmart.sources.feeds import FeedReader, get_run_date_column
from musicmart.storage.location import Location
from musicmart.storage.run_log import record_counts
from musicmart.storage.scratch import checkpoint, resolve_output_folder
from musicmart.storage.stage import get_staging_table, get_pending_deletes_table
from musicmart.storage.table import Table
from musicmart.storage.warehouse import Warehouse

JOB = "daily_cycle"
CHECKPOINT_FILE = "control/daily_cycle.json"
QUARANTINE_SCHEMA = "source string, record string, reason string, run_date date"
DATED_FEEDS = ("chart_rows", *schemas.DOCUMENT_FOLDERS)

Checkpoint = dict[str, dict[date, str]]


def daily_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_dates: Collection[date] | None = None,
    dates_per_pass: int | None = None,
) -> DataFrame:
    """Incrementally load the warehouse and return each table's row count and distinct track, album or artist count.

    If ``run_dates`` is omitted, process every date after the checkpointed run date, plus any earlier date whose feed
    files have changed since they were loaded. Rows found only in the old files are deleted. Rows are retained if all
    files for a date have been removed, so raw data can safely expire. All dates are processed in one pass by default;
    for a large backfill, set ``dates_per_pass`` to checkpoint more often.
    """
    root = resolve_output_folder(spark, output_dir)
    process_pending_dates(
        FeedReader(spark, input_dir, store=root),
        root,
        DATED_FEEDS,
        run_dates,
        dates_per_pass,
    )
    return warehouse_summary(spark, root.uri)


def process_pending_dates(
    feeds: FeedReader,
    root: Location,
    feed_names: Collection[str],
    run_dates: Collection[date] | None = None,
    dates_per_pass: int | None = None,
) -> None:
    """Run the daily pipeline for the tables sourced from the given feeds."""
    _create_missing_tables(root, feed_names)
    landed = dict(
        zip(feed_names, run_concurrently(feeds.spark, feeds.fingerprints, feed_names))
    )
    loaded = _read_checkpoint(root)

    def is_pending(feed: str, day: date) -> bool:
        return (
            loaded[feed].get(day) != landed[feed][day]
            if run_dates is None
            else day in run_dates
        )

    pending = {
        feed: {day for day in landed[feed] if is_pending(feed, day)}
        for feed in feed_names
    }
    all_dates = sorted(set().union(*pending.values()))
    batch_size = dates_per_pass or max(len(all_dates), 1)
    for start in range(0, len(all_dates), batch_size):
        batch = {
            feed: sorted(dates)
            for feed in feed_names
            if (
                dates := pending[feed].intersection(
                    all_dates[start : start + batch_size]
                )
            )
        }
        _run_pass(feeds, root, batch)
        for feed in batch:
            loaded[feed] |= {day: landed[feed][day] for day in batch[feed]}
        _save_checkpoint(root, loaded)


def get_last_successful_run_date(spark: SparkSession, output_dir: str) -> date | None:
    """Return the latest run date for which all loads succeeded."""
    return max(
        set().union(*_read_checkpoint(Location(spark, output_dir)).values()),
        default=None,
    )


def skipped_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quarantined ``record`` as JSON, with its source, rejection reason and run date."""
    return union_all(
        _quarantine_table(Location(spark, folder), feed).read() for feed in DATED_FEEDS
    )


def warehouse_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, and the distinct tracks, albums or artists, in each loaded table."""
    warehouse = Warehouse(Location(spark, folder))

    def summarize_table(spec: TableSpec) -> DataFrame:
        return (
            warehouse.table(spec)
            .read()
            .agg(
                F.lit(spec.name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_distinct(spec.entity_id).alias("entity_count"),
            )
        )

    return union_all(run_concurrently(spark, summarize_table, schemas.ALL_TABLES))


class _StagedRecords(NamedTuple):
    """Staged records for a table and, for reviews, the tracks whose existing rows they replace."""

    records: DataFrame
    replaced_tracks: DataFrame | None = None


def _run_pass(
    feeds: FeedReader, root: Location, dates: Mapping[str, Sequence[date]]
) -> None:
    """Stage each feed's dates, then load music and page tables in order while concurrently quarantining bad records."""
    spark = feeds.spark
    specs = [spec for spec in schemas.ALL_TABLES if spec.feed in dates]
    raw = dict(
        zip(
            dates,
            run_concurrently(
                spark,
                lambda feed: read_feed_for_staging(feeds, feed, dates[feed]),
                dates,
            ),
        )
    )
    staged = run_concurrently(
        spark, lambda spec: _stage(raw[spec.feed], root, spec, dates[spec.feed]), specs
    )
    staged = dict(zip(specs, staged))

    def load_tables() -> None:
        for group in (schemas.MUSIC_TABLES, schemas.PAGE_TABLES):
            run_concurrently(
                spark,
                lambda spec: _load(root, spec, staged[spec], dates[spec.feed]),
                staged.keys() & group,
            )

    def quarantine_rejects() -> None:
        run_concurrently(
            spark,
            lambda feed: _quarantine_bad_records(
                raw[feed], root, feed, staged, dates[feed]
            ),
            dates,
        )

    run_concurrently(spark, operator.call, [load_tables, quarantine_rejects])


def _stage(
    raw_df: DataFrame, root: Location, spec: TableSpec, dates: Sequence[date]
) -> _StagedRecords:
    if spec is schemas.REVIEWS:
        replaced_tracks = stage_reviews(raw_df, root)
        return _StagedRecords(
            get_staging_table(root, spec).lookup(replaced_tracks), replaced_tracks
        )
    stage_dates(raw_df, root, spec, dates)
    return _StagedRecords(get_staging_table(root, spec).read(dates))


def _load(
    root: Location, spec: TableSpec, staged: _StagedRecords, dates: Sequence[date]
) -> None:
    warehouse = Warehouse(root)
    valid_rows = get_valid_rows(staged.records, spec)
    if staged.replaced_tracks is None:
        _delete_withdrawn_rows(root, spec)
        loaded_rows = warehouse.add_unseen(spec, valid_rows, dates)
    else:
        loaded_rows = checkpoint(valid_rows.distinct())
        warehouse.table(spec).replace_keys(staged.replaced_tracks, loaded_rows)
    record_counts(
        root,
        JOB,
        spec.name,
        {"records_staged": staged.records.count(), "rows_loaded": loaded_rows.count()},
    )


def _delete_withdrawn_rows(root: Location, spec: TableSpec) -> None:
    """Delete warehouse rows that were dropped when a date was restaged, unless they are still staged under any date."""
    deletes_table = get_pending_deletes_table(root, spec)
    staging_table = get_staging_table(root, spec)
    deletes = deletes_table.read()
    if deletes.isEmpty():
        return
    if spec is schemas.TRACK_CHART:
        staged = staging_table.read(
            staging_table.partitions_of(deletes.selectExpr("chart_date AS run_date"))
        )
    else:
        staged = staging_table.read().join(
            broadcast_if_small(deletes.select(spec.entity_id)),
            spec.entity_id,
            "left_semi",
        )
    Warehouse(root).remove(
        spec, anti_join(deletes, get_valid_rows(staged, spec), spec.optional_columns)
    )
    deletes_table.replace(create_local_df(root.spark, [], spec.schema))


def _quarantine_bad_records(
    raw_df: DataFrame,
    root: Location,
    feed: str,
    staged: dict[TableSpec, _StagedRecords],
    dates: Sequence[date],
) -> None:
    """Quarantine the dates' invalid chart lines or documents, and invalid credits and reviews in valid documents."""
    rejected = (
        rejected_chart_lines(raw_df)
        if feed == "chart_rows"
        else rejected_documents(raw_df)
    )
    record = F.to_json(F.struct(*rejected.drop("reason").columns))
    rejects = {
        feed: rejected.select(
            get_run_date_column(feed).alias("run_date"),
            record.alias("record"),
            "reason",
        )
    }
    for spec in (schemas.TRACK_ARTIST, schemas.REVIEWS):
        if spec.feed == feed:
            rejects[spec.name] = get_rejected_records(
                staged[spec].records, spec, ["run_date"]
            )
    quarantine = _quarantine_table(root, feed)
    quarantine_rows = union_all(
        df.withColumn("source", F.lit(source)) for source, df in rejects.items()
    )
    quarantine.replace_partitions(
        quarantine_rows, also=quarantine.written_partitions(dates)
    )
    record_counts(
        root,
        JOB,
        "quarantine",
        dict(quarantine.read(dates).groupBy("source").count().collect()),
    )


def _quarantine_table(root: Location, feed: str) -> Table:
    return Table(
        root / "quarantine" / JOB / feed, QUARANTINE_SCHEMA, partition_by="run_date"
    )


def _create_missing_tables(root: Location, feed_names: Collection[str]) -> None:
    """Create missing tables and reset their feeds' checkpoints so that all dates are backfilled."""
    warehouse = Warehouse(root)
    missing = [
        spec
        for spec in schemas.ALL_TABLES
        if spec.feed in feed_names and not warehouse.table(spec).exists()
    ]
    if missing:
        _save_checkpoint(
            root, _read_checkpoint(root) | {spec.feed: {} for spec in missing}
        )
        run_concurrently(
            root.spark, Table.create_if_missing, map(warehouse.table, missing)
        )


def _read_checkpoint(root: Location) -> Checkpoint:
    state = (root / CHECKPOINT_FILE).read_json() or {}
    return {
        feed: {
            date.fromisoformat(day): fingerprint
            for day, fingerprint in state.get(feed, {}).items()
        }
        for feed in DATED_FEEDS
    }


def _save_checkpoint(root: Location, loaded: Checkpoint) -> None:
    state = {
        feed: {
            day.isoformat(): fingerprint
            for day, fingerprint in sorted(fingerprints.items())
        }
        for feed, fingerprints in loaded.items()
    }
    (root / CHECKPOINT_FILE).write_json(
        {"run_date": max(set().union(*state.values()), default=None), **state}
    )
