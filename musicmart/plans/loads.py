"""Full refresh of warehouse tables from the raw feeds or from staged CSV history.

A rebuild skips invalid records, deduplicates rows and assigns surrogate ids starting at 1. Use it to bootstrap a
warehouse or repair a single table; for daily incremental loads, use :func:`musicmart.plans.daily.daily_cycle`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from musicmart import schemas
from musicmart.operators.frames import create_local_df
from musicmart.operators.validation import get_valid_rows, get_rejected_records
from musicmart.schemas import TableSpec
from musicmart.session import run_concurrently
from musicmart.sources.feeds import FeedReader
from musicmart.sources.staged import get_staged_paths, read_staged_records
from musicmart.sources.tables import extract_valid_rows
from musicmart.storage.location import Location
from musicmart.storage.scratch import ScratchTables, resolve_output_folder
from musicmart.storage.stage import get_staging_table
from musicmart.storage.table import Table
from musicmart.storage.warehouse import Warehouse

LOAD_REPORT_SCHEMA = "table_name string, file_count bigint, records_read bigint, records_rejected bigint, rows_loaded bigint"


def load_table(
    spark: SparkSession, spec: TableSpec, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild a table from the full history of its feed and return it."""
    feeds = FeedReader(spark, input_dir)
    if not feeds.holds(spec.feed):
        raise FileNotFoundError(
            f"{input_dir} holds no {spec.feed} feed, so rebuilding would empty the table."
        )
    return Warehouse(resolve_output_folder(spark, output_dir)).rebuild(
        spec, extract_valid_rows(feeds.read(spec.feed), spec)
    )


def load_missing_tables(
    feeds: FeedReader, root: Location, specs: Sequence[TableSpec] = schemas.ALL_TABLES
) -> None:
    """Build any of the given tables that do not exist yet from their feeds."""
    warehouse = Warehouse(root)
    missing_specs = [spec for spec in specs if not warehouse.table(spec).exists()]
    run_concurrently(
        feeds.spark,
        lambda spec: warehouse.rebuild(
            spec, extract_valid_rows(feeds.read(spec.feed), spec)
        ),
        missing_specs,
    )


def load_track(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the track table. A track whose album, name or duration changed keeps a row for each version."""
    return load_table(spark, schemas.TRACK, input_dir, output_dir)


def load_album(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the album table. Release dates with year or month precision default to the first day of the period."""
    return load_table(spark, schemas.ALBUM, input_dir, output_dir)


def load_artist(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the artist table. A renamed artist keeps a row for each name."""
    return load_table(spark, schemas.ARTIST, input_dir, output_dir)


def load_track_artist(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the track-artist bridge table from the artist credits in track documents."""
    return load_table(spark, schemas.TRACK_ARTIST, input_dir, output_dir)


def load_track_chart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the chart table. Repeated downloads are deduplicated; corrected rows are kept alongside the originals."""
    return load_table(spark, schemas.TRACK_CHART, input_dir, output_dir)


def load_information(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of scraped listener counts, track lengths, page URLs and introductions."""
    return load_table(spark, schemas.INFORMATION, input_dir, output_dir)


def load_tags(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the tags table with each track's genre tags from all scrapes."""
    return load_table(spark, schemas.TAGS, input_dir, output_dir)


def load_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the reviews table from each track's latest review document."""
    return load_table(spark, schemas.REVIEWS, input_dir, output_dir)


def copy_staged(
    spark: SparkSession, spec: TableSpec, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite a table with the valid records from its staged files for all dates, and return it.

    Rows are deduplicated, except in reviews, where different listeners may have written identical reviews.
    """
    records = read_staged_records(_staged_feeds(spark, input_dir), spec)
    return _copy_records(records, spec, resolve_output_folder(spark, output_dir))


def copy_staged_track_chart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the chart table from staged CSV files, casting columns and removing duplicates."""
    return copy_staged(spark, schemas.TRACK_CHART, input_dir, output_dir)


def copy_staged_information(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the information table from staged CSV files, which may contain multiline introductions."""
    return copy_staged(spark, schemas.INFORMATION, input_dir, output_dir)


def copy_staged_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the reviews table from the staged per-track CSV files, keeping duplicates."""
    return copy_staged(spark, schemas.REVIEWS, input_dir, output_dir)


def rebuild_warehouse_from_stage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all eight tables from staged CSV history and return file, record and row counts for each.

    Rejected records are quarantined under ``quarantine/staged/TABLE`` with the name of their first invalid field.
    """
    feeds = _staged_feeds(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)

    def rebuild_table(spec: TableSpec) -> tuple:
        records = scratch.save(read_staged_records(feeds, spec))
        loaded_rows = _copy_records(records, spec, root)
        quarantine = Table(
            root / "quarantine/staged" / spec.name, "record string, reason string"
        )
        quarantine.replace(get_rejected_records(records, spec))
        dfs_to_count = (
            get_staged_paths(feeds, spec),
            records,
            quarantine.read(),
            loaded_rows,
        )
        return spec.name, *(df.count() for df in dfs_to_count)

    with ScratchTables(spark) as scratch:
        return create_local_df(
            spark,
            run_concurrently(spark, rebuild_table, schemas.ALL_TABLES),
            LOAD_REPORT_SCHEMA,
        )


def _copy_records(records: DataFrame, spec: TableSpec, root: Location) -> DataFrame:
    return Warehouse(root).rebuild(
        spec, get_valid_rows(records, spec), keep_repeats=spec is schemas.REVIEWS
    )


def _staged_feeds(spark: SparkSession, input_dir: str) -> FeedReader:
    feeds = FeedReader(spark, input_dir)
    if not feeds.holds("stage_files") and not any(
        get_staging_table(feeds.root, spec).exists() for spec in schemas.ALL_TABLES
    ):
        raise FileNotFoundError(
            f"{input_dir} holds no staged files, so rebuilding would empty the tables."
        )
    return feeds
