"""Streaming jobs that consume stored documents and fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from musicmart.operators.selection import latest_per_key
from musicmart.operators.validation import get_valid_rows
from musicmart.plans.merging import get_valid_documents
from musicmart.schemas import REVIEWS, TRACK
from musicmart.sources import documents, pages
from musicmart.sources.feeds import FeedReader
from musicmart.storage.scratch import resolve_output_folder
from musicmart.storage.stage import get_review_versions_table
from musicmart.storage.table import KeyedTable
from musicmart.storage.warehouse import Warehouse
from musicmart.streaming.runner import BYTES_PER_BATCH, process_available_batches


def stream_track_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Upsert one row per track from its latest valid document. Stale or invalid documents are ignored."""
    root = resolve_output_folder(spark, output_dir)
    table = KeyedTable(
        root / "live/track",
        f"{TRACK.schema}, run_date date, file_path string",
        ["track_id"],
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        table.replace_unless_newer(
            latest_per_key(batch_df, table.key, documents.VERSION), documents.VERSION
        )

    files_df = FeedReader(spark, input_dir).stream(TRACK.feed, bytes_per_batch)
    process_available_batches(
        get_valid_documents(files_df, TRACK), root, "track_upsert", merge_batch
    )
    return table.read().drop("file_path")


def stream_review_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Upsert reviews into the warehouse. A newer document replaces all of a track's reviews, even if it is empty."""
    root = resolve_output_folder(spark, output_dir)
    table = Warehouse(root).table(REVIEWS)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = get_review_versions_table(root).replace_unless_newer(
            documents.get_latest_review_lists(batch_df), documents.VERSION
        )
        table.replace_keys(
            latest_df,
            get_valid_rows(
                documents.extract_review_records(latest_df), REVIEWS
            ).distinct(),
        )

    process_available_batches(
        FeedReader(spark, input_dir).stream(REVIEWS.feed, bytes_per_batch),
        root,
        "review_upsert",
        merge_batch,
    )
    return table.read().select(*REVIEWS.columns)


def stream_track_information(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Update each track's information as its pages are fetched.

    The table stores each track's latest track page and latest wiki page separately, so they can arrive in either order
    with any delay between them.
    """
    root = resolve_output_folder(spark, output_dir)
    table = KeyedTable(root / "live/information", pages.PAGE_PAIR_SCHEMA, ["track_id"])
    parsed_pages_df = pages.parse_track_and_wiki_pages(
        FeedReader(spark, input_dir).stream("fetched_pages", bytes_per_batch)
    )
    process_available_batches(
        parsed_pages_df,
        root,
        "track_information",
        lambda batch_df, _: table.upsert(batch_df, pages.pair_latest_pages),
    )
    return pages.track_information(table.read()).drop("fetched_at")
