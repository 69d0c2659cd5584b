"""Populate the raw document store from catalog API responses and list its contents."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.functions import paths
from musicmart.operators.frames import union_all, anti_join
from musicmart.operators.selection import latest_per_key
from musicmart.schemas import CATALOG_KINDS, DOCUMENT_FOLDERS, FEED_SCHEMAS
from musicmart.session import run_concurrently
from musicmart.sources import responses
from musicmart.sources.feeds import FeedReader
from musicmart.storage.document_store import DocumentStore, with_checksum
from musicmart.storage.location import Location
from musicmart.storage.scratch import checkpoint, resolve_output_folder
from musicmart.storage.table import Table

ENTITY_KEY = ["kind", "entity_id"]


def store_api_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fetched_since: date | None = None,
) -> DataFrame:
    """Split catalog responses into one document per track, album or artist; store and return the new ones.

    Stored documents are immutable, so a rerun adds and returns nothing. Responses without an entry list are appended
    to ``quarantine/api_responses`` so that their requests can be retried.
    """
    root = resolve_output_folder(spark, output_dir)
    return store_responses(
        FeedReader(spark, input_dir, fetched_since, store=root), root
    )


def store_responses(feeds: FeedReader, root: Location) -> DataFrame:
    quarantine = Table(root / "quarantine/api_responses", FEED_SCHEMAS["api_responses"])
    failed_responses = (
        responses.with_entry_lists(feeds.read("api_responses"))
        .filter(F.isnull("entries"))
        .drop("entries")
    )
    quarantine.append(anti_join(failed_responses, quarantine.read().drop("body")))

    new_files = checkpoint(to_document_files(get_new_entries(feeds, CATALOG_KINDS)))
    store_files(new_files, root)
    return new_files.selectExpr(
        *ENTITY_KEY,
        "file_path AS object_key",
        "response_id",
        "name",
        "body AS document"
    )


def to_document_files(entries: DataFrame) -> DataFrame:
    """Add ``name`` and the document store columns to response entries, using the fetch date as the run date."""
    object_keys = (
        F.when(
            F.col("kind") == kind,
            paths.document_key(DOCUMENT_FOLDERS[spec.feed], F.col("entity_id")),
        )
        for kind, spec in CATALOG_KINDS.items()
    )
    columns = {
        "name": F.try_variant_get("entry", "$.name", "string"),
        "file_path": F.coalesce(*object_keys),
        "run_date": F.col("fetched_at").cast("date"),
        "body": F.to_json("entry"),
    }
    return with_checksum(entries.withColumns(columns).drop("entry"))


def store_files(files: DataFrame, root: Location) -> None:
    """Append the output of :func:`to_document_files` to the document store for each entity kind."""

    def store_kind(kind: str) -> None:
        DocumentStore(root, CATALOG_KINDS[kind].feed).append(
            files.filter(F.col("kind") == kind)
        )

    run_concurrently(root.spark, store_kind, CATALOG_KINDS)


def stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the entity ids in the raw store by feed, with their object key, first and last run dates, and run count."""
    feeds = FeedReader(spark, folder)
    files = union_all(
        feeds.read(feed).select(F.lit(feed).alias("feed"), "file_path", "run_date")
        for feed in DOCUMENT_FOLDERS
    )
    return (
        files.groupBy("feed", paths.document_id(F.col("file_path")).alias("entity_id"))
        .agg(
            paths.object_key(F.min("file_path")).alias("object_key"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
            F.count_distinct("run_date").alias("run_count"),
        )
        .filter(F.isnotnull("entity_id"))
    )


def get_stored_entities(feeds: FeedReader, kinds: Collection[str]) -> DataFrame:
    """Return the ``kind`` and ``entity_id`` of stored catalog documents, whether or not their content is valid."""
    return union_all(
        feeds.stored_ids(CATALOG_KINDS[kind].feed).withColumn("kind", F.lit(kind))
        for kind in kinds
    )


def get_new_entries(feeds: FeedReader, kinds: Collection[str]) -> DataFrame:
    """Return the latest response entry for each entity that has no stored document."""
    entries = responses.explode_response_entries(
        feeds.read("api_responses").filter(F.col("kind").isin(*kinds))
    )
    return latest_per_key(entries, ENTITY_KEY, responses.VERSION).join(
        get_stored_entities(feeds, kinds), ENTITY_KEY, "left_anti"
    )
