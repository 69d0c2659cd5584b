"""End-to-end ingestion of fetched responses and pages through the raw store into the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.functions import paths
from musicmart.operators.frames import union_all
from musicmart.operators.selection import latest_per_key
from musicmart.plans.daily import process_pending_dates
from musicmart.plans.loads import load_missing_tables
from musicmart.plans.merging import get_valid_documents
from musicmart.plans.raw_store import (
    ENTITY_KEY,
    to_document_files,
    store_files,
    store_responses,
)
from musicmart.plans.scraping import store_information, store_review_lists
from musicmart.schemas import (
    ALL_TABLES,
    CATALOG_KINDS,
    DOCUMENT_FOLDERS,
    PAGE_TABLES,
    TableSpec,
)
from musicmart.session import run_concurrently
from musicmart.sources import documents, responses
from musicmart.sources.feeds import FeedReader
from musicmart.sources.tables import extract_valid_rows
from musicmart.storage.location import Location
from musicmart.storage.scratch import checkpoint, resolve_output_folder
from musicmart.storage.warehouse import Warehouse

DOCUMENT_TABLES = [spec for spec in ALL_TABLES if spec.feed in DOCUMENT_FOLDERS]


def ingest_fetched_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    fetched_since: date | None = None,
) -> DataFrame:
    """Store fetched responses and pages as documents, load them, and count the changed rows per entity.

    The warehouse is written to ``output_dir``, as is the raw store unless ``store_dir`` is set. Missing tables are
    first backfilled from previously stored documents. Information and tags from earlier run dates are retained, while
    a new review list replaces the track's existing one. Safe to rerun when more data lands or after an interruption.
    """
    root = resolve_output_folder(spark, output_dir)
    store_root = root if store_dir is None else Location(spark, store_dir)
    feeds = FeedReader(spark, input_dir, fetched_since, store_root)
    warehouse = Warehouse(root)
    load_missing_tables(feeds, root, DOCUMENT_TABLES)
    api_entity_ids = checkpoint(
        responses.explode_response_entries(feeds.read("api_responses"))
        .select("entity_id")
        .distinct()
    )
    scraped_track_ids = checkpoint(
        feeds.read("fetched_pages").select("track_id").distinct()
    )

    def snapshot_fetched_entities(spec: TableSpec) -> DataFrame:
        entity_ids = scraped_track_ids if spec in PAGE_TABLES else api_entity_ids
        return checkpoint(
            warehouse.table(spec)
            .lookup(entity_ids.toDF(spec.entity_id))
            .select(*spec.columns)
        )

    before = run_concurrently(spark, snapshot_fetched_entities, DOCUMENT_TABLES)
    run_concurrently(
        spark,
        lambda step: step(feeds, store_root),
        [store_responses, store_information, store_review_lists],
    )
    process_pending_dates(feeds, root, DOCUMENT_FOLDERS)
    after = run_concurrently(spark, snapshot_fetched_entities, DOCUMENT_TABLES)
    return union_all(map(_count_changes_per_entity, DOCUMENT_TABLES, before, after))


def repair_catalog_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fetched_since: date | None = None,
) -> DataFrame:
    """Store and load replacements for entities whose stored documents are all invalid, and return each one's status.

    The replacement is the entity's latest valid response entry. It is stored under a later run date than the invalid
    documents, which are left unchanged. A rerun reports only the unrepaired (``open``) ids and adds nothing.
    """
    root = resolve_output_folder(spark, output_dir)
    feeds = FeedReader(spark, input_dir, fetched_since, store=root)
    warehouse = Warehouse(root)
    entries = checkpoint(
        responses.explode_response_entries(feeds.read("api_responses"))
    )

    def parse_documents(files: DataFrame, kind: str) -> DataFrame:
        return documents.parse_bodies(files, CATALOG_KINDS[kind].feed).select(
            *documents.VERSION, "doc"
        )

    stored_docs = {
        kind: checkpoint(parse_documents(feeds.read(spec.feed), kind))
        for kind, spec in CATALOG_KINDS.items()
    }
    candidates = checkpoint(
        union_all(
            _find_repair_candidates(stored_docs[kind], entries, kind)
            for kind in CATALOG_KINDS
        )
    )
    replacements = candidates.filter("status = 'repaired'")
    store_files(replacements, root)

    def load_kind(kind: str) -> None:
        files = stored_docs[kind].unionByName(
            parse_documents(replacements.filter(F.col("kind") == kind), kind)
        )
        for spec in ALL_TABLES:
            if spec.feed == CATALOG_KINDS[kind].feed:
                warehouse.add_unseen(spec, extract_valid_rows(files, spec))

    run_concurrently(spark, load_kind, CATALOG_KINDS)
    return candidates.select(*ENTITY_KEY, "status", "response_id", "name")


def _find_repair_candidates(
    stored_docs: DataFrame, entries: DataFrame, kind: str
) -> DataFrame:
    """Return the ids of one kind that have only invalid documents, with their ``status`` and any replacement file."""
    entity_id = paths.document_id(F.col("file_path")).alias("entity_id")
    valid_ids = (
        get_valid_documents(stored_docs, CATALOG_KINDS[kind])
        .select(entity_id)
        .distinct()
    )
    last_runs = (
        stored_docs.groupBy(entity_id).agg(F.max("run_date").alias("last_run")).dropna()
    )
    invalid_entities = last_runs.join(valid_ids, "entity_id", "left_anti")
    valid_entries = responses.get_valid_entries(entries, kind, entries.columns).select(
        *entries.columns
    )
    replacements = to_document_files(
        latest_per_key(valid_entries, ENTITY_KEY, responses.VERSION)
    )
    return invalid_entities.join(replacements, "entity_id", "left").withColumns(
        {
            "kind": F.lit(kind),
            "status": F.when(F.isnull("body"), "open").otherwise("repaired"),
            "run_date": F.greatest("run_date", F.date_add("last_run", 1)),
        }
    )


def _count_changes_per_entity(
    spec: TableSpec, before: DataFrame, after: DataFrame
) -> DataFrame:
    snapshots = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    return (
        snapshots.groupBy(*spec.columns)
        .agg(
            F.expr("count_if(NOT is_after) AS was"), F.expr("count_if(is_after) AS now")
        )
        .groupBy(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.entity_id).alias("entity_id"),
        )
        .agg(
            F.expr("sum(if(was = 0, now, 0)) AS rows_added"),
            F.expr("sum(if(now = 0, was, 0)) AS rows_removed"),
            F.expr("sum(now) AS rows_after"),
        )
        .filter("rows_added + rows_removed > 0")
    )
