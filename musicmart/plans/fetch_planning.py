"""Build fetch plans. The client that consumes a plan is responsible for executing its requests."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.functions import urls
from musicmart.operators.batching import explode_range, batch_ids
from musicmart.operators.frames import scalar_aggregate, union_all
from musicmart.plans.credits import get_credits_with_names
from musicmart.plans.raw_store import ENTITY_KEY, get_new_entries, get_stored_entities
from musicmart.plans.staging import build_snapshot_rows, snapshot_table
from musicmart.schemas import CATALOG_KINDS, TRACK
from musicmart.sources import documents, pages, responses
from musicmart.sources.feeds import FeedReader
from musicmart.sources.tables import TableReader
from musicmart.storage.location import Location
from musicmart.storage.run_log import record_counts
from musicmart.storage.scratch import checkpoint, resolve_output_folder
from musicmart.storage.table import Table

# Number of workers calling the catalog API, and the maximum number of IDs per request.
WORKERS = 3
IDS_PER_REQUEST = 20


def plan_chart_downloads(
    spark: SparkSession, folder: str, site: str = urls.CHART_BASE_URL
) -> DataFrame:
    """List the charts to download for each configured region: the next run date and any missing earlier dates."""
    tables = TableReader(spark, folder)
    loaded_charts = checkpoint(
        tables.chart_with_repeats.select("region", "chart_date").distinct()
    )
    date_range = scalar_aggregate(
        loaded_charts,
        F.sequence(F.min("chart_date"), F.date_add(F.max("chart_date"), 1)),
    )
    regions = (
        tables.feeds.read("chart_regions")
        .select(F.col("region_code").alias("region"))
        .distinct()
    )
    expected_charts = regions.withColumn("days", date_range).select(
        "region",
        F.element_at("days", -1).alias("next_run"),
        F.explode("days").alias("chart_date"),
    )
    return expected_charts.join(
        loaded_charts, ["region", "chart_date"], "left_anti"
    ).select(
        "region",
        "chart_date",
        urls.chart_url(F.col("region"), F.col("chart_date"), site).alias("url"),
        (F.col("chart_date") == F.col("next_run")).alias("is_next_run"),
    )


def plan_track_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    workers: int = WORKERS,
    ids_per_request: int = IDS_PER_REQUEST,
    run_dates: Collection[date] | None = None,
) -> DataFrame:
    """Batch charted tracks with no stored document into catalog requests, and save their IDs.

    Candidates come from the chart snapshot in ``output_dir``. If none exists, one is computed from the chart feed.
    """
    feeds = FeedReader(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)
    table = snapshot_table(root)
    snapshot = (
        table.read(run_dates)
        if table.exists()
        else build_snapshot_rows(feeds.read("chart_rows", run_dates))
    )
    candidates = snapshot.select("track_id").dropna().distinct()
    new_tracks_table(root).replace(
        candidates.join(
            feeds.stored_ids("track_docs", "track_id"), "track_id", "left_anti"
        )
    )
    new_tracks = new_tracks_table(root).read()
    record_counts(
        root, "plan_track_requests", "plan", {"new_tracks": new_tracks.count()}
    )
    return batch_ids(new_tracks, "track_id", workers, ids_per_request)


def plan_album_artist_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    workers: int = WORKERS,
    ids_per_request: int = IDS_PER_REQUEST,
    fetched_since: date | None = None,
) -> DataFrame:
    """Batch the missing albums and artists referenced by newly fetched tracks into catalog requests.

    Run this before storing those tracks, because stored tracks are no longer considered new.
    """
    feeds = FeedReader(spark, input_dir, fetched_since)
    root = resolve_output_folder(spark, output_dir)
    track_docs = responses.entries_to_documents(
        get_new_entries(feeds, ["tracks"]), "tracks"
    )
    referenced = documents.named_entities(track_docs).select(*ENTITY_KEY).distinct()
    missing = checkpoint(
        referenced.join(
            get_stored_entities(feeds, ["albums", "artists"]), ENTITY_KEY, "left_anti"
        )
    )
    counts = missing.agg(
        *(
            F.count_if(F.col("kind") == kind).alias(f"new_{kind}")
            for kind in ("albums", "artists")
        )
    )
    record_counts(root, "plan_album_artist_requests", "plan", counts.first().asDict())
    return batch_ids(missing, "entity_id", workers, ids_per_request, group=["kind"])


def plan_album_artist_retries(
    spark: SparkSession, folder: str, site: str = urls.CATALOG_BASE_URL
) -> DataFrame:
    """Plan individual retries for referenced albums and artists whose request failed or got no response.

    Error entries have no ID, so failures are detected as missing documents. ``track_count`` is the number of tracks
    referencing the entity. Responses are considered even if not yet stored, and an ID remains in the plan until its
    own document arrives.
    """
    feeds = FeedReader(spark, folder)
    kinds = ["albums", "artists"]
    new_entries = checkpoint(get_new_entries(feeds, CATALOG_KINDS))
    track_docs = [
        documents.parse_valid_documents(feeds.read(TRACK.feed), TRACK.feed),
        responses.entries_to_documents(new_entries, "tracks"),
    ]
    return (
        union_all(map(documents.named_entities, track_docs))
        .groupBy(*ENTITY_KEY)
        .agg(F.count_distinct("track_id").alias("track_count"))
        .join(
            get_stored_entities(feeds, kinds).unionByName(
                new_entries.select(*ENTITY_KEY)
            ),
            ENTITY_KEY,
            "left_anti",
        )
        .select(
            *ENTITY_KEY,
            urls.catalog_url(F.col("kind"), F.col("entity_id"), site).alias("url"),
            "track_count",
        )
    )


def plan_refetch_requests(
    spark: SparkSession,
    folder: str,
    workers: int = WORKERS,
    ids_per_request: int = IDS_PER_REQUEST,
) -> DataFrame:
    """Batch tracks, albums and artists that have a stored file but no valid document into catalog requests.

    The other plans treat any stored file as a completed fetch and would never retry these IDs. The responses are stored
    and loaded by :func:`musicmart.plans.ingestion.repair_catalog_documents`, which removes their IDs from this plan.
    """
    tables = TableReader(spark, folder)
    loaded = union_all(
        tables.rows(spec).select(
            F.lit(kind).alias("kind"), F.col(spec.entity_id).alias("entity_id")
        )
        for kind, spec in CATALOG_KINDS.items()
    )
    invalid = get_stored_entities(tables.feeds, CATALOG_KINDS).join(
        loaded.distinct(), ENTITY_KEY, "left_anti"
    )
    return batch_ids(invalid, "entity_id", workers, ids_per_request, group=["kind"])


def plan_track_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: str = urls.PAGE_BASE_URL,
    only_requested: bool = False,
) -> DataFrame:
    """List the track, wiki and review URLs for charted tracks that have never been scraped.

    Tracks with multiple artists use the artist name that sorts first. With ``only_requested``, the plan covers only the
    tracks that :func:`plan_track_requests` last saved in ``output_dir``, and the charts are not read.
    """
    tables = TableReader(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)
    charted_tracks = (
        new_tracks_table(root).read() if only_requested else tables.chart_with_repeats
    )
    scraped_ids = union_all(
        [
            tables.feeds.stored_ids("info_docs", "track_id"),
            tables.feeds.read("fetched_pages").select("track_id").distinct(),
        ]
    )
    pending_tracks = checkpoint(
        get_credits_with_names(tables)
        .groupBy("track_id")
        .agg(
            F.min(F.struct("artist", "track")).alias("names"),
            F.count("*").alias("matches"),
        )
        .join(charted_tracks.select("track_id").distinct(), "track_id", "left_semi")
        .join(scraped_ids, "track_id", "left_anti")
    )
    counts = pending_tracks.agg(
        F.zeroifnull(F.sum("matches")).alias("rows_before"),
        F.count("*").alias("rows_after"),
    )
    record_counts(
        root, "plan_track_pages", "one row per track", counts.first().asDict()
    )
    page_url = urls.track_page_url(
        urls.percent_encode(F.col("artist")), urls.percent_encode(F.col("track")), site
    )
    return pending_tracks.select("track_id", "names.*").withColumns(
        {
            "page_url": page_url,
            "wiki_url": urls.wiki_url(page_url),
            "review_url": urls.review_url(page_url),
        }
    )


def plan_review_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List the unfetched review pages needed to resume a crawl, using the page count on each track's first page."""
    fetches = FeedReader(spark, folder).read("fetched_pages")
    fetched_pages = (
        pages.filter_successful_fetches(fetches, "reviews")
        .select("track_id", "page_no")
        .distinct()
    )
    return (
        explode_range(pages.get_review_page_counts(fetches), "page_count", "page_no")
        .join(fetched_pages, ["track_id", "page_no"], "left_anti")
        .select(
            "track_id",
            "page_no",
            "page_count",
            urls.with_page_number(F.col("url"), F.col("page_no")).alias("url"),
        )
    )


def new_tracks_table(root: Location) -> Table:
    return Table(root / "control/new_track_ids", "track_id string")
