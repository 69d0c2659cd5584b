"""Extract information documents, review documents and new reviews from fetched web pages."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.functions import paths
from musicmart.functions.dates import format_minute
from musicmart.operators.frames import anti_join
from musicmart.operators.selection import latest_per_key
from musicmart.operators.skew import salted_join
from musicmart.plans.loads import load_reviews
from musicmart.plans.measures import review_watermarks
from musicmart.schemas import DOCUMENT_FOLDERS, REVIEWS
from musicmart.sources import documents, pages
from musicmart.sources.feeds import FeedReader
from musicmart.storage.document_store import DocumentStore, with_checksum
from musicmart.storage.location import Location
from musicmart.storage.scratch import checkpoint, resolve_output_folder
from musicmart.storage.table import Table
from musicmart.storage.warehouse import Warehouse


def extract_track_information(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fetched_since: date | None = None,
) -> DataFrame:
    """Extract listeners, length, tags and introduction from each track's latest pages, and store them as a document.

    The document replaces the track's stored one, unless that comes from a later fetch.
    """
    return store_information(
        FeedReader(spark, input_dir, fetched_since),
        resolve_output_folder(spark, output_dir),
    )


def store_information(feeds: FeedReader, root: Location) -> DataFrame:
    information = pages.track_information(
        pages.pair_latest_pages(
            pages.parse_track_and_wiki_pages(feeds.read("fetched_pages"))
        )
    )
    body = F.to_json(
        F.struct(*pages.INFORMATION_COLUMNS[1:]), {"ignoreNullFields": "false"}
    )
    files = checkpoint(
        with_checksum(
            information.withColumns(_document_file_columns("info_docs", body))
        )
    )
    DocumentStore(root, "info_docs").replace_unless_newer(files, ["fetched_at"])
    return files.select(*pages.INFORMATION_COLUMNS)


def extract_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text, timestamp and likes of every review and reply from the latest fetch of each review page."""
    return pages.extract_page_reviews(
        FeedReader(spark, folder).read("fetched_pages")
    ).drop("fetched_at")


def merge_review_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fetched_since: date | None = None,
) -> DataFrame:
    """Upsert newly scraped review lists into the document store, and return the merge action per track.

    A new list replaces the track's entire stored list. A track whose pages have no reviews keeps its existing document,
    which is copied over if the store is written to another folder.
    """
    feeds = FeedReader(spark, input_dir, fetched_since)
    root = resolve_output_folder(spark, output_dir)
    return store_review_lists(feeds, root, copy_kept=not root.is_same_as(feeds.root))


def store_review_lists(
    feeds: FeedReader, root: Location, copy_kept: bool = False
) -> DataFrame:
    """Upsert review documents. Stored bodies are summarized map-side and shuffled only if ``copy_kept`` is set."""
    summaries = documents.review_lists(
        feeds.read("review_docs"), carry=["body"]
    ).select(
        "track_id",
        *documents.VERSION,
        F.when(F.lit(copy_kept), F.col("body")).alias("body"),
        F.size("reviews").cast("bigint").alias("review_count"),
        F.try_variant_get(F.get("reviews", 0), "$.review", "string").alias(
            "first_review"
        ),
    )
    stored_docs = latest_per_key(summaries, ["track_id"], documents.VERSION)
    scraped_docs = _build_review_documents(
        pages.extract_page_reviews(feeds.read("fetched_pages"))
    )
    merged_docs = checkpoint(with_checksum(_merge_documents(stored_docs, scraped_docs)))
    store = DocumentStore(root, "review_docs")
    upserts = merged_docs.filter("body IS NOT NULL")
    if store.exists():
        existing_versions = store.lookup(upserts).select(
            "entity_id", *documents.VERSION, "checksum"
        )
        upserts = checkpoint(anti_join(upserts, existing_versions))
    store.replace_keys(upserts, upserts.select(*store.columns))
    return merged_docs.selectExpr(
        "entity_id AS track_id", "action", "review_count", "first_review"
    )


def new_reviews_since_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fetched_since: date | None = None,
) -> DataFrame:
    """Append and return the scraped reviews that are newer than their track's watermark (its latest loaded review).

    A missing reviews table is first loaded from the stored documents.
    """
    feeds = FeedReader(spark, input_dir, fetched_since)
    root = resolve_output_folder(spark, output_dir)
    warehouse = Warehouse(root)
    table = warehouse.table(REVIEWS)
    if not table.exists():
        load_reviews(spark, input_dir, root.uri)
    # A partial append could advance a watermark past unwritten reviews, so stage the rows here until it completes.
    pending_table = Table(root / "control/reviews_to_append", REVIEWS.schema)
    if not pending_table.read().isEmpty():
        warehouse.add_unseen(REVIEWS, pending_table.read())

    scraped_reviews = (
        pages.extract_page_reviews(feeds.read("fetched_pages"))
        .filter("review != ''")
        .select(*REVIEWS.columns)
        .distinct()
    )
    reviews_with_watermark = salted_join(
        scraped_reviews, review_watermarks(table.read()), ["track_id"], "left"
    )
    pending_table.replace(
        reviews_with_watermark.filter("mark IS NULL OR review_date > mark")
    )
    appended_reviews = table.append(pending_table.read())
    pending_table.replace(appended_reviews.limit(0))
    return appended_reviews.select(*REVIEWS.columns)


def _merge_documents(stored_docs: DataFrame, scraped_docs: DataFrame) -> DataFrame:
    """Return each track's newly scraped document, falling back to its stored one, with the merge ``action``."""
    return (
        stored_docs.alias("stored")
        .join(scraped_docs.alias("fresh"), "track_id", "full")
        .selectExpr(
            "track_id AS entity_id",
            "if(fresh.body IS NULL, 'kept', if(stored.run_date IS NULL, 'inserted', 'replaced')) AS action",
            "fresh.fetched_at",
            # Loads must select the new list as the latest version, even if the stored one has a later run date.
            "greatest(fresh.run_date, stored.run_date + if(stored.file_path > fresh.file_path, 1, 0)) AS run_date",
            *(
                f"if(fresh.body IS NULL, stored.{name}, fresh.{name}) AS {name}"
                for name in ("file_path", "body", "review_count", "first_review")
            ),
        )
    )


def _document_file_columns(feed: str, body: Column) -> dict[str, Column]:
    """Return the document store column expressions for a track's document."""
    return {
        "entity_id": F.col("track_id"),
        "file_path": paths.document_key(DOCUMENT_FOLDERS[feed], F.col("track_id")),
        "run_date": F.col("fetched_at").cast("date"),
        "body": body,
    }


def _build_review_documents(reviews: DataFrame) -> DataFrame:
    """Build one JSON document per track: ``{"TRACK_ID": [reviews in page order]}``.

    Each page is serialized to JSON in the task that parsed it. Even for a popular track with many pages, the final task
    only has to concatenate those strings into the single value that the document format requires.
    """

    def concat_in_order(order_col: str, text: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(order_col, text.alias("text"))))[
                "text"
            ],
            ",",
        )

    review_json = F.to_json(
        F.struct("review", format_minute(F.col("review_date")).alias("date"), "likes")
    )
    per_page = reviews.groupBy("track_id", "page_no").agg(
        concat_in_order("review_no", review_json).alias("elements"),
        F.count("*").alias("review_count"),
        F.min_by("review", "review_no").alias("first_review"),
        F.max("fetched_at").alias("fetched_at"),
    )
    per_track = per_page.groupBy("track_id").agg(
        concat_in_order("page_no", F.col("elements")).alias("elements"),
        F.sum("review_count").alias("review_count"),
        F.min_by("first_review", "page_no").alias("first_review"),
        F.max("fetched_at").alias("fetched_at"),
    )
    quoted_id = F.btrim(F.to_json(F.array("track_id")), F.lit("[]"))
    body = F.concat(F.lit("{"), quoted_id, F.lit(":["), "elements", F.lit("]}"))
    return per_track.withColumns(_document_file_columns("review_docs", body)).drop(
        "elements"
    )
