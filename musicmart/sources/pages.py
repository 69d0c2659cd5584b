"""Extract track information and reviews from fetched track, wiki and review pages.

Pages are parsed before deduplicating to the latest fetch, so only the extracted values are shuffled rather than
the full HTML.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musicmart.functions import markup, page_values
from musicmart.functions.text import strip
from musicmart.functions.values import to_integer
from musicmart.operators.selection import latest_per_key

# Sort columns that order a page's fetches from oldest to newest.
VERSION_COLUMNS = ("fetched_at", "fetch_id")

# CSS selectors for the extracted values.
LISTENERS_SELECTOR = "div.header-metadata-tnew-display"
LENGTH_SELECTOR = "dd.catalogue-metadata-description"
TAG_LIST_SELECTOR = "ul.tags-list--global"
TAG_SELECTOR = "li.tag"
INTRODUCTION_SELECTOR = "div.wiki-content"
PAGE_LINK_SELECTOR = "li.pagination-page"
REVIEW_SELECTOR = "div.shout"
REVIEW_FIELD_SELECTORS = {
    "text": "div.shout-body",
    "time": "a.shout-timestamp",
    "votes": "div.vote-button-toggle",
}

PAGE_PAIR_SCHEMA = (
    "track_id string, "
    "track_page struct<fetched_at: timestamp_ntz, fetch_id: bigint, "
    "listeners: bigint, length: bigint, genres: array<string>, page_url: string>, "
    "wiki_page struct<fetched_at: timestamp_ntz, fetch_id: bigint, introduction: string>"
)
INFORMATION_COLUMNS = (
    "track_id",
    "listeners",
    "length",
    "genres",
    "page_url",
    "introduction",
)


def filter_successful_fetches(pages_df: DataFrame, kind: str) -> DataFrame:
    """Return the successful fetches for the given page kind."""
    return pages_df.filter((F.col("page_kind") == kind) & F.isnotnull("html"))


def parse_track_and_wiki_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each track or wiki page into a ``PAGE_PAIR_SCHEMA`` row, leaving the other page's struct null."""
    track_texts = markup.parse_html(
        F.col("html"),
        listeners=markup.first_text(LISTENERS_SELECTOR),
        length=markup.first_text(LENGTH_SELECTOR),
        genres=markup.select_texts(TAG_SELECTOR, within=TAG_LIST_SELECTOR),
    )
    track_page = F.struct(
        *VERSION_COLUMNS,
        page_values.parse_listeners(F.col("texts.listeners")).alias("listeners"),
        page_values.parse_length(F.col("texts.length")).alias("length"),
        "texts.genres",
        F.col("url").alias("page_url"),
    )
    wiki_texts = markup.parse_html(
        F.col("html"), introduction=markup.first_text(INTRODUCTION_SELECTOR)
    )
    wiki_page = F.struct(
        *VERSION_COLUMNS, strip(wiki_texts["introduction"]).alias("introduction")
    )
    track_pages_df = (
        filter_successful_fetches(pages_df, "track")
        .withColumn("texts", track_texts)
        .select("track_id", track_page.alias("track_page"))
    )
    wiki_pages_df = filter_successful_fetches(pages_df, "wiki").select(
        "track_id", wiki_page.alias("wiki_page")
    )
    return track_pages_df.unionByName(wiki_pages_df, allowMissingColumns=True)


def pair_latest_pages(halves: DataFrame) -> DataFrame:
    """Return each track's latest track page and wiki page. The result can be re-aggregated with more parsed pages."""
    return halves.groupBy("track_id").agg(
        *(F.max(name).alias(name) for name in ("track_page", "wiki_page"))
    )


def track_information(page_pairs_df: DataFrame) -> DataFrame:
    """Return the information fields and fetch metadata for each track that has a track page."""
    return page_pairs_df.filter(F.isnotnull("track_page")).select(
        "track_id",
        *(
            f"track_page.{name}"
            for name in ("listeners", "length", "genres", "page_url")
        ),
        F.coalesce("wiki_page.introduction", F.lit("")).alias("introduction"),
        F.col("track_page.fetch_id").alias("track_fetch_id"),
        F.col("wiki_page.fetch_id").alias("wiki_fetch_id"),
        F.greatest("track_page.fetched_at", "wiki_page.fetched_at").alias("fetched_at"),
    )


def extract_page_reviews(pages_df: DataFrame) -> DataFrame:
    """Extract all reviews and replies from the latest fetch of each review page, numbered in page order."""
    texts = markup.parse_html(
        F.col("html"),
        items=markup.select_records(REVIEW_SELECTOR, REVIEW_FIELD_SELECTORS),
    )
    parsed_df = filter_successful_fetches(pages_df, "reviews").select(
        "track_id", "page_no", *VERSION_COLUMNS, texts["items"].alias("items")
    )
    reviews_df = latest_per_key(
        parsed_df, ["track_id", "page_no"], VERSION_COLUMNS
    ).select(
        "track_id",
        "page_no",
        "fetched_at",
        F.posexplode("items").alias("position", "item"),
    )
    return reviews_df.select(
        "track_id",
        "page_no",
        (F.col("position") + 1).alias("review_no"),
        page_values.clean_review(F.col("item.text")).alias("review"),
        page_values.parse_review_time(F.col("item.time"), F.col("fetched_at")).alias(
            "review_date"
        ),
        page_values.parse_likes(F.col("item.votes")).alias("likes"),
        "fetched_at",
    )


def get_review_page_counts(pages_df: DataFrame) -> DataFrame:
    """Return ``url`` and ``page_count`` (default 1) from the latest fetch of each track's first review page."""
    links = markup.parse_html(
        F.col("html"), links=markup.select_texts(PAGE_LINK_SELECTOR)
    )["links"]
    last_link = F.try_element_at(links, F.lit(-1))
    first_pages_df = (
        filter_successful_fetches(pages_df, "reviews")
        .filter("page_no = 1")
        .select("track_id", "url", *VERSION_COLUMNS, last_link.alias("link"))
    )
    page_count = F.coalesce(to_integer(strip(F.col("link")), "int"), F.lit(1))
    return latest_per_key(first_pages_df, ["track_id"], VERSION_COLUMNS).select(
        "track_id", "url", page_count.alias("page_count")
    )
