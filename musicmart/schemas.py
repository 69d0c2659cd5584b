"""Explicit schemas for the raw feeds and the eight warehouse tables. Schema inference is never used."""

from dataclasses import dataclass

DOCUMENT_FILE_SCHEMA = "file_path string, run_date date, body string"

FEED_SCHEMAS = {
    "chart_rows": (
        "file_path string, line_no int, landed_at timestamp_ntz, chart_rank string, uri string, "
        "artist_names string, track_name string, record_label string, peak_rank string, "
        "previous_rank string, days_on_chart string, streams string"
    ),
    "chart_regions": "region_code string, region_name string",
    "track_docs": DOCUMENT_FILE_SCHEMA,
    "album_docs": DOCUMENT_FILE_SCHEMA,
    "artist_docs": DOCUMENT_FILE_SCHEMA,
    "info_docs": DOCUMENT_FILE_SCHEMA,
    "review_docs": DOCUMENT_FILE_SCHEMA,
    "api_responses": "response_id bigint, kind string, fetched_at timestamp_ntz, body string",
    "fetched_pages": (
        "fetch_id bigint, track_id string, page_kind string, page_no int, url string, "
        "fetched_at timestamp_ntz, html string"
    ),
    "stage_files": "file_path string, uploaded_at timestamp_ntz, body string",
}

# Metadata column that names a record's first field where a JSON string was expected but another type was found.
MISTYPED = "mistyped"

CHART_FOLDER = "downloads/charts"
STAGE_FOLDER = "transform"
DOCUMENT_FOLDERS = {
    "track_docs": "downloads/api/tracks",
    "album_docs": "downloads/api/albums",
    "artist_docs": "downloads/api/artists",
    "info_docs": "downloads/pages/information",
    "review_docs": "downloads/pages/reviews",
}


@dataclass(frozen=True)
class Field:
    """A warehouse column definition. A ``partial`` date may omit its day or month."""

    name: str
    type: str = "string"
    required: bool = True
    partial: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition: its source feed and its columns, in staged CSV order.

    The primary key is declared and audited but not enforced, because a load keeps every distinct version of a row.
    A ``numbered`` table also has a surrogate ``id`` column.
    """

    name: str
    feed: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    numbered: bool = True

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def optional_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.required]

    @property
    def entity_id(self) -> str:
        """The name of the column that identifies a row's track, album or artist."""
        return self.fields[0].name

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def text_schema(self) -> str:
        """The all-string schema of the table's records before casting."""
        return ", ".join(f"{name} string" for name in self.columns)


TRACK = TableSpec(
    "track",
    "track_docs",
    (
        Field("track_id"),
        Field("album_id"),
        Field("name"),
        Field("duration_ms", "bigint"),
    ),
    primary_key=("track_id",),
)
ALBUM = TableSpec(
    "album",
    "album_docs",
    (
        Field("album_id"),
        Field("name"),
        Field("total_tracks", "int"),
        Field("album_type"),
        Field("release_date", "date", partial=True),
        Field("release_date_precision"),
    ),
    primary_key=("album_id",),
)
ARTIST = TableSpec(
    "artist",
    "artist_docs",
    (Field("artist_id"), Field("name"), Field("type")),
    primary_key=("artist_id",),
)
TRACK_ARTIST = TableSpec(
    "track_artist",
    "track_docs",
    (Field("track_id"), Field("artist_id")),
    primary_key=("track_id", "artist_id"),
    numbered=False,
)
TRACK_CHART = TableSpec(
    "track_chart",
    "chart_rows",
    (
        Field("track_id"),
        Field("now_rank", "int"),
        Field("peak_rank", "int"),
        Field("previous_rank", "int"),
        Field("total_days_on_chart", "int"),
        Field("stream_count", "bigint"),
        Field("region"),
        Field("chart_date", "date"),
    ),
)
INFORMATION = TableSpec(
    "information",
    "info_docs",
    (
        Field("track_id"),
        Field("listeners", "bigint", required=False),
        Field("length", "bigint", required=False),
        Field("page_url"),
        Field("introduction", required=False),
    ),
    primary_key=("track_id", "page_url"),
)
TAGS = TableSpec(
    "tags",
    "info_docs",
    (Field("track_id"), Field("tag")),
    primary_key=("track_id", "tag"),
)
REVIEWS = TableSpec(
    "reviews",
    "review_docs",
    (
        Field("track_id"),
        Field("review"),
        Field("review_date", "timestamp_ntz", required=False),
        Field("likes", "bigint", required=False),
    ),
)

MUSIC_TABLES = (TRACK, ALBUM, ARTIST, TRACK_ARTIST, TRACK_CHART)
PAGE_TABLES = (INFORMATION, TAGS, REVIEWS)
ALL_TABLES = MUSIC_TABLES + PAGE_TABLES

# Target table for each kind of catalog request.
CATALOG_KINDS = {"tracks": TRACK, "albums": ALBUM, "artists": ARTIST}

# Foreign keys as (child, parent) pairs. The join key is the parent's entity ID.
FOREIGN_KEYS = (
    (TRACK_CHART, TRACK),
    (TRACK_ARTIST, TRACK),
    (INFORMATION, TRACK),
    (TAGS, TRACK),
    (REVIEWS, TRACK),
    (TRACK, ALBUM),
    (TRACK_ARTIST, ARTIST),
)
