"""Flatten stored JSON documents into string records for the warehouse tables.

Input rows have ``file_path``, ``run_date`` and ``body``; the first two are passed through to the extracted records.
Values remain strings and validation is deferred to the load. Converting to strings loses the JSON type, so the
``MISTYPED`` column names the first field that should have been a JSON string but was not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musicmart.functions import paths
from musicmart.functions.json_values import (
    as_struct,
    as_array,
    label_first_array,
    get_field,
    parse_object,
    string_value,
    as_string,
)
from musicmart.operators.batching import explode_evenly
from musicmart.operators.frames import select_once
from musicmart.operators.selection import latest_per_key
from musicmart.operators.validation import validate_records
from musicmart.schemas import (
    ALBUM,
    ARTIST,
    INFORMATION,
    MISTYPED,
    REVIEWS,
    TRACK,
    TableSpec,
)

# Sort columns that order an entity's documents from oldest to newest.
VERSION = ("run_date", "file_path")


def _variant_struct_schema(*keys: str) -> str:
    return f"struct<{', '.join(f'{key}: variant' for key in keys)}>"


DOCUMENT_SCHEMAS = {
    "track_docs": _variant_struct_schema(
        "id", "name", "duration_ms", "album", "artists", "error"
    ),
    "album_docs": _variant_struct_schema(
        "id",
        "name",
        "total_tracks",
        "album_type",
        "release_date",
        "release_date_precision",
        "error",
    ),
    "artist_docs": _variant_struct_schema("id", "name", "type", "error"),
    "info_docs": _variant_struct_schema(
        "listeners", "length", "genres", "page_url", "introduction", "error"
    ),
    "review_docs": "struct<_first_key: string, _first_list: array<variant>, error: variant>",
}


def parse_bodies(files_df: DataFrame, feed: str) -> DataFrame:
    """Parse ``body`` into ``doc`` using the feed's schema. ``doc`` is null unless the body is a valid JSON object.

    Input that already has ``doc`` is returned unchanged, so a job can parse a feed once and reuse it.
    """
    if "doc" in files_df.columns:
        return files_df
    body = F.col("body")
    if feed == REVIEWS.feed:
        body = label_first_array(body, "_first_key", "_first_list")
    return select_once(
        files_df, files_df.columns, {"doc": parse_object(body, DOCUMENT_SCHEMAS[feed])}
    )


def extract_document_fields(spec: TableSpec) -> dict[str, Column]:
    """Return the column expressions that map a parsed ``doc`` to a track, album, artist or information record."""

    def get_doc_fields(*keys: str) -> dict[str, Column]:
        return {key: F.col(f"doc.{key}") for key in keys}

    id_field = {spec.entity_id: string_value(F.col("doc.id"))}
    if spec is TRACK:
        return id_field | _build_text_fields(
            {"album_id": extract_album_ref(), **get_doc_fields("name")},
            get_doc_fields("duration_ms"),
        )
    if spec is ALBUM:
        string_fields = get_doc_fields("name", "album_type", "release_date_precision")
        return id_field | _build_text_fields(
            string_fields, get_doc_fields("total_tracks", "release_date")
        )
    if spec is ARTIST:
        return id_field | _build_text_fields(get_doc_fields("name", "type"), {})
    if spec is INFORMATION:
        scraped_fields = _build_text_fields(
            get_doc_fields("page_url"),
            get_doc_fields("listeners", "length", "introduction"),
        )
        return {"track_id": paths.document_id(F.col("file_path"))} | scraped_fields
    raise ValueError(f"A document does not map to one row of {spec.name}.")


def extract_album_ref() -> Column:
    """Return the album ID from a parsed track ``doc`` as a JSON value."""
    return get_field(F.col("doc.album"), "id")


def named_entities(tracks: DataFrame) -> DataFrame:
    """Return ``track_id``, ``kind`` and ``entity_id`` for each album and artist that a parsed track references."""

    def build_entity_ref(kind: str, entity_id: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), string_value(entity_id).alias("entity_id")
        )

    artist_refs = F.transform(
        F.coalesce(extract_track_artists(), F.array()),
        lambda artist: build_entity_ref("artists", artist["id"]),
    )
    entity_refs = F.inline(
        F.array_append(artist_refs, build_entity_ref("albums", extract_album_ref()))
    )
    return tracks.select(
        string_value(F.col("doc.id")).alias("track_id"), entity_refs
    ).dropna()


def extract_track_artists() -> Column:
    """Return the artists array from a parsed track ``doc``, dropping elements that are not objects."""
    return F.array_compact(as_array(F.col("doc.artists"), _variant_struct_schema("id")))


def extract_entity_records(files_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one track, album, artist or information record per document that has an entity ID."""
    records_df = select_once(
        parse_valid_documents(files_df, spec.feed),
        VERSION,
        extract_document_fields(spec),
    )
    return records_df.filter(F.isnotnull(spec.entity_id))


def extract_track_artist_records(files_df: DataFrame) -> DataFrame:
    """Return one record per artist in each track document, with its array index as ``place``."""
    tracks_df = parse_valid_documents(files_df, TRACK.feed).withColumn(
        "track_id", string_value(F.col("doc.id"))
    )
    exploded_artists = F.posexplode(extract_track_artists()).alias("place", "artist")
    track_artists_df = tracks_df.filter(F.isnotnull("track_id")).select(
        *VERSION, "track_id", exploded_artists
    )
    return select_once(
        track_artists_df,
        [*VERSION, "track_id", "place"],
        _build_text_fields({"artist_id": F.col("artist.id")}, {}),
    )


def extract_tag_records(files_df: DataFrame) -> DataFrame:
    """Return one record per information document and distinct tag. A scalar string is treated as a single tag."""
    genres = F.col("doc.genres")
    tags = F.array_distinct(
        F.array_compact(
            F.transform(F.coalesce(as_array(genres), F.array(genres)), string_value)
        )
    )
    tracks_df = parse_valid_documents(files_df, INFORMATION.feed).withColumn(
        "track_id", paths.document_id(F.col("file_path"))
    )
    return tracks_df.filter(F.isnotnull("track_id")).select(
        *VERSION, "track_id", F.explode(tags).alias("tag")
    )


def has_review_list() -> Column:
    """Check whether the first key of a parsed review ``doc`` is a non-empty track ID that maps to an array."""
    return F.coalesce(F.col("doc._first_key") != "", F.lit(False))


def review_lists(files_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the ``track_id`` and ``reviews`` array from each review document."""
    review_docs_df = parse_valid_documents(files_df, REVIEWS.feed).filter(
        has_review_list()
    )
    return review_docs_df.selectExpr(
        "doc._first_key AS track_id", *VERSION, *carry, "doc._first_list AS reviews"
    )


def get_latest_review_lists(files_df: DataFrame) -> DataFrame:
    """Return the ``reviews`` array from each track's latest review document, even if the array is empty."""
    return latest_per_key(review_lists(files_df), ["track_id"], VERSION)


def extract_review_records(review_lists_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`get_latest_review_lists` into one record per review object, keeping duplicates."""
    return _extract_review_fields(
        _explode_reviews(
            explode_evenly(review_lists_df, "track_id", "reviews", "element")
        ).dropna(subset="item")
    )


def get_review_watermarks(files_df: DataFrame) -> DataFrame:
    """Return the timestamp of the newest valid review in each track's latest document as ``mark``.

    Tracks with no valid review in that document are omitted. Review text is not shuffled.
    """
    exploded_df = review_lists(files_df).withColumn(
        "element", F.explode_outer("reviews")
    )
    validated_df = validate_records(
        _extract_review_fields(_explode_reviews(exploded_df)), REVIEWS, VERSION
    )
    latest_review = F.max(
        F.struct(
            *VERSION,
            F.isnull("bad_field").alias("is_valid"),
            F.col("review_date").alias("mark"),
        )
    )
    watermarks_df = validated_df.groupBy("track_id").agg(latest_review.alias("newest"))
    return watermarks_df.filter("newest.is_valid").select("track_id", "newest.mark")


def parse_valid_documents(files_df: DataFrame, feed: str) -> DataFrame:
    """Parse completed ``.json`` files into ``doc``, dropping those whose body is not a JSON object."""
    return parse_bodies(
        files_df.filter(F.endswith("file_path", F.lit(".json"))), feed
    ).filter(F.isnotnull("doc"))


def _explode_reviews(elements_df: DataFrame) -> DataFrame:
    review_struct = as_struct(
        F.col("element"), _variant_struct_schema("review", "date", "likes")
    )
    return select_once(elements_df, [*VERSION, "track_id"], {"item": review_struct})


def _extract_review_fields(reviews_df: DataFrame) -> DataFrame:
    other_fields = {"review_date": F.col("item.date"), "likes": F.col("item.likes")}
    return select_once(
        reviews_df,
        [*VERSION, "track_id"],
        _build_text_fields({"review": F.col("item.review")}, other_fields),
    )


def _build_text_fields(
    string_fields: dict[str, Column], other_fields: dict[str, Column]
) -> dict[str, Column]:
    """Convert JSON values to strings and flag the first type mismatch among ``string_fields`` in ``MISTYPED``."""
    type_errors = (
        F.when(~F.schema_of_variant(value).isin("STRING", "VOID"), name)
        for name, value in string_fields.items()
    )
    return {
        name: as_string(value) for name, value in (string_fields | other_fields).items()
    } | {MISTYPED: F.coalesce(*type_errors)}
