"""Explode batched catalog API responses into individual track, album and artist entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musicmart.functions.json_values import (
    as_struct,
    as_array,
    get_field,
    parse_object,
    string_value,
)
from musicmart.operators.frames import select_once
from musicmart.operators.validation import get_valid_rows
from musicmart.schemas import CATALOG_KINDS
from musicmart.sources.documents import DOCUMENT_SCHEMAS, extract_document_fields

# Sort columns that order an entity's entries from oldest to newest.
VERSION = ("fetched_at", "response_id", "position")

_RESPONSE_SCHEMA = "struct<tracks: variant, albums: variant, artists: variant>"


def with_entry_lists(responses_df: DataFrame) -> DataFrame:
    """Add ``entries``, the array under the JSON key matching the response's ``kind``; null for a failed response."""
    parsed_df = select_once(
        responses_df,
        responses_df.columns,
        {"lists": parse_object(F.col("body"), _RESPONSE_SCHEMA)},
    )
    entry_list = F.coalesce(
        *(
            F.when(F.col("kind") == kind, F.col(f"lists.{kind}"))
            for kind in CATALOG_KINDS
        )
    )
    return select_once(
        parsed_df, responses_df.columns, {"entries": as_array(entry_list)}
    )


def explode_response_entries(responses_df: DataFrame) -> DataFrame:
    """Return one row per response entry that has an ID, with its ``kind``, ``entity_id`` and full ``entry``."""
    entries_df = with_entry_lists(responses_df).select(
        "kind",
        "fetched_at",
        "response_id",
        F.posexplode("entries").alias("position", "entry"),
    )
    return entries_df.withColumn(
        "entity_id", string_value(get_field(F.col("entry"), "id"))
    ).filter(F.isnotnull("entity_id"))


def entries_to_documents(entries_df: DataFrame, kind: str) -> DataFrame:
    """Filter entries by ``kind`` and add a ``doc`` column with the same schema as a parsed stored document."""
    schema = DOCUMENT_SCHEMAS[CATALOG_KINDS[kind].feed]
    filtered_df = entries_df.filter(F.col("kind") == kind)
    return select_once(
        filtered_df, filtered_df.columns, {"doc": as_struct(F.col("entry"), schema)}
    )


def get_valid_entries(
    entries_df: DataFrame, kind: str, carry: Sequence[str]
) -> DataFrame:
    """Return typed rows for the entries of the given kind that pass load validation."""
    spec = CATALOG_KINDS[kind]
    return get_valid_rows(
        select_once(
            entries_to_documents(entries_df, kind), carry, extract_document_fields(spec)
        ),
        spec,
        carry,
    )
