"""Extract metadata from feed file paths and URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from musicmart.functions.values import blank_to_null


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the parent directory name, or null for a bare file name."""
    return F.when(
        F.contains(path, F.lit("/")),
        F.substring_index(F.substring_index(path, "/", -2), "/", 1),
    )


def document_id(path: Column) -> Column:
    """Extract ``ID`` from a file named ``ID.json``; null for directory markers and partial files."""
    return blank_to_null(F.regexp_extract(file_name(path), r"(?s)^(.+)\.json\z", 1))


def chart_region(path: Column) -> Column:
    """Extract ``REGION`` from ``regional-REGION-daily-DATE.csv``; empty if the name has no second segment."""
    first_two_segments = F.substring_index(
        F.concat(file_name(path), F.lit("-")), "-", 2
    )
    return F.substring_index(first_two_segments, "-", -1)


def object_key(path: Column) -> Column:
    """Return the object store key: the path starting at the first ``downloads/``, or the full path if absent."""
    return F.substr(path, F.greatest(F.instr(path, "downloads/"), F.lit(1)))


def document_key(prefix: str, entity_id: Column) -> Column:
    """Build the object key for an entity's document."""
    return F.concat(F.lit(f"{prefix}/"), entity_id, F.lit(".json"))


def uri_id(uri: Column) -> Column:
    """The ``ID`` of ``music:track:ID``; a bare id stays as it is."""
    return F.substring_index(uri, ":", -1)
