"""CSV staging tables for warehouse loads."""

from musicmart.schemas import MISTYPED, REVIEWS, TableSpec
from musicmart.storage.location import Location
from musicmart.storage.table import CSV, KeyedTable, Table


def get_staging_table(root: Location, spec: TableSpec) -> Table:
    """Return the staging table for ``spec``: string columns followed by ``MISTYPED``, partitioned by run date.

    Reviews are replaced by track rather than by date, so they are bucketed by track, with run date as the last column.
    """
    location = root / "stage" / spec.name
    schema = f"{spec.text_schema}, {MISTYPED} string, run_date date"
    if spec is REVIEWS:
        return KeyedTable(location, schema, ["track_id"], file_format=CSV)
    return Table(location, schema, partition_by="run_date", file_format=CSV)


def get_pending_deletes_table(root: Location, spec: TableSpec) -> Table:
    """Return the table of rows dropped by restaging a date, pending deletion from the warehouse by the daily cycle."""
    return Table(root / "control/withdrawn" / spec.name, spec.schema)


def get_review_versions_table(root: Location) -> KeyedTable:
    """Return the table that records the latest review document version seen for each track.

    This cannot be derived from the reviews: an empty list produces no rows but must still supersede older lists.
    """
    schema = "track_id string, run_date date, file_path string"
    return KeyedTable(root / "control/review_versions", schema, ["track_id"])
