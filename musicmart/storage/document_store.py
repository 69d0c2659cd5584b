"""Raw storage for the JSON documents produced by the jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musicmart.schemas import DOCUMENT_FILE_SCHEMA
from musicmart.storage.location import Location
from musicmart.storage.table import KeyedTable, Table

STORE_FOLDER = "store"


class DocumentStore(KeyedTable):
    """Stores a feed's current documents as one row per entity, since one file per entity would not scale.

    ``fetched_at`` is the fetch time of the document's latest source response or page, if known. ``checksum`` allows
    change detection without reading the body. A document superseded by a later run date remains in the feed, like the
    files of earlier runs. A document replaced within the same run date is discarded.
    """

    def __init__(self, root: Location, feed: str):
        schema = f"entity_id string, fetched_at timestamp_ntz, {DOCUMENT_FILE_SCHEMA}, checksum bigint"
        super().__init__(root / STORE_FOLDER / feed, schema, ["entity_id"])
        self._superseded = Table(root / STORE_FOLDER / "superseded" / feed, schema)

    def read_all_runs(self) -> DataFrame:
        return self.read().unionByName(self._superseded.read())

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        if self.exists():
            next_runs_df = df.selectExpr("entity_id", "run_date AS next_run")
            self._superseded.append(
                self.lookup(keys_df)
                .join(next_runs_df, "entity_id")
                .filter("run_date < next_run")
            )
        super().replace_keys(keys_df, df)


def with_checksum(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("checksum", F.xxhash64("body"))
