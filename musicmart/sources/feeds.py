"""Read raw feeds from an input folder in any supported storage layout."""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from musicmart.functions import paths, values
from musicmart.functions.dates import is_in_dates
from musicmart.operators.frames import broadcast_if_small, create_local_df, union_all
from musicmart.schemas import CHART_FOLDER, DOCUMENT_FOLDERS, FEED_SCHEMAS, STAGE_FOLDER
from musicmart.sources import charts, files
from musicmart.storage.document_store import STORE_FOLDER, DocumentStore
from musicmart.storage.location import Location

_RAW_FILE_SOURCES = {
    "chart_rows": (CHART_FOLDER, files.chart_rows),
    "stage_files": (STAGE_FOLDER, files.stage_rows),
    **{
        feed: (folder, files.document_rows) for feed, folder in DOCUMENT_FOLDERS.items()
    },
}

# Duplicate keys in a nested object are valid JSON, but Spark accepts them only with this setting.
_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
# By default, a file stream ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def get_run_date_column(feed: str) -> Column:
    """Return the run date expression for a chart or document feed."""
    return charts.parse_folder_date() if feed == "chart_rows" else F.col("run_date")


class FeedReader:
    """Reads a feed as the union of its storage locations. A feed with no data yet reads as empty.

    * ``FEED.parquet``: many small files compacted into one table, used for long histories;
    * ``downloads/`` and ``transform/``: individual chart, document and staged files written by other tools;
    * ``store/FEED``: documents written by this library's jobs, in the input folder or a separate ``store``.

    ``fetched_since`` limits reads to responses fetched on or after that date and to pages of tracks fetched since
    then. Earlier pages of those tracks are included, because a track's document is built from all its pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fetched_since: date | None = None,
        store: Location | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, folder)
        self.fetched_since = fetched_since
        if not self.root.exists():
            raise FileNotFoundError(f"The input folder {folder} does not exist.")
        self._store_roots = (
            [self.root]
            if store is None or store.is_same_as(self.root)
            else [self.root, store]
        )
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")

    def holds(self, feed: str) -> bool:
        candidate_paths = [f"{feed}.parquet", *_RAW_FILE_SOURCES.get(feed, ())[:1]]
        return any((self.root / path).exists() for path in candidate_paths) or bool(
            self._stores(feed)
        )

    def read(self, feed: str, run_dates: Collection[date] | None = None) -> DataFrame:
        """Read a feed, optionally filtered to the given run dates."""
        source_dfs = [
            *self._loose_files(feed, self.spark.read),
            *self._packed_files(feed),
            *(
                store.read_all_runs().select("file_path", "run_date", "body")
                for store in self._stores(feed)
            ),
        ]
        feed_df = (
            union_all(source_dfs)
            if source_dfs
            else create_local_df(self.spark, [], FEED_SCHEMAS[feed])
        )
        if self.fetched_since is not None and "fetched_at" in feed_df.columns:
            feed_df = self._recently_fetched(feed_df)
        if run_dates is None:
            return feed_df
        if feed == "chart_rows":
            feed_df = feed_df.filter(self._in_path_range(run_dates))
        return feed_df.filter(is_in_dates(get_run_date_column(feed), run_dates))

    @property
    def chart_dates(self) -> list[date]:
        return sorted(self._chart_folders)

    def fingerprints(self, feed: str) -> dict[date, str]:
        """Return a fingerprint per run date of a chart or document feed, to detect added, removed or modified files.

        Fingerprints hash each path with its modification time and size, or its stored checksum. Bodies are not read.
        """
        metadata_hash = F.xxhash64(
            "_metadata.file_modification_time", "_metadata.file_size"
        )
        source_dfs = [
            df.withColumn("checksum", metadata_hash) for df in self._packed_files(feed)
        ]
        source_dfs += [store.read_all_runs() for store in self._stores(feed)]
        if (folder := self.root / _RAW_FILE_SOURCES[feed][0]).exists():
            metadata_columns = {
                "run_date": F.col("written_at").cast("date"),
                "checksum": F.xxhash64("written_at", "size"),
            }
            source_dfs.append(
                files.read_files(self.spark.read, folder.uri).withColumns(
                    metadata_columns
                )
            )
        if not source_dfs:
            return {}
        key_columns = [
            "file_path",
            "checksum",
            *(["run_date"] if feed in DOCUMENT_FOLDERS else []),
        ]
        fingerprint = F.bit_xor(F.xxhash64("file_path", "checksum")).cast("string")
        distinct_files_df = union_all(
            df.select(*key_columns) for df in source_dfs
        ).distinct()
        return dict(
            distinct_files_df.groupBy(get_run_date_column(feed).alias("day"))
            .agg(fingerprint)
            .filter("day IS NOT NULL")
            .collect()
        )

    def stream(self, feed: str, max_bytes_per_batch: int) -> DataFrame:
        """Stream a feed's compacted and raw files. The document store is excluded because it is updated in place."""

        def create_reader() -> DataStreamReader:
            return self.spark.readStream.options(
                maxBytesPerTrigger=max_bytes_per_batch, maxFileAge=_MAX_FILE_AGE
            )

        source_dfs = self._loose_files(feed, create_reader())
        if (self.root / f"{feed}.parquet").exists():
            # Use a glob so the source can be a single file or a directory; a plain path must be a directory.
            source_dfs.append(
                create_reader()
                .schema(FEED_SCHEMAS[feed])
                .parquet((self.root / f"{{{feed}.parquet}}").uri)
            )
        if not source_dfs:
            raise FileNotFoundError(f"{self.root.uri} holds no {feed} feed to watch.")
        return union_all(source_dfs)

    def stored_ids(self, feed: str, id_column: str = "entity_id") -> DataFrame:
        """Return the distinct IDs that have a document file, regardless of its content. Only paths are read."""
        ids_df = self.read(feed).select(
            paths.document_id(F.col("file_path")).alias(id_column)
        )
        return ids_df.dropna().distinct()

    @cached_property
    def _chart_folders(self) -> dict[date, Row]:
        """The min and max file path for each chart date. Uses only paths and collects one row per day."""
        path_ranges_df = (
            self.read("chart_rows")
            .groupBy(paths.folder_name(F.col("file_path")).alias("name"))
            .agg(F.min("file_path").alias("first"), F.max("file_path").alias("last"))
        )
        return {
            row.day: row
            for row in path_ranges_df.withColumn("day", values.to_date(F.col("name")))
            .dropna()
            .collect()
        }

    def _in_path_range(self, run_dates: Collection[date]) -> Column:
        """Build a ``file_path`` range predicate that covers the given run dates.

        Chart dates are encoded in the path, so this lets Spark skip other dates using Parquet statistics.
        """
        path_ranges = [
            self._chart_folders[day] for day in run_dates if day in self._chart_folders
        ]
        if not path_ranges:
            return F.lit(False)
        return F.col("file_path").between(
            min(row.first for row in path_ranges), max(row.last for row in path_ranges)
        )

    def _recently_fetched(self, fetches_df: DataFrame) -> DataFrame:
        recent_df = fetches_df.filter(
            F.col("fetched_at") >= F.lit(self.fetched_since).cast("timestamp_ntz")
        )
        if "track_id" not in fetches_df.columns:
            return recent_df
        return fetches_df.join(
            broadcast_if_small(recent_df.select("track_id").distinct()),
            "track_id",
            "left_semi",
        )

    def _loose_files(
        self, feed: str, reader: DataFrameReader | DataStreamReader
    ) -> list[DataFrame]:
        folder, to_rows = _RAW_FILE_SOURCES.get(feed, (None, None))
        if folder is None or not (self.root / folder).exists():
            return []
        return [to_rows(files.read_files(reader, (self.root / folder).uri))]

    def _packed_files(self, feed: str) -> list[DataFrame]:
        parquet_location = self.root / f"{feed}.parquet"
        return (
            [self.spark.read.schema(FEED_SCHEMAS[feed]).parquet(parquet_location.uri)]
            if parquet_location.exists()
            else []
        )

    def _stores(self, feed: str) -> list[DocumentStore]:
        return [
            DocumentStore(root, feed)
            for root in self._store_roots
            if (root / STORE_FOLDER / feed).exists()
        ]
