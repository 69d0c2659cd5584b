"""Tables stored as folders of plain Parquet or CSV files, with support for idempotent writes.

A table supports one writer at a time. A ``NAME.table.json`` sidecar file next to its folder stores the schema, the last
surrogate id, the bucket and batch counts, and whether the write completed. A folder without this file is not managed by
this library and is never written to.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musicmart.operators.frames import broadcast_if_small, create_local_df
from musicmart.operators.numbering import number_rows
from musicmart.session import parallelism
from musicmart.storage.location import Location, ManagedFolder
from musicmart.storage.scratch import checkpoint

ID = "id"
BUCKET = "bucket"
PROPERTIES_SUFFIX = ".table.json"
_PENDING = "_pending"
_CHANGES = "_log/changes"


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: dict[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
# Use doubled quotes, no separate escape character and no trimming, so that any text round-trips unchanged.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


class Table:
    """A table with a declared schema, optionally partitioned by one date column.

    A ``numbered`` table assigns incoming rows a surrogate ``id``, continuing from the last one assigned.
    ``sort_by`` sets the id and storage order, which makes ids reproducible across rebuilds and enables file skipping.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        *,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        numbered: bool = False,
        file_format: FileFormat = PARQUET,
    ):
        self.location = location
        self.schema = f"{ID} bigint, {schema}" if numbered else schema
        self.columns = StructType.fromDDL(self.schema).names
        self.stored_schema = self.schema
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.numbered = numbered
        self.file_format = file_format
        self._properties_file = Location(
            location.spark, location.uri + PROPERTIES_SUFFIX
        )

    def exists(self) -> bool:
        return self._properties() is not None

    def create_if_missing(self) -> None:
        if not self.location.exists():
            self._properties_file.write_json(self._new_properties())
            self.location.make_folder()
        elif not self.exists():
            self.replace(create_local_df(self.location.spark, [], self.schema))

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Return an empty DataFrame if it was never written."""
        properties = self._properties()
        if properties is None:
            return create_local_df(self.location.spark, [], self.schema)
        df = self._load()
        if pending := properties.get("pending"):
            df = df.filter(~self._in_partitions(pending["partitions"])).unionByName(
                self._pending_rows(pending)
            )
        if partitions is not None:
            df = df.filter(self._in_partitions(partitions))
        return df.select(*self.columns)

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values of ``df``: at most one per calendar day or bucket."""
        return [
            row[0]
            for row in self._with_partition(df)
            .select(self.partition_by)
            .distinct()
            .collect()
        ]

    def written_partitions(self, partitions: Collection) -> list:
        """Return the subset of ``partitions`` whose folders already exist."""
        return (
            [value for value in partitions if self._folder_of(value).exists()]
            if self.exists()
            else []
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not read from this table."""
        if self.location.exists() and not self._properties_file.exists():
            raise FileExistsError(
                f"{self.location.uri} was not written by this library and is left as it is."
            )
        properties = self._new_properties()
        df = self._clustered(df)
        if self._needs_ids(df):
            df, properties["last_id"] = number_rows(df, ID)
        self._properties_file.write_json({**properties, "complete": False})
        self._write(df, "overwrite")
        self._properties_file.write_json(properties)

    def replace_partitions(self, df: DataFrame, also: Collection = ()) -> None:
        """Overwrite the partitions in ``df`` and truncate any others in ``also``. ``df`` must not read this table."""
        self._prepare_write()
        df = self._numbered(self._clustered(df))
        self._write(df, "overwrite", "dynamic")
        self._empty_unfilled(also, df)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df``, which may read from this table, and return the rows as written."""
        self._prepare_write()
        df = self._clustered(df)
        df = self._with_new_ids(df) if self._needs_ids(df) else checkpoint(df)
        self._add(df)
        return df.select(*self.columns)

    def rewrite_partitions(
        self, partitions: Collection, df: DataFrame, **properties
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may read from this table.

        Spark overwrites partitions with a delete followed by a rename, so a failure in between would lose data. The
        new rows are therefore staged first. Readers use the staged copy until the overwrite completes, and the next
        write finishes an interrupted overwrite. Any ``properties`` are committed atomically with the data.
        """
        if not self.exists():
            self.replace(df)
            return
        self._finish_rewrite()
        if partitions:
            pending_folder = ManagedFolder(self.location / _PENDING, "rows")
            self._stored_columns(self._with_partition(df)).write.parquet(
                pending_folder.location.uri
            )
            self._set_properties(
                pending={
                    "partitions": list(map(str, partitions)),
                    "rows": pending_folder.name,
                },
                **properties,
            )
            self._finish_rewrite()
            pending_folder.remove()

    def _with_new_ids(self, df: DataFrame) -> DataFrame:
        """Reserve and assign the next surrogate ids. A failure may leave gaps, but ids are never reused."""
        self.create_if_missing()
        last_id = self._properties()["last_id"]
        df, row_count = number_rows(df, ID, after=last_id)
        self._set_properties(last_id=last_id + row_count)
        return df

    def _prepare_write(self) -> None:
        self.create_if_missing()
        self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        if pending := self._properties().get("pending"):
            df = self._pending_rows(pending)
            # Recluster: each write task sorts by partition, and one split of the compressed copy may hold millions of rows.
            self._write(self._clustered(df), "overwrite", "dynamic")
            self._empty_unfilled(pending["partitions"], df)
            self._set_properties(pending=None)

    def _empty_unfilled(self, partitions: Collection, df: DataFrame) -> None:
        populated_partitions = self.partitions_of(df) if partitions else []
        for partition in set(map(str, partitions)) - set(
            map(str, populated_partitions)
        ):
            empty_writer = (
                df.drop(self.partition_by)
                .limit(0)
                .write.options(**self.file_format.options)
            )
            empty_writer.save(
                self._folder_of(partition).uri, self.file_format.name, "overwrite"
            )

    def _add(self, df: DataFrame) -> None:
        self._write(df, "append")

    def _folder_of(self, partition) -> Location:
        return self.location / f"{self.partition_by}={partition}"

    def _load(self) -> DataFrame:
        reader = self.location.spark.read.schema(self.stored_schema).options(
            **self.file_format.options
        )
        return reader.load(self.location.uri, self.file_format.name)

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str = "static") -> None:
        writer = self._stored_columns(df).write.options(
            partitionOverwriteMode=overwrite_mode
        )
        writer.save(
            self.location.uri,
            self.file_format.name,
            mode,
            self.partition_by,
            **self.file_format.options,
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by ``sort_by`` or by partition. Spark splits large partitions to keep file sizes even."""
        if self.sort_by:
            return self._with_partition(df).orderBy(*self.sort_by)
        if self.partition_by is None:
            return df
        return self._with_partition(df).hint("rebalance", self.partition_by)

    def _in_partitions(self, partitions: Collection) -> Column:
        partition_values = F.split(F.lit(",".join(map(str, partitions))), ",")
        return F.array_contains(
            partition_values, F.col(self.partition_by).cast("string")
        )

    def _pending_rows(self, pending: dict) -> DataFrame:
        pending_location = self.location / _PENDING / pending["rows"]
        return self.location.spark.read.schema(self.stored_schema).parquet(
            pending_location.uri
        )

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self.stored_schema)
        return df.select(*schema.names).to(schema)

    def _needs_ids(self, df: DataFrame) -> bool:
        return self.numbered and ID not in df.columns

    def _numbered(self, df: DataFrame) -> DataFrame:
        return self._with_new_ids(df) if self._needs_ids(df) else df

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df

    def _properties(self) -> dict | None:
        """Return the table properties, or None if the table is missing or only partially written."""
        properties = self._properties_file.read_json()
        return (
            properties
            if properties and properties["complete"] and self.location.exists()
            else None
        )

    def _new_properties(self) -> dict:
        return {"schema": self.schema, "last_id": 0, "complete": True}

    def _set_properties(self, **updates) -> None:
        self._properties_file.write_json({**self._properties(), **updates})


class KeyedTable(Table):
    """A merge-on-read table that replaces rows by key. Write cost scales with the change size, not the table size.

    Each change is logged as a separate batch containing the new rows and a tombstone for each replaced key. Readers
    merge the batches with the base data until :meth:`compact` runs. External tools see the last compacted state.

    The base data is partitioned by a hash of the key. The bucket count is fixed on the first write and defaults to the
    session's parallelism. A table with ``sort_by`` has a single bucket, range-partitioned across its files.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        key: Sequence[str],
        *,
        buckets: int | None = None,
        **options,
    ):
        super().__init__(location, schema, partition_by=BUCKET, **options)
        self.stored_schema = f"{self.schema}, {BUCKET} int"
        self.key = list(key)
        properties = self._properties() or {}
        self.buckets = (
            1
            if self.sort_by
            else properties.get("buckets") or buckets or parallelism(location.spark)
        )

    @staticmethod
    def open(location: Location) -> "KeyedTable | None":
        """Open a keyed table from its stored properties, or return None if ``location`` is not a keyed table."""
        properties = (
            Location(location.spark, location.uri + PROPERTIES_SUFFIX).read_json() or {}
        )
        if "key" not in properties:
            return None
        file_format = CSV if properties["format"] == CSV.name else PARQUET
        return KeyedTable(
            location,
            properties["schema"],
            properties["key"],
            sort_by=properties["sort_by"],
            file_format=file_format,
        )

    @property
    def batches(self) -> int:
        """The number of batches since the last compaction. A batch is committed only once this count includes it."""
        return (self._properties() or {}).get("batches", 0)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        base_df = super().read(partitions)
        if not self.batches:
            return base_df
        changes_df = (
            self._changes()
            if partitions is None
            else self._changes().filter(self._in_partitions(partitions))
        )
        tombstones_df = (
            changes_df.filter("_marker")
            .groupBy(*self.key)
            .agg(F.max("batch").alias("_replaced_in"))
        )
        return (
            base_df.withColumn("batch", F.lit(0))
            .unionByName(
                changes_df.filter("_marker IS NULL").select(*self.columns, "batch")
            )
            .join(broadcast_if_small(tombstones_df), self.key, "left")
            .filter("batch >= coalesce(_replaced_in, 0)")
            .select(*self.columns)
        )

    def compact(self) -> None:
        """Merge the logged batches into the affected buckets."""
        if self.batches:
            affected_buckets = self.partitions_of(self._changes())
            self.rewrite_partitions(
                affected_buckets, self.read(affected_buckets), batches=0
            )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows matching the given keys."""
        keys_df = keys_df.select(*self.key)
        df = self.read(self.partitions_of(keys_df) if self.buckets > 1 else None)
        return df.join(broadcast_if_small(keys_df), self.key, "left_semi")

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows matching ``keys_df`` with ``df``. Keys with no rows in ``df`` are deleted.

        In a numbered table, rows without an id are assigned the next ids, which are only reserved if the batch commits.
        """
        if not (self.exists() and self._holds_files()):
            self.replace(df.drop(ID) if self.numbered else df)
            return
        self._finish_rewrite()
        last_id = self._properties()["last_id"]
        if self.numbered:
            df = df.withColumn(ID, F.lit(None)) if self._needs_ids(df) else df
            new_df, row_count = number_rows(df.filter(F.isnull(ID)), ID, after=last_id)
            df = df.filter(F.isnotnull(ID)).unionByName(new_df)
            last_id = last_id + row_count
        tombstones_df = keys_df.select(*self.key, F.lit(True).alias("_marker"))
        self._log(
            df.select(*self.columns).unionByName(
                tombstones_df, allowMissingColumns=True
            ),
            last_id=last_id,
        )

    def replace_unless_newer(
        self, df: DataFrame, version_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert ``df`` (one row per key), skipping keys with a newer stored version, and return the written rows.

        The result retains any extra columns in ``df``. It also includes replayed rows, so a restarted job can rerun
        the downstream steps that depend on them.
        """
        df = checkpoint(df)
        if self.exists():
            stored_versions_df = self.lookup(df).select(
                *self.key, F.struct(*version_columns).alias("_stored")
            )
            is_current = F.isnull("_stored") | (
                F.struct(*version_columns) >= F.col("_stored")
            )
            df = checkpoint(
                df.join(stored_versions_df, self.key, "left")
                .filter(is_current)
                .select(*df.columns)
            )
        self.replace_keys(df, df.select(*self.columns))
        return df

    def upsert(
        self, changes_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``changes_df`` into the table. ``merge_fn`` reduces rows with the table's schema to one per key."""
        changes_df = merge_fn(changes_df.select(*self.columns))
        if not self.exists():
            self.replace(changes_df)
            return
        changes_df = checkpoint(changes_df)
        self.replace_keys(
            changes_df, merge_fn(self.lookup(changes_df).unionByName(changes_df))
        )

    def _add(self, df: DataFrame) -> None:
        if self.batches:
            self._log(df.withColumn("_marker", F.lit(None)))
        else:
            super()._add(df)

    def _log(self, changes_df: DataFrame, **properties) -> None:
        batch_number = self.batches + 1
        batch_table = self._log_table(
            f"{_CHANGES}/batch={batch_number}", "_marker boolean"
        )
        batch_table._write(
            self._with_partition(changes_df).hint("rebalance"), "overwrite"
        )
        if not batch_table._load().isEmpty():
            self._set_properties(batches=batch_number, **properties)

    def _holds_files(self) -> bool:
        return bool(
            self.batches
            or self._properties().get("pending")
            or self._load().inputFiles()
        )

    def _changes(self) -> DataFrame:
        return (
            self._log_table(_CHANGES, "_marker boolean, batch int")
            ._load()
            .filter(F.col("batch") <= self.batches)
        )

    def _log_table(self, folder: str, extra_columns_ddl: str) -> Table:
        return Table(
            self.location / folder,
            f"{self.stored_schema}, {extra_columns_ddl}",
            file_format=self.file_format,
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        bucket = (
            F.pmod(F.xxhash64(*self.key), F.lit(self.buckets))
            if self.buckets > 1
            else F.lit(0)
        )
        return df.withColumn(BUCKET, bucket.cast("int"))

    def _new_properties(self) -> dict:
        layout = {
            "key": self.key,
            "sort_by": list(self.sort_by),
            "format": self.file_format.name,
        }
        return {
            **super()._new_properties(),
            **layout,
            "buckets": self.buckets,
            "batches": 0,
        }
