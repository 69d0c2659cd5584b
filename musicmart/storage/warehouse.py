"""Storage for the eight warehouse tables under a root folder."""

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musicmart.operators.frames import anti_join
from musicmart.operators.skew import assign_salt
from musicmart.schemas import ALL_TABLES, REVIEWS, TRACK_CHART, TableSpec
from musicmart.session import parallelism
from musicmart.storage.location import Location
from musicmart.storage.scratch import checkpoint
from musicmart.storage.table import KeyedTable, Table

# Each date is salted across this fraction of the session's tasks, and each task writes one file for that date.
_TASKS_PER_DATE = 1 / 8


class ChartTable(Table):
    """The chart table, partitioned by date. A single shuffle deduplicates incoming rows and sets the file layout."""

    def __init__(self, location: Location):
        super().__init__(
            location, TRACK_CHART.schema, partition_by="chart_date", numbered=True
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        num_tasks = parallelism(self.location.spark)
        salt = assign_salt(
            F.lit(math.ceil(num_tasks * _TASKS_PER_DATE)), *TRACK_CHART.columns
        )
        shuffled_df = rows.withColumn("_part", salt).repartition(
            num_tasks, "chart_date", "_part"
        )
        return (
            shuffled_df.distinct()
            .drop("_part")
            .sortWithinPartitions("chart_date", "region", "now_rank")
        )


class Warehouse:
    """Parquet tables under ``warehouse/``. Charts are partitioned by date; all others are keyed by entity id."""

    def __init__(self, root: Location):
        self.location = root / "warehouse"

    def table(self, spec: TableSpec) -> ChartTable | KeyedTable:
        location = self.location / spec.name
        if spec is TRACK_CHART:
            return ChartTable(location)
        sort_columns = () if spec is REVIEWS else spec.columns
        return KeyedTable(
            location,
            spec.schema,
            [spec.entity_id],
            sort_by=sort_columns,
            numbered=spec.numbered,
        )

    def rebuild(
        self, spec: TableSpec, rows: DataFrame, keep_repeats: bool = False
    ) -> DataFrame:
        """Create or overwrite a table from deduplicated ``rows``, with ids starting at 1, and return its contents."""
        table = self.table(spec)
        table.replace(rows if keep_repeats or spec is TRACK_CHART else rows.distinct())
        return table.read()

    def add_unseen(
        self,
        spec: TableSpec,
        rows: DataFrame,
        chart_dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Append and return the distinct ``rows`` that are not already in the table. This is idempotent.

        Only existing rows that could match are shuffled: chart rows for ``chart_dates``, which must cover every date in
        ``rows``, or rows with the same entity ids for any other table.
        """
        table = self.table(spec)
        existing_df = table.read(chart_dates if spec is TRACK_CHART else None)
        if spec is not TRACK_CHART:
            rows = rows.distinct()
        if not existing_df.inputFiles():
            return table.append(rows)
        if spec is not TRACK_CHART:
            existing_df = table.lookup(rows.select(spec.entity_id).distinct())
        return table.append(anti_join(rows, existing_df, spec.optional_columns))

    def remove(self, spec: TableSpec, rows: DataFrame) -> None:
        """Delete ``rows`` from a table, rewriting only the affected dates or entities and preserving ids."""
        table, rows = self.table(spec), checkpoint(rows)
        if spec is TRACK_CHART:
            dates = table.partitions_of(rows)
            table.rewrite_partitions(dates, anti_join(table.read(dates), rows))
        else:
            table.replace_keys(
                rows, anti_join(table.lookup(rows), rows, spec.optional_columns)
            )

    def register(self, database: str) -> None:
        """Register the tables in the session catalog for SQL users and dashboards. Call again after each load.

        The catalog reads only the base files, so tables with logged changes are compacted first.
        """
        spark = self.location.spark
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
        for spec in ALL_TABLES:
            table = self.table(spec)
            qualified_name = f"{database}.{spec.name}"
            table.create_if_missing()
            if isinstance(table, KeyedTable):
                table.compact()
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.stored_schema}) "
                f"USING parquet PARTITIONED BY ({table.partition_by}) LOCATION :path",
                {"name": qualified_name, "path": table.location.uri},
            )
            spark.sql(
                "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS",
                {"name": qualified_name},
            )
            spark.catalog.refreshTable(qualified_name)
