"""Streaming jobs that consume chart files."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musicmart.operators.frames import anti_join
from musicmart.plans import measures
from musicmart.schemas import TRACK_CHART
from musicmart.sources import charts
from musicmart.sources.feeds import FeedReader
from musicmart.sources.tables import TableReader
from musicmart.storage.location import Location
from musicmart.storage.scratch import checkpoint, resolve_output_folder
from musicmart.storage.table import KeyedTable, Table
from musicmart.storage.warehouse import Warehouse
from musicmart.streaming.runner import BYTES_PER_BATCH, process_available_batches


def stream_chart_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Append valid rows from incoming chart files to the warehouse chart table, skipping rows that already exist."""
    root = resolve_output_folder(spark, output_dir)
    warehouse = Warehouse(root)
    table = warehouse.table(TRACK_CHART)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        chart_df, dates = _prepare_batch_with_overlap_dates(batch_df, table)
        warehouse.add_unseen(TRACK_CHART, chart_df, dates)

    process_available_batches(
        _read_chart_stream(FeedReader(spark, input_dir), bytes_per_batch),
        root,
        "chart_ingest",
        merge_batch,
    )
    return table.read().select(*TRACK_CHART.columns)


def stream_new_tracks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain a fetch queue of charted tracks that have no stored document, recording when each was first seen."""
    feeds = FeedReader(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)
    schema = "track_id string, first_landed_at timestamp_ntz, first_chart_date date"
    queue = KeyedTable(root / "live/fetch_queue", schema, ["track_id"])

    def aggregate_first_seen(df: DataFrame) -> DataFrame:
        return df.groupBy("track_id").agg(
            *(F.min(name).alias(name) for name in queue.columns[1:])
        )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        stored_ids_df = feeds.stored_ids("track_docs", "track_id")
        queue.upsert(
            aggregate_first_seen(batch_df).join(stored_ids_df, "track_id", "left_anti"),
            aggregate_first_seen,
        )

    records_df = charts.extract_chart_records(
        feeds.stream("chart_rows", bytes_per_batch)
    ).filter("track_id != ''")
    process_available_batches(
        records_df.select("track_id", "landed_at", "run_date").toDF(*queue.columns),
        root,
        "new_tracks",
        merge_batch,
    )
    return queue.read()


def stream_region_week_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain weekly stream and chart entry totals per region. Late files are attributed to their chart week."""

    def to_region_week_increments(chart_df: DataFrame) -> DataFrame:
        return chart_df.select(
            "region",
            measures.chart_week(),
            F.col("stream_count").alias("total_streams"),
            F.lit(1).cast("bigint").alias("entry_count"),
        )

    totals = RunningTotals(
        resolve_output_folder(spark, output_dir),
        "region_week_totals",
        "region string, week_start date, total_streams bigint, entry_count bigint",
        {"total_streams": F.sum, "entry_count": F.sum},
    )
    return totals.follow(
        _read_chart_stream(FeedReader(spark, input_dir), bytes_per_batch),
        to_region_week_increments,
    )


def stream_artist_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain total streams per artist. Each chart row is attributed to the artists credited at ingestion time."""
    tables = TableReader(spark, input_dir)

    def to_artist_increments(chart_df: DataFrame) -> DataFrame:
        track_totals_df = chart_df.groupBy("track_id").agg(
            F.sum("stream_count").alias("total_streams"),
            F.max("chart_date").alias("last_chart_date"),
        )
        return track_totals_df.join(tables.track_artist, "track_id")

    totals = RunningTotals(
        resolve_output_folder(spark, output_dir),
        "artist_totals",
        "artist_id string, total_streams bigint, last_chart_date date",
        {"total_streams": F.sum, "last_chart_date": F.max},
    )
    return totals.follow(
        _read_chart_stream(tables.feeds, bytes_per_batch), to_artist_increments
    )


class RunningTotals:
    """Incremental aggregates that count each distinct chart row exactly once.

    A date-partitioned ledger records the batch in which each row first appeared, so duplicates are dropped however late
    they arrive. Each total stores its last applied batch id, so a batch replayed after a failure is not double-counted.
    """

    def __init__(
        self,
        root: Location,
        name: str,
        schema: str,
        aggregates: dict[str, Callable[[str], Column]],
    ):
        self.root, self.name = root, name
        self.aggregates = {**aggregates, "batch_id": F.max}
        self.key = [
            column
            for column in StructType.fromDDL(schema).names
            if column not in aggregates
        ]
        self.totals = KeyedTable(
            root / "live" / name, f"{schema}, batch_id bigint", self.key
        )
        self.ledger = Table(
            root / "control/counted_lines" / name,
            f"{TRACK_CHART.schema}, batch_id bigint",
            partition_by="chart_date",
        )

    def follow(
        self, stream_df: DataFrame, to_increments: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Process all available chart rows and return the totals. ``to_increments`` maps rows to aggregate inputs."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_id_col = F.lit(batch_id).cast("bigint")
            new_rows_df = self._uncounted(batch_df, batch_id_col)
            increments_df = self._combine(
                to_increments(new_rows_df).withColumn("batch_id", batch_id_col)
            )
            already_applied_df = self.totals.read().filter(
                F.col("batch_id") == batch_id_col
            )
            self.totals.upsert(
                increments_df.join(already_applied_df, self.key, "left_anti"),
                self._combine,
            )

        process_available_batches(stream_df, self.root, self.name, merge_batch)
        return self.totals.read().drop("batch_id")

    def _uncounted(self, batch_df: DataFrame, batch_id_col: Column) -> DataFrame:
        chart_df, dates = _prepare_batch_with_overlap_dates(batch_df, self.ledger)
        processed_df = self.ledger.read(dates).filter(F.col("batch_id") < batch_id_col)
        return self.ledger.append(
            anti_join(chart_df.distinct(), processed_df).withColumn(
                "batch_id", batch_id_col
            )
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_fn(name).alias(name) for name, agg_fn in self.aggregates.items()
        )
        return df.groupBy(*self.key).agg(*agg_exprs)


def _read_chart_stream(feeds: FeedReader, bytes_per_batch: int) -> DataFrame:
    return charts.get_valid_chart_rows(feeds.stream("chart_rows", bytes_per_batch))


def _prepare_batch_with_overlap_dates(
    batch_df: DataFrame, table: Table
) -> tuple[DataFrame, list[date]]:
    """Return the batch, checkpointed if needed to avoid reparsing, and the dates on which it may overlap ``table``."""
    if not table.exists():
        return batch_df, []
    chart_df = checkpoint(batch_df)
    return chart_df, table.partitions_of(chart_df)
