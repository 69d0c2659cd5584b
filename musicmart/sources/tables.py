"""DataFrame access to the eight warehouse tables for reporting."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart import schemas
from musicmart.operators.frames import reusable_distinct
from musicmart.operators.validation import get_valid_rows
from musicmart.schemas import TableSpec
from musicmart.sources import charts, documents
from musicmart.sources.feeds import FeedReader
from musicmart.storage.warehouse import Warehouse


def flatten(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Flatten a table's raw feed into string records, each with its ``file_path`` and ``run_date``."""
    if spec is schemas.TRACK_CHART:
        return charts.extract_chart_records(raw_df)
    if spec is schemas.TRACK_ARTIST:
        return documents.extract_track_artist_records(raw_df)
    if spec is schemas.TAGS:
        return documents.extract_tag_records(raw_df)
    if spec is schemas.REVIEWS:
        return documents.extract_review_records(
            documents.get_latest_review_lists(raw_df)
        )
    return documents.extract_entity_records(raw_df, spec)


def extract_valid_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract valid, typed rows from a table's raw feed without deduplicating."""
    return (
        charts.get_valid_chart_rows(raw_df)
        if spec is schemas.TRACK_CHART
        else get_valid_rows(flatten(raw_df, spec), spec)
    )


def _table_property(spec: TableSpec) -> property:
    return property(lambda reader: reader.rows(spec))


class TableReader:
    """Reads the tables in a folder, excluding surrogate ids.

    Loaded tables are read from the folder's warehouse. All others are derived from its raw feeds at query time, so
    reports can run before the first load.
    """

    track = _table_property(schemas.TRACK)
    album = _table_property(schemas.ALBUM)
    artist = _table_property(schemas.ARTIST)
    track_artist = _table_property(schemas.TRACK_ARTIST)
    track_chart = _table_property(schemas.TRACK_CHART)
    information = _table_property(schemas.INFORMATION)
    tags = _table_property(schemas.TAGS)
    reviews = _table_property(schemas.REVIEWS)

    def __init__(self, spark: SparkSession, folder: str):
        self.feeds = FeedReader(spark, folder)
        self._warehouse = Warehouse(self.feeds.root)
        self._opened: dict[TableSpec, DataFrame] = {}

    def rows(self, spec: TableSpec) -> DataFrame:
        if spec not in self._opened:
            df = self.with_repeats(spec)
            self._opened[spec] = df if self.is_loaded(spec) else reusable_distinct(df)
        return self._opened[spec]

    def with_repeats(self, spec: TableSpec) -> DataFrame:
        """Read a table without deduplicating. Avoids a shuffle when duplicates cannot affect the result."""
        if self.is_loaded(spec):
            return self._warehouse.table(spec).read().select(*spec.columns)
        return extract_valid_rows(self.feeds.read(spec.feed), spec)

    def is_loaded(self, spec: TableSpec) -> bool:
        return self._warehouse.table(spec).exists()

    @property
    def chart_with_repeats(self) -> DataFrame:
        return self.with_repeats(schemas.TRACK_CHART)

    def chart_between(
        self, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        """Return chart rows in an inclusive date range, skipping files outside it. Either bound may be None."""
        if start_date is None and end_date is None:
            return self.track_chart
        start_date, end_date = start_date or date.min, end_date or date.max
        if self.is_loaded(schemas.TRACK_CHART):
            return self.track_chart.filter(
                F.col("chart_date").between(start_date, end_date)
            )
        dates = [day for day in self.feeds.chart_dates if start_date <= day <= end_date]
        return reusable_distinct(
            charts.get_valid_chart_rows(self.feeds.read("chart_rows", dates))
        )

    def create_views(self, specs: Iterable[TableSpec] = schemas.ALL_TABLES) -> None:
        """Register the tables as temporary views. Loaded tables also expose their surrogate ``id``."""
        for spec in specs:
            df = (
                self._warehouse.table(spec).read()
                if self.is_loaded(spec)
                else self.rows(spec)
            )
            df.createOrReplaceTempView(spec.name)
