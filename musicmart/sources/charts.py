"""Extract chart records from the lines of regional chart files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musicmart.functions import paths, values
from musicmart.operators.frames import select_once
from musicmart.operators.validation import get_valid_rows
from musicmart.schemas import TRACK_CHART

# Maps chart table columns to source columns where the names differ.
_SOURCE_COLUMN_NAMES = {
    "now_rank": "chart_rank",
    "total_days_on_chart": "days_on_chart",
    "stream_count": "streams",
}


def is_chart_file() -> Column:
    """Check whether a line comes from a completed download (a ``.csv`` file)."""
    return F.endswith("file_path", F.lit(".csv"))


def parse_folder_date() -> Column:
    """Parse the file's parent folder name as a date, returning null if it is invalid."""
    return values.to_date(paths.folder_name(F.col("file_path")))


def with_chart_fields(lines_df: DataFrame) -> DataFrame:
    """Add the chart table's columns as strings, deriving region and date from the file path."""
    path = F.col("file_path")
    return lines_df.withColumns(
        {
            "track_id": paths.uri_id(F.col("uri")),
            "region": paths.chart_region(path),
            "chart_date": paths.folder_name(path),
            **{name: F.col(source) for name, source in _SOURCE_COLUMN_NAMES.items()},
        }
    )


def extract_chart_records(lines_df: DataFrame) -> DataFrame:
    """Return unvalidated records from completed downloads that have a region and a date, adding ``run_date``."""
    records_df = with_chart_fields(lines_df.filter(is_chart_file()))
    dated_df = select_once(
        records_df, records_df.columns, {"run_date": parse_folder_date()}
    )
    return dated_df.filter("run_date IS NOT NULL AND region != ''")


def get_valid_chart_rows(lines_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return valid chart rows cast to the table schema, including duplicates."""
    return get_valid_rows(
        with_chart_fields(lines_df.filter(is_chart_file())), TRACK_CHART, carry
    )
