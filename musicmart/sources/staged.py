"""Read staged CSV history, mapping columns by position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musicmart.functions import csv_text
from musicmart.operators.batching import explode_evenly
from musicmart.schemas import STAGE_FOLDER, TableSpec
from musicmart.sources.feeds import FeedReader
from musicmart.sources.files import read_files
from musicmart.storage.stage import get_staging_table


def read_staged_records(feeds: FeedReader, spec: TableSpec) -> DataFrame:
    """Read a table's string records for all dates from uploaded files and this library's staging table.

    Header rows are skipped without being checked. Extra fields are ignored, and missing or empty fields are null.
    """
    files_df = _read_uploaded_files(feeds, spec).select(
        "file_path", csv_text.split_records(F.col("body")).alias("lines")
    )
    lines_df = explode_evenly(files_df, "file_path", "lines", "line", skip=1)
    fields_df = lines_df.select(csv_text.split_fields(F.col("line")).alias("fields"))
    records_df = fields_df.select(
        *(
            csv_text.field_at(F.col("fields"), i).alias(name)
            for i, name in enumerate(spec.columns)
        )
    )
    staging_table = get_staging_table(feeds.root, spec)
    return (
        records_df.unionByName(
            staging_table.read().drop("run_date"), allowMissingColumns=True
        )
        if staging_table.exists()
        else records_df
    )


def get_staged_paths(feeds: FeedReader, spec: TableSpec) -> DataFrame:
    """Return the ``file_path`` of every file read by :func:`read_staged_records`."""
    uploaded_df = _read_uploaded_files(feeds, spec).select("file_path")
    staging_table = get_staging_table(feeds.root, spec)
    if not staging_table.exists():
        return uploaded_df
    return uploaded_df.unionByName(
        read_files(feeds.spark.read, staging_table.location.uri).select("file_path")
    )


def _read_uploaded_files(feeds: FeedReader, spec: TableSpec) -> DataFrame:
    files_df = feeds.read("stage_files")
    return files_df.filter(
        F.startswith("file_path", F.lit(f"{STAGE_FOLDER}/{spec.name}/"))
    )
