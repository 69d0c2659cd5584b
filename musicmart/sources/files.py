"""Read raw downloaded files into the same schemas as the compacted feed tables."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from musicmart.functions import csv_text
from musicmart.schemas import STAGE_FOLDER

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Maps each feed column to its header name in the chart files.
CHART_HEADERS = {
    "chart_rank": "rank",
    "uri": "uri",
    "artist_names": "artist_names",
    "track_name": "track_name",
    "record_label": "record_label",
    "peak_rank": "peak_rank",
    "previous_rank": "previous_rank",
    "days_on_chart": "days_on_chart",
    "streams": "streams",
}


def read_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Return one row per non-empty file under ``folder``.

    Files are opened only if ``body`` is used. The path comes from Spark's file metadata, so filtering on it prunes
    files from the listing.
    """
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(folder)
    )
    return files.select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "file_path"
        ),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("written_at"),
        F.col("_metadata.file_size").alias("size"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def document_rows(files: DataFrame) -> DataFrame:
    """Return one row per JSON file, using its modification date as ``run_date``."""
    return files.select(
        "file_path", F.col("written_at").cast("date").alias("run_date"), "body"
    )


def stage_rows(files: DataFrame) -> DataFrame:
    """Return one row per staged CSV file, with its path trimmed to start at the staging folder."""
    return files.select(
        F.regexp_extract("file_path", f"(?s)^.*/({STAGE_FOLDER}/.*)", 1).alias(
            "file_path"
        ),
        F.col("written_at").alias("uploaded_at"),
        "body",
    )


def chart_rows(files: DataFrame) -> DataFrame:
    """Parse chart files into one row per data line, resolving columns by name from each file's header.

    Spark's CSV reader would apply one header to all files and misread those with a different column order.
    Extra columns are ignored and missing columns are null.
    """
    metadata_columns = ["file_path", "written_at"]
    records_df = files.select(
        *metadata_columns, csv_text.split_records(F.col("body")).alias("records")
    )
    header = F.transform(csv_text.split_fields(F.get("records", 0)), csv_text.unquote)
    column_indices = F.array(
        *(
            (F.array_position(header, name) - 1).cast("int")
            for name in CHART_HEADERS.values()
        )
    )
    lines_df = (
        records_df.withColumn("places", column_indices)
        .select(
            *metadata_columns,
            "places",
            F.posexplode("records").alias("line_no", "record"),
        )
        .filter("line_no > 0")
        .withColumn("fields", csv_text.split_fields(F.col("record")))
    )
    return lines_df.select(
        "file_path",
        "line_no",
        F.col("written_at").alias("landed_at"),
        *(
            csv_text.field_at(F.col("fields"), F.get("places", i)).alias(name)
            for i, name in enumerate(CHART_HEADERS)
        ),
    )
