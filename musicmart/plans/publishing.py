"""Column profiling and spreadsheet-compatible CSV export for warehouse tables."""

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.functions import csv_text
from musicmart.functions.dates import format_minute
from musicmart.operators.frames import union_all
from musicmart.plans.loads import load_missing_tables
from musicmart.schemas import ALL_TABLES, TRACK_CHART, TableSpec
from musicmart.session import run_concurrently
from musicmart.sources.feeds import FeedReader
from musicmart.sources.files import read_files
from musicmart.sources.tables import TableReader
from musicmart.storage.scratch import resolve_output_folder
from musicmart.storage.table import CSV, Table
from musicmart.storage.warehouse import Warehouse

BYTE_ORDER_MARK = "\ufeff"


def profile_warehouse(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return row, null and distinct counts for every warehouse column, with its min and max as strings.

    Missing tables are loaded first. All eight are also registered as SQL views in the session, with their stored ids.
    """
    root = resolve_output_folder(spark, output_dir)
    load_missing_tables(FeedReader(spark, input_dir, store=root), root)
    TableReader(spark, root.uri).create_views()

    def profile_table(spec: TableSpec) -> DataFrame:
        df = Warehouse(root).table(spec).read()
        column_stats = (
            F.struct(
                F.lit(spec.name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(name)).alias("null_count"),
                F.count_distinct(name).alias("distinct_count"),
                _cast_to_string(F.min(name), data_type).alias("min_value"),
                _cast_to_string(F.max(name), data_type).alias("max_value"),
            )
            for name, data_type in df.dtypes
        )
        # Separate aggregations scan each column once; a combined one would expand every row for each distinct count.
        return union_all(
            df.agg(stats.alias("figures")).select("figures.*") for stats in column_stats
        )

    return union_all(map(profile_table, ALL_TABLES))


def export_warehouse_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    records_per_file: int = 100_000,
) -> DataFrame:
    """Overwrite ``export/TABLE`` with a CSV export of each table, without surrogate ids, and summarize the files.

    Every file has a header. All except the chart files start with a byte-order mark (BOM) so spreadsheets detect UTF-8.
    The files can be restaged and reloaded without data loss.
    """
    tables = TableReader(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)
    file_format = dataclasses.replace(
        CSV, options=CSV.options | {"maxRecordsPerFile": str(records_per_file)}
    )

    def export_table(spec: TableSpec) -> DataFrame:
        df = tables.rows(spec)
        location = root / "export" / spec.name
        # Spark's CSV writer has no BOM option, so prepend the BOM to the first column name.
        header = [
            spec.entity_id if spec is TRACK_CHART else BYTE_ORDER_MARK + spec.entity_id,
            *spec.columns[1:],
        ]
        formatted_rows = df.select(
            *(_cast_to_string(F.col(name), data_type) for name, data_type in df.dtypes)
        ).toDF(*header)
        Table(location, formatted_rows.schema.toDDL(), file_format=file_format).replace(
            formatted_rows
        )
        return read_files(spark.read, location.uri).select(
            F.lit(spec.name).alias("table_name"), "body"
        )

    return _describe_files(union_all(run_concurrently(spark, export_table, ALL_TABLES)))


def _cast_to_string(value: Column, data_type: str) -> Column:
    return (
        format_minute(value) if data_type == "timestamp_ntz" else value.cast("string")
    )


def _describe_files(files: DataFrame) -> DataFrame:
    records = files.select(
        "table_name",
        F.col("body").startswith(BYTE_ORDER_MARK).alias("has_mark"),
        csv_text.split_records(F.col("body")).alias("records"),
    ).select(
        "table_name", "has_mark", F.posexplode("records").alias("line_no", "record")
    )
    values = F.array_join(
        F.transform(csv_text.split_fields(F.col("record")), csv_text.unquote), ""
    )
    is_header = F.col("line_no") == 0
    return records.groupBy("table_name").agg(
        F.array_max(F.collect_set(F.when(is_header, F.col("record")))).alias("header"),
        F.bool_and("has_mark").alias("has_mark"),
        F.count_if(~is_header).alias("record_count"),
        F.sum(F.when(is_header, 0).otherwise(F.octet_length(values))).alias(
            "value_bytes"
        ),
    )
