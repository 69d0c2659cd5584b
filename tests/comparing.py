"""Assertion helpers for comparing Spark results with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from musicmart.crosscheck import build_duckdb_sql
from musicmart.schemas import ALL_TABLES, FEED_SCHEMAS, TableSpec
from musicmart.sources.feeds import FeedReader
from musicmart.sources.tables import extract_valid_rows
from musicmart.storage.location import Location
from musicmart.storage.warehouse import Warehouse


def _connect_duckdb(folder: str):
    connection = duckdb.connect()
    for feed, schema in FEED_SCHEMAS.items():
        path = Path(folder) / f"{feed}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {feed} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        else:
            connection.execute(
                f"CREATE TABLE {feed} ({schema.replace('timestamp_ntz', 'timestamp')})"
            )
    return connection


def run_reference_sql(query_name: str, folder: str) -> pa.Table:
    """Run the named DuckDB reference query against the feeds in ``folder``."""
    with _connect_duckdb(folder) as connection:
        return pa.table(connection.sql(build_duckdb_sql(query_name)))


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result),
        key=lambda row: [
            (v is None, v) for v in row if not isinstance(v, (float, dict))
        ],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, folder: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(query_name, folder)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    assert _spark_type_names(actual) == _spark_type_names(
        expected
    ), f"{_spark_type_names(actual)} are not {_spark_type_names(expected)}"
    assert expected.num_rows > 0, "The input gives this statement nothing to check."
    assert_same_rows(actual, expected)


def read_warehouse_rows(
    spark, folder: str, spec: TableSpec, *columns: str
) -> list[tuple]:
    return collect_sorted_rows(
        Warehouse(Location(spark, folder))
        .table(spec)
        .read()
        .select(*columns or spec.columns)
    )


def assert_warehouse_matches_rebuild(spark, folder: str) -> None:
    """Assert that each warehouse table in ``folder`` matches a full rebuild from that folder's feeds."""
    for spec in ALL_TABLES:
        rebuilt_rows = set(
            collect_sorted_rows(
                extract_valid_rows(FeedReader(spark, folder).read(spec.feed), spec)
            )
        )
        assert read_warehouse_rows(spark, folder, spec) == collect_sorted_rows(
            rebuilt_rows
        ), spec.name


def assert_sequential_ids(df: DataFrame) -> None:
    ids = sorted(row.id for row in df.select("id").collect())
    assert ids == list(
        range(1, len(ids) + 1)
    ), f"The ids have gaps or repeats: {ids[:20]}"


def _spark_type_names(table: pa.Table) -> list[str]:
    return [
        from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
        for arrow_type in table.schema.types
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
