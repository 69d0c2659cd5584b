"""Helpers for adding result columns to a DataFrame without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_rows(rows: DataFrame, **inputs: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct so they cannot collide with an operator's columns, and add ``inputs``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in inputs.items())
    )


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``results``, replacing any columns with the same names."""
    passthrough_names = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    )
    columns = {name: F.col("row")[name] for name in passthrough_names} | results
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive column in a generator so Spark does not inline its expression into a downstream filter."""
    return F.explode(F.array(column))


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Evaluate an expensive struct once and add its fields as columns."""
    packed_df = pack_rows(rows, result=evaluate_once(struct_column))
    return unpack_rows(
        packed_df,
        **{
            name: F.col("result")[name]
            for name in packed_df.schema["result"].dataType.names
        }
    )
