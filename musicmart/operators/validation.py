"""Cast string records to a table's schema and separate valid records from invalid ones.

A record has one string column per field of the table, whether it comes from a document, a chart or a staged file.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musicmart.functions import values
from musicmart.operators.frames import select_once
from musicmart.schemas import MISTYPED, Field, TableSpec


@cache
def typed_value(field: Field) -> Column:
    """Cast a field to its declared type, returning null if it is blank or malformed."""
    raw_value = F.col(field.name)
    if field.type == "string":
        return values.blank_to_null(raw_value)
    if field.type == "date":
        return (
            values.to_partial_date(raw_value)
            if field.partial
            else values.to_date(raw_value)
        )
    if field.type == "timestamp_ntz":
        return values.to_minute(raw_value)
    return values.to_integer(raw_value, field.type)


def get_valid_rows(
    records: DataFrame, spec: TableSpec, carry: Sequence[str] = ()
) -> DataFrame:
    """Cast records and keep those in which every required field is present and every non-blank field is valid."""
    all_valid = " AND ".join(map(_is_valid, spec.fields))
    return (
        _cast_fields(records, spec, carry)
        .filter(all_valid)
        .select(*carry, *spec.columns)
    )


def validate_records(
    records: DataFrame,
    spec: TableSpec,
    carry: Sequence[str] = (),
    check_first: Sequence[str] = (),
) -> DataFrame:
    """Cast all records and add ``bad_field``: the name of the first invalid field, or null for a valid record."""
    conditions = {field.name: _is_valid(field) for field in spec.fields}
    check_order = [
        *check_first,
        *(name for name in conditions if name not in check_first),
    ]
    bad_field = F.coalesce(
        *(F.when(F.expr(f"NOT {conditions[name]}"), name) for name in check_order)
    )
    return _cast_fields(records, spec, carry).select(
        *carry, *spec.columns, bad_field.alias("bad_field")
    )


def get_rejected_records(
    records: DataFrame, spec: TableSpec, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the invalid records, with the raw ``record`` as JSON and its first invalid field as ``reason``."""
    validated = validate_records(
        records.withColumn("_record", F.struct(*spec.columns)),
        spec,
        [*carry, "_record"],
    )
    return validated.filter(F.isnotnull("bad_field")).select(
        *carry, F.to_json("_record").alias("record"), F.col("bad_field").alias("reason")
    )


def _cast_fields(
    records: DataFrame, spec: TableSpec, carry: Sequence[str]
) -> DataFrame:
    typed_cols = {field.name: typed_value(field) for field in spec.fields}
    if MISTYPED in records.columns:
        typed_cols = {
            name: F.when(~F.equal_null(MISTYPED, F.lit(name)), value)
            for name, value in typed_cols.items()
        }
    missing_flags = {
        f"_no_{field.name}": F.isnull(values.blank_to_null(F.col(field.name)))
        for field in spec.fields
        if not field.required
    }
    return select_once(records, carry, typed_cols | missing_flags)


def _is_valid(field: Field) -> str:
    """Build the SQL condition that validates ``field`` in the output of :func:`_cast_fields`."""
    has_value = f"{field.name} IS NOT NULL"
    return f"({has_value})" if field.required else f"({has_value} OR _no_{field.name})"
