"""General-purpose DataFrame helpers."""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musicmart.session import parallelism

LARGEST_BROADCAST_BYTES = 32 << 20


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as job counts, as a local relation with a known size and no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def full_outer_join_all(key: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames in a single shuffle. Each must have at most one row per key."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    values = (
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in key
    )
    return unioned.groupBy(*key).agg(*values)


def select_once(
    rows: DataFrame, carry: Iterable[str], expressions: dict[str, Column]
) -> DataFrame:
    """Select the ``carry`` columns plus expensive ``expressions``, evaluating each only once per row.

    Predicate pushdown inlines a projection's expressions into the filter, so a document would be parsed again for every
    condition on it. Spark does not push a filter below the generator that produced its column.
    """
    values = F.struct(*(value.alias(name) for name, value in expressions.items()))
    return rows.select(*carry, F.inline(F.array(values)))


def reusable_distinct(rows: DataFrame) -> DataFrame:
    """Deduplicate rows with a shuffle that every branch of the query can reuse.

    The optimizer removes a plain ``distinct`` from branches that do not need it. This prevents exchange reuse, so each
    of them scans and parses the input again. Filtering on a count keeps the aggregation in every branch.
    """
    return rows.groupBy(*rows.columns).count().where("count > 0").drop("count")


def repartition_evenly(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition before a compute-heavy step, where Spark would otherwise coalesce partitions by input size."""
    return rows.repartition(parallelism(rows.sparkSession), *partition_cols)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it is small enough; otherwise leave it to a shuffle join.

    Adaptive execution would also detect this, but only after it has started shuffling the large side of the join.
    """
    size_bytes = (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    )
    return F.broadcast(df) if size_bytes <= LARGEST_BROADCAST_BYTES else df


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all ``rows`` as a scalar subquery, avoiding a join or a single-partition window."""
    return rows.agg(aggregate).scalar()


def anti_join(
    rows: DataFrame, known: DataFrame, nullable: Collection[str] = ()
) -> DataFrame:
    """Return the ``rows`` not in ``known``, matching on common columns. ``nullable`` columns use null-safe equality."""
    join_keys = (name for name in rows.columns if name in known.columns)
    condition = " AND ".join(
        f"fresh.{name} {'<=>' if name in nullable else '='} known.{name}"
        for name in join_keys
    )
    return rows.alias("fresh").join(
        known.alias("known"), F.expr(condition), "left_anti"
    )
