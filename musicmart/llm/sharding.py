"""Contiguous, byte-balanced sharding using a global prefix sum. All row processing runs in the JVM."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musicmart.llm.columns import pack_rows, unpack_rows
from musicmart.storage.scratch import checkpoint


def stored_size(text: Column | str = "text") -> Column:
    """Return the text's size in UTF-8 bytes plus one separator byte. A null text counts only the separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame, shard_count: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive zero-based index within the shard.

    Rows are sorted by ``order_by``, the total size is split into ``shard_count`` equal ranges, and each row is assigned
    to the range containing its midpoint. Each shard is therefore within one row's size of its target. A range sort
    distributes the rows, per-partition totals give each partition's byte offset, and each partition computes its own
    running sum. Pass only the columns you need, since all of them are shuffled.

    Nulls in ``order_by`` sort first, ties are broken by size, and duplicate rows each get a slot. Sizes that are null
    or below 1 count as 1. A row larger than the target shard size may leave shards empty, and empty input gives empty
    output. Other columns pass through regardless of name, except that ``shard`` and ``slot`` are overwritten.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard.")
    packed_df = pack_rows(
        df, key=F.struct(*order_by), size=F.greatest(size.cast("long"), F.lit(1))
    )
    sorted_df = checkpoint(packed_df.orderBy("key", "size").drop("key")).withColumns(
        {"part": F.spark_partition_id(), "position": F.monotonically_increasing_id()}
    )
    totals = {
        partition_id: sums
        for partition_id, *sums in sorted_df.groupBy("part")
        .agg(F.sum("size"), F.count("*"))
        .collect()
    }
    num_partitions = max(totals, default=0) + 1
    byte_offsets, row_offsets = (
        list(accumulate(sums, initial=0))
        for sums in zip(
            *(
                totals.get(partition_id, (0, 0))
                for partition_id in range(num_partitions)
            )
        )
    )

    running_window = (
        Window.partitionBy("part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.get(_numbers(byte_offsets), "part") + F.sum("size").over(
        running_window
    )
    twice_midpoint = (2 * end_offset - F.col("size")).cast("decimal(20)")
    sharded_df = sorted_df.repartitionById(num_partitions, "part").select(
        "row",
        F.call_function(
            "div", twice_midpoint * shard_count, F.lit(2 * byte_offsets[-1])
        )
        .cast("int")
        .alias("shard"),
        (
            F.get(_numbers(row_offsets), "part") + F.row_number().over(running_window)
        ).alias("number"),
    )
    first_row_by_shard = dict(
        sharded_df.groupBy("shard").agg(F.min("number")).collect()
    )
    first_row_number = F.get(
        _numbers([first_row_by_shard.get(shard, 0) for shard in range(shard_count)]),
        "shard",
    )
    return unpack_rows(
        sharded_df, shard=F.col("shard"), slot=F.col("number") - first_row_number
    )


def write_shards(docs: DataFrame, path: str, shard_count: int) -> None:
    """Write documents to a new Parquet directory, partitioned as ``path/shard=N`` and sorted by ``doc_id``.

    Shard boundaries are computed from ids and sizes only, so the texts are shuffled just once. Rows with the same id go
    to the same shard, and rows with a null id go to shard 0.
    """
    plan_df = assign_shards(
        docs.select("doc_id", stored_size().alias("size")), shard_count, F.col("size")
    )
    boundaries = (
        plan_df.groupBy("shard")
        .agg(F.min("doc_id").alias("first"))
        .dropna()
        .orderBy("shard")
        .collect()
    )
    boundary_index = search_sorted(
        [boundary.first for boundary in boundaries], F.col("doc_id")
    )
    shard = F.get(
        _numbers([0, *(boundary.shard for boundary in boundaries)]), boundary_index
    )
    docs.withColumn("shard", shard).orderBy("shard", "doc_id").write.partitionBy(
        "shard"
    ).parquet(path)


def search_sorted(sorted_values: Sequence[int], value: Column) -> Column:
    """Binary search the ascending ``sorted_values`` for the number of elements <= ``value``. Return 0 for null."""
    sorted_array = _numbers(sorted_values)
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length() + 1))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _numbers(values: Sequence[int]) -> Column:
    """Build an array that Spark constant-folds into one literal; ``lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
