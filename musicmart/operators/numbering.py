"""Assign consecutive row numbers and ranks without moving a table or group into a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musicmart.storage.scratch import checkpoint

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITIONS_PER_PARTITION = 1 << 33


def number_rows(
    df: DataFrame, output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number rows in their current order starting at ``after + 1``, and return them with the row count.

    The input is checkpointed first, so numbering is stable across task retries. Only one count per partition is
    collected; each partition then numbers its own rows from its offset.
    """
    checkpointed = checkpoint(df)
    sizes = dict(checkpointed.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=after + 1,
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"),
        F.spark_partition_id(),
    )
    position = F.monotonically_increasing_id() % _POSITIONS_PER_PARTITION
    return checkpointed.withColumn(output_col, offset + position), sum(sizes.values())


def rank_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Compute the equivalent of ``row_number()`` for groups of any size, and add each row's ``group_size``.

    A range sort splits large groups across partitions. A row's rank is its position in its group within the partition
    plus the group's row count in earlier partitions. Only these per-partition counts pass through a window.
    """
    sorted_df = checkpoint(df.orderBy(*group_by, *order_by)).withColumns(
        {"_piece": F.spark_partition_id(), "_position": F.monotonically_increasing_id()}
    )
    group_window = Window.partitionBy(*group_by)
    offsets = (
        sorted_df.groupBy(*group_by, "_piece")
        .agg(F.count("*").alias("_size"), F.max("_position").alias("_last"))
        .select(
            *group_by,
            "_piece",
            (
                F.sum("_size").over(group_window.orderBy("_piece")) - F.col("_last")
            ).alias("_shift"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    return sorted_df.join(offsets, [*group_by, "_piece"]).select(
        *df.columns,
        (F.col("_position") + F.col("_shift")).alias(output_col),
        "group_size",
    )
