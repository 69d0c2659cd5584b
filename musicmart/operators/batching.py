"""Batch ids for requests, and explode ranges and arrays into rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musicmart.operators.frames import repartition_evenly
from musicmart.operators.numbering import rank_within

NUMBERS_PER_TASK = 100_000
ELEMENTS_PER_SLICE = 500


def batch_ids(
    ids: DataFrame,
    id_col: str,
    num_slices: int,
    batch_size: int,
    group: Sequence[str] = (),
) -> DataFrame:
    """Split distinct ids, in sorted order, into one slice per worker and each slice into comma-separated batches.

    A group of ``n`` ids has slices of size ``ceil(n / num_slices)``. Batching is deterministic, so a failed request can
    be retried. Ids are never collected into a list larger than one batch.
    """
    if num_slices < 1 or batch_size < 1:
        raise ValueError("slices and batch_size must be at least 1.")
    slice_size = f"((group_size + {num_slices:d} - 1) DIV {num_slices:d})"
    return (
        rank_within(ids, group, [id_col], "place")
        .groupBy(
            *group,
            F.expr(f"CAST((place - 1) DIV {slice_size} AS INT) AS slice_no"),
            F.expr(f"((place - 1) % {slice_size}) DIV {batch_size:d} AS batch_no"),
        )
        .agg(
            F.array_join(F.sort_array(F.collect_list(id_col)), ",").alias("ids"),
            F.count("*").cast("int").alias("id_count"),
        )
    )


def explode_range(
    df: DataFrame,
    end_col: str,
    output_col: str,
    numbers_per_task: int = NUMBERS_PER_TASK,
) -> DataFrame:
    """Repeat each row for every integer from 1 to ``end_col`` inclusive. Long ranges are split across tasks."""
    start = F.explode(F.sequence(F.lit(1), end_col, F.lit(numbers_per_task)))
    chunks = repartition_evenly(
        df.filter(F.col(end_col) >= 1).withColumn("_start", start),
        *df.columns,
        "_start",
    )
    stop = F.col("_start") + F.least(
        F.col(end_col) - F.col("_start"), F.lit(numbers_per_task - 1)
    )
    return chunks.select(
        *df.columns, F.explode(F.sequence("_start", stop)).alias(output_col)
    )


def explode_evenly(
    df: DataFrame, key: str, array_col: str, output_col: str, skip: int = 0
) -> DataFrame:
    """Explode ``array_col`` after its first ``skip`` elements, distributing long arrays across tasks.

    ``key`` identifies each row. Arrays are shuffled in slices, which is much cheaper than shuffling single elements.
    """
    starts = F.sequence(
        F.lit(skip + 1),
        F.greatest(F.size(array_col), F.lit(skip + 1)),
        F.lit(ELEMENTS_PER_SLICE),
    )
    other_cols = [column for column in df.columns if column != array_col]
    slices = df.withColumn("_start", F.explode(starts)).select(
        *other_cols,
        "_start",
        F.slice(array_col, "_start", ELEMENTS_PER_SLICE).alias("_slice"),
    )
    return repartition_evenly(slices, key, "_start").select(
        *other_cols, F.explode("_slice").alias(output_col)
    )
