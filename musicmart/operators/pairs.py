"""Block-partitioned many-to-many joins, for results that require every pair within a group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musicmart.operators.frames import (
    broadcast_if_small,
    full_outer_join_all,
    repartition_evenly,
)
from musicmart.operators.skew import explode_salts, assign_salt, salt_count
from musicmart.storage.scratch import checkpoint

MEMBERS_PER_BLOCK = 1_000


def generate_member_pairs(
    df: DataFrame, key: str, member_col: str, block_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return every pair of members within a group as ``lesser`` and ``greater``, with the group's other columns.

    ``df`` must have one row per group ``key`` and member. Large groups are split into blocks, and each pair of blocks
    gets its own join key to distribute the work. Aggregate the result immediately, so that pairs are combined map-side
    instead of being shuffled individually.
    """
    hot_keys = (
        df.groupBy(key)
        .agg(salt_count(F.count("*"), block_size).alias("_blocks"))
        .filter("_blocks > 1")
    )
    num_blocks = F.coalesce("_blocks", F.lit(1))
    replicated = df.join(hot_keys, key, "left").select(
        *df.columns,
        assign_salt(num_blocks, member_col).alias("_own"),
        explode_salts(num_blocks).alias("_other"),
    )
    join_keys = [key, "_own", "_other"]
    left = repartition_evenly(
        replicated.withColumnRenamed(member_col, "lesser"), *join_keys
    )
    right = replicated.selectExpr(
        key, "_other AS _own", "_own AS _other", f"{member_col} AS greater"
    )
    return left.join(right, join_keys).filter("lesser < greater").drop("_own", "_other")


def join_in_blocks(
    left: DataFrame, right: DataFrame, key: str, block_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    Both sides of a hot key are split into blocks, and each pair of blocks gets its own join key. Spark would not split
    such a key itself, because it detects skew by input size rather than output size.
    """
    sides = {"_left": left, "_right": right}
    counts = (
        df.groupBy(key).agg(salt_count(F.count("*"), block_size).alias(name))
        for name, df in sides.items()
    )
    hot_keys = broadcast_if_small(
        checkpoint(
            full_outer_join_all([key], *counts).filter("_left > 1 OR _right > 1")
        )
    )

    def salt_and_replicate(side: str, other: str) -> DataFrame:
        df = sides[side]
        with_block_counts = df.join(hot_keys, key, "left").fillna(1, list(sides))
        salt_cols = assign_salt(F.col(side), *df.columns).alias(side), explode_salts(
            F.col(other)
        ).alias(other)
        return repartition_evenly(
            with_block_counts.select(*df.columns, *salt_cols), key, *sides
        )

    return (
        salt_and_replicate("_left", "_right")
        .join(salt_and_replicate("_right", "_left"), [key, *sides])
        .drop(*sides)
    )
