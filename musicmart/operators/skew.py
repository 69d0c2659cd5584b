"""Salted joins for skewed data, where a few hot keys, such as a worldwide hit, account for many of the rows."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 1_000_000
# Salt buckets grow once hot rows would fill more than this many, which caps the size of the broadcast hot key list.
_PARTS_OF_HOT_ROWS = 100_000
# Floating-point sums may differ in their last digits across task retries; maps and variants cannot be hashed.
_UNSUPPORTED_SALT_TYPES = re.compile("double|float|map<|variant")


def salt_count(rows: Column, rows_per_salt: Column | int = ROWS_PER_SALT) -> Column:
    """Return the number of salt buckets for a key with the given row count."""
    return F.ceil(rows / rows_per_salt).cast("int")


def assign_salt(num_salts: Column, *hash_cols: Column | str) -> Column:
    """Assign a salt by hashing ``hash_cols``, so that it is deterministic across task retries."""
    return F.pmod(F.xxhash64(*hash_cols), num_salts).cast("int")


def explode_salts(num_salts: Column) -> Column:
    """Replicate the row once per salt value."""
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def get_hot_key_salts(
    sizes: DataFrame, key: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the keys whose ``count`` exceeds one salt bucket, with their number of ``_salts`` and a broadcast hint."""
    hot_keys = sizes.filter(F.col("count") > rows_per_salt)
    bucket_size = F.greatest(
        F.lit(rows_per_salt), hot_keys.agg(F.sum("count") / _PARTS_OF_HOT_ROWS).scalar()
    )
    return F.broadcast(
        hot_keys.select(
            *key, salt_count(F.col("count"), bucket_size).alias("_salts")
        ).filter("_salts > 1")
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys in ``facts`` to spread them across tasks.

    Only the lookup rows of hot keys are replicated. Spark's skew join optimization does not apply when the lookup side
    is an aggregate on the join key, which is the usual case here. Duplicate fact rows get the same salt, so aggregate
    them first. ``sizes`` optionally provides a precomputed ``count`` of facts per key.
    """
    key = list(key)
    row_hash = F.xxhash64(
        *(
            name
            for name, dtype in facts.dtypes
            if not _UNSUPPORTED_SALT_TYPES.search(dtype)
        )
    )
    if sizes is None:
        # Counting via the hash reads the same columns as the join, so both can reuse the upstream computation.
        sizes = facts.groupBy(*key).agg(F.count_if(row_hash != 0).alias("count"))
    hot_keys = get_hot_key_salts(sizes, key, rows_per_salt)
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = facts.join(hot_keys, key, "left").select(
        *facts.columns, assign_salt(num_salts, row_hash).alias("_salt")
    )
    replicated = lookup.join(hot_keys, key, "left").select(
        *lookup.columns, explode_salts(num_salts).alias("_salt")
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")
