"""Exact Jaccard similarity join. Sets are stored as (``set_id``, ``item``) rows and need not be collected whole."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musicmart.operators.frames import repartition_evenly
from musicmart.operators.numbering import rank_within
from musicmart.operators.pairs import (
    MEMBERS_PER_BLOCK,
    join_in_blocks,
    generate_member_pairs,
)
from musicmart.operators.skew import assign_salt, salted_join
from musicmart.storage.scratch import checkpoint


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return set pairs with similarity of at least ``threshold``: ``lesser``, ``greater``, ``shared``, ``similarity``.

    Identical sets are deduplicated before the comparison, and the resulting pairs are expanded to all duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    members = checkpoint(members.distinct())
    canonical_map = checkpoint(_find_duplicate_sets(members))
    deduplicated = members.join(
        canonical_map.filter("set_id = original"), "set_id", "left_semi"
    )
    pairs = checkpoint(_prefix_filter_join(deduplicated, threshold))
    for side in ("small", "large"):
        side_map = canonical_map.selectExpr(
            f"original AS {side}", f"set_id AS {side}_copy"
        )
        pairs = repartition_evenly(pairs, *pairs.columns)
        pairs = salted_join(pairs, side_map, [side], rows_per_salt=MEMBERS_PER_BLOCK)
    similar = pairs.selectExpr(
        "least(small_copy, large_copy) AS lesser",
        "greatest(small_copy, large_copy) AS greater",
        "shared",
        "similarity",
    )
    identical = generate_member_pairs(canonical_map, "original", "set_id")
    return similar.unionByName(
        identical.selectExpr("lesser", "greater", "size AS shared", "1D AS similarity")
    )


def _find_duplicate_sets(members: DataFrame) -> DataFrame:
    """Return each set's ``size`` and ``original``, the minimum set id with the same size and 128-bit fingerprint."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2))
    sets = members.groupBy("set_id").agg(
        F.count("*").alias("size"), F.array(*hashes).alias("fingerprint")
    )
    canonical_ids = sets.groupBy("size", "fingerprint").agg(
        F.min("set_id").alias("original")
    )
    return salted_join(sets, canonical_ids, ["size", "fingerprint"]).drop("fingerprint")


def _prefix_filter_join(members: DataFrame, threshold: float) -> DataFrame:
    """Find similar pairs by prefix filtering, and return their set ids as ``small`` and ``large``.

    With items sorted by ascending frequency, two similar sets must share an item in their prefixes. Only prefix items
    are used as join keys, so an item found in nearly every set generates no candidates (Xiao, Wang, Lin and Yu,
    "Efficient similarity joins for near duplicate detection", 2008).
    """
    with_frequency = salted_join(
        members, members.groupBy("item").agg(F.count("*").alias("sets")), ["item"]
    )
    # Filter after ranking: items unique to one set cannot match, but still count towards positions.
    ranked_items = checkpoint(
        rank_within(with_frequency, ["set_id"], ["sets", "item"], "place").filter(
            "sets > 1"
        )
    )

    def select_side(side: str) -> DataFrame:
        return ranked_items.selectExpr(
            "item",
            f"set_id AS {side}",
            f"group_size AS {side}_size",
            f"group_size - place + 1 AS {side}_left",
        )

    # Subtract an epsilon so that floating-point error cannot drop a pair exactly at the threshold.
    lower_bound = threshold - 1e-9
    min_overlap_ratio = lower_bound / (1 + lower_bound)
    small_prefixes = select_side("small").filter(
        F.col("small_left") >= 2 * min_overlap_ratio * F.col("small_size")
    )
    large_prefixes = select_side("large").filter(
        F.col("large_left") >= lower_bound * F.col("large_size")
    )
    candidates = checkpoint(
        join_in_blocks(small_prefixes, large_prefixes, "item")
        .filter("small_size < large_size OR small_size = large_size AND small < large")
        .filter(
            F.least("small_left", "large_left")
            >= min_overlap_ratio * F.expr("small_size + large_size")
        )
        .selectExpr("small", "large", "small_size + large_size AS both_sizes")
        .distinct()
    )
    buckets = _split_into_buckets(ranked_items)
    joined = join_in_blocks(
        candidates, buckets.toDF("small", "piece", "small_items"), "small"
    )
    return (
        salted_join(
            joined,
            buckets.toDF("large", "piece", "large_items"),
            ["large", "piece"],
            "inner",
            MEMBERS_PER_BLOCK,
        )
        .groupBy("small", "large", "both_sizes")
        .agg(
            F.sum(F.size(F.array_intersect("small_items", "large_items"))).alias(
                "shared"
            )
        )
        .selectExpr(
            "small", "large", "shared", "shared / (both_sizes - shared) AS similarity"
        )
        .filter(F.col("similarity") >= threshold)
    )


def _split_into_buckets(ranked_items: DataFrame) -> DataFrame:
    """Hash each set's items into bounded-size buckets. All sets use the same hash, so only matching buckets overlap."""
    max_set_size = ranked_items.agg(F.max("group_size")).first()[0] or 0
    bucket = assign_salt(F.lit(max_set_size // MEMBERS_PER_BLOCK + 1), "item")
    return checkpoint(
        ranked_items.groupBy("set_id", bucket).agg(F.collect_list("item"))
    )
