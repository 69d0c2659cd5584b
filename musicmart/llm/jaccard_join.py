"""Link near-duplicate documents by word n-grams, using MinHash LSH for candidates and exact Jaccard to verify them.

Exact duplicates are collapsed before comparison, and document pairs are never materialized as rows. Documents that
share a band are assigned to blocks of bounded size. Each pair of blocks with a common band (a tile) is compared in its
own task, which emits only a link count and a label per document.

A large group is first compared only with its most central member. Jaccard distance is a metric, so members within half
the maximum distance of the centre are all linked to each other and form a clique that needs no internal comparisons.
When links are not counted, all members linked to the centre are treated as a clique, as they share a class anyway.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from musicmart.llm.arrays import (
    GOLDEN_RATIO,
    hash_ngrams,
    to_list_array,
    mix,
    counts_to_offsets,
    counts_to_row_indices,
    records,
    find_run_starts,
)
from musicmart.llm.batches import apply_text_udf, text_slices, sanitize_text
from musicmart.llm.columns import pack_rows, unpack_rows
from musicmart.llm.words import Words
from musicmart.operators.frames import broadcast_if_small, repartition_evenly
from musicmart.operators.graph import connected_components
from musicmart.operators.skew import assign_salt, salt_count, salted_join
from musicmart.session import parallelism
from musicmart.storage.scratch import (
    ScratchTables,
    checkpoint,
    reduce_output_partitions,
    shuffles_released,
)

_MIN_BLOCK_SIZE = 128
_GRAMS_PER_BLOCK = 1_000_000
_BLOCKS_PER_SALT = 100
_NGRAMS_PER_MATMUL = 2_048


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the LSH band count and rows per band that achieve ``recall`` for a pair exactly at ``threshold``.

    Among configurations using at most ``max_hashes``, pick the one with the most rows to minimize false positives.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        if 1 - (1 - threshold**rows) ** (max_hashes // rows) >= recall:
            return (
                1
                if threshold == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            ), rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    ngram: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 128,
    block_size: int = 2_048,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_links`` and ``class_id``, the minimum ID in its connected component.

    Two documents are linked if the Jaccard similarity of their sets of ``ngram`` consecutive words is at least
    ``threshold``. There are no false positives, and each link is found with probability at least ``recall``. Exact
    duplicates and cliques take linear time. Other texts that share a band are compared in tiles of at most
    ``block_size`` by ``block_size``. With ``count_links=False``, the classes are the same, ``n_links`` is omitted, and
    all near-duplicates of one text take linear time, regardless of how they differ from each other.

    A text with fewer than ``ngram`` words is a single n-gram. Texts that are null or have no words have no links. Rows
    are deduplicated by ID, keeping the text with the smallest hash. Rows with a null ID are dropped, and empty input
    returns no rows. Long texts are compared in full, ``threshold`` is inclusive, and other columns are ignored.
    """
    compute_signatures = partial(
        _compute_signatures, ngram, *choose_bands(threshold, recall, max_hashes)
    )
    clique_threshold = (1 + threshold) / 2 if count_links else threshold
    texts_df = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("version"), "text"
    )
    signature = apply_text_udf(
        compute_signatures,
        "struct<content: binary, size: long, bands: array<long>>",
        "text",
    )
    with ScratchTables(docs.sparkSession, narrow=True) as scratch:
        with shuffles_released(docs.sparkSession), ScratchTables(
            docs.sparkSession
        ) as wide_scratch:
            signatures_df = texts_df.withColumn("set", signature).select(
                "doc_id", "version", "set.*"
            )
            unique_docs_df = scratch.save(
                _min_row_per_key(signatures_df, "doc_id").drop("count")
            )
            sets_df = scratch.save(
                _min_row_per_key(unique_docs_df.filter("size > 0"), "content")
            )
            candidates_df = _find_candidates(sets_df, scratch)
            candidate_texts_df = wide_scratch.save(
                _get_candidate_texts(candidates_df, texts_df)
            )
            links = _find_similarity_links(
                candidates_df,
                candidate_texts_df,
                ngram,
                threshold,
                clique_threshold,
                block_size,
                scratch,
            )
        classes_df = scratch.save(_assign_duplicate_classes(sets_df, links, scratch))
        result_df = salted_join(
            unique_docs_df.select("doc_id", "content"),
            classes_df,
            ["content"],
            "left",
            sizes=classes_df,
        ).select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )
        return checkpoint(
            reduce_output_partitions(
                result_df if count_links else result_df.drop("n_links")
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep rows with the minimum ID in their :func:`jaccard_join` class or a null ID, leaving all columns unchanged."""
    duplicate_ids_df = (
        jaccard_join(docs, count_links=False, **options)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    return unpack_rows(
        pack_rows(docs, doc_id=F.col("doc_id")).join(
            broadcast_if_small(duplicate_ids_df), "doc_id", "left_anti"
        )
    )


def _min_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the minimum row and the row ``count`` for each key."""
    min_row = F.min(F.struct(*rows.drop(key).columns)).alias("least")
    return (
        rows.groupBy(key)
        .agg(min_row, F.count("*").alias("count"))
        .select(key, "least.*", "count")
    )


def _salted_join_with_counts(
    facts: DataFrame,
    lookup: DataFrame,
    key: list[str],
    scratch: ScratchTables,
    **options,
) -> DataFrame:
    """Run a salted join on materialized ``facts``, saving the key counts so each branch does not recompute them."""
    return salted_join(
        facts, lookup, key, sizes=scratch.save(facts.groupBy(*key).count()), **options
    )


def _find_candidates(sets_df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the n-gram sets that share LSH ``bands`` with another set.

    Each set's group key, ``home``, is found by following its minimum-ID neighbour for three hops.
    """
    doc_bands_df = sets_df.select("doc_id", F.explode("bands").alias("band"))
    buckets_df = scratch.save(
        doc_bands_df.groupBy("band")
        .agg(F.min("doc_id").alias("least"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    bands = F.sort_array(F.collect_list("band")).alias("bands")
    candidates_df = scratch.save(
        salted_join(doc_bands_df, buckets_df, ["band"], sizes=buckets_df)
        .groupBy("doc_id")
        .agg(F.min("least").alias("partner"), bands, F.sum("count").alias("partners"))
        .join(sets_df.drop("content", "bands"), "doc_id")
    )
    edges_df = candidates_df.selectExpr("doc_id AS home", "partner AS next")
    partner_counts_df = scratch.save(candidates_df.groupBy("partner").count())
    group_keys_df = partner_counts_df.selectExpr("partner", "partner AS home")
    for _ in range(2):
        group_keys_df = group_keys_df.join(edges_df, "home").selectExpr(
            "partner", "next AS home"
        )
    return scratch.save(
        salted_join(
            candidates_df, group_keys_df, ["partner"], sizes=partner_counts_df
        ).drop("partner")
    )


def _get_candidate_texts(candidates_df: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_keys_df = broadcast_if_small(candidates_df.select("doc_id", "version"))
    return texts.join(candidate_keys_df, candidate_keys_df.columns, "left_semi").select(
        "doc_id", sanitize_text().alias("text")
    )


def _find_similarity_links(
    candidates_df: DataFrame,
    texts: DataFrame,
    ngram: int,
    threshold: float,
    clique_threshold: float,
    block_size: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return partial ``links`` counts per ``doc_id``, with the minimum ID reachable through those links as ``label``.

    Sets whose similarity to their group's centre is at least ``clique_threshold`` are treated as linked to each other.
    """

    def verify_tiles(assignments_df: DataFrame, min_similarity: float) -> DataFrame:
        tiles_df = scratch.save(
            assignments_df.withColumn("tile", F.sort_array(F.array("block", "other")))
        )
        return scratch.save(
            repartition_evenly(
                texts.join(broadcast_if_small(tiles_df), "doc_id"), "tile"
            )
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _verify_candidates(tile, ngram, min_similarity),
                "doc_id long, links long, label long",
            )
        )

    blocked_df = _assign_blocks(
        candidates_df.withColumn("in_clique", F.lit(False)), block_size, scratch
    )
    large_groups_df = blocked_df.filter("blocks > 1")
    if not large_groups_df.isEmpty():
        clique_members_df = verify_tiles(
            _pair_blocks_with_centres(large_groups_df), clique_threshold
        ).selectExpr("doc_id", "true AS in_clique")
        flagged_df = scratch.save(
            candidates_df.join(clique_members_df.distinct(), "doc_id", "left").fillna(
                False
            )
        )
        blocked_df = _assign_blocks(flagged_df, block_size, scratch)
    clique_links_df = blocked_df.filter("in_clique").selectExpr(
        "doc_id", "documents - count AS links", "least AS label"
    )
    return verify_tiles(_visits(blocked_df, scratch), threshold).unionByName(
        clique_links_df
    )


def _assign_duplicate_classes(
    sets_df: DataFrame, links: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return ``class_id`` and ``n_links`` for each ``content`` hash that has exact duplicates or links.

    Connected components only need to be computed over the labels.
    """
    components_df = connected_components(
        links.selectExpr("doc_id AS hub", "label AS node")
    ).drop("size")
    link_totals_df = links.groupBy("doc_id").agg(
        F.sum("links").alias("links"), F.min("label").alias("node")
    )
    return (
        sets_df.join(
            _salted_join_with_counts(
                scratch.save(link_totals_df), components_df, ["node"], scratch
            ),
            "doc_id",
            "left",
        )
        .withColumn("n_links", F.col("count") - 1 + F.zeroifnull("links"))
        .select(
            "content",
            "count",
            F.coalesce("component", "doc_id").alias("class_id"),
            "n_links",
        )
        .filter("n_links > 0")
    )


def _assign_blocks(
    candidates_df: DataFrame, block_size: int, scratch: ScratchTables
) -> DataFrame:
    """Assign each set a ``block`` within its (``home``, ``in_clique``) group and attach the group's statistics.

    Larger blocks replicate each text less, so blocks are as large as possible while leaving a tile for every task.
    """
    key = ["home", "in_clique"]
    group_stats_df = scratch.save(
        candidates_df.groupBy(*key).agg(
            F.count("*").alias("count"),
            F.sum("size").alias("grams"),
            F.sum("count").alias("documents"),
            F.min("doc_id").alias("least"),
            F.max(F.struct("partners", "count", "doc_id"))["doc_id"].alias("centre"),
        )
    )
    pair_count = (
        group_stats_df.filter("NOT in_clique")
        .agg(F.sum(F.pow("count", 2)) / 2)
        .first()[0]
        or 0
    )
    target_size = min(
        block_size,
        max(
            _MIN_BLOCK_SIZE,
            math.isqrt(int(pair_count) // parallelism(candidates_df.sparkSession)),
        ),
    )
    block_count = F.greatest(
        salt_count(F.col("count"), target_size),
        salt_count(F.col("grams"), _GRAMS_PER_BLOCK),
    )
    enriched_df = salted_join(
        candidates_df,
        group_stats_df.withColumn("blocks", block_count).drop("count"),
        key,
        sizes=group_stats_df,
    )
    return scratch.save(
        enriched_df.withColumn(
            "block", F.xxhash64(*key, assign_salt(F.col("blocks"), "doc_id"))
        )
    )


def _pair_blocks_with_centres(placed: DataFrame) -> DataFrame:
    """Pair each block with its group's centre, which is assigned to block 0."""
    non_centres_df = placed.filter("doc_id != centre")
    centres_df = non_centres_df.selectExpr(
        "centre AS doc_id", "1L AS count", "0L AS block", "block AS other"
    ).distinct()
    return non_centres_df.selectExpr(
        "doc_id", "count", "block", "0L AS other"
    ).unionByName(centres_df)


def _visits(placed: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Pair each set with every block (``other``) it shares a band with, excluding blocks in its own clique.

    Two sets are compared in only one tile however many bands they share, so links are never double-counted.
    """
    unit_id = (
        F.when(F.col("in_clique"), F.xxhash64("home"))
        .otherwise(F.col("block"))
        .alias("party")
    )
    band_blocks_df = scratch.save(
        placed.select(
            "in_clique", unit_id, "block", "doc_id", F.explode("bands").alias("band")
        )
        .groupBy("band", "in_clique", "party", "block")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
    )
    targets_df = band_blocks_df.selectExpr("band", "party AS host", "block AS other")
    join_with_salt = partial(
        _salted_join_with_counts, scratch=scratch, rows_per_salt=_BLOCKS_PER_SALT
    )
    # Treat each clique as a single unit so the join never generates intra-clique block pairs just to filter them out.
    matches_df = join_with_salt(
        band_blocks_df, targets_df.drop("other").distinct(), ["band"]
    ).filter("party != host OR NOT in_clique")
    return (
        join_with_salt(scratch.save(matches_df), targets_df, ["band", "host"])
        .groupBy("block", "other")
        .agg(F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids"))
        .select("other", F.explode("ids").alias("doc_id"))
        .join(placed.select("doc_id", "count", "block"), "doc_id")
    )


def _build_ngram_sets(texts: pa.Array, ngram: int) -> list[np.ndarray]:
    """Return each text's distinct n-grams as sorted 64-bit hashes."""
    words = Words.of(texts)
    ngram_hashes = hash_ngrams(words.hashes, ngram)
    ngram_sets = []
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if end - start < ngram:
            ngram_sets.append(hash_ngrams(words.hashes[start:end], end - start)[:1])
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - ngram + 1])
            ngram_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return ngram_sets


def _compute_signatures(
    ngram: int, band_count: int, rows: int, texts: pa.Array
) -> pa.Array:
    ngram_sets = _build_ngram_sets(texts, ngram)
    sizes = np.array([len(ngram_set) for ngram_set in ngram_sets], np.int64)
    ngram_hashes = np.concatenate(ngram_sets).astype(np.uint32)
    starts = counts_to_offsets(sizes[sizes > 0])[:-1]
    # The n-gram hashes are already well mixed, so multiplying by an odd number is as good as a random permutation.
    multipliers = (
        mix(np.arange(1, band_count * rows + 1, dtype=np.uint64) * GOLDEN_RATIO).astype(
            np.uint32
        )
        | 1
    )
    minhashes = np.array(
        [
            np.minimum.reduceat(ngram_hashes * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    bands = np.arange(band_count, dtype=np.uint64)[:, None]
    for row in minhashes.reshape(rows, band_count, len(starts)):
        bands = mix(bands * GOLDEN_RATIO + row)
    return records(
        content=pa.array(map(xxh3_128_digest, ngram_sets), pa.binary()),
        size=sizes,
        bands=to_list_array(
            bands.T.ravel().view(np.int64), counts_to_offsets((sizes > 0) * band_count)
        ),
    )


def _verify_candidates(tile: pa.Table, ngram: int, threshold: float) -> pa.Table:
    """Return each linked set's count of linked documents and the minimum ID in its component within this tile."""
    ids, unique_indices = np.unique(
        tile["doc_id"].to_numpy().astype(np.int64), return_index=True
    )
    block, other_block, doc_counts = (
        tile[name].to_numpy()[unique_indices] for name in ("block", "other", "count")
    )
    texts = tile["text"].combine_chunks().take(unique_indices)
    ngram_sets = [
        ngram_set
        for chunk in text_slices(texts)
        for ngram_set in _build_ngram_sets(texts[chunk], ngram)
    ]
    sizes = np.array([len(ngram_set) for ngram_set in ngram_sets])
    # When a block is compared with itself, left and right are identical.
    left = np.flatnonzero(block == block[0])
    right = np.flatnonzero(other_block == block[0])
    intersections = _intersection_sizes(np.concatenate(ngram_sets), sizes, left, right)
    is_linked = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    ) & (left[:, None] != right)

    link_counts = np.zeros_like(ids)
    labels = np.arange(len(ids), dtype=np.int32)
    previous_labels = None
    link_counts[left], link_counts[right] = (
        is_linked @ doc_counts[right].astype(float),
        doc_counts[left].astype(float) @ is_linked,
    )
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        labels[left] = np.minimum(
            labels[left], np.where(is_linked, labels[right], len(ids)).min(axis=1)
        )
        labels[right] = np.minimum(
            labels[right], np.where(is_linked, labels[left, None], len(ids)).min(axis=0)
        )
        labels = labels[labels]
    return pa.table({"doc_id": ids, "links": link_counts, "label": ids[labels]}).filter(
        link_counts > 0
    )


def _intersection_sizes(
    ngram_hashes: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices in chunks, using only shared n-grams."""
    order = np.argsort(ngram_hashes)
    doc_frequencies = np.diff(
        find_run_starts(ngram_hashes[order]), append=len(ngram_hashes)
    )
    rows = counts_to_row_indices(sizes)[
        order[np.repeat(doc_frequencies > 1, doc_frequencies)]
    ]
    doc_frequencies = doc_frequencies[doc_frequencies > 1]
    offsets = counts_to_offsets(doc_frequencies)
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(doc_frequencies), _NGRAMS_PER_MATMUL):
        columns = counts_to_row_indices(
            doc_frequencies[start : start + _NGRAMS_PER_MATMUL]
        )
        incidence = np.zeros((len(sizes), columns[-1] + 1), np.float32)
        incidence[rows[offsets[start] :][: len(columns)], columns] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
