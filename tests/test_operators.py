import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from musicmart.operators import similarity, skew
from musicmart.operators.batching import explode_range, explode_evenly, batch_ids
from musicmart.operators.frames import full_outer_join_all, create_local_df, anti_join
from musicmart.operators.graph import connected_components, page_rank
from musicmart.operators.numbering import number_rows, rank_within
from musicmart.operators.pairs import join_in_blocks, generate_member_pairs
from musicmart.operators.similarity import find_similar_sets
from musicmart.operators.skew import salted_join
from musicmart.plans.artists import artist_influence
from tests.comparing import assert_same_rows, collect_sorted_rows, run_reference_sql


def create_skewed_df(spark, num_rows=3000):
    """Create a DataFrame in which about a third of the rows have key 0."""
    ids_df = spark.range(num_rows, numPartitions=5)
    return ids_df.selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS key", "hash(id) % 7 AS score"
    )


def test_row_numbers_are_contiguous_across_empty_partitions(spark):
    numbered_df, count = number_rows(
        spark.range(100, numPartitions=10).filter("id % 40 >= 20"), "n", after=5
    )
    assert count == 40
    assert [n for _, n in collect_sorted_rows(numbered_df)] == list(range(6, 46))


def test_ranks_match_window_function_when_groups_span_partitions(
    spark, as_on_a_cluster
):
    df = create_skewed_df(spark)
    key_window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        F.row_number().over(key_window.orderBy(F.desc("score"), "id")),
        F.count("*").over(key_window),
    )
    assert_same_rows(
        rank_within(df, ["key"], [F.desc("score"), "id"], "rank"), expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = create_skewed_df(spark).withColumn("key", F.nullif("key", F.lit(7)))
    lookup_df = create_local_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (99, "d"), (None, "e")],
        "key bigint, value string",
    )
    assert_same_rows(
        salted_join(facts_df, lookup_df, ["key"], how, rows_per_salt=30),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, as_on_a_cluster):
    facts_df = create_skewed_df(spark)
    joined_df = salted_join(
        facts_df, facts_df.groupBy("key").count(), ["key"], rows_per_salt=50
    )
    partition_counts = Counter(
        partition_id
        for key, partition_id in collect_sorted_rows(
            joined_df.select("key", F.spark_partition_id())
        )
        if key == 0
    )
    assert max(partition_counts.values()) < 0.5 * sum(partition_counts.values())


@pytest.mark.parametrize(
    "count, slices, sizes",
    [(0, 3, []), (1, 3, [1]), (4, 3, [2, 2]), (7, 3, [3, 3, 1]), (41, 1, [20, 20, 1])],
)
def test_ids_are_batched_in_sorted_order(spark, as_on_a_cluster, count, slices, sizes):
    ids = [f"id{n:02}" for n in range(count)]
    batches = collect_sorted_rows(
        batch_ids(
            create_local_df(spark, [(x,) for x in reversed(ids)], "id string"),
            "id",
            slices,
            20,
        )
    )
    assert [batch[3] for batch in batches] == sizes
    assert [x for batch in batches for x in batch[2].split(",")] == ids


def test_explode_range_generates_full_sequence_across_chunks(spark):
    df = create_local_df(
        spark, [(last,) for last in (None, -1, 0, 1, 4, 9)], "last int"
    )
    assert collect_sorted_rows(explode_range(df, "last", "n", 4)) == [
        (last, n) for last in (1, 4, 9) for n in range(1, last + 1)
    ]


def test_explode_evenly_spreads_long_array_across_partitions(spark):
    arrays = {"long": list(range(20_000)), "one": [0], "empty": [], "absent": None}
    df = create_local_df(spark, arrays.items(), "key string, xs array<int>")
    exploded = collect_sorted_rows(
        explode_evenly(df, "key", "xs", "x", skip=1).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert [row[:2] for row in exploded] == [("long", x) for x in range(1, 20_000)]
    assert max(Counter(row[2] for row in exploded).values()) < 0.5 * len(exploded)


def test_each_pair_is_generated_once_when_groups_are_split_into_blocks(spark):
    groups = {"large": range(40), "small": [1, 2], "single": [3]}
    members_df = create_local_df(
        spark,
        [(name, x) for name, group in groups.items() for x in group],
        "name string, x int",
    )
    expected = [
        (name, *pair)
        for name, group in groups.items()
        for pair in combinations(group, 2)
    ]
    assert_same_rows(
        generate_member_pairs(members_df, "name", "x", block_size=7), expected
    )


def test_full_outer_join_and_null_safe_anti_join(spark):
    left_df = create_local_df(spark, [(1, "a"), (2, None)], "key int, x string")
    right_df = create_local_df(spark, [(2, 5), (3, 6)], "key int, y int")
    assert collect_sorted_rows(full_outer_join_all(["key"], left_df, right_df)) == [
        (1, "a", None),
        (2, None, 5),
        (3, None, 6),
    ]
    assert collect_sorted_rows(
        anti_join(left_df, left_df.filter("key = 2"), nullable=["x"])
    ) == [(1, "a")]


def test_connected_components_with_long_chain_large_hub_and_isolated_node(spark):
    chain = [(f"link{n}", f"c{n + offset:03}") for n in range(200) for offset in (0, 1)]
    members = [*chain, *(("crowd", f"h{n:04}") for n in range(2000)), ("solo", "x")]
    components = collect_sorted_rows(
        connected_components(create_local_df(spark, members, "hub string, node string"))
    )
    assert Counter(row[1:] for row in components) == {
        ("c000", 201): 201,
        ("h0000", 2000): 2000,
        ("x", 1): 1,
    }


def reference_page_rank(members, iterations):
    nodes_by_hub = defaultdict(list)
    weights = defaultdict(Counter)
    for hub, node in members:
        nodes_by_hub[hub].append(node)
    for nodes in nodes_by_hub.values():
        for node, neighbour in permutations(nodes, 2):
            weights[node][neighbour] += 1
    ranks = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        ranks = {
            node: 0.15 / len(ranks)
            + 0.85
            * sum(
                ranks[src] * weight / weights[src].total()
                for src, weight in edges.items()
            )
            for node, edges in weights.items()
        }
    return [(node, len(weights[node]), rank) for node, rank in ranks.items()]


def test_salted_page_rank_matches_reference_implementation(spark):
    rng = random.Random(3)
    members = {
        (f"h{rng.randrange(30)}", rng.choice(["star", f"n{rng.randrange(25)}"]))
        for _ in range(120)
    }
    members |= {("crowd", f"n{n}") for n in range(15, 40)} | {("solo", "loner")}
    ranks_df = page_rank(
        create_local_df(spark, members, "hub string, node string"),
        3,
        0.85,
        rows_per_salt=4,
    )
    assert_same_rows(ranks_df, reference_page_rank(members, 3))


def test_artist_influence_matches_reference_page_rank(spark, medium_feeds):
    expected = reference_page_rank(
        collect_sorted_rows(run_reference_sql("track_artist", medium_feeds)), 20
    )
    assert_same_rows(artist_influence(spark, medium_feeds), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(2)
    sets = {
        f"s{n:02}": {0, *rng.sample(range(14), rng.randint(0, 8))} for n in range(70)
    }
    sets |= {
        "rare": {0, 100, 101},
        "own": {200},
        "twin1": {300, 301},
        "twin2": {300, 301},
    }
    sets |= {f"copy{n}": {0, 1, 2, 3 + n % 2} for n in range(40)}
    members_df = create_local_df(
        spark,
        [(set_id, x) for set_id, items in sets.items() for x in items],
        "set_id string, item int",
    )
    all_pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
    ]
    assert_same_rows(
        find_similar_sets(members_df, threshold),
        [pair for pair in all_pairs if pair[3] >= threshold],
    )


def test_salted_key_list_is_bounded_and_keeps_hottest_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "_PARTS_OF_HOT_ROWS", 10)
    key_counts_df = spark.range(500).selectExpr(
        "id AS key", "if(id = 7, 50100, 100) AS count"
    )
    assert collect_sorted_rows(
        skew.get_hot_key_salts(key_counts_df, ["key"], rows_per_salt=5)
    ) == [(7, 6)]


def test_block_join_spreads_key_skewed_on_both_sides_across_partitions(spark):
    left_df = create_skewed_df(spark, 600).drop("score")
    right_df = create_skewed_df(spark, 300).selectExpr("key", "id AS other")
    joined = collect_sorted_rows(
        join_in_blocks(left_df, right_df, "key", block_size=20).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert [row[:3] for row in joined] == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    partition_counts = Counter(
        partition_id for key, *_, partition_id in joined if key == 0
    )
    assert max(partition_counts.values()) < 0.5 * partition_counts.total()


def test_page_rank_counts_distinct_neighbours_across_large_overlapping_hubs(spark):
    members = [("a", f"n{n}") for n in range(20_010)] + [
        ("b", f"n{n}") for n in range(10, 20_015)
    ]
    ranks_df = page_rank(
        create_local_df(spark, members, "hub string, node string"), 1, 0.85
    )
    assert collect_sorted_rows(ranks_df.groupBy("neighbours").count()) == [
        (20_004, 5),
        (20_009, 10),
        (20_014, 20_000),
    ]


def test_near_duplicate_sets_are_matched_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MEMBERS_PER_BLOCK", 5)
    members = [
        (f"s{n:03}", item)
        for n in range(150)
        for item in (*range(12), 100 + n // 2, 1_000 + n)
    ]
    pairs_df = find_similar_sets(
        create_local_df(spark, members, "set_id string, item int"), 0.5
    )
    counts = collect_sorted_rows(pairs_df.groupBy("shared", "similarity").count())
    assert counts == [(12, 12 / 16, 150 * 149 // 2 - 75), (13, 13 / 15, 75)]
