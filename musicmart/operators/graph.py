"""Graph algorithms over bipartite (``hub``, ``node``) memberships, where two nodes are adjacent if they share a hub.

The algorithms work on the bipartite graph, so a hub of ``n`` nodes costs ``n`` rows instead of one per node pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musicmart.operators.pairs import join_in_blocks
from musicmart.operators.skew import (
    ROWS_PER_SALT,
    explode_salts,
    assign_salt,
    salt_count,
    salted_join,
)
from musicmart.storage.scratch import (
    ScratchTables,
    checkpoint,
    reduce_output_partitions,
)

_ITERATIONS_PER_CHECKPOINT = 4


def connected_components(members: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by its minimum node, and that component's ``size``.

    Uses randomized contraction until no edges remain, which takes a logarithmic number of iterations even for a long
    path graph (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with ScratchTables(members.sparkSession, narrow=True) as scratch:
        centres = members.groupBy("hub").agg(F.min("node").alias("other"))
        star_edges = scratch.save(
            salted_join(members, centres, ["hub"]).select("node", "other").distinct()
        )
        edges, leader_maps = star_edges.filter("node != other"), []
        while not edges.isEmpty():
            # Use each seed twice: a star's centre first merges with its minimum-hash leaf, then with all other leaves.
            leader_maps.append(
                scratch.save(
                    _choose_leaders(edges, scratch, seed=len(leader_maps) // 2)
                )
            )
            edges = scratch.save(_contract(edges, leader_maps[-1]))

        # Compose the mappings from the smallest graph to the largest, so the last join dominates the total cost.
        labels = None
        for leader_map in reversed(
            [star_edges.selectExpr("node", "node AS leader").distinct(), *leader_maps]
        ):
            labels = (
                leader_map
                if labels is None
                else _map_to_leaders(leader_map, "leader", labels)
            )
        labels = checkpoint(reduce_output_partitions(labels))
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("count")
    )
    components = checkpoint(reduce_output_partitions(components))
    labelled = salted_join(labels, components, ["leader"], sizes=components)
    return labelled.selectExpr("node", "component", "count AS size")


def page_rank(
    members: DataFrame,
    iterations: int,
    damping: float,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute the weighted PageRank (``rank``) and degree (``neighbours``) of each non-isolated node.

    An edge's weight is the number of hubs that its two nodes share.
    """
    with ScratchTables(members.sparkSession) as scratch:
        hub_sizes = (
            members.groupBy("hub")
            .agg(F.count("*").alias("hub_size"))
            .filter("hub_size > 1")
        )
        memberships = scratch.save(salted_join(members, hub_sizes, ["hub"]))
        nodes = scratch.save(
            memberships.groupBy("node").agg(
                F.count("*").alias("hubs"),
                F.sum(F.col("hub_size") - 1).alias("total_weight"),
                F.max(F.struct("hub_size", "hub")).alias("largest"),
                F.array(
                    *(F.bit_xor(F.xxhash64(F.lit(seed), "hub")) for seed in (1, 2))
                ).alias("twins"),
                salt_count(F.count("*"), rows_per_salt).alias("node_salts"),
            )
        )
        edges = scratch.save(_build_weighted_edges(memberships, nodes, rows_per_salt))
        uniform_rank = 1 / max(nodes.count(), 1)
        ranks = nodes.select("node", "node_salts", F.lit(uniform_rank).alias("value"))
        for iteration in range(1, iterations + 1):
            contributions = _propagate_values(
                _propagate_values(ranks, edges, "node", "hub"), edges, "hub", "node"
            )
            ranks = contributions.withColumn(
                "value", (1 - damping) * uniform_rank + damping * F.col("value")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                ranks = checkpoint(ranks)
        return checkpoint(
            _count_neighbours(memberships, nodes).join(
                ranks.selectExpr("node", "value AS rank"), "node"
            )
        )


def _choose_leaders(edges: DataFrame, scratch: ScratchTables, seed: int) -> DataFrame:
    """Map each node to the minimum-hash node among itself and its neighbours, then follow the mapping two more hops."""
    node, other = (
        F.struct(F.xxhash64(F.lit(seed), end).alias("lot"), F.col(end).alias("id"))
        for end in edges.columns
    )
    endpoints = edges.select(
        F.explode(F.array(*edges.columns)).alias("node"),
        F.least(node, other).alias("choice"),
    )
    leaders = scratch.save(
        endpoints.groupBy("node").agg(F.min("choice")["id"].alias("leader"))
    )
    return _map_to_leaders(
        _map_to_leaders(leaders, "leader", leaders), "leader", leaders
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = _map_to_leaders(
        _map_to_leaders(edges, "node", leaders), "other", leaders
    ).filter("node != other")
    return relabelled.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    ).distinct()


def _map_to_leaders(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined = df.join(
        leaders.selectExpr(f"node AS {node_col}", "leader AS _leader"), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        *df.columns
    )


def _hub_counts(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr("node", "hubs AS count")


def _build_weighted_edges(
    memberships: DataFrame, nodes: DataFrame, rows_per_salt: int
) -> DataFrame:
    """Build node-hub edges with ``to_hub`` and ``to_node`` propagation weights, salted at both endpoints.

    A hub sends its total to every member, including that member's own contribution. Each node therefore gets a private
    hub with a negative weight that cancels these self-contributions.
    """
    shared_edges = salted_join(
        memberships, nodes, ["node"], sizes=_hub_counts(nodes)
    ).withColumns({"hub": F.concat(F.lit("shared:"), "hub"), "to_node": F.lit(1)})
    private_edges = nodes.selectExpr(
        "*", "concat('own:', node) AS hub", "-hubs AS to_node", "1 AS hub_size"
    )
    hub_salts = salt_count(F.col("hub_size"), rows_per_salt)
    return shared_edges.unionByName(private_edges).select(
        "node",
        "node_salts",
        assign_salt(F.col("node_salts"), "hub").alias("node_salt"),
        "hub",
        hub_salts.alias("hub_salts"),
        assign_salt(hub_salts, "node").alias("hub_salt"),
        (1 / F.col("total_weight")).alias("to_hub"),
        "to_node",
    )


def _propagate_values(
    values: DataFrame, edges: DataFrame, source: str, target: str
) -> DataFrame:
    replicated = values.select(
        source, explode_salts(F.col(f"{source}_salts")).alias(f"{source}_salt"), "value"
    )
    return (
        edges.join(replicated, [source, f"{source}_salt"])
        .groupBy(target, f"{target}_salts")
        .agg(F.expr(f"sum(value * to_{target}) AS value"))
    )


def _count_neighbours(memberships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count each node's distinct neighbours, using the size of its largest hub and enumerating only its other hubs.

    Nodes with the same set of hubs, identified by the 128-bit hash in ``twins``, share one representative in the join.
    """
    groups = nodes.groupBy("twins", "largest").agg(
        F.min("node").alias("node"), F.count("*").alias("size")
    )
    members = checkpoint(
        salted_join(memberships, groups, ["node"], sizes=_hub_counts(nodes))
    )
    neighbours = members.selectExpr("hub", "node AS other", "size AS neighbours")
    outside_largest = (
        join_in_blocks(
            members.filter("hub != largest.hub").select("hub", "twins", "largest"),
            neighbours,
            "hub",
        )
        .select("twins", "largest.hub", "other", "neighbours")
        .distinct()
        .join(neighbours, ["hub", "other"], "left_anti")
        .select("twins", "neighbours")
    )
    inside_largest = groups.selectExpr("twins", "largest.hub_size - 1 AS neighbours")
    counts = (
        inside_largest.unionByName(outside_largest)
        .groupBy("twins")
        .agg(F.sum("neighbours").alias("neighbours"))
    )
    return salted_join(nodes.select("node", "twins"), counts, ["twins"]).drop("twins")
