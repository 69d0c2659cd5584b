"""Join-based k-means for sparse data. Points and centroids are stored as rows to support any number of features."""

import math
from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musicmart.operators.frames import scalar_aggregate, create_local_df
from musicmart.operators.skew import explode_salts, assign_salt, get_hot_key_salts
from musicmart.storage.scratch import ScratchTables, checkpoint

CELLS_PER_TASK = 1_000_000
_KEYS = ("point", "feature")


def exponential_draw(*keys: Column | str) -> Column:
    """Derive a deterministic sample from the exponential distribution by hashing ``keys``.

    Dividing each sample by a weight and taking the minimum gives a weighted random choice.
    """
    return -F.log((F.pmod(F.xxhash64(*keys), 1 << 40) + 0.5) / (1 << 40))


def k_means(
    cells: DataFrame, num_clusters: int, seed: int, max_iterations: int = 50
) -> DataFrame:
    """Cluster sparse ``(point, feature, value)`` data and return each point's ``cluster_no`` and ``distance``.

    Centroids are initialized with k-means++ (Arthur and Vassilvitskii, 2007), then points are reassigned to the nearest
    centroid until convergence or ``max_iterations``. ``distance`` is the squared distance to the assigned centroid.
    """
    with ScratchTables(cells.sparkSession) as scratch, closing(
        _PartitionedMatrix(cells, scratch)
    ) as matrix:
        seed_points, points = [], matrix.points.withColumn(
            "distances", F.array(F.lit(1.0))
        )
        while len(seed_points) < num_clusters:
            sampling_key = exponential_draw(
                F.lit(seed), F.lit(len(seed_points)), "point"
            ) / F.array_min("distances")
            sampled = (
                points.filter("array_min(distances) > 1e-12")
                .orderBy(sampling_key)
                .first()
            )
            if sampled is None:
                break
            seed_points.append((sampled.point, sampled.point_salts, len(seed_points)))
            members = create_local_df(
                cells.sparkSession,
                seed_points,
                "point string, point_salts int, cluster_no int",
            )
            points = matrix.distances(members, [1] * len(seed_points))

        nearest = (F.array_position("distances", F.array_min("distances")) - 1).cast(
            "int"
        )
        points = points.withColumn("cluster_no", F.lit(None).cast("int"))
        for _ in range(max_iterations):
            num_reassigned = F.count_if(~F.equal_null(nearest, "cluster_no")).alias(
                "arrivals"
            )
            # Collects only one row per cluster.
            stats = (
                points.groupBy(nearest.alias("nearest"))
                .agg(F.count("*").alias("size"), num_reassigned)
                .collect()
            )
            if not any(row.arrivals for row in stats):
                break
            sizes = {row.nearest: row.size for row in stats}
            members = points.select("point", "point_salts", nearest.alias("cluster_no"))
            points = matrix.distances(
                members,
                [sizes.get(cluster_no, 0) for cluster_no in range(len(seed_points))],
            )
        return checkpoint(
            points.selectExpr(
                "point", "cluster_no", "greatest(distances[cluster_no], 0D) AS distance"
            )
        )


class _PartitionedMatrix:
    """A sparse matrix cached twice, partitioned by point and by feature, so that joins do not reshuffle its cells.

    Hot points and features are salted. Each key carries its salt count in ``point_salts`` or ``feature_salts``.
    """

    def __init__(self, cells: DataFrame, scratch: ScratchTables):
        self.scratch = scratch
        salted = cells = scratch.save(cells)
        for key in _KEYS:
            hot_keys = get_hot_key_salts(
                scratch.save(cells.groupBy(key).count()), [key], CELLS_PER_TASK
            )
            salted = salted.join(hot_keys, key, "left")
            salted = salted.withColumn(
                f"{key}_salts", F.coalesce("_salts", F.lit(1))
            ).drop("_salts")
        num_tasks = max(
            cells.sparkSession.sparkContext.defaultParallelism,
            math.ceil(cells.count() / CELLS_PER_TASK),
        )
        self.cells_by = {}
        for key in _KEYS:
            salted_by_key = salted.withColumn(
                "_salt", assign_salt(F.col(f"{key}_salts"), *_KEYS)
            )
            # Spark retains partitioning information for a materialized cache, but not for a file or a checkpoint.
            self.cells_by[key] = salted_by_key.repartition(
                num_tasks, key, "_salt"
            ).persist()
            self.cells_by[key].count()
        self.points = salted.select("point", "point_salts").distinct()

    def close(self) -> None:
        for cells in self.cells_by.values():
            cells.unpersist()

    def distances(self, members: DataFrame, sizes: list[int]) -> DataFrame:
        """Compute every point's squared ``distances`` to the centroids of the clusters defined by ``members``.

        ``sizes`` gives each cluster's member count. Members keep their ``cluster_no`` in the result.
        """

        def sum_per_cluster(template: str) -> Column:
            return F.array(
                *(
                    F.expr(f"sum({template.format(n=cluster_no)})")
                    for cluster_no in range(len(sizes))
                )
            )

        centroids = self.scratch.save(
            self._with(
                members.withColumn("members", F.get(F.lit(sizes), "cluster_no")),
                "point",
                "inner",
            )
            .groupBy("feature", "feature_salts")
            .agg(
                sum_per_cluster("if(cluster_no = {n}, value / members, 0D)").alias(
                    "means"
                )
            )
        )
        squared_norms = scalar_aggregate(
            centroids, sum_per_cluster("means[{n}] * means[{n}]")
        )
        distances = F.zip_with(
            "own_terms",
            "lengths",
            lambda point_term, squared_norm: point_term + squared_norm,
        )
        return self.scratch.save(
            self._with(centroids, "feature", "left")
            .groupBy("point", "point_salts")
            .agg(
                sum_per_cluster("value * (value - 2 * coalesce(means[{n}], 0D))").alias(
                    "own_terms"
                )
            )
            .join(members.hint("shuffle_hash"), ["point", "point_salts"], "left")
            .withColumn("lengths", squared_norms)
            .select("point", "point_salts", "cluster_no", distances.alias("distances"))
        )

    def _with(self, lookup: DataFrame, key: str, how: str) -> DataFrame:
        replicated = lookup.withColumn(
            "_salt", explode_salts(F.col(f"{key}_salts"))
        ).drop(f"{key}_salts")
        return self.cells_by[key].join(
            replicated.hint("shuffle_hash"), [key, "_salt"], how
        )
