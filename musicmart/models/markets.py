"""Cluster regions into markets with similar listening preferences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.models.kmeans import k_means
from musicmart.operators.skew import salted_join
from musicmart.plans import measures
from musicmart.sources.tables import TableReader
from musicmart.storage.scratch import checkpoint


def cluster_regions_by_taste(
    spark: SparkSession, folder: str, markets: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster regions with k-means, using each tag's share of the region's streams as a feature.

    ``distance`` is the squared distance from a region's feature vector to its cluster centroid.
    """
    tables = TableReader(spark, folder)
    streams = checkpoint(
        measures.sum_streams_via_bridge(
            tables.track_chart, tables.tags, "tag", "region"
        )
    )
    top_tag = F.min_by("tag", F.struct(-F.col("streams"), "tag")).alias("top_tag")
    regions = (
        streams.groupBy("region")
        .agg(F.sum("streams").alias("total"), top_tag)
        .filter("total > 0")
    )
    shares = salted_join(streams, regions.drop("top_tag"), ["region"]).selectExpr(
        "region AS point", "tag AS feature", "streams / total AS value"
    )
    return regions.drop("total").join(
        k_means(shares, markets, seed).withColumnRenamed("point", "region"), "region"
    )
