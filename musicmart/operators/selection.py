"""Latest-record and top-N selection. Each task reduces its rows before the shuffle, so hot keys cost no extra."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, comparing ``version_cols`` in order."""
    values = F.struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(F.max_by(values, F.struct(*version_cols)).alias("_latest"))
        .select(*key, "_latest.*")
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit before the shuffle for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, with their 1-based rank in ``place``. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
