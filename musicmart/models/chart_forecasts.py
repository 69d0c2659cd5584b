"""Next-day chart forecasts per track and region, trained on historical data and returned for the last two weeks."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musicmart.models.linear import fit_linear
from musicmart.sources.tables import TableReader
from musicmart.storage.scratch import checkpoint

TEST_DAYS = 14
_CHANGE_LAGS = (1, 2, 3)
_WEEKDAY_FEATURES = [f"weekday(chart_date) = {day}" for day in range(1, 7)]


def forecast_next_day_streams(
    spark: SparkSession, folder: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Forecast streams for each entry in the test period that also charted the previous day.

    A linear regression predicts the change in log streams from the weekday, the track's days on that chart and its
    lagged changes. It is trained on the days before the test period, and each forecast uses only earlier days' data.
    """
    track_window = Window.partitionBy("region", "track_id").orderBy("chart_date")
    history = _load_daily_entries(spark, folder).withColumns(
        {
            "previous_streams": F.lag("streams").over(track_window),
            "previous_level": F.lag("level").over(track_window),
            "previous_age": F.lag("age").over(track_window),
            **{
                f"change_{days}": F.lag("change", days).over(track_window)
                for days in _CHANGE_LAGS
            },
        }
    )
    examples = _mark_test_period(history, test_days).dropna(subset="change")
    features = [
        *_WEEKDAY_FEATURES,
        "1 / previous_age",
        "ln(previous_age)",
        *(f"coalesce(change_{days}, 0)" for days in _CHANGE_LAGS),
        *(f"change_{days} IS NULL" for days in _CHANGE_LAGS),
    ]
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    predicted_change = fit_linear(
        estimator, examples.filter("NOT is_test"), features, "change"
    )
    return examples.filter("is_test").select(
        "region",
        "track_id",
        "chart_date",
        "previous_streams",
        F.col("streams").alias("actual_streams"),
        F.greatest(
            F.expm1(F.col("previous_level") + predicted_change), F.lit(0.0)
        ).alias("predicted_streams"),
    )


def predict_chart_exit(
    spark: SparkSession, folder: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Predict the next-day exit probability of each test-period entry for which the next day's chart is available.

    A logistic regression uses the entry's distance from the bottom of its chart and its change relative to the chart
    average. To avoid leakage, it is trained only on entries whose outcome also precedes the test period.
    """
    entries = _mark_test_period(_load_daily_entries(spark, folder), test_days)
    region_window = Window.partitionBy("region").orderBy("chart_date")
    chart_stats = (
        entries.groupBy("region", "chart_date", "is_test")
        .agg(
            F.max("rank").alias("last_rank"),
            F.min("level").alias("lowest_level"),
            F.avg("change").alias("mean_change"),
        )
        .withColumn(
            "next_chart", F.lead(F.struct("chart_date", "is_test")).over(region_window)
        )
        .filter("datediff(next_chart.chart_date, chart_date) = 1")
    )
    examples = checkpoint(
        entries.join(chart_stats.drop("is_test"), ["region", "chart_date"])
    )
    features = [
        "rank = last_rank",
        "rank / last_rank",
        "ln(1 + last_rank - rank)",
        "ln(0.02 + level - lowest_level)",
        "level - lowest_level",
        "coalesce(change - mean_change, 0)",
        "change IS NULL",
        "ln(age)",
    ]
    estimator = LogisticRegression(maxIter=20, regParam=1e-4, tol=1e-4)
    log_odds = fit_linear(
        estimator, examples.filter("NOT next_chart.is_test"), features, "gone_next_day"
    )
    return examples.filter("is_test").select(
        "region",
        "track_id",
        "chart_date",
        F.col("gone_next_day").alias("dropped"),
        (1 / (1 + F.exp(-log_odds))).alias("exit_probability"),
    )


def _load_daily_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load one row per region, track and day. ``level`` is log streams and ``change`` is its day-over-day delta."""
    entries = (
        TableReader(spark, folder)
        .chart_with_repeats.groupBy("region", "track_id", "chart_date")
        .agg(
            F.max("stream_count").alias("streams"),
            F.expr("ln(1D + greatest(max(stream_count), 0)) AS level"),
            F.expr("double(greatest(min(now_rank), 1)) AS rank"),
            F.expr("greatest(min(total_days_on_chart), 1) AS age"),
        )
    )
    track_window = Window.partitionBy("region", "track_id").orderBy("chart_date")
    charted_previous_day = F.lag("chart_date").over(track_window) == F.date_sub(
        "chart_date", 1
    )
    return entries.withColumns(
        {
            "change": F.when(
                charted_previous_day, F.col("level") - F.lag("level").over(track_window)
            ),
            "gone_next_day": ~F.equal_null(
                F.lead("chart_date").over(track_window), F.date_add("chart_date", 1)
            ),
        }
    )


def _mark_test_period(entries: DataFrame, test_days: int) -> DataFrame:
    entries = checkpoint(entries)
    latest_date = entries.agg(F.max("chart_date")).first()[0]
    return entries.withColumn(
        "is_test", F.datediff(F.lit(latest_date), "chart_date") < test_days
    )
