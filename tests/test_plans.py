"""Tests for the query plan properties that determine whether a job scales to much larger data."""

import inspect
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from musicmart.jobs import JOBS, SECTIONS
from musicmart.operators import frames, graph
from musicmart.plans import (
    chart_trends,
    credits,
    dashboard,
    loads,
    measures,
    raw_store,
    scraping,
)
from musicmart.schemas import TRACK_CHART
from musicmart.sources.feeds import FeedReader
from musicmart.sources.tables import TableReader
from musicmart.storage.location import Location
from musicmart.storage.warehouse import Warehouse
from tests.builders import chart_file, day, write_feeds
from tests.comparing import collect_sorted_rows

REPORTS = [
    name
    for name, job in JOBS.items()
    if "folder" in inspect.signature(job).parameters and job not in SECTIONS["Models"]
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_use_udfs_only_for_page_parsing(
    spark, small_feeds, as_on_a_cluster, plan_of, name
):
    plan = plan_of(JOBS[name](spark, small_feeds))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert ("ArrowEvalPython" in plan) == (
        name in ("extract_reviews", "plan_review_pages")
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_feeds, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        dashboard.top_ten_tracks(spark, small_feeds)
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(chart_trends.daily_top_climbers(spark, small_feeds)),
    )


def test_scans_push_down_filters_and_prune_columns(spark, small_feeds, plan_of):
    plan = plan_of(dashboard.streams_by_region(spark, small_feeds))
    assert "StringEndsWith(file_path,.csv)" in plan and "track_name" not in plan
    assert "body" not in plan_of(raw_store.stored_keys(spark, small_feeds))


def test_json_documents_are_parsed_once(spark, small_feeds, plan_of):
    tables = TableReader(spark, small_feeds)
    for df in (
        tables.track,
        tables.track_artist,
        tables.information,
        tables.tags,
        tables.reviews,
    ):
        assert plan_of(df).count("from_json") == 1


def test_raw_html_is_not_shuffled(spark, large_feeds, plan_of):
    plan = plan_of(scraping.extract_reviews(spark, large_feeds))
    assert "Exchange" not in plan[plan.index("ArrowEvalPython") :]


def test_date_range_prunes_partitions(spark, small_feeds, out, plan_of):
    loads.load_track_chart(spark, small_feeds, out)
    plan = plan_of(dashboard.streams_by_region(spark, out, day(3), day(4)))
    assert re.search(r"PartitionFilters: \[.*2024-01-03.*2024-01-04", plan)
    assert "ReadSchema: struct<stream_count:bigint,region:string>" in plan
    assert plan.count("Exchange") == 1


def test_run_date_filter_is_pushed_down(spark, tmp_path, plan_of):
    lines = [
        line for on_day in (1, 2, 3) for line in chart_file("kr", on_day, {"a": on_day})
    ]
    reader = FeedReader(spark, write_feeds(tmp_path, chart_rows=lines, track_docs=[]))
    folder = Path(lines[1]["file_path"]).parent
    assert f"GreaterThanOrEqual(file_path,{folder}" in plan_of(
        reader.read("chart_rows", [day(2)])
    )
    assert f"GreaterThanOrEqual(run_date,{day(2)})" in plan_of(
        reader.read("track_docs", [day(2)])
    )
    assert collect_sorted_rows(
        reader.read("chart_rows", [day(1), day(3), day(9)]).select("streams")
    ) == [("1",), ("3",)]


def test_date_range_is_pushed_down_to_raw_chart_scan(spark, small_feeds, plan_of):
    plan = plan_of(dashboard.streams_by_region(spark, small_feeds, day(3), day(4)))
    assert re.search(
        rf"GreaterThanOrEqual\(file_path,\S*{day(3)}.*LessThanOrEqual\(file_path,\S*{day(4)}",
        plan,
    )


def test_latest_review_shuffles_once_without_text_columns(spark, small_feeds, plan_of):
    plan = plan_of(credits.latest_review_per_track(spark, small_feeds))
    (shuffle_input,) = re.findall("Exchange.*\n(.*)", plan)
    assert "partial_max" in shuffle_input and not re.search(
        r"\b(review|reviews|body|doc)#", shuffle_input
    )


def test_chart_is_deduplicated_and_clustered_in_one_shuffle(
    spark, small_feeds, out, plan_of
):
    table = Warehouse(Location(spark, out)).table(TRACK_CHART)
    assert (
        plan_of(
            table._clustered(TableReader(spark, small_feeds).chart_with_repeats)
        ).count("Exchange")
        == 1
    )


@pytest.fixture
def small_skew_counts(as_on_a_cluster, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def test_aqe_splits_skewed_artist_credits_join(spark, small_skew_counts, plan_of):
    ids = spark.range(30_000).repartition(4)
    tables = SimpleNamespace(
        track_artist=ids.selectExpr(
            "id AS track_id", "if(id % 3 = 0, 0, id) AS artist_id"
        ),
        with_repeats=lambda spec: ids.selectExpr(
            f"id AS {spec.entity_id}", "string(hash(id)) AS name"
        ),
    )
    assert re.search(
        r"skew=true\) \[artist_id",
        plan_of(credits.get_credits_with_names(tables), run=True),
    )


def test_aqe_splits_skewed_track_tags_join(spark, small_skew_counts, plan_of):
    chart = spark.range(30_000).selectExpr(
        "id AS region", "if(id % 3 = 0, 0, id) AS track_id", "1 AS stream_count"
    )
    tags = spark.range(30_000).selectExpr("id AS track_id", "id % 5 AS tag").distinct()
    assert "skew=true" in plan_of(
        measures.sum_streams_via_bridge(chart.repartition(4), tags, "tag", "region"),
        run=True,
    )


def test_aqe_splits_skewed_join_on_high_degree_node(spark, small_skew_counts, plan_of):
    ids = spark.range(30_000).repartition(4)
    edges = ids.selectExpr("if(id % 3 = 0, 0, id) AS node", "id AS other")
    leaders = ids.selectExpr("id AS node", "id div 2 AS leader")
    assert re.search(
        r"skew=true\) \[node", plan_of(graph._contract(edges, leaders), run=True)
    )


def test_keys_are_broadcast_only_within_size_threshold(
    spark, as_on_a_cluster, plan_of, monkeypatch
):
    monkeypatch.setattr(frames, "LARGEST_BROADCAST_BYTES", 1_000)
    for num_keys, is_broadcast in ((10, True), (1_000, False)):
        joined = spark.range(5_000).join(
            frames.broadcast_if_small(spark.range(num_keys)), "id", "left_anti"
        )
        assert ("BroadcastHashJoin" in plan_of(joined)) == is_broadcast
