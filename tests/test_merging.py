from pathlib import Path

from pyspark.sql import functions as F

from musicmart.operators import frames
from musicmart.plans import merging
from musicmart.schemas import TRACK
from musicmart.storage.compaction import compact_tables
from musicmart.storage.location import Location
from musicmart.storage.table import Table
from tests.builders import chart_file, day, write_feeds, response, track, track_doc
from tests.comparing import collect_sorted_rows
from tests.stopping import stopped_at


def test_catalog_merge_preserves_ids_and_recovers_from_interruption(
    spark, tmp_path, out
):
    def read_current_tracks():
        tracks_df = merging.current_catalog_table(Location(spark, out), TRACK).read()
        return {
            track_id: values
            for track_id, *values in collect_sorted_rows(
                tracks_df.select("track_id", "id", "duration_ms")
            )
        }

    folder = write_feeds(
        tmp_path / "in",
        track_docs=[track_doc(track_id) for track_id in ("kept", "same", "longer")],
    )
    merging.merge_catalog(spark, folder, out)
    before = read_current_tracks()
    write_feeds(
        folder,
        api_responses=[
            response(
                1,
                "tracks",
                [track("same"), track("longer", duration_ms=9), track("new")],
            )
        ],
    )
    with stopped_at(Table, "_write", "current/track"):
        merging.merge_catalog(spark, folder, out)
    for _ in range(2):
        actions_df = (
            merging.merge_catalog(spark, folder, out).select("action").distinct()
        )
        assert read_current_tracks() == before | {
            "longer": [before["longer"][0], 9],
            "new": [4, 200_000],
        }
    assert collect_sorted_rows(actions_df) == [("kept",), ("unchanged",)]
    compact_tables(spark, out)
    assert spark.read.parquet(f"{out}/current/track").count() == 4


def test_corrections_apply_only_to_selected_dates(spark, tmp_path, out):
    folder = write_feeds(
        tmp_path / "in",
        chart_rows=chart_file("kr", 1, {"a": 1}) + chart_file("kr", 2, {"a": 2}),
    )
    merging.replace_chart_partitions(spark, folder, out)
    for on_day in (1, 2):
        write_feeds(
            folder,
            chart_rows=chart_file(
                "kr", on_day, {"a": 10 * on_day}, landed=9, suffix=" (1).csv"
            ),
        )
    chart_df = merging.replace_chart_partitions(spark, folder, out, [day(2)])
    assert collect_sorted_rows(chart_df.select("stream_count")) == [(1,), (20,)]


def test_chart_files_may_be_applied_in_any_order(spark, tmp_path, out):
    batches = {
        "correction": chart_file("kr", 1, {"a": 3}, landed=9, suffix=" (1).csv")
        + chart_file("kr", 2, {"a": 4}),
        "original": chart_file("kr", 1, {"a": 1, "b": 2})
        + chart_file("us", 1, {"a": 5}),
        "unreadable": chart_file("us", 1, {"a": "bad"}, landed=9, suffix=" (1).csv"),
    }
    folders = {
        name: write_feeds(tmp_path / name, chart_rows=rows)
        for name, rows in batches.items()
    }
    merging.replace_chart_partitions(spark, folders["correction"], out)
    unaffected_files = set(Path(out).glob(f"current/track_chart/chart_date={day(2)}/*"))
    for name in ("original", "unreadable", "correction"):
        chart_df = merging.replace_chart_partitions(spark, folders[name], out)
        assert collect_sorted_rows(chart_df.select("stream_count")) == [
            (3,),
            (4,),
            (5,),
        ]
    assert unaffected_files and all(path.exists() for path in unaffected_files)


def test_rows_per_task_stay_bounded_as_chart_input_grows(
    spark, tmp_path, out, monkeypatch, plan_of
):
    max_partition_sizes = []
    write_plans = []
    original_rewrite = Table.rewrite_partitions
    original_write = Table._write

    def spy_rewrite(table, dates, df):
        max_partition_sizes.append(
            max(
                size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
            )
        )
        original_rewrite(table, dates, df)

    monkeypatch.setattr(merging, "LINES_PER_TASK", 40, raising=False)
    monkeypatch.setattr(frames, "LARGEST_BROADCAST_BYTES", 0)
    monkeypatch.setattr(Table, "rewrite_partitions", spy_rewrite)
    monkeypatch.setattr(
        Table,
        "_write",
        lambda *args: write_plans.append(plan_of(args[1])) or original_write(*args),
    )
    original_rows = [
        row for n in range(100) for row in chart_file(f"r{n}", 1, {"a": 1, "b": 2})
    ]
    corrected_rows = [
        row
        for n in range(30)
        for row in chart_file(f"r{n}", 1, {"a": 3}, landed=9, suffix=" (1).csv")
    ]
    chart_df = merging.replace_chart_partitions(
        spark,
        write_feeds(
            tmp_path / "in", chart_rows=original_rows + corrected_rows + corrected_rows
        ),
        out,
    )
    assert collect_sorted_rows(chart_df.groupBy("stream_count").count()) == [
        (1, 70),
        (2, 70),
        (3, 30),
    ]
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) <= 2 * 40
    assert "REBALANCE" in write_plans[-1]
