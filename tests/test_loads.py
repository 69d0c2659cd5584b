import csv
import io
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from musicmart import schemas
from musicmart.functions.json_values import parse_object
from musicmart.plans import credits, dashboard, loads, staging
from musicmart.storage import warehouse
from musicmart.storage.location import Location
from musicmart.storage.run_log import read_run_log
from musicmart.storage.stage import get_staging_table
from musicmart.storage.warehouse import Warehouse
from tests.builders import (
    chart_file,
    day,
    document,
    info_doc,
    write_feeds,
    review,
    review_doc,
    track_doc,
)
from tests.comparing import (
    assert_matches_sql,
    assert_sequential_ids,
    assert_same_rows,
    collect_sorted_rows,
)


def plain_value(text, field):
    """Parse a staged value as the field's type, raising ValueError if it is invalid."""
    if not text and not field.required:
        return None
    if field.type == "string" and text:
        return text
    limit = {"int": 2**31, "bigint": 2**63}.get(field.type)
    if limit and re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    if field.type == "date" and re.fullmatch(r"\d{4}(-\d\d){0,2}", text):
        return date.fromisoformat((text + "-01-01")[:10] if field.partial else text)
    if field.type == "timestamp_ntz" and len(text) == 16:
        return datetime.strptime(text, "%Y-%m-%d %H:%M")
    raise ValueError(text)


def reference_load(folder, spec):
    """Return a table's expected load report entry and rows, using the standard library's CSV reader."""
    files = pq.read_table(Path(folder) / "stage_files.parquet").to_pylist()
    table_files = (
        row for row in files if row["file_path"].startswith(f"transform/{spec.name}/")
    )
    bodies = [
        io.StringIO(row["body"].removeprefix("\ufeff"), newline="")
        for row in table_files
    ]
    records = [
        record for body in bodies for record in list(filter(None, csv.reader(body)))[1:]
    ]
    valid_rows = []
    for record in records:
        try:
            valid_rows.append(
                tuple(map(plain_value, record + [""] * len(spec.fields), spec.fields))
            )
        except ValueError:
            continue
    rows = valid_rows if spec is schemas.REVIEWS else set(valid_rows)
    return (
        spec.name,
        len(bodies),
        len(records),
        len(records) - len(valid_rows),
        len(rows),
    ), rows


def test_rebuild_from_stage_matches_reference_load(spark, feeds, out):
    report_df = loads.rebuild_warehouse_from_stage(spark, feeds, out)
    assert_same_rows(
        report_df, [reference_load(feeds, spec)[0] for spec in schemas.ALL_TABLES]
    )
    for spec in schemas.ALL_TABLES:
        table_df = Warehouse(Location(spark, out)).table(spec).read()
        assert_same_rows(table_df.drop("id"), reference_load(feeds, spec)[1])
        if spec.numbered:
            assert_sequential_ids(table_df)


@pytest.mark.parametrize(
    "job, spec",
    [
        (loads.copy_staged_track_chart, schemas.TRACK_CHART),
        (loads.copy_staged_information, schemas.INFORMATION),
        (loads.copy_staged_reviews, schemas.REVIEWS),
    ],
)
def test_single_table_copy_matches_reference_load(spark, awkward_feeds, job, spec):
    assert_same_rows(
        job(spark, awkward_feeds).drop("id"), reference_load(awkward_feeds, spec)[1]
    )


def test_reviews_load_from_the_latest_documents(spark, feeds):
    reviews_df = loads.load_reviews(spark, feeds)
    assert_matches_sql(reviews_df.drop("id"), "reviews", feeds)
    assert_sequential_ids(reviews_df)


def test_track_chart_loads_distinct_valid_rows(
    spark, feeds, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(warehouse, "_TASKS_PER_DATE", 1 / 2)
    chart_df = loads.load_track_chart(spark, feeds)
    assert_matches_sql(chart_df.drop("id"), "track_chart", feeds)
    assert_sequential_ids(chart_df)


def test_very_long_string_loads_without_truncation(spark, tmp_path):
    folder = write_feeds(
        tmp_path, info_docs=[info_doc("t1", introduction="x" * 25_000_000)]
    )
    assert collect_sorted_rows(
        loads.load_information(spark, folder).selectExpr("length(introduction)")
    ) == [(25_000_000,)]


def test_oversized_document_raises_instead_of_being_skipped(spark):
    df = spark.range(1).selectExpr(
        """concat('{"a": "', repeat('x', int(id) + 135000000), '"}') AS body"""
    )
    with pytest.raises(Exception, match="too large"):
        df.select(parse_object(df.body, "struct<a: variant>").isNull()).collect()


def test_duplicate_nested_key_loads_regardless_of_session_config(
    spark, tmp_path, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    body = '{"id": "t1", "name": "n", "duration_ms": 1, "album": {"id": "b1", "x": 1, "x": 2}}'
    folder = write_feeds(tmp_path, track_docs=[document("track_docs", "t1", 1, body)])
    assert collect_sorted_rows(loads.load_track(spark, folder)) == [
        (1, "t1", "b1", "n", 1)
    ]


def test_values_of_wrong_type_are_staged_verbatim_but_not_loaded(spark, tmp_path, out):
    reviews = review_doc(
        "t1", 1, [review(1), review(2), review(""), review(None), review("3")]
    )
    folder = write_feeds(
        tmp_path / "in", track_docs=[track_doc("t1", name=1999)], review_docs=[reviews]
    )
    staging.stage_music_files(spark, folder, out)
    assert collect_sorted_rows(staging.stage_page_files(spark, folder, out)) == [
        ("reviews", day(1), 4, 1)
    ]
    assert collect_sorted_rows(
        get_staging_table(Location(spark, out), schemas.TRACK).read().select("name")
    ) == [("1999",)]
    assert collect_sorted_rows(loads.copy_staged(spark, schemas.TRACK, out)) == []
    assert collect_sorted_rows(
        loads.copy_staged_reviews(spark, out).select("review")
    ) == [("3",)]


def test_very_long_review_list_loads_without_truncation(spark, tmp_path):
    folder = write_feeds(
        tmp_path,
        review_docs=[
            review_doc("hit", 1, [review("again", likes=n) for n in range(20_001)])
        ],
    )
    assert collect_sorted_rows(loads.load_reviews(spark, folder).select("likes")) == [
        (n,) for n in range(20_001)
    ]


def test_staging_then_copying_equals_loading_directly(spark, awkward_feeds, out):
    staging.stage_music_files(spark, awkward_feeds, out)
    staging.stage_page_files(spark, awkward_feeds, out)
    loads.rebuild_warehouse_from_stage(spark, out, out)
    for spec in schemas.ALL_TABLES:
        assert_matches_sql(
            Warehouse(Location(spark, out)).table(spec).read().drop("id"),
            spec.name,
            awkward_feeds,
        )


def test_rebuild_overwrites_table(spark, tmp_path, out):
    loads.load_track(
        spark,
        write_feeds(tmp_path / "a", track_docs=[track_doc("t1"), track_doc("t2")]),
        out,
    )
    new_feeds = write_feeds(tmp_path / "b", track_docs=[track_doc("t3")])
    for _ in range(2):
        assert collect_sorted_rows(loads.load_track(spark, new_feeds, out)) == [
            (1, "t3", "b1", "Song t3", 200_000)
        ]


@pytest.mark.parametrize(
    "job",
    [loads.load_album, loads.copy_staged_reviews, loads.rebuild_warehouse_from_stage],
)
def test_missing_input_raises_without_writing_output(spark, tmp_path, out, job):
    with pytest.raises(FileNotFoundError):
        job(spark, write_feeds(tmp_path / "in", track_docs=[track_doc("t1")]), out)
    assert not Path(out).exists()


def test_snapshot_rerun_overwrites_only_selected_dates(spark, tmp_path, out):
    folder = write_feeds(
        tmp_path / "in",
        chart_rows=chart_file("kr", 1, {"a": 1}) + chart_file("kr", 2, {"a": 2}),
    )
    staging.chart_snapshot(spark, folder, out)
    write_feeds(
        folder, chart_rows=chart_file("us", 1, {"a": 3}) + chart_file("us", 2, {"a": 4})
    )
    staging.chart_snapshot(spark, folder, out, [day(2)])
    assert collect_sorted_rows(
        staging.snapshot_table(Location(spark, out)).read().select("stream_count")
    ) == [(1,), (2,), (4,)]
    assert set(
        collect_sorted_rows(read_run_log(spark, out).select("measure", "value"))
    ) == {("rows_read", 2), ("rows_written", 2)}


def test_newer_staged_reviews_replace_older_ones(spark, tmp_path, out):
    documents = [
        review_doc("t1", 1, [review("a"), review("b")]),
        review_doc("t2", 1, [review("c")]),
    ]
    folder = write_feeds(
        tmp_path / "in", review_docs=[*documents, review_doc("t1", 2, [review("d")])]
    )
    assert collect_sorted_rows(
        staging.stage_page_files(spark, folder, out, [day(1)])
    ) == [("reviews", day(1), 3, 2)]
    assert collect_sorted_rows(
        staging.stage_page_files(spark, folder, out, [day(2)])
    ) == [("reviews", day(2), 1, 1)]
    assert collect_sorted_rows(
        staging.stage_page_files(spark, folder, out, [day(1)])
    ) == [("reviews", day(1), 1, 1)]


def test_reports_and_sql_run_on_a_loaded_warehouse(spark, tmp_path, out):
    chart_rows = [
        row
        for on_day in (1, 2, 3)
        for row in chart_file("kr", on_day, {"t1": 10**on_day})
    ]
    loads.load_track_chart(
        spark, write_feeds(tmp_path / "in", chart_rows=chart_rows), out
    )
    assert collect_sorted_rows(dashboard.streams_by_region(spark, out)) == [
        ("kr", 1110)
    ]
    assert collect_sorted_rows(
        dashboard.streams_by_region(spark, out, day(2), day(2))
    ) == [("kr", 100)]
    query = "SELECT sum(stream_count) FROM track_chart WHERE chart_date > :after"
    assert collect_sorted_rows(
        credits.query_warehouse(spark, out, query, {"after": day(1)})
    ) == [(1100,)]
    assert collect_sorted_rows(
        credits.query_warehouse(spark, out, "SELECT id FROM track_chart")
    ) == [(1,), (2,), (3,)]

    Warehouse(Location(spark, out)).register("music")
    assert collect_sorted_rows(
        spark.sql("SELECT count(*), max(id) FROM music.track_chart")
    ) == [(3, 3)]
    assert all(
        spark.table(f"music.{spec.name}").count() == 0
        for spec in (schemas.ALBUM, schemas.REVIEWS)
    )
