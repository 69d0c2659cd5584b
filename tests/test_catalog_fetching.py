import json

from musicmart.plans import fetch_planning, loads, raw_store, staging
from musicmart.storage.run_log import read_run_log
from tests.builders import (
    album,
    artist,
    chart_file,
    day,
    write_feeds,
    response,
    track,
    track_doc,
)
from tests.comparing import collect_sorted_rows, run_reference_sql


def test_stores_new_documents_once_with_all_fields(spark, feeds, out):
    def parse_rows(result):
        return [(*row[:-1], json.loads(row[-1])) for row in collect_sorted_rows(result)]

    expected = parse_rows(run_reference_sql("new_catalog_documents", feeds))
    assert parse_rows(raw_store.store_api_documents(spark, feeds, out)) == expected
    assert raw_store.store_api_documents(spark, feeds, out).count() == 0
    assert collect_sorted_rows(
        raw_store.stored_keys(spark, out).select("object_key")
    ) == collect_sorted_rows((row[2],) for row in expected)


def test_quarantines_failed_responses_for_retry(spark, awkward_feeds, out):
    raw_store.store_api_documents(spark, awkward_feeds, out)
    quarantine_df = spark.read.parquet(f"{out}/quarantine/api_responses")
    assert collect_sorted_rows(quarantine_df.select("response_id")) == [
        (7,),
        (8,),
        (9,),
        (10,),
        (11,),
    ]


def test_fetched_since_excludes_earlier_responses(spark, tmp_path):
    input_dir = write_feeds(
        tmp_path,
        api_responses=[
            response(n, "artists", [artist(f"a{n}")], on_day=n) for n in (1, 2)
        ],
    )
    assert collect_sorted_rows(
        raw_store.store_api_documents(spark, input_dir, fetched_since=day(2)).select(
            "entity_id"
        )
    ) == [("a2",)]


def test_plans_requests_for_single_run_date(spark, tmp_path):
    input_dir = write_feeds(
        tmp_path,
        chart_rows=chart_file("kr", 1, {"a": 1}) + chart_file("kr", 2, {"b": 1}),
    )
    assert collect_sorted_rows(
        fetch_planning.plan_track_requests(spark, input_dir, run_dates=[day(2)])
    ) == [(0, 0, "b", 1)]


def test_new_chart_entry_produces_page_url_end_to_end(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        chart_rows=chart_file("kr", 1, {"known": 9, "new": "bad"}),
        track_docs=[track_doc("known")],
    )
    staging.chart_snapshot(spark, data_dir, data_dir)
    assert collect_sorted_rows(
        fetch_planning.plan_track_requests(spark, data_dir, data_dir)
    ) == [(0, 0, "new", 1)]

    write_feeds(
        data_dir,
        api_responses=[response(1, "tracks", [track("new", artists=("a2", "a1"))])],
    )
    assert collect_sorted_rows(
        fetch_planning.plan_album_artist_requests(spark, data_dir, data_dir, workers=1)
    ) == [
        ("albums", 0, 0, "b1", 1),
        ("artists", 0, 0, "a1,a2", 2),
    ]

    write_feeds(data_dir, api_responses=[response(2, "albums", [album("b1")])])
    write_feeds(
        data_dir, api_responses=[response(3, "artists", [artist("a1"), artist("a2")])]
    )
    raw_store.store_api_documents(spark, data_dir, data_dir)
    assert collect_sorted_rows(
        loads.load_track(spark, data_dir, data_dir).select("track_id")
    ) == [("known",), ("new",)]
    pages_df = fetch_planning.plan_track_pages(
        spark, data_dir, data_dir, only_requested=True
    )
    assert collect_sorted_rows(pages_df.select("page_url")) == [
        ("https://pages.example/music/Band%20a1/_/Song%20new",)
    ]
    metrics = dict(
        collect_sorted_rows(
            read_run_log(spark, data_dir)
            .filter("job LIKE 'plan%'")
            .select("measure", "value")
        )
    )
    assert metrics == {
        "new_tracks": 1,
        "new_albums": 1,
        "new_artists": 2,
        "rows_before": 2,
        "rows_after": 1,
    }
    assert fetch_planning.plan_track_requests(spark, data_dir, data_dir).count() == 0


def test_incremental_run_preserves_quarantined_responses(spark, tmp_path):
    for on_day in (1, 2):
        data_dir = write_feeds(
            tmp_path, api_responses=[response(on_day, "tracks", None, on_day)]
        )
        for _ in range(2):
            raw_store.store_api_documents(
                spark, data_dir, data_dir, fetched_since=day(on_day)
            )
    assert collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/quarantine/api_responses").select("response_id")
    ) == [(1,), (2,)]
