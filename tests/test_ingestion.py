from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from musicmart import schemas
from musicmart.plans.fetch_planning import (
    plan_album_artist_retries,
    plan_refetch_requests,
)
from musicmart.plans.ingestion import (
    DOCUMENT_TABLES,
    ingest_fetched_feeds,
    repair_catalog_documents,
)
from musicmart.plans.raw_store import stored_keys
from musicmart.sources.pages import INFORMATION_COLUMNS
from musicmart.storage.table import Table
from tests import plain_pages
from tests.builders import (
    album,
    album_doc,
    artist_doc,
    day,
    document,
    page_fetch,
    info_doc,
    write_feeds,
    response,
    review,
    review_doc,
    review_page,
    review_html,
    track,
    track_doc,
    track_page,
    wiki_page,
)
from tests.comparing import (
    assert_warehouse_matches_rebuild,
    read_warehouse_rows,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.stopping import stopped_at


def test_ingestion_report_counts_changed_rows(spark, tmp_path, out):
    unchanged_review = review("same", "2024-03-03 17:07", 12)
    folder = write_feeds(
        tmp_path / "in",
        track_docs=[track_doc("t1")],
        info_docs=[info_doc("t1")],
        review_docs=[
            review_doc("t1", 99, [unchanged_review, review("old")]),
            *(review_doc(t, 1, [unchanged_review]) for t in ("t2", "t3")),
        ],
        api_responses=[
            response(
                1,
                "tracks",
                [
                    track("t1", name="Ignored"),
                    track("t2", ("a1", "a2")),
                    track("t3", name=""),
                ],
            ),
            response(2, "albums", None),
        ],
        fetched_pages=[
            page_fetch(1, "t1", "track", track_page(tags=("pop", "rock"))),
            page_fetch(
                2,
                "t1",
                "reviews",
                review_page(
                    review_html("same"), review_html("new"), review_html("new")
                ),
            ),
            page_fetch(3, "t2", "reviews", review_page(review_html(""))),
            page_fetch(4, "t3", "reviews", review_page(review_html("same"))),
        ],
    )
    store_path = str(tmp_path / "raw")
    assert collect_sorted_rows(
        ingest_fetched_feeds(spark, folder, out, store_path)
    ) == [
        ("information", "t1", 1, 0, 2),
        ("reviews", "t1", 1, 1, 2),
        ("reviews", "t2", 0, 1, 0),
        ("tags", "t1", 1, 0, 2),
        ("track", "t2", 1, 0, 1),
        ("track_artist", "t2", 2, 0, 2),
        ("track_artist", "t3", 1, 0, 1),
    ]
    assert (
        collect_sorted_rows(ingest_fetched_feeds(spark, folder, out, store_path)) == []
    )
    assert spark.read.parquet(f"{store_path}/quarantine/api_responses").count() == 1
    assert not (Path(out) / "store").exists()


def test_later_pages_are_loaded_after_interrupted_run(spark, tmp_path):
    folder = write_feeds(
        tmp_path, fetched_pages=[page_fetch(1, "t1", "track", track_page("1"))]
    )
    ingest_fetched_feeds(spark, folder, folder)
    write_feeds(
        folder, fetched_pages=[page_fetch(2, "t1", "wiki", wiki_page("same day"))]
    )
    with stopped_at(Table, "_write", "warehouse/information"):
        ingest_fetched_feeds(spark, folder, folder)
    write_feeds(
        folder, fetched_pages=[page_fetch(3, "t1", "track", track_page("2"), on_day=93)]
    )
    ingest_fetched_feeds(spark, folder, folder)
    actual = read_warehouse_rows(
        spark, folder, schemas.INFORMATION, "listeners", "introduction"
    )
    assert actual == [(1, "same day"), (2, "same day")]
    assert_warehouse_matches_rebuild(spark, folder)


def test_invalid_tracks_and_failed_album_are_refetched_and_loaded(spark, tmp_path):
    # The stored track documents are intentionally invalid.
    folder = write_feeds(
        tmp_path,
        track_docs=[
            document("track_docs", "t1", 50, '{"id": "t1"'),
            track_doc("t2", name=""),
        ],
        album_docs=[album_doc("b1")],
        artist_docs=[artist_doc("a1")],
        api_responses=[
            response(1, "tracks", [track("t3", album={"id": "b2"})]),
            response(2, "albums", [{"error": {"status": 502}}]),
        ],
    )
    ingest_fetched_feeds(spark, folder, folder)
    assert collect_sorted_rows(plan_refetch_requests(spark, folder, workers=1)) == [
        ("tracks", 0, 0, "t1,t2", 2)
    ]
    expected_retry = ("albums", "b2", "https://api.example/v1/albums/b2?market=US", 1)
    assert collect_sorted_rows(plan_album_artist_retries(spark, folder)) == [
        expected_retry
    ]

    write_feeds(
        folder,
        api_responses=[
            response(
                3,
                "tracks",
                [track("t1", name="Old"), track("t1"), track("t1", name="")],
            )
        ],
    )
    unresolved_row = ("tracks", "t2", "open", None, None)
    repaired_row = ("tracks", "t1", "repaired", 3, "Song t1")
    assert collect_sorted_rows(repair_catalog_documents(spark, folder, folder)) == [
        repaired_row,
        unresolved_row,
    ]
    assert collect_sorted_rows(repair_catalog_documents(spark, folder, folder)) == [
        unresolved_row
    ]
    assert collect_sorted_rows(stored_keys(spark, folder).filter("entity_id = 't1'"))[
        0
    ][3:] == (day(50), day(51), 2)
    assert_warehouse_matches_rebuild(spark, folder)

    write_feeds(
        folder,
        api_responses=[
            response(4, "tracks", [track("t2")]),
            response(5, "albums", [album("b2")]),
        ],
    )
    repair_catalog_documents(spark, folder, folder)
    ingest_fetched_feeds(spark, folder, folder)
    assert read_warehouse_rows(spark, folder, schemas.TRACK, "track_id") == [
        ("t1",),
        ("t2",),
        ("t3",),
    ]
    assert read_warehouse_rows(spark, folder, schemas.ALBUM, "album_id") == [
        ("b1",),
        ("b2",),
    ]
    assert (
        plan_refetch_requests(spark, folder).count()
        == plan_album_artist_retries(spark, folder).count()
        == 0
    )


def test_sample_feed_ingestion_matches_reference_sql(spark, small_feeds, tmp_path, out):
    docs_by_feed = {
        feed: pq.read_table(f"{small_feeds}/{feed}.parquet").to_pylist()
        for feed in schemas.DOCUMENT_FOLDERS
    }
    new_docs, reviews_by_track = [], defaultdict(list)
    for kind, entity_id, *_, body in collect_sorted_rows(
        run_reference_sql("new_catalog_documents", small_feeds)
    ):
        new_docs.append((schemas.CATALOG_KINDS[kind].feed, entity_id, body))
    for track_id, *values in plain_pages.information(small_feeds):
        new_docs.append(
            ("info_docs", track_id, dict(zip(INFORMATION_COLUMNS[1:], values)))
        )
    for track_id, _, _, text, written_at, likes in plain_pages.reviews(small_feeds):
        reviews_by_track[track_id].append(
            review(text, f"{written_at:%Y-%m-%d %H:%M}", likes)
        )
    new_docs += [
        ("review_docs", track_id, {track_id: reviews})
        for track_id, reviews in reviews_by_track.items()
    ]
    for feed, entity_id, body in new_docs:
        docs_by_feed[feed].append(document(feed, entity_id, 200, body))
    combined_feeds = write_feeds(tmp_path / "together", **docs_by_feed)
    expected = []

    report = collect_sorted_rows(ingest_fetched_feeds(spark, small_feeds, out))
    for spec in DOCUMENT_TABLES:
        before, after = (
            set(collect_sorted_rows(run_reference_sql(spec.name, folder)))
            for folder in (small_feeds, combined_feeds)
        )
        assert read_warehouse_rows(spark, out, spec) == collect_sorted_rows(after)
        added, removed, totals = (
            Counter(row[0] for row in rows)
            for rows in (after - before, before - after, after)
        )
        expected += [
            (
                spec.name,
                entity_id,
                added[entity_id],
                removed[entity_id],
                totals[entity_id],
            )
            for entity_id in added + removed
        ]
    assert report == sorted(expected) != []
