import json
from collections import defaultdict

from musicmart.plans import fetch_planning, loads, scraping
from musicmart.schemas import REVIEWS
from musicmart.storage.document_store import DocumentStore
from musicmart.storage.location import Location
from musicmart.storage.table import Table
from musicmart.storage.warehouse import Warehouse
from tests import plain_pages
from tests.builders import (
    day,
    page_fetch,
    write_feeds,
    review,
    review_doc,
    review_page,
    review_html,
    track_page,
    wiki_page,
)
from tests.comparing import (
    assert_sequential_ids,
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.stopping import stopped_at


def read_stored_bodies(spark, folder, feed):
    rows = collect_sorted_rows(
        DocumentStore(Location(spark, folder), feed).read().select("entity_id", "body")
    )
    assert len(dict(rows)) == len(rows)
    return {track_id: json.loads(body) for track_id, body in rows}


def test_track_information_matches_reference(spark, feeds, out):
    expected = [row[:6] for row in plain_pages.information(feeds)]
    result = scraping.extract_track_information(spark, feeds, out)
    assert_same_rows(result, expected)
    documents = {row[0]: dict(zip(result.columns[1:], row[1:])) for row in expected}
    assert read_stored_bodies(spark, out, "info_docs") == documents


def test_reviews_match_reference(spark, feeds):
    assert_same_rows(scraping.extract_reviews(spark, feeds), plain_pages.reviews(feeds))


def test_missing_review_pages_match_reference(spark, feeds):
    assert_same_rows(
        fetch_planning.plan_review_pages(spark, feeds),
        plain_pages.missing_review_pages(feeds),
    )


def test_scraped_review_lists_are_upserted_idempotently(spark, feeds, out):
    sorted_rows = sorted(
        collect_sorted_rows(run_reference_sql("review_lists", feeds)),
        key=lambda row: (row[1], row[0]),
    )
    stored = {track_id: json.loads(items) for _, _, track_id, items in sorted_rows}
    scraped = defaultdict(list)
    for track_id, _, _, text, written_at, likes in plain_pages.reviews(feeds):
        scraped[track_id].append(review(text, f"{written_at:%Y-%m-%d %H:%M}", likes))
    merged = stored | scraped
    actions = dict.fromkeys(stored, "kept") | {
        track_id: "replaced" if track_id in stored else "inserted"
        for track_id in scraped
    }

    expected = [
        (track_id, actions[track_id], len(items), items[0]["review"] if items else None)
        for track_id, items in merged.items()
    ]
    assert_same_rows(scraping.merge_review_documents(spark, feeds, out), expected)
    first_run_bodies = read_stored_bodies(spark, out, "review_docs")
    assert {
        track_id: body[track_id] for track_id, body in first_run_bodies.items()
    } == merged
    scraping.merge_review_documents(spark, feeds, out)
    assert read_stored_bodies(spark, out, "review_docs") == first_run_bodies


def test_appends_only_reviews_after_watermark_exactly_once(spark, feeds, out):
    loaded = collect_sorted_rows(run_reference_sql("reviews", feeds))
    dates_by_track = defaultdict(list)
    for track_id, _, written_at, _ in loaded:
        dates_by_track[track_id] += [written_at] if written_at else []
    expected = {
        (track_id, text, written_at, likes)
        for track_id, _, _, text, written_at, likes in plain_pages.reviews(feeds)
        if text
        and all(
            written_at > existing_date for existing_date in dates_by_track[track_id]
        )
    }
    assert_same_rows(scraping.new_reviews_since_load(spark, feeds, out), expected)
    assert scraping.new_reviews_since_load(spark, feeds, out).count() == 0
    reviews_df = Warehouse(Location(spark, out)).table(REVIEWS).read()
    assert_sequential_ids(reviews_df)
    assert_same_rows(reviews_df.filter(reviews_df.id <= len(loaded)).drop("id"), loaded)
    assert_same_rows(
        reviews_df.filter(reviews_df.id > len(loaded)).drop("id"), expected
    )


def test_retry_after_partial_append_loses_no_reviews(spark, tmp_path, out):
    page = review_page(
        review_html("newest", "3 Mar 2024, 5:07pm"),
        review_html("earlier", "2 Mar 2024, 5:07pm"),
    )
    folder = write_feeds(
        tmp_path / "in",
        review_docs=[],
        fetched_pages=[page_fetch(1, "t1", "reviews", page)],
    )
    with stopped_at(Table, "append"):
        scraping.new_reviews_since_load(spark, folder, out)
    # Simulate a partial append that committed only the file with the latest review.
    table = Warehouse(Location(spark, out)).table(REVIEWS)
    table.append(scraping.extract_reviews(spark, folder).filter("review = 'newest'"))
    scraping.new_reviews_since_load(spark, folder, out)
    assert collect_sorted_rows(table.read().select("review")) == [
        ("earlier",),
        ("newest",),
    ]


def test_fetched_since_includes_earlier_pages_only_for_recently_fetched_tracks(
    spark, tmp_path
):
    fetches = [
        page_fetch(1, "old", "track", track_page(), on_day=91),
        page_fetch(2, "recent", "wiki", wiki_page("from before"), on_day=91),
        page_fetch(3, "recent", "track", track_page(), on_day=92),
    ]
    result = scraping.extract_track_information(
        spark, write_feeds(tmp_path, fetched_pages=fetches), fetched_since=day(92)
    )
    assert collect_sorted_rows(result.select("track_id", "introduction")) == [
        ("recent", "from before")
    ]


def test_stale_fetch_does_not_overwrite_stored_document(spark, tmp_path, out):
    for on_day, listeners, expected in ((92, "1", 1), (94, "2", 2), (93, "3", 2)):
        folder = write_feeds(
            tmp_path / listeners,
            fetched_pages=[page_fetch(1, "t1", "track", track_page(listeners), on_day)],
        )
        scraping.extract_track_information(spark, folder, out)
        assert (
            read_stored_bodies(spark, out, "info_docs")["t1"]["listeners"] == expected
        )


def test_load_jobs_read_scraped_documents(spark, tmp_path):
    introduction = "word " * 50_000 + "end"
    folder = write_feeds(
        tmp_path,
        review_docs=[review_doc("t1", 1, [review("old")])],
        fetched_pages=[
            page_fetch(1, "t1", "track", track_page("1.5K", "12:34", ("pop", "rock"))),
            page_fetch(2, "t1", "wiki", wiki_page(introduction)),
            page_fetch(3, "t1", "reviews", review_page(review_html("new"))),
        ],
    )
    scraping.extract_track_information(spark, folder, folder)
    scraping.merge_review_documents(spark, folder, folder)
    information = loads.load_information(spark, folder)
    assert collect_sorted_rows(information) == [
        (1, "t1", 1500, None, "https://pages.example/t1", introduction)
    ]
    assert collect_sorted_rows(loads.load_tags(spark, folder).select("tag")) == [
        ("pop",),
        ("rock",),
    ]
    assert collect_sorted_rows(
        loads.load_reviews(spark, folder).select("review", "likes")
    ) == [("new", 12)]
