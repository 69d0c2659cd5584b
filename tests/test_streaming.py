"""Tests that streaming output is independent of arrival order, batch boundaries, duplicate input and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from musicmart.storage.table import Table
from musicmart.streaming import charts, documents
from tests import plain_pages
from tests.builders import write_feeds, review, review_doc
from tests.comparing import assert_same_rows, collect_sorted_rows, run_reference_sql
from tests.stopping import stopped_at

FEED_BY_JOB = {
    charts.stream_chart_ingest: "chart_rows",
    charts.stream_new_tracks: "chart_rows",
    charts.stream_region_week_totals: "chart_rows",
    charts.stream_artist_totals: "chart_rows",
    documents.stream_track_upsert: "track_docs",
    documents.stream_review_upsert: "review_docs",
    documents.stream_track_information: "fetched_pages",
}


def read_feed_rows(folder, feed):
    return pq.read_table(Path(folder) / f"{feed}.parquet").to_pylist()


def expected_table(job, folder):
    if job is documents.stream_track_information:
        return plain_pages.information(folder)
    return run_reference_sql(job.__name__, folder)


def delete_last_batch_commit(out):
    last_commit = max(
        Path(out).glob("control/streams/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", FEED_BY_JOB, ids=lambda job: job.__name__)
def test_stream_handles_out_of_order_batches_and_restarts(
    spark, awkward_feeds, tmp_path, out, job
):
    feed = FEED_BY_JOB[job]
    folder = str(tmp_path / "in")
    rows = read_feed_rows(awkward_feeds, feed)
    random.Random(4).shuffle(rows)
    if feed == "chart_rows":
        write_feeds(folder, track_docs=read_feed_rows(awkward_feeds, "track_docs"))

    job(spark, write_feeds(folder, **{feed: rows[0::3]}), out)
    write_feeds(folder, **{feed: rows[1::3] + rows[0::6]})
    write_feeds(folder, **{feed: rows[2::3]})
    with stopped_at(Table, "_write"):
        job(spark, folder, out, bytes_per_batch=1)
    job(spark, folder, out, bytes_per_batch=1)
    delete_last_batch_commit(out)
    assert_same_rows(job(spark, folder, out), expected_table(job, awkward_feeds))

    files_before = set(Path(out).rglob("*.parquet"))
    job(spark, folder, out)
    assert set(Path(out).rglob("*.parquet")) == files_before


def test_streamed_track_information_matches_reference(spark, medium_feeds):
    assert_same_rows(
        documents.stream_track_information(spark, medium_feeds),
        plain_pages.information(medium_feeds),
    )


def test_stale_review_list_does_not_overwrite_newer_empty_list(spark, tmp_path, out):
    batches = [
        [
            review_doc("t1", 1, [review("first")]),
            review_doc("t2", 1, [review("other")]),
        ],
        [review_doc("t1", 3, [])],
        [review_doc("t1", 2, [review("late")])],
    ]
    for batch in batches:
        reviews_df = documents.stream_review_upsert(
            spark, write_feeds(tmp_path / "in", review_docs=batch), out
        )
    assert collect_sorted_rows(reviews_df.select("review")) == [("other",)]
