"""Tests for reading feeds from individual CSV and JSON files."""

import json
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from musicmart import schemas
from musicmart.plans import loads, raw_store, staging
from musicmart.sources.feeds import FeedReader
from musicmart.sources.files import CHART_HEADERS
from musicmart.sources.tables import TableReader
from musicmart.streaming.charts import stream_chart_ingest
from tests.builders import day, review, track
from tests.comparing import assert_matches_sql, collect_sorted_rows

HEADER = "rank,uri,track_name,peak_rank,previous_rank,days_on_chart,streams"


def write(folder, relative_path, text, on_day=1):
    path = folder / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    mtime = datetime.fromisoformat(f"{day(on_day)}T15:00Z").timestamp()
    os.utime(path, (mtime, mtime))


def write_chart(folder, region, text, suffix=".csv", on_day=2):
    write(
        folder,
        f"downloads/charts/{day(1)}/regional-{region}-daily-{day(1)}{suffix}",
        text,
        on_day,
    )


def test_unpacked_sample_feeds_match_reference_sql(spark, small_feeds, tmp_path):
    for feed in schemas.DOCUMENT_FOLDERS:
        for row in pq.read_table(f"{small_feeds}/{feed}.parquet").to_pylist():
            file_name = row["file_path"].rpartition("/")[2]
            if file_name and row["body"]:
                on_day = (row["run_date"] - day(0)).days
                write(
                    tmp_path,
                    f"{schemas.DOCUMENT_FOLDERS[feed]}/{row['run_date']}/{file_name}",
                    row["body"],
                    on_day,
                )
    for path, chart_pdf in (
        pq.read_table(f"{small_feeds}/chart_rows.parquet")
        .to_pandas()
        .groupby("file_path")
    ):
        write(
            tmp_path,
            path[path.index("downloads/") :],
            chart_pdf.rename(columns=CHART_HEADERS).to_csv(index=False),
        )

    reader = TableReader(spark, tmp_path)
    for spec in schemas.ALL_TABLES:
        assert_matches_sql(reader.rows(spec), spec.name, small_feeds)


def test_document_run_date_comes_from_file_mtime(spark, tmp_path):
    write(
        tmp_path,
        "downloads/api/tracks/t1.json",
        json.dumps(track("t1"), indent=4),
        on_day=5,
    )
    write(
        tmp_path,
        "downloads/pages/information/t1.json",
        json.dumps({"genres": ["한국"], "page_url": "u"}, indent=4),
    )
    write(
        tmp_path,
        "downloads/pages/reviews/t1.json",
        json.dumps({"t1": [review("🔥")]}, indent=4, ensure_ascii=False),
    )
    reader = TableReader(spark, tmp_path)
    assert collect_sorted_rows(reader.track) == [("t1", "b1", "Song t1", 200_000)]
    assert collect_sorted_rows(reader.tags) == [("t1", "한국")]
    assert collect_sorted_rows(reader.reviews.select("review")) == [("🔥",)]
    assert collect_sorted_rows(
        raw_store.stored_keys(spark, tmp_path).where("feed = 'track_docs'")
    ) == [("track_docs", "t1", "downloads/api/tracks/t1.json", day(5), day(5), 1)]


def test_uploaded_csv_files_are_listed_and_copied(spark, tmp_path):
    write(tmp_path, "transform/tags/2023-10-01/a.csv", "\ufeffh\nt1,pop\n")
    write(tmp_path, "transform/tags/2023-10-02/a.csv", "h\nt1,pop\nt1,rock\nt2,\n")
    listing_df = staging.stage_listing(spark, tmp_path)
    assert collect_sorted_rows(listing_df.select("table_name", "size_bytes")) == [
        ("tags", 12),
        ("tags", 21),
    ]
    assert collect_sorted_rows(loads.copy_staged(spark, schemas.TAGS, tmp_path)) == [
        (1, "t1", "pop"),
        (2, "t1", "rock"),
    ]


def test_stream_ingests_file_with_old_mtime(spark, tmp_path, out):
    folder = tmp_path / "in"
    for region, on_day in (("kr", 60), ("us", 2)):
        write_chart(folder, region, f"{HEADER}\n1,m:t:a,x,1,1,1,1\n", on_day=on_day)
        chart_df = stream_chart_ingest(spark, folder, out)
    assert collect_sorted_rows(chart_df.select("region")) == [("kr",), ("us",)]


def test_nonexistent_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FeedReader(spark, tmp_path / "nowhere")
