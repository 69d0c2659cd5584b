"""Builders for small test feeds. All tracks, artists, reviews and pages in the tests are synthetic."""

import json
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from musicmart.schemas import DOCUMENT_FOLDERS, FEED_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def noon(day_number: int) -> datetime:
    return datetime.combine(day(day_number), time(12, 0, 30))


def write_feeds(folder: Path, **feeds: list[dict]) -> str:
    """Append a Parquet part file to each given feed under ``folder``."""
    for feed, rows in feeds.items():
        columns = (column.split() for column in FEED_SCHEMAS[feed].split(", "))
        schema = pa.schema(
            [(name, _ARROW_TYPES[type_name]) for name, type_name in columns]
        )
        table_dir = Path(folder) / f"{feed}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def chart_file(
    region, on_day, streams_by_track, landed=None, suffix=".csv", **overrides
) -> list[dict]:
    """Build the rows of one chart file, ranking tracks in the order given."""
    path = f"/srv/downloads/charts/{day(on_day)}/regional-{region}-daily-{day(on_day)}{suffix}"
    return [
        {
            "file_path": path,
            "line_no": rank,
            "landed_at": noon(landed or on_day + 1),
            "chart_rank": str(rank),
            "uri": f"music:track:{track_id}",
            "track_name": f"Song {track_id}",
            "peak_rank": str(rank),
            "previous_rank": "-1",
            "days_on_chart": "1",
            "streams": str(streams),
            **overrides,
        }
        for rank, (track_id, streams) in enumerate(streams_by_track.items(), start=1)
    ]


def document(feed, entity_id, on_day, body, suffix=".json") -> dict:
    """Build a document feed row. The body is serialized as indented JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body, indent=4)
    return {
        "file_path": f"/srv/{DOCUMENT_FOLDERS[feed]}/{entity_id}{suffix}",
        "run_date": day(on_day),
        "body": text,
    }


def track(track_id, artists=("a1",), **fields) -> dict:
    artist_refs = (
        [{"id": artist_id} for artist_id in artists]
        if isinstance(artists, tuple)
        else artists
    )
    defaults = {
        "name": f"Song {track_id}",
        "duration_ms": 200_000,
        "album": {"id": "b1"},
    }
    return {"id": track_id, **defaults, "artists": artist_refs} | fields


def album(album_id, **fields) -> dict:
    defaults = {"name": f"Album {album_id}", "total_tracks": 9, "album_type": "album"}
    return {
        "id": album_id,
        **defaults,
        "release_date": "2023-12-20",
        "release_date_precision": "day",
    } | fields


def artist(artist_id, **fields) -> dict:
    return {"id": artist_id, "name": f"Band {artist_id}", "type": "artist"} | fields


def track_doc(track_id, on_day=1, **fields) -> dict:
    return document("track_docs", track_id, on_day, track(track_id, **fields))


def album_doc(album_id, on_day=1, **fields) -> dict:
    return document("album_docs", album_id, on_day, album(album_id, **fields))


def artist_doc(artist_id, on_day=1, **fields) -> dict:
    return document("artist_docs", artist_id, on_day, artist(artist_id, **fields))


def info_doc(track_id, on_day=1, **fields) -> dict:
    defaults = {
        "listeners": 10,
        "length": 200,
        "genres": ["pop"],
        "page_url": f"https://pages.example/{track_id}",
    }
    return document(
        "info_docs", track_id, on_day, defaults | {"introduction": ""} | fields
    )


def review(text, written="2024-01-02 10:00", likes=0) -> dict:
    return {"review": text, "date": written, "likes": likes}


def review_doc(track_id, on_day, reviews) -> dict:
    return document("review_docs", track_id, on_day, {track_id: reviews})


def response(response_id, kind, entries, on_day=40) -> dict:
    body = json.dumps({kind: entries}) if isinstance(entries, list) else entries
    return {
        "response_id": response_id,
        "kind": kind,
        "fetched_at": noon(on_day),
        "body": body,
    }


def page_fetch(fetch_id, track_id, kind, html, on_day=92, page_no=1) -> dict:
    suffix = {
        "track": "",
        "wiki": "/+wiki",
        "reviews": f"/+shoutbox?sort=newest&page={page_no}",
    }[kind]
    return {
        "fetch_id": fetch_id,
        "track_id": track_id,
        "page_kind": kind,
        "page_no": page_no,
        "url": f"https://pages.example/{track_id}{suffix}",
        "fetched_at": noon(on_day),
        "html": html,
    }


def track_page(listeners="1.5K", length="3:20", tags=("pop",)) -> str:
    tags_html = "".join(
        f'<li class="tag"><a href="/tag">{tag}</a></li>' for tag in tags
    )
    return (
        f'<li class="tag">menu</li><div class="header-metadata-tnew-display"> <abbr>{listeners}</abbr> </div>'
        f'<dd class="catalogue-metadata-description">{length}</dd><ul class="tags-list tags-list--global">{tags_html}</ul>'
    )


def wiki_page(markup) -> str:
    return f'<div class="wiki-content">{markup}</div><div class="wiki-foot">Edit</div>'


def review_html(
    text, written="3 Mar 2024, 5:07pm", likes="12 likes", replies=""
) -> str:
    return (
        f'<div class="shout-container"><div class="shout js-shout"><a class="shout-timestamp">{written}</a>'
        f'<div class="shout-body"><p>{text}</p></div><div class="vote-button-toggle">Like\n {likes}</div>'
        f"{replies}</div></div>"
    )


def review_page(*reviews, last_page=None) -> str:
    links = (
        "".join(
            f'<li class="pagination-page">\n<a>{n}</a></li>' for n in (1, last_page)
        )
        if last_page
        else ""
    )
    return f"<ul>{''.join(reviews)}</ul><ul>{links}</ul>"


def stage_file(path, body) -> dict:
    return {"file_path": f"transform/{path}", "uploaded_at": noon(1), "body": body}
