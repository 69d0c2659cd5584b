"""Small feeds in which nearly every row covers an edge case. All malformed text is synthetic test data."""

import json
import random
from pathlib import Path

from tests.builders import (
    album,
    album_doc,
    artist,
    artist_doc,
    chart_file,
    document,
    page_fetch,
    info_doc,
    write_feeds,
    response,
    review,
    review_doc,
    review_page,
    review_html,
    stage_file,
    track,
    track_doc,
    track_page,
    wiki_page,
)

EDGE_CASE_TEXTS = [
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "NA",
    "null",
]
EDGE_CASE_TEXTS += ["한국 노래", "🔥", "ｚ", "AC/DC+*~"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 7",
    "7 ",
    "7\n",
    "+7",
    "7.0",
    "1e3",
    "1,000",
    "٧",
    "-",
    "007",
    "-0",
    "2147483648",
    "9" * 20,
]
TRACK_IDS = ["t1", "T1", "t2", "t3", "t4", "t5", "t6", "7x", "8x", "unknown"]


def write_edge_case_feeds(folder: Path) -> str:
    return write_feeds(
        folder,
        chart_rows=_chart_rows(),
        chart_regions=[
            {"region_code": code} for code in ("kr", "kr", "KR", "us", "nowhere")
        ],
        track_docs=_track_docs() + _malformed_files("track_docs", track("t9")),
        album_docs=_album_docs() + _malformed_files("album_docs", album("b9")),
        artist_docs=_artist_docs() + _malformed_files("artist_docs", artist("a9")),
        info_docs=_info_docs()
        + _malformed_files("info_docs", {"page_url": "u", "genres": ["lost"]}),
        review_docs=_review_docs()
        + _malformed_files("review_docs", {"t9": [review("stray")]}),
        api_responses=_responses(),
        fetched_pages=_pages(),
        stage_files=_stage_files(),
    )


def _chart_rows() -> list[dict]:
    rng = random.Random(5)
    rows = []
    for region in ("kr", "KR", "us", "ALL"):
        for on_day in (-1, 0, 1, 2, 3, 5, 8, 9, 22, 23, 61, 62):
            if rng.random() < 0.85:
                streams = {
                    track_id: rng.choice([0, 10, 10, 20, 500])
                    for track_id in rng.sample(TRACK_IDS, 5)
                }
                counters = {
                    "previous_rank": str(rng.randint(-1, 6)),
                    "days_on_chart": str(on_day % 3),
                }
                rows += chart_file(
                    region,
                    on_day,
                    streams,
                    track_name=rng.choice([*EDGE_CASE_TEXTS, "", None]),
                    **counters,
                )
    for i, text in enumerate(EDGE_CASE_NUMBERS):
        for field in (
            "chart_rank",
            "peak_rank",
            "previous_rank",
            "days_on_chart",
            "streams",
        ):
            rows += chart_file(
                "odd", 2, {f"n{i}": 5}, suffix=f" ({field} {i}).csv", **{field: text}
            )
    for i, uri in enumerate([None, "", "music:track:", "bare", "a:b:c:t1"]):
        rows += chart_file("odd", 3, {"x": 5}, suffix=f" ({i}).csv", uri=uri)
    invalid_date_paths = [
        "unsorted/regional-kr-daily",
        "2024-02-30/regional-kr-x",
        "0000-01-01/regional-kr-x",
        "2024-1-5/r-kr-x",
    ]
    for path in [
        *invalid_date_paths,
        "2024-01-02/export",
        "2024-01-02/regional--daily",
        "2024-01-02/regional-short",
    ]:
        rows += chart_file(
            "", 2, {"t1": 5, "stray": 1}, file_path=f"/srv/downloads/charts/{path}.csv"
        )
    rows += chart_file("kr", 1, {"t1": 77, "t2": 5}, landed=20, suffix=" (1).csv")
    rows += chart_file("kr", 2, {"t1": "bad"}, landed=20, suffix=" (1).csv")
    rows += chart_file("kr", 3, {"unfinished": 1}, suffix=".csv.tmp")
    rows += chart_file("silent", 40, {"t2": 0, "t3": 0}) + chart_file(
        "refund", 41, {"owed": -5, "t4": -5}
    )
    return rows + rows[:7]


def _malformed_files(feed: str, valid_body: dict) -> list[dict]:
    text = json.dumps(valid_body)
    malformed = [
        text[:-3],
        text + " x",
        text + text,
        f"[{text}]",
        text.replace('"', "'"),
    ]
    bodies = [None, "", *malformed, "null", "7", '""', "{}"]
    errors = [
        {"error": {"status": 429}},
        {"error": None},
        valid_body | {"error": "partial"},
    ]
    files = [
        document(feed, f"broken{i}", 2, body) for i, body in enumerate(bodies + errors)
    ]
    edge_case_names = [("half", ".json.tmp"), ("", ""), ("", ".json")]
    return (
        files
        + files[:2]
        + [
            document(feed, name, 2, valid_body, suffix)
            for name, suffix in edge_case_names
        ]
    )


def _track_docs() -> list[dict]:
    return [
        track_doc("t1", 1, artists=("a1", "a2", "a1")),
        track_doc("t1", 1, artists=("a1", "a2", "a1")),
        track_doc("t1", 2, name="song t1"),
        track_doc("t1", 3),
        track_doc("t1", 5, popularity=3),
        document("track_docs", "zz-copy", 5, track("t1", duration_ms=1)),
        track_doc("T1", artists=("a2", "a3"), name="Song t1", album={"id": "b2"}),
        track_doc(
            "t2",
            artists=[None, "a1", {"id": None}, {"id": ""}, {"id": 5}, {}, {"id": "a4"}],
            name="🔥",
        ),
        track_doc("t2", 2, artists=("a4", "a5"), name="ｚ", album={"id": "b0"}),
        track_doc("t3", artists=[], duration_ms="210001"),
        track_doc("t4", artists={"id": "a1"}, album={"id": "missing"}),
        track_doc("t5", artists=("a6", "ghost"), name=""),
        track_doc("t6", artists=("a7",), name=EDGE_CASE_TEXTS[-1], album={"id": "b2"}),
        *(
            track_doc(f"d{i}", duration_ms=value)
            for i, value in enumerate(
                [*EDGE_CASE_NUMBERS, 10.0, 1.5, True, [1], -3, 2**63]
            )
        ),
        *(
            track_doc(f"s{i}", name=value)
            for i, value in enumerate([*EDGE_CASE_TEXTS, None, 1999, ["x"]])
        ),
        *(
            track_doc(f"b{i}", album=value)
            for i, value in enumerate([None, "b1", {}, {"id": 4}, [{"id": "b1"}]])
        ),
        *(track_doc(f"i{i}", id=value) for i, value in enumerate([None, "", 12])),
    ]


def _album_docs() -> list[dict]:
    dates = [
        "2024",
        "2024-05",
        "0000",
        "0001",
        "1500-03-01",
        "2023-02-29",
        "2024-13",
        "2024-05-06 x",
        "24",
        "",
        None,
    ]
    return [
        album_doc("b1"),
        album_doc(
            "b1", 2, name="A", release_date="2023", release_date_precision="year"
        ),
        album_doc("b2", release_date="2024-01-10", album_type="single"),
        album_doc("b2", 2, release_date="2024-01-10", album_type="compilation"),
        *(album_doc(f"r{i}", release_date=value) for i, value in enumerate(dates)),
        *(
            album_doc(f"n{i}", total_tracks=value)
            for i, value in enumerate(EDGE_CASE_NUMBERS)
        ),
    ]


def _artist_docs() -> list[dict]:
    return [
        artist_doc("a1"),
        artist_doc("a1", 2, name="band a1"),
        artist_doc("a2", name="Band a1"),
        artist_doc("a3", name="Band+a1"),
        artist_doc("a4", name="NA"),
        artist_doc("a5", type=None),
        artist_doc("a6", name=" "),
        artist_doc("a7", name="é & ü?"),
        artist_doc("idle"),
    ]


def _info_docs() -> list[dict]:
    return [
        info_doc(
            "t1",
            genres=["pop", "Pop", "pop ", " ", "", None, 7, "pop", ["x"]],
            introduction="one\r\ntwo",
        ),
        info_doc("t1", 2, genres="rock", listeners=99, length=190),
        info_doc(
            "T1", genres='["rock"]', page_url="https://pages.example/t1", length=211
        ),
        info_doc("t3", genres=["rock", "pop"], listeners="", length=200),
        info_doc("t4", genres=["jazz"], page_url=""),
        info_doc("t5", genres=[], length="", introduction="123"),
        info_doc("7x", genres=["pop"], length=None, introduction="one more"),
        info_doc("s0", genres="", length=2**62),
        *(
            info_doc(f"n{i}", listeners=value, genres=None)
            for i, value in enumerate([*EDGE_CASE_NUMBERS, 10.0])
        ),
    ]


def _review_docs() -> list[dict]:
    invalid_timestamps = [
        "2024-02-30 10:00",
        "2024-01-02 24:00",
        "2024-01-02 10:00:00",
        "2024-1-2 1:00",
    ]
    timestamps = [None, "", "2024-03-10 02:30", *invalid_timestamps]
    duplicate_reviews = [
        review(text, likes=len(str(text)))
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "", None, 5]
    ]
    return [
        review_doc("t1", 1, [review("superseded")]),
        review_doc("t1", 3, [*duplicate_reviews, None, "x", []]),
        review_doc("t1", 5, ""),
        review_doc(
            "T1",
            1,
            [review("Same same SAME song", timestamp) for timestamp in timestamps],
        ),
        review_doc("t2", 1, [review("withdrawn")]),
        review_doc("t2", 2, []),
        review_doc(
            "t3",
            1,
            [
                review("l'été 2024, song", likes=value)
                for value in [*EDGE_CASE_NUMBERS, 3.0]
            ],
        ),
        review_doc("t6", 1, [review("undated", None, None)]),
        document(
            "review_docs",
            "t4",
            1,
            {"t4": [review("first key")], "a": [review("second key")], "b": 1},
        ),
        document(
            "review_docs", "t5", 1, {"note": 1, "t5": [review("not the first key")]}
        ),
        document("review_docs", "blank", 1, {"": [review("no track")]}),
        document("review_docs", "quoted", 1, {'q"é\\': [review("escaped key")]}),
    ]


def _responses() -> list[dict]:
    return [
        response(
            1,
            "tracks",
            [
                track("new1", name="late", artists=("a1", "an1"), album={"id": "bn1"}),
                None,
            ],
            41,
        ),
        response(
            2,
            "tracks",
            [
                track("new1", name="early"),
                {"error": {}},
                track("t1", duration_ms=1),
                "x",
                {"id": 3},
            ],
        ),
        response(
            3,
            "tracks",
            [
                track("new2", name="first"),
                track("new2", name="", artists=None, album={"id": "bn2"}),
            ],
        ),
        response(
            4,
            "tracks",
            [
                track("T1", name="SONG T1"),
                track("broken0"),
                {"id": "new3", "artists": [{"id": "an2"}]},
            ],
        ),
        response(
            5,
            "albums",
            [
                album("b1"),
                album("bn1", release_date="2024"),
                album("r0", release_date="2024-01"),
            ],
        ),
        response(
            6,
            "artists",
            [artist("a4", name="NA"), artist("t1"), artist("an1", name=None)],
        ),
        response(7, "artists", json.dumps({"tracks": [track("wrong-kind")]})),
        response(8, "tracks", json.dumps({"tracks": [track("cut")]})[:-1]),
        response(9, "tracks", json.dumps({"tracks": track("no-list")})),
        response(10, "albums", None),
        response(11, "shows", [track("other-kind")]),
    ]


def _pages() -> list[dict]:
    listener_counts = [
        "32.3K",
        "1.1M",
        "12,345",
        "987",
        "",
        "5d",
        "K",
        "1,5K",
        "&nbsp;7&nbsp;",
        "9" * 30,
    ]
    timestamps = [
        "03 MAR 2024, 12:00am",
        "29 Feb 1:00pm",
        "31 Nov 2023, 3:22am",
        "10 Mar 2:30am",
        "2 hours ago",
    ]
    dated_reviews = [
        review_html("when?", timestamp, "1,204 likes")
        for timestamp in [*timestamps, "1 Jan 13:00pm"]
    ]
    wiki = wiki_page(
        "\xa0<p>caf&#233;</p><div>inner <!-- </div> --></div> tail &lt;b&gt;\n"
    )
    reply = f"<ul><li>{review_html('a reply', likes='1 like')}</li></ul>"
    return [
        page_fetch(1, "t1", "track", track_page("1", tags=("old",)), on_day=91),
        page_fetch(
            3,
            "t1",
            "track",
            track_page("2", "12:34", (" R&amp;B ", "", "<b>pop</b>", "pop")),
        ),
        page_fetch(2, "t1", "track", track_page("3")),
        page_fetch(4, "t1", "track", None, on_day=95),
        page_fetch(5, "t1", "wiki", wiki, on_day=80),
        page_fetch(6, "t3", "track", "<h1>Not found"),
        page_fetch(7, "t4", "wiki", wiki_page("no track page")),
        *(
            page_fetch(10 + i, f"c{i}", "track", track_page(text, "0:07", ()))
            for i, text in enumerate(listener_counts)
        ),
        page_fetch(
            30,
            "t1",
            "reviews",
            review_page(review_html("stale"), last_page=9),
            on_day=91,
        ),
        page_fetch(
            31,
            "t1",
            "reviews",
            review_page(
                review_html(" a\r\nb ", replies=reply), review_html(""), last_page=4
            ),
        ),
        page_fetch(
            32,
            "t1",
            "reviews",
            review_page(
                review_html(" a\r\nb "), review_html("old", "1 Jan 2020, 1:00am")
            ),
            page_no=3,
        ),
        page_fetch(33, "t1", "reviews", None, page_no=2),
        page_fetch(
            34, "t3", "reviews", '<p class="no-data-message">Nobody has shouted.</p>'
        ),
        page_fetch(35, "fresh", "reviews", review_page(*dated_reviews, last_page="…")),
        page_fetch(
            36,
            "t4",
            "reviews",
            review_page('<div class="shout"></div>', last_page=7),
            page_no=2,
        ),
        page_fetch(
            37,
            "T1",
            "reviews",
            review_page(
                review_html("at the mark", "10 Mar 2024, 2:30am"), last_page="0"
            ),
        ),
    ]


def _stage_files() -> list[dict]:
    bom = "\ufeff"
    return [
        stage_file(
            "track/2023-10-01/a.csv",
            f'{bom}a,b,c,d\nt1,b1,"x, ""q""",1\nt1,b1,"x, ""q""",01\nt2,b1,,5\nt3,b1\n',
        ),
        stage_file("track/2023-10-02/empty.csv", ""),
        stage_file("track/not-a-date/header.csv", f"{bom}a,b,c,d"),
        stage_file(
            "album/2023-10-01/a.csv",
            "h\nb1,N,3,album,2020,year,extra\n\nb2,N,3,album,2020-02-30,day",
        ),
        stage_file(
            "track_artist/2023-10-01/a.csv",
            '"two\nline header"\r\nt1,a1\r\n\r\n"t1","a1"\r\n,\r\n""\r\n \r\n',
        ),
        stage_file(
            "track_chart/2023-10-01/a.csv",
            "h\nt1,1,1,-1,1,9,kr,2023-10-01\nt1,1,1,-1,1,9,kr,2023-10\n",
        ),
        stage_file(
            "information/2023-10-01/a.csv",
            'h\r\nt1,,,u,"a\r\nb\nc"\r\nt1,"",,u,"a\r\nb\nc"\r\nt2,x,,u\r\nt3,1,2,u\r\n',
        ),
        stage_file(
            "reviews/t1.csv",
            f'{bom}h\nt1,"end\\",,\nt1,"end\\",,\nt1, 5" disc ,2024-03-10 02:30,-1\nt1,x,soon,1\nt1,"",,\n',
        ),
        stage_file("other/2023-10-01/a.csv", "h\nt1,pop\n"),
        {**stage_file("", "h\nt1,pop\n"), "file_path": "loose.csv"},
    ]
