import csv
import io
import itertools
import json
import random
import re
from datetime import date, datetime
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from musicmart.functions import (
    csv_text,
    dates,
    json_values,
    markup,
    page_values,
    paths,
    text,
    urls,
    values,
)
from musicmart.operators.frames import create_local_df
from tests import plain_pages

FETCHED_AT = datetime(2023, 5, 1, 9, 30)


def apply_column_function(spark, function, inputs):
    df = create_local_df(spark, [(value,) for value in inputs], "value string")
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def review_time(shown):
    return page_values.parse_review_time(
        shown, F.lit("2023-05-01 09:30:45").cast("timestamp_ntz")
    )


EXAMPLES = {
    values.blank_to_null: {"": None, " ": " ", None: None},
    values.to_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024": None,
        "2024-05-06\n": None,
    },
    values.to_partial_date: {
        "2024": date(2024, 1, 1),
        "2024-05": date(2024, 5, 1),
        "2024-05-06": date(2024, 5, 6),
        "2024-05-06 x": None,
        "0000": None,
        "bad": None,
    },
    values.to_minute: {
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 24:00": None,
        "2024-03-10": None,
    },
    paths.uri_id: {"music:track:abc": "abc", "abc": "abc", "music:track:": ""},
    paths.chart_region: {
        "/a-b/regional-kr-daily-2024-03-01.csv": "kr",
        "/a-b/export.csv": "",
        "r--x.csv": "",
    },
    paths.folder_name: {"/a/b/c.csv": "b", "b/c.csv": "b", "c.csv": None},
    paths.document_id: {
        "/a/X1.json": "X1",
        "/a/X1.json.tmp": None,
        "/a.json/": None,
        "/a/.json": None,
    },
    paths.object_key: {
        "/srv/downloads/a/downloads/b": "downloads/a/downloads/b",
        "/srv/a": "/srv/a",
    },
    urls.spaces_to_plus: {"a b+c\xa0": "a+b+c\xa0"},
    text.strip: {"\xa0\u2003 a  b\t\n": "a  b", " \n": ""},
    text.words: {"L'été 2024, 한국_X": ["l", "été", "한국", "x"], "🔥": []},
    page_values.parse_listeners: {
        "1.1M": 1_100_000,
        "432.7K": 432_700,
        "32.3K": 32_299,
        "12,345": 12_345,
        "5d": 0,
        None: 0,
    },
    page_values.parse_length: {
        "3:45": 225,
        " 0:07\n": 7,
        "12:34": None,
        "1:02:03": None,
        "": None,
        None: None,
    },
    page_values.parse_likes: {
        "Like\n 12 likes\n": 12,
        "1 like": 0,
        "1,204 likes": 0,
        "": 0,
        None: 0,
    },
    page_values.clean_review: {" a\r\nb\t": "a  b", None: ""},
    review_time: {
        "03 Mar 2024, 5:07pm": datetime(2024, 3, 3, 17, 7),
        "3 MAR 2024, 12:00AM": datetime(2024, 3, 3, 0, 0),
        "3 mar 2024, 12:05PM": datetime(2024, 3, 3, 12, 5),
        "14 Jul 11:59am": datetime(2023, 7, 14, 11, 59),
        "29 Feb 1:00pm": FETCHED_AT,
        "3 Foo 1:00pm": FETCHED_AT,
        "2 hours ago": FETCHED_AT,
        None: FETCHED_AT,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    examples = EXAMPLES[function]
    assert (
        dict(zip(examples, apply_column_function(spark, function, examples)))
        == examples
    )


def test_to_integer_accepts_only_digits_with_optional_minus(spark):
    short_strings = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product("07-+. \n\x7f\x00eL/:٧", repeat=size)
    ]
    inputs = [
        *short_strings,
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "0" * 30 + "1",
    ]
    expected = [
        int(x) if re.fullmatch("-?[0-9]+", x) and -(2**31) <= int(x) < 2**31 else None
        for x in inputs
    ]
    assert (
        apply_column_function(
            spark, lambda value: values.to_integer(value, "int"), inputs
        )
        == expected
    )


def test_percent_encoding_matches_stdlib(spark):
    names = [
        "AC/DC",
        "a b+c",
        "x~y*z(1)!'",
        "한국 노래 🔥",
        "%2F%7E",
        "".join(map(chr, range(1, 256))),
    ]
    assert apply_column_function(spark, urls.percent_encode, names) == [
        quote(name) for name in names
    ]


def test_calendar_labels_ignore_daylight_saving(spark):
    def format_labels(value):
        timestamp = values.to_minute(value)
        week = dates.week_start(timestamp.cast("date")).cast("string")
        return F.array(
            dates.format_minute(timestamp), dates.format_month(timestamp), week
        )

    assert apply_column_function(spark, format_labels, ["2024-03-10 02:30"]) == [
        ["2024-03-10 02:30", "2024-03", "2024-03-04"]
    ]


def test_parse_object_requires_single_valid_json_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    # These inputs are intentionally invalid.
    invalid = [None, "", '{"a": 1} x', "{}{}", "{},{}", "{}]}", "[{}]", "null"]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"b": [tru], "a": 1}']
    parsed = apply_column_function(
        spark,
        lambda body: F.isnotnull(json_values.parse_object(body, "struct<a: variant>")),
        valid + invalid,
    )
    assert parsed == [True] * len(valid) + [False] * len(invalid)


def test_json_values_preserve_their_type(spark):
    def extract_strings(body):
        value = json_values.parse_object(body, "struct<a: variant>")["a"]
        return F.array(json_values.string_value(value), json_values.as_string(value))

    bodies = [json.dumps({"a": value}) for value in ("7", 7, 7.0, "", None, True)]
    expected = [
        ["7", "7"],
        [None, "7"],
        [None, "7.0"],
        [None, None],
        [None, None],
        [None, "true"],
    ]
    assert apply_column_function(spark, extract_strings, bodies) == expected


def parse_csv(body):
    records = csv_text.split_records(body)
    return F.transform(
        records,
        lambda record: F.transform(csv_text.split_fields(record), csv_text.unquote),
    )


def test_csv_text_parses_stdlib_writer_output(spark):
    rng = random.Random(1)
    fragments = ["a", " ", ",", '"', "\\", "\n", "\r", "\r\n", "🔥", "\x00"]
    expected, bodies = [], []
    for _ in range(300):
        records = [
            ["".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(3)]
            for _ in range(4)
        ]
        body = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            body, lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"]), quoting=quoting
        ).writerows(records)
        expected.append([[field or None for field in record] for record in records])
        bodies.append(rng.choice(["", "\ufeff"]) + body.getvalue())
    assert apply_column_function(spark, parse_csv, bodies) == expected


def test_csv_text_handles_very_long_field(spark):
    field = 'line "one",\n' * 100_000
    assert apply_column_function(
        spark, parse_csv, ['a,"' + field.replace('"', '""') + '"\nb']
    ) == [[["a", field], ["b"]]]


def make_page_extractor(selector):
    return lambda html: markup.parse_html(html, value=selector)["value"]


def test_markup_selection_matches_reference_parser(spark):
    pages = [
        '<div class="a x b">one<div>two<div>three</div></div>four</div><div>no</div>',
        "<DIV id=1 CLASS='x'>upper</DIV><div class=x>bare</div>",
        '<div class="x-y">no</div><div data-class="x" title=" class=x ">no</div><span class="x">no</span>',
        '<div title="a > b" class="x">1 &lt; 2 &amp;amp; &#x1F525; &apos; &hearts;<br>a < b</div>',
        '<!-- <div class="x">no</div> --><div class="x">a<!-- </div> -->b</div>',
        '<div class="x">outer<div class="x">inner</div>rest</div>',
        '<section><div class="x">left open</section>after',
        '<div class="x">stray</p> end tag, <p>open paragraph</div>after',
        '<div class="x"><b>open bold</div></b>after',
        '<div class="x"/>after<div class="x">cut off',
        '<div class="x">' + "<div>" * 300 + "deep" + "</div>" * 300 + "end</div>after",
    ]
    rng = random.Random(1)
    fragments = [
        '<div class="x">',
        "<div>",
        "</div>",
        "<li>",
        "</li>",
        "<br>",
        "a",
        "&amp;",
    ]
    pages += ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    expected = [plain_pages.texts(plain_pages.parse(page), "div.x") for page in pages]
    assert (
        apply_column_function(
            spark, make_page_extractor(markup.select_texts("div.x")), pages
        )
        == expected
    )


def test_markup_ignores_script_and_style_content(spark):
    page = """<script>x = '<div class="x">no</div>'</script><div class="x">a<style>p {}</style>b</div>"""
    assert apply_column_function(
        spark, make_page_extractor(markup.first_text("div.x")), [page, "", None]
    ) == ["ab", None, None]
