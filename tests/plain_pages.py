"""Unoptimized reference implementation of page extraction, using a full element tree to validate the Spark jobs."""

import re
from datetime import datetime
from html.parser import HTMLParser
from pathlib import Path
from xml.etree.ElementTree import Element, SubElement

import pyarrow.parquet as pq


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.path[-1], tag, classes=dict(attrs).get("class") or "")
        if tag not in ("br", "meta", "img"):
            self.path.append(element)

    def handle_endtag(self, tag):
        open_tags = [element.tag for element in self.path]
        if tag in open_tags:
            del self.path[len(open_tags) - 1 - open_tags[::-1].index(tag) :]

    def handle_data(self, data):
        SubElement(self.path[-1], "#text").text = data


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def select(root: Element, selector: str) -> list[Element]:
    tag, class_name = selector.split(".")
    return [
        element
        for element in root.iter(tag)
        if element is not root and class_name in element.get("classes").split()
    ]


def texts(root: Element, selector: str) -> list[str]:
    return ["".join(element.itertext()) for element in select(root, selector)]


def information(input_dir: str) -> list[tuple]:
    """Return each track's metadata, followed by the fetch IDs of its track and wiki pages."""
    wikis = {row["track_id"]: row for row in _get_latest_fetches(input_dir, "wiki")}
    result = []
    for row in _get_latest_fetches(input_dir, "track"):
        page, wiki = parse(row["html"]), wikis.get(
            row["track_id"], {"html": "", "fetch_id": None}
        )
        length_match = re.fullmatch(
            r"([0-9]).([0-9]+)", _first(page, "dd.catalogue-metadata-description")
        )
        result.append(
            (
                row["track_id"],
                _parse_listeners(_first(page, "div.header-metadata-tnew-display")),
                length_match and int(length_match[1]) * 60 + int(length_match[2]),
                [
                    tag
                    for tags in select(page, "ul.tags-list--global")[:1]
                    for tag in texts(tags, "li.tag")
                ],
                row["url"],
                _first(parse(wiki["html"]), "div.wiki-content"),
                row["fetch_id"],
                wiki["fetch_id"],
            )
        )
    return result


def reviews(input_dir: str) -> list[tuple]:
    return sorted(
        (
            row["track_id"],
            row["page_no"],
            position,
            re.sub("[\r\n]", " ", _first(review, "div.shout-body")),
            _parse_review_time(_first(review, "a.shout-timestamp"), row["fetched_at"]),
            _number(
                _first(review, "div.vote-button-toggle")
                .rpartition("\n")[2]
                .strip()[:-6],
                0,
            ),
        )
        for row in _get_latest_fetches(input_dir, "reviews")
        for position, review in enumerate(
            select(parse(row["html"]), "div.shout"), start=1
        )
    )


def missing_review_pages(input_dir: str) -> list[tuple]:
    fetched = {
        (row["track_id"], row["page_no"]): row
        for row in _get_latest_fetches(input_dir, "reviews")
    }
    result = []
    for (track_id, page_no), row in fetched.items():
        if page_no == 1:
            page_count = _number(
                ["", *texts(parse(row["html"]), "li.pagination-page")][-1], 1
            )
            missing_pages = (
                page
                for page in range(1, page_count + 1)
                if (track_id, page) not in fetched
            )
            result += [
                (track_id, page, page_count, re.sub(r"\d+$", str(page), row["url"]))
                for page in missing_pages
            ]
    return result


def _get_latest_fetches(input_dir: str, page_kind: str) -> list[dict]:
    rows = pq.read_table(Path(input_dir) / "fetched_pages.parquet").to_pylist()
    sorted_rows = sorted(rows, key=lambda row: (row["fetched_at"], row["fetch_id"]))
    valid_rows = (
        row
        for row in sorted_rows
        if row["page_kind"] == page_kind and row["html"] is not None
    )
    return list({(row["track_id"], row["page_no"]): row for row in valid_rows}.values())


def _first(root: Element, selector: str) -> str:
    return [*texts(root, selector), ""][0].strip()


def _number(text: str, default: int) -> int:
    return int(text) if text.strip().isdecimal() else default


def _parse_listeners(text: str) -> int:
    multiplier = {"K": 1e3, "M": 1e6}.get(text[-1:])
    digits = text[:-1] if multiplier else text.replace(",", "")
    value = (
        int(float(digits) * (multiplier or 1))
        if digits.replace(".", "", 1).isdecimal()
        else 0
    )
    return value if value < 2**63 else 0


def _parse_review_time(text: str, fetched_at: datetime) -> datetime:
    for candidate, time_format in (
        (text, "%d %b %Y, %I:%M%p"),
        (f"{fetched_at.year} {text}", "%Y %d %b %I:%M%p"),
    ):
        try:
            return datetime.strptime(candidate, time_format)
        except ValueError:
            continue
    return fetched_at.replace(second=0, microsecond=0)
