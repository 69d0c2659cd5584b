"""Extract element text from HTML using ``tag.class`` selectors.

Spark's regular expressions cannot match nested elements or decode entities, so this is the only place where Python
runs on the executors, over Arrow batches. The extracted text is then parsed with built-in expressions in
:mod:`musicmart.functions.page_values`.
"""

import re
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>"""
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style)(?=[\s>]).*?(?:</\1\s*>|\Z)|[!?][^<>]*+>)",
    re.S | re.I,
)


class _ParsedPage:
    """An HTML page split into text nodes. Each element is a half-open span ``[start, end)`` of text node indices."""

    def __init__(self, html: str, class_cache: dict[str, set[str]]):
        parts = _TAG.split(_INVISIBLE.sub("", html))
        self._texts = parts[::4]
        self._spans = defaultdict(list)
        open_spans, open_counts = [], defaultdict(int)
        tags = zip(parts[1::4], map(str.lower, parts[2::4]), parts[3::4])
        for position, (closing_slash, tag, attributes) in enumerate(tags, start=1):
            if not closing_slash:
                span = [
                    position,
                    position if attributes.endswith("/") else len(self._texts),
                ]
                if attributes not in class_cache:
                    class_cache[attributes] = _parse_css_classes(attributes)
                for css_class in class_cache[attributes]:
                    self._spans[f"{tag}.{css_class}"].append(span)
                if span[1] > position:
                    open_counts[tag] += 1
                    open_spans.append((tag, span))
            elif open_counts[tag]:
                # A closing tag implicitly closes any unclosed descendants.
                closed_tag = None
                while closed_tag != tag:
                    closed_tag, span = open_spans.pop()
                    span[1] = position
                    open_counts[closed_tag] -= 1

    def find(self, selector: str, within: list[int] | None = None) -> list[list[int]]:
        spans = self._spans[selector]
        return (
            spans[bisect_left(spans, [within[0] + 1]) : bisect_left(spans, [within[1]])]
            if within
            else spans
        )

    def text(self, span: list[int]) -> str:
        return "".join(map(unescape, self._texts[span[0] : span[1]]))

    def first_text(self, selector: str, within: list[int] | None = None) -> str | None:
        return next(map(self.text, self.find(selector, within)), None)


# An extraction function and its Arrow return type.
Extractor = tuple[Callable[[_ParsedPage], object], pa.DataType]


def first_text(selector: str) -> Extractor:
    """Select the untrimmed text of the first matching element, including descendants; null if nothing matches."""
    return lambda page: page.first_text(selector), pa.string()


def select_texts(selector: str, within: str | None = None) -> Extractor:
    """Select the untrimmed text of each match in document order, optionally scoped to the first ``within`` match."""

    def extract(page: _ParsedPage) -> list[str]:
        scopes = page.find(within)[:1] if within else [None]
        return [
            page.text(span) for scope in scopes for span in page.find(selector, scope)
        ]

    return extract, pa.list_(pa.string())


def select_records(selector: str, fields: Mapping[str, str]) -> Extractor:
    """Select one struct per match in document order. Each field holds the text of its first matching descendant."""

    def extract(page: _ParsedPage) -> list[dict]:
        return [
            {name: page.first_text(css, span) for name, css in fields.items()}
            for span in page.find(selector)
        ]

    return extract, pa.list_(pa.struct([(name, pa.string()) for name in fields]))


def parse_html(html: Column, **extractors: Extractor) -> Column:
    """Parse a page in a single pass into a struct with one field per extractor. Never raises on malformed HTML."""
    result_type = pa.struct(
        [(name, data_type) for name, (_, data_type) in extractors.items()]
    )

    @F.arrow_udf(from_arrow_type(result_type))
    def parse_pages(batch: pa.Array) -> pa.Array:
        class_cache = {}
        pages = (_ParsedPage(value.as_py() or "", class_cache) for value in batch)
        return pa.array(
            [
                {name: func(page) for name, (func, _) in extractors.items()}
                for page in pages
            ],
            result_type,
        )

    return parse_pages(html)


def _parse_css_classes(attributes: str) -> set[str]:
    values = (
        "".join(value)
        for name, *value in _ATTRIBUTE.findall(attributes)
        if name.lower() == "class"
    )
    return set(next(values, "").split())
