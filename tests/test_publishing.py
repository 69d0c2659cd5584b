import csv
import io
from datetime import datetime
from pathlib import Path

from musicmart.plans.loads import copy_staged
from musicmart.plans.publishing import export_warehouse_csv, profile_warehouse
from musicmart.schemas import ALL_TABLES, REVIEWS, TRACK_CHART
from tests.builders import write_feeds, review, review_doc, stage_file
from tests.comparing import assert_same_rows, collect_sorted_rows, run_reference_sql


def as_text(value):
    return (
        value
        if value is None
        else (
            value.isoformat(" ", "minutes")
            if isinstance(value, datetime)
            else str(value)
        )
    )


def read_exported_files(out, spec):
    return [
        path.read_bytes().decode()
        for path in Path(out).glob(f"export/{spec.name}/*.csv")
    ]


def test_profile_matches_reference_statistics(spark, awkward_feeds, out):
    expected = []
    for spec in ALL_TABLES:
        table = run_reference_sql(spec.name, awkward_feeds)
        for column, values in (
            {"id": range(1, len(table) + 1)} if spec.numbered else {}
        ).items() | {
            (column, tuple(values)) for column, values in table.to_pydict().items()
        }:
            non_null = sorted(value for value in values if value is not None)
            counts = len(values), len(values) - len(non_null), len(set(non_null))
            expected.append(
                (
                    spec.name,
                    column,
                    *counts,
                    as_text(non_null[0]),
                    as_text(non_null[-1]),
                )
            )
    assert_same_rows(profile_warehouse(spark, awkward_feeds, out), expected)
    assert spark.sql("SELECT min(id) FROM reviews").first()[0] == 1


def test_exported_files_and_report_match_tables(spark, feeds, out):
    report = collect_sorted_rows(
        export_warehouse_csv(spark, feeds, out, records_per_file=5_000)
    )
    expected = []
    for spec in ALL_TABLES:
        header = ",".join(spec.columns)
        has_bom = spec is not TRACK_CHART
        records = []
        for body in read_exported_files(out, spec):
            assert body.startswith("﻿" * has_bom + header + "\n")
            records += list(csv.reader(io.StringIO(body, newline="")))[1:]
        rows = [
            [as_text(value) or "" for value in row]
            for row in collect_sorted_rows(run_reference_sql(spec.name, feeds))
        ]
        assert sorted(records) == sorted(rows)
        expected.append(
            (
                spec.name,
                header,
                has_bom,
                len(rows),
                sum(len("".join(row).encode()) for row in rows),
            )
        )
    assert report == sorted(expected)


def test_export_overwrites_previous_export_and_round_trips(
    spark, awkward_feeds, tmp_path, out
):
    texts = [
        " outer ",
        'a "b", c',
        "\\",
        '\\"',
        "x\ry",
        "x\r\ny\n",
        "\r",
        "﻿",
        "#",
        '"',
    ]
    folder = write_feeds(
        tmp_path / "in",
        review_docs=[review_doc("t1", 1, [review(text, None, None) for text in texts])],
    )
    for source in (awkward_feeds, folder):
        export_warehouse_csv(spark, source, out)
    files = [
        stage_file(f"reviews/{index}.csv", body)
        for index, body in enumerate(read_exported_files(out, REVIEWS))
    ]
    loaded = copy_staged(
        spark, REVIEWS, write_feeds(tmp_path / "back", stage_files=files)
    )
    assert_same_rows(loaded.drop("id"), [("t1", text, None, None) for text in texts])
