"""Test that every job succeeds on empty input and returns no rows or zero counts."""

import pytest

from musicmart.jobs import JOBS
from musicmart.schemas import ALL_TABLES, FEED_SCHEMAS
from tests.builders import write_feeds
from tests.comparing import collect_sorted_rows

COUNTS_PER_TABLE = {"daily_cycle": 2, "rebuild_warehouse_from_stage": 4}


@pytest.fixture(scope="module")
def jobs(start_jobs, tmp_path_factory):
    return start_jobs(
        write_feeds(tmp_path_factory.mktemp("empty"), **dict.fromkeys(FEED_SCHEMAS, []))
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(jobs, name):
    expected = [
        (spec.name, *[0] * COUNTS_PER_TABLE[name])
        for spec in ALL_TABLES
        if name in COUNTS_PER_TABLE
    ]
    if name == "profile_warehouse":
        columns = (
            (spec.name, column)
            for spec in ALL_TABLES
            for column in ["id"] * spec.numbered + spec.columns
        )
        expected = [(*column, 0, 0, 0, None, None) for column in columns]
    if name == "export_warehouse_csv":
        expected = [
            (spec.name, ",".join(spec.columns), spec.name != "track_chart", 0, 0)
            for spec in ALL_TABLES
        ]
    assert collect_sorted_rows(jobs[name].result()) == collect_sorted_rows(expected)
