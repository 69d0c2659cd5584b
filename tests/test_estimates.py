from collections import Counter, defaultdict
from datetime import timedelta

from musicmart.plans import estimates
from tests.builders import chart_file, day, write_feeds
from tests.comparing import collect_sorted_rows, run_reference_sql


def get_chart_rows(input_dir):
    return run_reference_sql("track_chart", input_dir).to_pylist()


def test_distinct_track_estimates_are_within_five_percent(spark, large_feeds):
    tracks = defaultdict(set)
    for row in get_chart_rows(large_feeds):
        week_start = row["chart_date"] - timedelta(days=row["chart_date"].weekday())
        for group in (
            ("week", str(week_start)),
            ("region", row["region"]),
            ("total", "ALL"),
        ):
            tracks[group].add(row["track_id"])
    actual = collect_sorted_rows(estimates.approx_distinct_tracks(spark, large_feeds))
    assert [row[:2] for row in actual] == sorted(tracks)
    for grain, key, estimate in actual:
        assert abs(estimate - len(tracks[grain, key])) <= 0.05 * len(tracks[grain, key])


def test_merges_new_dates_into_saved_sketches(spark, tmp_path, out):
    initial_dir = write_feeds(
        tmp_path / "past", chart_rows=chart_file("kr", 1, {"a": 1, "b": 1})
    )
    estimates.approx_distinct_tracks(spark, initial_dir, out)
    rows = chart_file("kr", 8, {"b": 1, "B": 1}) + chart_file("kr", 9, {"later": 1})
    incremental_dir = write_feeds(tmp_path / "today", chart_rows=rows)
    for _ in range(2):
        assert collect_sorted_rows(
            estimates.approx_distinct_tracks(spark, incremental_dir, out, [day(8)])
        ) == [
            ("region", "kr", 3),
            ("total", "ALL", 3),
            ("week", str(day(1)), 2),
            ("week", str(day(8)), 2),
        ]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, large_feeds):
    streams = defaultdict(list)
    for row in get_chart_rows(large_feeds):
        streams[row["chart_date"]].append(row["stream_count"])
    actual = collect_sorted_rows(estimates.approx_stream_quantiles(spark, large_feeds))
    assert [row[:2] for row in actual] == sorted(
        (date, len(values)) for date, values in streams.items()
    )
    for date, count, *quantiles in actual:
        for probability, value in zip(estimates.QUANTILES.values(), quantiles):
            assert value in streams[date]
            assert (
                sum(x < value for x in streams[date])
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(x <= value for x in streams[date])
                >= (probability - 0.005) * count - 1
            )


def test_finds_frequent_tracks_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    rows = []
    for region in range(200):
        frequent_tracks = {f"hit{n}": 1 for n in range(1, 100) if region < n}
        rows += chart_file(
            f"r{region}",
            1,
            {f"rare{region}x{n}": 1 for n in range(250)} | frequent_tracks,
        )
    counts = Counter(row["uri"].rpartition(":")[2] for row in rows)
    actual = collect_sorted_rows(
        estimates.approx_frequent_tracks(
            spark, write_feeds(tmp_path, chart_rows=rows + rows[:500])
        )
    )
    assert {track for track, count in counts.items() if count >= 0.001 * len(rows)} <= {
        row[0] for row in actual
    }
    for track, estimate, total in actual:
        assert total == len(rows)
        assert counts[track] >= 0.0005 * total >= abs(estimate - counts[track])


def test_quantiles_preserve_bigint_precision(spark, tmp_path):
    input_dir = write_feeds(tmp_path, chart_rows=chart_file("kr", 1, {"a": 2**53 + 1}))
    assert collect_sorted_rows(estimates.approx_stream_quantiles(spark, input_dir)) == [
        (day(1), 1, *[2**53 + 1] * 3)
    ]
