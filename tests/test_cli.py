from musicmart import cli
from musicmart.jobs import JOBS
from tests.builders import chart_file, day, write_feeds
from tests.comparing import collect_sorted_rows


def test_options_match_job_parameters():
    parser = cli.build_parser()
    args = parser.parse_args(
        "daily_cycle in --output-dir out --run-dates 2024-01-01 2024-01-02".split()
    )
    assert (args.input_dir, args.output_dir, args.run_dates) == (
        "in",
        "out",
        [day(1), day(2)],
    )
    assert (
        parser.parse_args(
            "recommend_tracks_for_regions in --no-hold-out".split()
        ).hold_out
        is False
    )
    assert all(name in parser.format_help() for name in JOBS)


def test_prints_or_saves_result(spark, tmp_path, out, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_dir = write_feeds(
        tmp_path / "in",
        chart_rows=chart_file("kr", 1, {"a": 5}) + chart_file("kr", 2, {"a": 70}),
    )
    cli.main(
        ["query_warehouse", input_dir, "SELECT sum(stream_count) FROM track_chart"]
    )
    assert "75" in capsys.readouterr().out
    cli.main(
        ["streams_by_region", input_dir, "--first-date", "2024-01-02", "--save", out]
    )
    assert collect_sorted_rows(spark.read.parquet(out)) == [("kr", 70)]
