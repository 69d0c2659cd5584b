from musicmart.plans.regions import trendsetting_regions
from tests.builders import chart_file, write_feeds
from tests.comparing import collect_sorted_rows


def test_trendsetting_regions_excludes_preexisting_and_single_region_tracks(
    spark, tmp_path
):
    charts = [
        ("kr", 1, ["old"]),
        ("kr", 2, ["led", "tied", "local"]),
        ("kr", 3, ["led"]),
        ("us", 2, ["old", "tied"]),
        ("us", 5, ["led"]),
        ("de", 2, ["old"]),
    ]
    lines = [
        line
        for region, on_day, tracks in charts
        for line in chart_file(region, on_day, dict.fromkeys(tracks, 1))
    ]
    folder = write_feeds(tmp_path, chart_rows=lines)
    assert collect_sorted_rows(trendsetting_regions(spark, folder)) == [
        ("kr", 2, 2, 0.0),
        ("us", 2, 1, 1.5),
    ]
