"""Tests that evaluate the models on held-out data."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from musicmart.models.chart_forecasts import (
    forecast_next_day_streams,
    predict_chart_exit,
)
from musicmart.models.markets import cluster_regions_by_taste
from musicmart.models.recommendations import recommend_tracks_for_regions
from musicmart.models.tagging import predict_missing_tags
from musicmart.models.topics import review_topics
from tests.builders import chart_file, day, info_doc, write_feeds, review, review_doc
from tests.comparing import collect_sorted_rows, run_reference_sql

ENTRY_KEY = ["region", "track_id", "chart_date"]
ONE_DAY = pd.Timedelta(days=1)


def to_pandas(table):
    return table.to_pandas(date_as_object=False)


def get_entries_and_split_date(folder):
    """Return the stream count for each chart entry and the start date of the test period."""
    entries = (
        to_pandas(run_reference_sql("track_chart", folder))
        .groupby(ENTRY_KEY, as_index=False)
        .stream_count.max()
    )
    return entries, entries.chart_date.max() - 13 * ONE_DAY


def records(pdf):
    return sorted(pdf.itertuples(index=False, name=None))


def test_forecasts_beat_previous_day_baseline(spark, medium_feeds):
    entries, test_start = get_entries_and_split_date(medium_feeds)
    expected = entries.assign(chart_date=entries.chart_date + ONE_DAY).merge(
        entries[entries.chart_date >= test_start], on=ENTRY_KEY
    )
    predictions = to_pandas(forecast_next_day_streams(spark, medium_feeds).toArrow())
    assert records(predictions.drop(columns="predicted_streams")) == records(expected)

    def mean_absolute_log_error(forecast):
        return (
            (np.log1p(forecast) - np.log1p(predictions.actual_streams))
            .abs()
            .mean(skipna=False)
        )

    assert mean_absolute_log_error(
        predictions.predicted_streams
    ) <= 0.9 * mean_absolute_log_error(predictions.previous_streams)


@pytest.mark.parametrize("sample", ["medium_feeds", "odd_feeds"])
def test_exit_predictions_meet_auc_threshold(spark, request, sample):
    folder = request.getfixturevalue(sample)
    entries, test_start = get_entries_and_split_date(folder)
    entry_keys = set(records(entries[ENTRY_KEY]))
    chart_keys = {(region, date) for region, _, date in entry_keys}
    expected = [
        (region, track, date, (region, track, date + ONE_DAY) not in entry_keys)
        for region, track, date in entry_keys
        if date >= test_start and (region, date + ONE_DAY) in chart_keys
    ]
    predictions = to_pandas(predict_chart_exit(spark, folder).toArrow())
    assert records(predictions.drop(columns="exit_probability")) == sorted(expected)
    assert predictions.exit_probability.between(0, 1).all()
    # Exclude false exits caused by an invalid next-day row, since the model cannot predict them.
    snapshot_keys = set(
        records(
            to_pandas(run_reference_sql("chart_snapshot", folder))[ENTRY_KEY].dropna()
        )
    )
    next_day_keys = zip(
        predictions.region, predictions.track_id, predictions.chart_date + ONE_DAY
    )
    predictions = predictions[
        ~(
            predictions.dropped
            & np.array([key in snapshot_keys for key in next_day_keys])
        )
    ]
    positives = predictions.dropped.sum()
    negatives = (~predictions.dropped).sum()
    assert (
        predictions.exit_probability.rank()[predictions.dropped].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives) >= 0.8


@pytest.mark.parametrize(
    "model, last_unaffected_day",
    [(forecast_next_day_streams, 17), (predict_chart_exit, 16)],
)
def test_predictions_do_not_leak_future_data(
    spark, tmp_path, model, last_unaffected_day
):
    def get_predictions(name, factor):
        rng, chart_rows = random.Random(1), []
        for on_day in range(1, 29):
            for region in ("kr", "us", "de"):
                streams = {
                    track: rng.randint(10, 99) for track in rng.sample("abcdefg", 5)
                }
                scaled = {
                    track: n * factor**n if on_day >= 17 else n
                    for track, n in streams.items()
                }
                chart_rows += chart_file(
                    region, on_day, {track: int(n) for track, n in scaled.items()}
                )
        result = collect_sorted_rows(
            model(spark, write_feeds(tmp_path / name, chart_rows=chart_rows))
        )
        return [row[-1] for row in result if row[2] <= day(last_unaffected_day)]

    baseline = get_predictions("unchanged", 1)
    assert len(set(baseline)) > 10
    assert get_predictions("changed", 1.05) == pytest.approx(baseline)


@pytest.mark.parametrize("days", [2, 16, 20])
def test_forecasts_handle_short_or_constant_history(spark, tmp_path, days):
    folder = write_feeds(
        tmp_path,
        chart_rows=[row for n in range(days) for row in chart_file("kr", n, {"a": 50})],
    )
    assert all(
        row[-1] == pytest.approx(50)
        for row in collect_sorted_rows(forecast_next_day_streams(spark, folder))
    )
    assert all(
        0 <= row[-1] <= 0.5
        for row in collect_sorted_rows(predict_chart_exit(spark, folder))
    )


def test_market_clusters_are_compact_with_exact_centroid_distances(spark, medium_feeds):
    tagged_entries = to_pandas(run_reference_sql("track_chart", medium_feeds)).merge(
        to_pandas(run_reference_sql("tags", medium_feeds))
    )
    streams = tagged_entries.pivot_table(
        "stream_count", "region", "tag", "sum", fill_value=0
    )
    profiles = streams.div(streams.sum(axis=1), axis=0)
    assignments = (
        to_pandas(cluster_regions_by_taste(spark, medium_feeds).toArrow())
        .set_index("region")
        .sort_index()
    )
    assert assignments.top_tag.to_dict() == streams.idxmax(axis=1).to_dict()
    assert set(assignments.cluster_no) == set(range(6))

    centroids = profiles.groupby(assignments.cluster_no).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(assignments)), assignments.cluster_no]
    )
    assert (distances.argmin(axis=1) == assignments.cluster_no).mean() >= 0.95
    assert (
        assignments.distance.sum()
        <= 0.85 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    chart_rows = (
        chart_file("kr", 1, {"a": 5})
        + chart_file("us", 1, {"a": 9})
        + chart_file("de", 1, {"a": 1, "b": 3})
    )
    folder = write_feeds(
        tmp_path,
        chart_rows=chart_rows,
        info_docs=[info_doc("a"), info_doc("b", genres=["rock"])],
    )
    de, kr, us = collect_sorted_rows(cluster_regions_by_taste(spark, folder))
    assert de[2] != kr[2] == us[2]
    assert [de[3], kr[3], us[3]] == pytest.approx([0, 0, 0])


def test_clustering_separates_markets_by_many_low_weight_tags(spark, tmp_path):
    info_docs = [
        info_doc(track, genres=[f"{track}{n}" for n in range(4_096)]) for track in "ab"
    ]
    chart_rows = [
        row
        for n in range(6)
        for row in chart_file(f"r{n}", 1, {"ab"[n % 2]: 50 + n, "ba"[n % 2]: 1})
    ]
    assignments = collect_sorted_rows(
        cluster_regions_by_taste(
            spark,
            write_feeds(tmp_path, chart_rows=chart_rows, info_docs=info_docs),
            markets=2,
        )
    )
    assert [row[2] for row in assignments] in ([0, 1] * 3, [1, 0] * 3)


def split_leave_one_out(folder):
    first_entries = (
        to_pandas(run_reference_sql("track_chart", folder))
        .groupby(["region", "track_id"], as_index=False)
        .chart_date.min()
    )
    ordered_tracks = (
        first_entries.sort_values(["chart_date", "track_id"])
        .groupby("region")
        .track_id.agg(list)
    )
    held_out = {
        region: tracks[-1]
        for region, tracks in ordered_tracks.items()
        if len(tracks) >= 5
    }
    return {
        region: set(tracks) - {held_out.get(region)}
        for region, tracks in ordered_tracks.items()
    }, held_out


def get_validated_recommendations(spark, folder, train_tracks):
    """Return each region's recommendations after asserting that they are complete, unseen and sorted by score."""
    all_tracks = set().union(*train_tracks.values())
    recommendations = to_pandas(
        recommend_tracks_for_regions(spark, folder).toArrow()
    ).sort_values("place")
    for region, tracks in train_tracks.items():
        region_recs = recommendations[recommendations.region == region]
        assert list(region_recs.place) == list(
            range(1, min(10, len(all_tracks - tracks)) + 1)
        )
        assert (
            region_recs.track_id.is_unique
            and set(region_recs.track_id) <= all_tracks - tracks
        )
        assert (
            region_recs.score.is_monotonic_decreasing
            and np.isfinite(region_recs.score).all()
        )
    return recommendations.groupby("region").track_id.agg(set)


def test_recommendations_beat_popularity_baseline(spark, large_feeds):
    train_tracks, held_out = split_leave_one_out(large_feeds)
    recommendations = get_validated_recommendations(spark, large_feeds, train_tracks)
    region_counts = Counter(
        track for tracks in train_tracks.values() for track in tracks
    )
    popular_tracks = sorted(
        region_counts, key=lambda track: (-region_counts[track], track)
    )
    baseline_hits = sum(
        track in [x for x in popular_tracks if x not in train_tracks[region]][:10]
        for region, track in held_out.items()
    )
    model_hits = sum(
        track in recommendations[region] for region, track in held_out.items()
    )
    assert model_hits > max(baseline_hits, 0.15 * len(held_out))


def test_regions_without_neighbours_get_full_recommendation_lists(spark, awkward_feeds):
    get_validated_recommendations(
        spark, awkward_feeds, split_leave_one_out(awkward_feeds)[0]
    )


def test_recommends_long_tail_when_region_has_seen_top_tracks_of_its_group(
    spark, tmp_path
):
    shared_streams = {f"local{n}": 1 for n in range(80)}
    chart_rows = (
        chart_file("kr", 9, shared_streams)
        + chart_file("jp", 9, shared_streams)
        + chart_file("jp", 1, {"deep cut": 1})
    )
    chart_rows += [
        row
        for region in ("us", "de", "fr")
        for row in chart_file(region, 9, {"world hit": 1})
    ]
    recommendations_df = recommend_tracks_for_regions(
        spark, write_feeds(tmp_path, chart_rows=chart_rows), hold_out=False
    )
    assert [
        row[1:3] for row in collect_sorted_rows(recommendations_df) if row[0] == "kr"
    ] == [(1, "deep cut"), (2, "world hit")]


def get_validated_tag_predictions(spark, folder):
    """Return predictions, true tags and labels after asserting that exactly the eligible tracks got a valid label."""
    true_tags = (
        to_pandas(run_reference_sql("tags", folder))
        .groupby("track_id")
        .tag.agg(set)
        .to_dict()
    )
    train_tag_counts = Counter(
        tag
        for track, tags in true_tags.items()
        if not track[0].isdigit()
        for tag in tags
    )
    labels = sorted(train_tag_counts, key=lambda tag: (-train_tag_counts[tag], tag))[
        :12
    ]
    tracks_with_text = {*to_pandas(run_reference_sql("reviews", folder)).track_id}
    tracks_with_text |= {
        *to_pandas(run_reference_sql("information", folder))
        .dropna(subset="introduction")
        .track_id
    }
    predictions = collect_sorted_rows(predict_missing_tags(spark, folder))
    assert [row[:2] for row in predictions] == sorted(
        (track, track in true_tags)
        for track in tracks_with_text
        if track not in true_tags or track[0].isdigit()
    )
    assert {row[2] for row in predictions} <= set(labels)
    return predictions, true_tags, labels


def test_tag_predictions_beat_most_frequent_label_baseline(spark, large_feeds):
    predictions, true_tags, labels = get_validated_tag_predictions(spark, large_feeds)
    gains = [
        (tag in true_tags[track]) - (labels[0] in true_tags[track])
        for track, held_out, tag in predictions
        if held_out
    ]
    assert np.mean(gains) >= 0.15


def test_tracks_with_out_of_vocabulary_words_get_a_tag(spark, awkward_feeds):
    get_validated_tag_predictions(spark, awkward_feeds)


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(1)
    words_by_tag = {
        tag: [tag + a + b for a in "abcdef" for b in "abcde"]
        for tag in ("jazz", "punk")
    }
    documents = [
        review_doc(
            tag,
            1,
            [
                *(review("the " + " ".join(rng.sample(words, 6))) for _ in range(150)),
                review("🔥", None),
            ],
        )
        for tag, words in words_by_tag.items()
    ]
    folder = write_feeds(
        tmp_path,
        review_docs=documents,
        info_docs=[info_doc(tag, genres=[tag]) for tag in words_by_tag],
    )
    topics = to_pandas(review_topics(spark, folder, topics=2).toArrow())
    assert list(
        topics.groupby(["tag", "review_month"], dropna=False).weight.sum()
    ) == pytest.approx([1] * 4)
    for tag, words in words_by_tag.items():
        top_topic = (
            topics[(topics.tag == tag) & (topics.review_month == "2024-01")]
            .nlargest(1, "weight")
            .iloc[0]
        )
        assert (top_topic.review_count, top_topic.weight > 0.8) == (150, True)
        assert set(top_topic.top_words) <= set(words)


def test_topic_model_recovers_topic_outside_top_20k_words(spark, tmp_path):
    rng = random.Random(1)
    common_words = [
        "".join(letters) for letters in product("abcdefghijkl", repeat=4)
    ] * 4
    rng.shuffle(common_words)
    texts_by_track = {f"pop{n}": [" ".join(common_words[n::100])] for n in range(100)}
    rare_words = ["".join(letters) for letters in product("αβγδεζηθικ", repeat=4)]
    texts_by_track |= {f"folk{n}": [" ".join(rare_words)] for n in range(3)}
    folder = write_feeds(
        tmp_path,
        review_docs=[
            review_doc(track, 1, list(map(review, texts)))
            for track, texts in texts_by_track.items()
        ],
        info_docs=[
            info_doc(track, genres=[track.rstrip("0123456789")])
            for track in texts_by_track
        ],
    )
    topics = to_pandas(review_topics(spark, folder, topics=4, iterations=15).toArrow())
    top_topic = topics[topics.tag == "folk"].nlargest(1, "weight").iloc[0]
    assert top_topic.weight > 0.5
    assert (
        topics[
            (topics.tag == "pop") & (topics.topic_no == top_topic.topic_no)
        ].weight.item()
        < 0.25
    )
