"""Registry of all jobs, reports and models, keyed by CLI command name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from musicmart.models import chart_forecasts, markets, recommendations, tagging, topics
from musicmart.plans import (
    albums,
    artists,
    chart_trends,
    credits,
    daily,
    dashboard,
    estimates,
    fetch_planning,
    genres,
    ingestion,
    loads,
    merging,
    publishing,
    quality,
    raw_store,
    regions,
    reviews,
    scraping,
    staging,
)
from musicmart.streaming import charts as chart_streams
from musicmart.streaming import documents as document_streams

Job = Callable[..., DataFrame]

SECTIONS: dict[str, list[Job]] = {
    "Loading": [
        daily.daily_cycle,
        ingestion.ingest_fetched_feeds,
        ingestion.repair_catalog_documents,
        staging.chart_snapshot,
        staging.stage_music_files,
        staging.stage_page_files,
        staging.stage_listing,
        loads.load_track,
        loads.load_album,
        loads.load_artist,
        loads.load_track_artist,
        loads.load_track_chart,
        loads.load_information,
        loads.load_tags,
        loads.load_reviews,
        loads.rebuild_warehouse_from_stage,
        loads.copy_staged_track_chart,
        loads.copy_staged_information,
        loads.copy_staged_reviews,
    ],
    "Planning fetches": [
        fetch_planning.plan_chart_downloads,
        fetch_planning.plan_track_requests,
        fetch_planning.plan_album_artist_requests,
        fetch_planning.plan_album_artist_retries,
        fetch_planning.plan_refetch_requests,
        fetch_planning.plan_track_pages,
        fetch_planning.plan_review_pages,
    ],
    "Storing what was fetched": [
        raw_store.store_api_documents,
        raw_store.stored_keys,
        scraping.extract_track_information,
        scraping.extract_reviews,
        scraping.merge_review_documents,
        scraping.new_reviews_since_load,
    ],
    "Merging": [
        merging.replace_chart_partitions,
        merging.merge_catalog,
        merging.track_history,
    ],
    "Streaming": [
        chart_streams.stream_chart_ingest,
        chart_streams.stream_new_tracks,
        chart_streams.stream_region_week_totals,
        chart_streams.stream_artist_totals,
        document_streams.stream_track_upsert,
        document_streams.stream_review_upsert,
        document_streams.stream_track_information,
    ],
    "Audits": [
        quality.chart_file_counts,
        quality.chart_rejects,
        quality.document_rejects,
        quality.primary_key_violations,
        quality.referential_gaps,
        quality.chart_counter_audit,
        quality.chart_rank_audit,
        quality.catalog_coverage,
        quality.length_mismatches,
        quality.tracks_sharing_a_page,
    ],
    "Publishing": [
        publishing.profile_warehouse,
        publishing.export_warehouse_csv,
    ],
    "Dashboard": [
        dashboard.streams_by_region,
        dashboard.stream_share_by_tag,
        dashboard.top_ten_tracks,
        dashboard.top_ten_artists,
        dashboard.dashboard_extract,
        dashboard.streams_rollup,
        dashboard.top_tracks_by_region,
        dashboard.top_artists_by_month,
    ],
    "Reports": [
        credits.track_artist_credits,
        credits.credited_track_names,
        credits.credited_artist_names,
        credits.credited_track_ids,
        credits.latest_review_per_track,
        credits.credits_with_latest_review,
        credits.review_refresh_targets,
        chart_trends.weekly_track_chart,
        chart_trends.chart_runs,
        chart_trends.chart_turnover,
        chart_trends.daily_top_climbers,
        chart_trends.track_momentum,
        chart_trends.track_lifecycle,
        albums.album_performance,
        albums.release_age_curve,
        artists.artist_scorecard,
        artists.artist_collaborations,
        artists.artist_circles,
        artists.artist_influence,
        genres.weekly_tag_share,
        genres.region_top_tags,
        genres.tag_cooccurrence,
        regions.similar_regions,
        regions.trendsetting_regions,
        reviews.weekly_reviews_and_streams,
        reviews.top_reviews_per_track,
        reviews.review_words_by_tag,
        estimates.approx_distinct_tracks,
        estimates.approx_stream_quantiles,
        estimates.approx_frequent_tracks,
    ],
    "Models": [
        chart_forecasts.forecast_next_day_streams,
        chart_forecasts.predict_chart_exit,
        markets.cluster_regions_by_taste,
        recommendations.recommend_tracks_for_regions,
        tagging.predict_missing_tags,
        topics.review_topics,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in SECTIONS.values() for job in jobs}
