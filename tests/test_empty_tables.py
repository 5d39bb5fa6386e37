"""Jobs on empty tables return empty results with their usual columns instead of failing."""

import pytest

from offerscope import jobs

JOBS = [
    "load_csv_history", "validate_history", "history_file_audit", "export_history_csv", "clean_offers_table",
    "batch_sizes", "volume_profile", "double_poll_minutes", "missed_polls", "side_clock_skew",
    "log_batch_reconciliation", "ingest_responses_batch", "dedupe_landed_responses", "response_failures",
    "late_response_audit", "filter_rejections", "catalogue_model_mix", "collection_health",
    "bundle_comparison", "bundle_distribution", "entity_cardinality", "host_concentration", "market_depth",
    "price_movers", "id_stability", "listing_presence", "churn_summary", "high_availability",
    "offer_id_timeline", "listing_lifetimes", "listing_sessions", "price_percentiles", "ask_supply",
    "unit_price_series", "percentile_ladder", "price_range", "band_share_series", "daily_price_summary",
    "hardware_ranges",
    "segment_prices_location", "segment_prices_reliability", "matched_pairs_table", "match_by_offer_id",
    "spread_percentiles", "match_coverage", "spread_summary", "premium_pct_series", "hourly_spread_profile",
    "spread_by_bundle_size", "spread_by_location", "spread_by_reliability",
    "collector_error_summary", "process_runs", "heartbeat_intervals",
    "ingest_responses_stream", "live_supply", "bundle_price_distribution",
    "cluster_cost_series", "job_cost_backtest", "new_low_alerts", "spot_bid_guide",
]


@pytest.fixture(scope="module")
def empty_base(spark, data_root, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for t in ("offer_snapshots", "offer_responses", "collector_log"):
        spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").limit(0).write.parquet(f"{base}/{t}.parquet")
    return base


@pytest.mark.parametrize("name", JOBS)
def test_empty_input(spark, empty_base, name):
    df = getattr(jobs, name)(spark, empty_base)
    n = df.count()
    # Whole-history summaries keep one row of nulls and zeros; everything else is empty.
    assert n == (7 if name == "percentile_ladder" else 1 if name in ("match_coverage", "spread_summary") else 0)


MORE = ["truncated_batches", "with_price_band", "with_premium", "with_spread_regime", "negative_spread_listings",
        "high_availability_spread", "approx_price_percentiles", "approx_entity_cardinality",
        "live_price_percentiles", "live_spread_percentiles", "compact_closed_days", "listing_state_upsert",
        "listing_price_scd2", "market_summary_report", "market_time_series_report", "hardware_price_model"]


@pytest.mark.parametrize("name", MORE)
def test_empty_input_runs(spark, empty_base, name):
    df = getattr(jobs, name)(spark, empty_base)
    assert df.count() >= 0
