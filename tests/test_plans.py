"""Physical plans: no Python evaluation, filters and column pruning reach the scan."""

import re

import pytest

from offerscope import jobs, runtime
from offerscope.operators import cleaning, collection
from offerscope.plans import reports
from offerscope.sources import snapshots as snap

PLAN_QUERIES = ["spread_percentiles", "price_percentiles", "bundle_comparison", "listing_sessions",
                "late_response_audit", "side_clock_skew", "host_concentration", "collection_health"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_in_plan(spark, data_root, name):
    spark.catalog.clearCache()
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    spark.catalog.clearCache()
    df = jobs.ask_supply(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(timestamp), In(num_gpus" in text or "In(num_gpus" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and "dph_total" not in " ".join(scan) and "geolocation" not in " ".join(scan)


def test_unit_prices_clean_the_history_once(spark, data_root):
    spark.catalog.clearCache()
    plan = jobs.unit_price_series(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [row_number()") == 1  # its group limit names the function as well


def test_price_range_filters_sizes_at_the_scan(spark, data_root):
    spark.catalog.clearCache()
    assert "EqualTo(num_gpus,1)" in plan_text(jobs.price_range(spark, f"{data_root}/sf0.001"))


def sorted_scans(df):
    """Pieces of the plan between a scan and the first exchange above it that sort whole scanned rows."""
    below = [part[part.rindex("Exchange"):] for part in plan_text(df).split("FileScan")[:-1]]
    assert below
    return [part for part in below if any(step in part for step in ("Sort [", "SortAggregate", "WindowGroupLimit", "HashAggregate"))]


SPREAD_FIRST = {
    "clean_offers": cleaning.clean_offers,
    "summary_report": lambda rows: reports.market_summary_report(cleaning.clean_offers(rows)),
    "series_report": lambda rows: reports.market_time_series_report(cleaning.clean_offers(rows)),
    "load_history": snap.load_history,
    "quarantined_lines": snap.unsided_lines,
    "validate_history": collection.validate_history,
}


@pytest.mark.parametrize("name", SPREAD_FIRST)
def test_scanned_pieces_are_not_held_whole(spark, data_root, name):
    rows = spark.read.parquet(f"{data_root}/sf0.001/offer_snapshots.parquet")
    assert not sorted_scans(SPREAD_FIRST[name](rows))


SIZED = {
    "clean_offers": cleaning.clean_offers,
    "load_history": snap.load_history,
    "series_report": lambda rows: reports.market_time_series_report(cleaning.clean_offers(rows)),
}


@pytest.mark.parametrize("name", SIZED)
def test_more_rows_get_more_tasks(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 20)
    rows = spark.read.parquet(f"{data_root}/sf0.001/offer_snapshots.parquet")
    spreads = re.findall(r"hashpartitioning\(.*?, (\d+)\), REPARTITION", plan_text(SIZED[name](rows)))
    assert spreads and min(map(int, spreads)) >= 100  # the session has 8 partitions


@pytest.mark.parametrize("name", SIZED)
def test_many_tasks_do_not_make_scanned_pieces_sorted(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 5)
    rows = spark.read.parquet(f"{data_root}/sf0.001/offer_snapshots.parquet")
    spreads = re.findall(r"hashpartitioning\(.*?, (\d+)\), REPARTITION", plan_text(SIZED[name](rows)))
    assert spreads and max(map(int, spreads)) <= 200  # for more, Spark sorts what a task scanned before it is written


def test_very_many_rows_still_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 5)
    assert runtime.task_count(spark.range(5_000)) == 200
    assert runtime.task_count(spark.range(40_000)) == 1_000
