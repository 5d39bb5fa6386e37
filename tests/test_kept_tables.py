"""Jobs that read stored clean offers, pairs, presence and sketches give what they give from the history."""

import inspect
import os

import compare
import pytest

from offerscope import jobs

NAMES = sorted(n for n, f in vars(jobs).items() if inspect.isfunction(f) and "tables" in inspect.signature(f).parameters and not n.startswith("_"))
#: These return history lines or fit a model; the first reads the lines themselves, the second is compared by its own tests.
OTHERS = {"high_availability", "hardware_price_model"}


@pytest.fixture(scope="module")
def kept(spark, data_root, tmp_path_factory):
    """Tables as the daily refresh leaves them."""
    out = str(tmp_path_factory.mktemp("kept"))
    jobs.daily_table_refresh(spark, f"{data_root}/odd", target=out).collect()
    return out


def test_price_and_spread_jobs_take_stored_tables():
    assert {"price_percentiles", "spread_percentiles", "bundle_comparison", "churn_summary", "high_availability_spread"} <= set(NAMES)


@pytest.mark.parametrize("name", sorted(set(NAMES) - OTHERS))
def test_results_from_stored_tables(spark, data_root, kept, name):
    job, base = getattr(jobs, name), f"{data_root}/odd"
    stored = job(spark, base, tables=kept)
    assert not [f for f in stored.inputFiles() if "offer_snapshots" in f]  # so nothing is cleaned anew
    assert compare.same_rows(stored, job(spark, base))


def test_missing_tables_are_built_once(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    first = compare.spark_rows(jobs.spread_summary(spark, base, tables=scratch))
    assert {"clean", "pairs"} <= set(os.listdir(scratch))
    written = os.path.getmtime(f"{scratch}/clean/_SUCCESS")
    assert compare.spark_rows(jobs.spread_summary(spark, base, tables=scratch)) == first
    jobs.price_percentiles(spark, base, tables=scratch).collect()
    assert os.path.getmtime(f"{scratch}/clean/_SUCCESS") == written


def test_presence_needs_one_scan_of_the_history(spark, data_root):
    for name in ("listing_presence", "churn_summary"):
        files = getattr(jobs, name)(spark, f"{data_root}/sf0.001").inputFiles()
        assert files and not [f for f in files if "offer_snapshots" in f]  # only the stored days are left to read
