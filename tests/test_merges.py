"""Listing state and price versions: increments in any order, or twice, give the full-run table."""

import compare
from pyspark.sql import functions as F

from offerscope.operators import cleaning, listings
from offerscope.plans import tables


def rows_of(df):
    return sorted(map(repr, compare.spark_rows(df)))


def test_state_and_versions_merge_in_any_order(spark, data_root, scratch):
    clean = cleaning.clean_offers(spark.read.parquet(f"{data_root}/sf0.01/offer_snapshots.parquet")).cache()
    full_state = listings.listing_state(clean)
    full_versions = listings.price_versions(clean)
    lo, hi = clean.agg(F.unix_seconds(F.min("ts")), F.unix_seconds(F.max("ts"))).first()
    cuts = [F.timestamp_seconds(F.lit(lo + (hi - lo) * k // 3)) for k in (1, 2)]
    first = clean.where(F.col("ts") < cuts[0])
    middle = clean.where((F.col("ts") >= cuts[0]) & (F.col("ts") < cuts[1]))
    last = clean.where(F.col("ts") >= cuts[1])
    # Increments across days: in order (so later days extend existing versions), then out
    # of order and repeated.
    for part in (first, last, middle, last, first):
        state = tables.upsert_listing_state(spark, part, f"{scratch}/ledger", f"{scratch}/state")
        versions = tables.merge_price_versions(spark, part, f"{scratch}/ledger2", f"{scratch}/versions")
    assert rows_of(state.select(*full_state.columns)) == rows_of(full_state)
    assert rows_of(versions.select(*full_versions.columns)) == rows_of(full_versions)
    current = versions.where("is_current").groupBy("side", "machine_id", "num_gpus").count()
    assert current.where("count <> 1").count() == 0
    clean.unpersist()


def test_ledger_keeps_only_what_its_tables_need(spark, data_root, scratch):
    clean = cleaning.clean_offers(spark.read.parquet(f"{data_root}/sf0.001/offer_snapshots.parquet"))
    tables.merge_price_versions(spark, clean, f"{scratch}/ledger", f"{scratch}/versions")
    assert set(spark.read.parquet(f"{scratch}/ledger").columns) == {*tables.LEDGER_COLUMNS, "date"}
