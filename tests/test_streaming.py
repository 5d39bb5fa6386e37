"""The landing stream: restarts, repeated deliveries and late responses, compared with batch."""

import compare
import pytest
from pyspark.sql import functions as F

from offerscope.operators import prices, spreads
from offerscope.operators.matching import match_by_listing
from offerscope.sources.responses import INGESTED_COLUMNS, ingest_responses
from offerscope.streaming import live
from offerscope.streaming.ingest import run_ingest


def rows_of(df):
    return sorted(map(repr, compare.spark_rows(df)))


def test_stream_equals_batch_across_restarts(spark, data_root, scratch):
    landed = spark.read.parquet(f"{data_root}/odd/offer_responses.parquet")
    # Land the rows in four files in landing order; the last file repeats some
    # deliveries of the first, so copies arrive in a later micro-batch.
    ordered = landed.withColumn("_k", F.ntile(4).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("landed_at", "request_id")))
    chunks = [ordered.where(F.col("_k") == k).drop("_k") for k in range(1, 5)]
    chunks[3] = chunks[3].unionByName(chunks[0].limit(10))
    landing, history, ck = f"{scratch}/landing", f"{scratch}/history", f"{scratch}/checkpoint"
    views = {name: f"{scratch}/{name}" for name in live.VIEWS}
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(landing)
        # Each run is a fresh start from the checkpoint, as after a restart.
        run_ingest(spark, landing, history, ck, on_batch=live.view_refresher(spark, history, views))
    streamed = spark.read.parquet(history).select(*INGESTED_COLUMNS)
    batch = ingest_responses(landed)
    assert rows_of(streamed) == rows_of(batch)
    # A rerun with nothing new adds nothing.
    run_ingest(spark, landing, history, ck)
    assert spark.read.parquet(history).count() == batch.count()

    clean = live.clean_stream_rows(batch)
    want = {
        "live_price_percentiles": prices.price_percentiles(clean),
        "live_supply": prices.ask_supply(clean),
        "live_spread_percentiles": spreads.spread_percentiles(match_by_listing(clean)),
    }
    for name, expected in want.items():
        got = spark.read.parquet(views[name]).select(*expected.columns)
        assert rows_of(got) == rows_of(expected), name
