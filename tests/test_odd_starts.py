"""Tables that start empty or one-sided, odd JSON bodies, and jobs that keep their table between runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from offerscope import jobs
from offerscope.operators import cleaning
from offerscope.plans import tables
from offerscope.sources import responses, snapshots as snap
from offerscope.streaming import live
from offerscope.streaming.ingest import RESPONSE_SCHEMA, run_ingest

# Made-up offers that pass the search.
OFFER = ('{"id":%d,"machine_id":100,"host_id":1,"num_gpus":1,"dph_total":0.5,"gpu_name":"RTX 5090","disk_space":100,"duration":99999,'
         '"rentable":true,"verified":true,"reliability2":0.99,"resource_type":"gpu"}')
AT = dt.datetime(2026, 2, 1, 10, 0, 0, 100000)


def landed(spark, *rows):
    return spark.createDataFrame([(i, side, AT, AT, body) for i, side, body in rows], RESPONSE_SCHEMA)


@pytest.mark.parametrize("first", [(1, "ask", None), (1, "ask", '{"offers":[%s]}' % (OFFER % 7)), (1, "bid", '{"offers":[%s]}' % (OFFER % 7))])
def test_stream_goes_on_after_any_first_response(spark, scratch, first):
    landing, history = f"{scratch}/landing", f"{scratch}/history"
    views = {name: f"{scratch}/{name}" for name in live.VIEWS}
    both = [(2, "ask", '{"offers":[%s]}' % (OFFER % 8)), (3, "bid", '{"offers":[%s]}' % (OFFER % 8))]
    for rows in ([first], both):
        landed(spark, *rows).coalesce(1).write.mode("append").parquet(landing)
        run_ingest(spark, landing, history, f"{scratch}/checkpoint", on_batch=live.view_refresher(spark, history, views))
    assert spark.read.parquet(history).count() == 2 + (first[2] is not None)
    for path in views.values():
        assert spark.read.parquet(path).count() > 0


def test_merges_go_on_after_an_empty_one(spark, data_root, scratch):
    clean = cleaning.clean_offers(spark.read.parquet(f"{data_root}/sf0.001/offer_snapshots.parquet"))
    for rows in (clean.limit(0), clean.where("machine_id is null"), clean):
        state = tables.upsert_listing_state(spark, rows, f"{scratch}/ledger", f"{scratch}/state")
        versions = tables.merge_price_versions(spark, rows, f"{scratch}/ledger2", f"{scratch}/versions")
    assert state.count() == versions.where("is_current").count() > 0


def test_odd_bodies_spoil_nothing_else(spark):
    rows = landed(
        spark, (1, "ask", '{"offers":[%s, 5, null, "x", %s]}' % (OFFER % 1, OFFER % 2)),
        (2, "ask", '{"offers":[{"id":32607.0,"gpu_ram":"n/a","num_gpus":1.5}]}'),
        (3, "ask", '{"offers":[],"offers":[%s]}' % (OFFER % 3)), (4, "ask", '{"offers":[%s]}<html>' % (OFFER % 4)))
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    found = {(r.request_id, r.seq): r for r in responses.flatten_responses(rows).collect()}
    assert {k for k, r in found.items() if r.id is not None} == {(1, 0), (1, 4), (2, 0), (3, 0)}
    assert (found[2, 0].id, found[2, 0].gpu_ram, found[2, 0].num_gpus) == (32607, None, None)
    classes = {r.request_id: (r.outcome, r.offers) for r in responses.classify_responses(rows).collect()}
    assert classes == {1: ("ok", 5), 2: ("ok", 1), 3: ("ok", 1), 4: ("failed", 0)}


@pytest.mark.parametrize("job", ["load_csv_history", "ingest_responses_batch", "ingest_responses_stream", "listing_state_upsert", "listing_price_scd2", "live_supply"])
def test_rerun_on_a_lasting_table_adds_nothing(spark, data_root, scratch, job):
    runs = [sorted(map(repr, getattr(jobs, job)(spark, f"{data_root}/sf0.001", target=f"{scratch}/table").collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]


def test_second_compaction_keeps_files_and_late_rows_arrive(spark, data_root, scratch):
    rows = snap.load_history(spark.read.parquet(f"{data_root}/sf0.01/offer_snapshots.parquet"))
    late = F.col("line_no") % 97 == 0
    history, out = f"{scratch}/history", f"{scratch}/compacted"
    files = lambda: {f for _, _, names in os.walk(out) for f in names if f.endswith(".parquet")}
    rows.where(~late).write.partitionBy("date", "side").parquet(history)
    tables.compact_closed_days(spark, history, out)
    before = files()
    tables.compact_closed_days(spark, history, out)
    assert files() == before
    rows.where(late).write.mode("append").partitionBy("date", "side").parquet(history)
    assert tables.compact_closed_days(spark, history, out).count() == rows.count()
