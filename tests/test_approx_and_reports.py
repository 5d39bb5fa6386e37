"""Approximate queries within their error bounds; reports equal the queries they summarise."""

import math

import pytest
from pyspark.sql import functions as F

import compare
from offerscope import jobs
from offerscope.operators import cleaning, collection, matching, prices, spreads
from offerscope.plans import reports
from offerscope.sources import snapshots as snap

FRACTIONS = [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.95]


def test_approx_percentiles_within_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    approx = {(r.side, r.ts): r for r in jobs.approx_price_percentiles(spark, base).collect()}
    clean = cleaning.clean_offers(spark.read.parquet(f"{base}/offer_snapshots.parquet"))
    groups = (cleaning.single_gpu(clean).groupBy("side", "ts")
              .agg(F.array_sort(F.collect_list("dph_total")).alias("v")).collect())
    assert len(groups) == len(approx)
    for g in groups:
        row, v = approx[(g.side, g.ts)], g.v
        for q in FRACTIONS:
            got = row[f"p{int(round(q * 100))}"]
            if not v:
                assert got is None
                continue
            n = len(v)
            lo = v[max(0, math.floor((q - 0.01) * (n - 1)))]
            hi = v[min(n - 1, math.ceil((q + 0.01) * (n - 1)))]
            assert lo <= got <= hi


def test_approx_cardinality_within_five_percent(spark, data_root):
    base = f"{data_root}/odd"
    exact = {r.side: r for r in jobs.entity_cardinality(spark, base).collect()}
    approx = {r.side: r for r in jobs.approx_entity_cardinality(spark, base).collect()}
    assert set(exact) == set(approx)
    for side, e in exact.items():
        for c in ("offers", "machines", "hosts"):
            assert abs(approx[side][c] - e[c]) <= 0.05 * e[c]


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return cleaning.clean_offers(spark.read.parquet(f"{data_root}/odd/offer_snapshots.parquet"))


def test_summary_report_sections(spark, clean):
    rep = reports.market_summary_report(clean)
    ladder = prices.percentile_ladder(clean)
    want = ladder.select(F.explode(F.array(*[
        F.struct(F.concat(F.lit("p"), F.col("percentile").cast("string"), F.lit("." + c)).alias("label"),
                 F.col(c).alias("value")) for c in ("ask", "bid", "gap")])).alias("r")).select("r.*")
    assert compare.same_rows(rep.where("section = 'ladder'").select("label", "value"), want)
    bundles = prices.bundle_comparison(clean)
    got = rep.where("section = 'bundles' AND label = 'ask_median'").select("num_gpus", "value")
    assert compare.same_rows(got, bundles.select("num_gpus", "ask_median"))
    pairs = matching.match_by_listing(clean)
    cov = spreads.match_coverage(pairs).first()
    n = rep.where("section = 'coverage' AND label = 'matched_pairs'").first().value
    assert n == cov.matched_pairs
    s = spreads.spread_summary(pairs).first()
    med = rep.where("section = 'spread' AND label = 'median_spread'").first().value
    assert med == pytest.approx(s.median_spread)


def test_time_series_report_sections(spark, clean):
    rep = reports.market_time_series_report(clean)
    supply = rep.where("series = 'supply'").select("ts", F.col("value").cast("bigint").alias("offers"))
    assert compare.same_rows(supply, prices.ask_supply(clean))
    p50 = rep.where("series = 'price_bands' AND label = 'p50'").select("side", "ts", "value")
    assert compare.same_rows(p50, prices.price_percentiles(clean).select("side", "ts", "p50"))
    med = rep.where("series = 'per_gpu_median'").select("side", "num_gpus", "ts", "value")
    assert compare.same_rows(med, prices.unit_price_series(clean))
    sp = rep.where("series = 'spread_bands' AND label = 'p90'").select("ts", "value")
    assert compare.same_rows(sp, spreads.spread_percentiles(matching.match_by_listing(clean)).select("ts", "p90"))


def test_distinct_only_queries_ignore_copies(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/offer_snapshots.parquet")
    sided, lines = snap.sided_rows(rows), snap.history_lines(rows)
    assert sided.count() > lines.count()  # the dirty table does hold copies
    for fn in (collection.entity_cardinality, collection.bundle_distribution, collection.hardware_ranges,
               collection.missed_polls, collection.side_clock_skew):
        assert compare.same_rows(fn(sided), fn(lines)), fn.__name__


def test_file_audit_chunking_is_exact(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/offer_snapshots.parquet")
    whole = collection.history_file_audit(rows)
    assert whole.where("late_lines > 0").count() > 0  # the dirty table has late batches
    for chunk in (7, 1000):
        assert compare.same_rows(collection.history_file_audit(rows, chunk_lines=chunk), whole)
