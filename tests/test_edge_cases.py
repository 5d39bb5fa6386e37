"""Hand-checked results on the edge-case history."""

import pytest
from pyspark.sql import functions as F

from fixtures import edge_snapshots
from offerscope.operators import cleaning, matching, prices, spreads


@pytest.fixture(scope="module")
def clean(spark):
    df = cleaning.clean_offers(edge_snapshots(spark)).cache()
    yield df
    df.unpersist()


def test_keep_first_counts(clean):
    counts = {r.side: r["count"] for r in clean.groupBy("side").count().collect()}
    assert counts == {"ask": 8, "bid": 8}
    # Two offers of machine 100 in one batch: the earlier line (id 11) stays, and the
    # cheaper repeat at 10:00:40 does not displace it.
    first = clean.where("side = 'ask' AND machine_id = 100 AND minute(ts) = 0").collect()
    assert [(r.id, r.dph_total) for r in first] == [(11, 0.30)]
    assert clean.where("num_gpus = 6").count() == 0


def test_pairs_and_spreads(clean):
    pairs = matching.match_by_listing(clean)
    got = {(r.ts.minute, r.machine_id): r.spread for r in pairs.collect()}
    assert set(got) == {(0, 100), (0, 200), (5, 100), (5, 200), (5, 300)}
    assert got[(0, 100)] == pytest.approx(0.10)
    assert got[(0, 200)] == pytest.approx(-0.05)
    assert got[(5, 100)] == 0
    assert got[(5, 200)] is None
    assert got[(5, 300)] == pytest.approx(0.30)


def test_price_percentiles_at_ten(clean):
    row = prices.price_percentiles(clean).where("side = 'ask' AND minute(ts) = 0").first()
    assert [row[c] for c in ["p1", "p5", "p10", "p25", "p50", "p75", "p95"]] == pytest.approx(
        [0.302, 0.31, 0.32, 0.35, 0.40, 0.55, 0.67])


def test_spread_percentiles(clean):
    rows = {r.ts.minute: r for r in spreads.spread_percentiles(matching.match_by_listing(clean)).collect()}
    assert [rows[0][c] for c in ["p10", "p25", "p50", "p75", "p90"]] == pytest.approx(
        [-0.035, -0.0125, 0.025, 0.0625, 0.085])
    assert [rows[5][c] for c in ["p10", "p25", "p50", "p75", "p90"]] == pytest.approx(
        [0.03, 0.075, 0.15, 0.225, 0.27])


def test_supply_counts_null_prices(clean):
    got = {r.ts.minute: r.offers for r in prices.ask_supply(clean).collect()}
    assert got == {0: 3, 5: 3, 10: 1}


def test_coverage_and_summary(clean):
    pairs = matching.match_by_listing(clean)
    cov = spreads.match_coverage(pairs).first()
    assert (cov.first_ts.minute, cov.last_ts.minute, cov.batches, cov.matched_pairs) == (0, 5, 2, 5)
    s = spreads.spread_summary(pairs).first()
    assert s.median_spread == pytest.approx(0.05)
    assert s.mean_spread == pytest.approx(0.0875)


def test_ladder_median(clean):
    row = prices.percentile_ladder(clean).where("percentile = 50").first()
    assert (row.ask, row.bid, row.gap) == pytest.approx((0.36, 0.36, 0.0))


def test_bundle_comparison(clean):
    rows = {r.num_gpus: r for r in prices.bundle_comparison(clean).collect()}
    assert set(rows) == {1, 2}
    one, two = rows[1], rows[2]
    assert (one.offers, one.ask_median, one.bid_median) == (4, pytest.approx(0.36), pytest.approx(0.36))
    assert (one.ask_delta_pct, one.bid_delta_pct) == (0, 0)
    assert (two.offers, two.ask_median, two.bid_median) == (1, pytest.approx(0.36), pytest.approx(0.30))
    assert two.ask_delta_pct == pytest.approx(0)
    assert two.bid_delta_pct == pytest.approx(-16.666667, abs=1e-6)


def test_price_bands(clean):
    banded = prices.with_price_band(cleaning.single_gpu(clean)).where("side = 'ask'")
    got = {r.band: r["count"] for r in banded.groupBy("band").count().collect()}
    assert got == {"cheap": 3, "mid": 1, "expensive": 2, None: 1}


def test_regimes(clean):
    pairs = matching.with_spread_regime(matching.match_by_listing(clean))
    got = sorted((r.regime or "") for r in pairs.collect())
    assert got == ["", "negative", "positive", "positive", "zero"]


def test_timeline_id_returns(clean):
    from offerscope.operators.listings import offer_id_timeline
    rows = offer_id_timeline(clean).where("side = 'ask' AND machine_id = 100").orderBy("ts").collect()
    assert [(r.id, r.previous_id, r.event) for r in rows] == [(11, None, "first"), (13, 11, "changed"),
                                                              (11, 13, "returned")]


def test_results_survive_repartitioning(spark, clean):
    shuffled = edge_snapshots(spark).repartition(5, F.rand(7))
    again = cleaning.clean_offers(shuffled)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))


def test_keep_first_is_idempotent(clean):
    twice = cleaning.dedupe_listings(clean)
    assert twice.count() == clean.count()


def test_lifetimes_count_changes_and_returns(clean):
    from offerscope.operators.listings import listing_lifetimes
    r = listing_lifetimes(clean).where("side = 'ask' AND machine_id = 100 AND num_gpus = 1").collect()
    assert len(r) == 1
    r = r[0]
    assert (r.sightings, r.distinct_ids, r.id_changes) == (3, 2, 2)
    assert r.lifetime_hours == pytest.approx(10 / 60)
    assert r.id_changes_per_day == pytest.approx(2 * 24 * 6)


def test_lifetimes_skip_null_ids_and_single_minutes(spark):
    from offerscope.operators.listings import listing_lifetimes
    rows = [("ask", 7, 1, f"2026-02-01 10:0{m}:00", oid) for m, oid in enumerate([5, None, 5, 6, None])]
    rows += [("bid", 8, 1, "2026-02-01 10:00:00", None)]
    df = spark.createDataFrame(rows, "side string, machine_id bigint, num_gpus int, ts string, id bigint")
    got = {r.side: r for r in listing_lifetimes(df.withColumn("ts", F.to_timestamp("ts"))).collect()}
    assert (got["ask"].sightings, got["ask"].distinct_ids, got["ask"].id_changes) == (5, 2, 1)
    assert got["ask"].lifetime_hours == pytest.approx(4 / 60)
    assert (got["bid"].sightings, got["bid"].distinct_ids, got["bid"].id_changes) == (1, 0, 0)
    assert got["bid"].lifetime_hours == 0 and got["bid"].id_changes_per_day is None
