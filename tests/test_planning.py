"""Cluster costs, replayed jobs and suggested bids, compared with plain Python over the clean offers."""

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerscope import jobs
from offerscope.operators import planning

CLEAN = "side string, source_file string, ts timestamp, machine_id long, num_gpus int, dph_total double"


def minutes(n):
    return f"2026-02-01 {n // 60:02d}:{n % 60:02d}:00"


def offers(spark, rows):
    """Made-up clean offers: (side, collector, minute, machine, size, price)."""
    rows = [(side, f"{c}/2026-02-01-{side}s.csv", minutes(m), *rest) for side, c, m, *rest in rows]
    return spark.createDataFrame(rows, CLEAN.replace("ts timestamp", "ts string")).withColumn("ts", F.to_timestamp("ts"))


def lowest(machines, need):
    """Cheapest way to ``need`` GPUs by trying every choice of one offer, or none, per machine."""
    sums = [(sum(s for s, _ in c), sum(p for _, p in c)) for c in itertools.product(*([(0, 0.0), *own] for own in machines))]
    return min((p for n, p in sums if n >= need), default=None)


def test_clusters_cost_the_cheapest_choice(spark):
    draw = random.Random(4)
    rows = [("ask", "c", at, m, s, draw.choice([0.5, 1.0, 1.5]) * s + draw.random())
            for at in range(6) for m in range(3 + at) for s in draw.sample([1, 2, 4, 8], draw.randint(1, 3))]
    odd = [("ask", "c", 0, None, 8, 0.1), ("ask", "c", 0, 90, 8, None), ("ask", "c", 0, 91, 8, 0.0), ("ask", "c", 0, 92, 8, float("nan")), ("bid", "c", 0, 93, 8, 0.1)]
    got = {(r.ts.minute, r.gpus): r for r in planning.cluster_cost_series(offers(spark, rows + odd)).collect()}
    assert len(got) == 6 * 4
    for (at, gpus), r in got.items():
        own = collections.defaultdict(list)
        for _, _, minute, machine, size, price in rows:
            if minute == at:
                own[machine].append((size, price))
        assert r.available_gpus == sum(max(o)[0] for o in own.values())
        want = lowest(own.values(), gpus)
        assert (r.cost is None) == (want is None) == (r.available_gpus < gpus)
        assert want is None or r.cost == pytest.approx(want)


def test_only_the_cheapest_offers_matter(spark, data_root):
    clean = jobs.clean_offers_table(spark, f"{data_root}/sf0.001")
    asks = collections.defaultdict(list)
    for r in planning.priced(clean, "ask").collect():
        asks[r.ts].append((r.machine_id, r.num_gpus, r.dph_total))
    got = planning.cluster_cost_series(clean).collect()
    assert {r.ts for r in got} == set(asks)
    for r in got:
        want = planning.cheapest_totals(asks[r.ts], [r.gpus])[0]
        assert r.cost == pytest.approx(want) if np.isfinite(want) else r.cost is None


@pytest.mark.parametrize("length", [3, 48])
def test_jobs_follow_their_machines(spark, data_root, length):
    clean = jobs.clean_offers_table(spark, f"{data_root}/odd")
    rows = clean.where("num_gpus = 1 AND machine_id IS NOT NULL AND dph_total > 0").select("side", "source_file", "ts", "machine_id", "dph_total").collect()
    spot, asks = (collections.defaultdict(lambda: collections.defaultdict(dict)) for _ in "ab")
    for r in rows:
        (spot if r.side == "bid" else asks)[r.source_file.split("/")[0]][r.ts][r.machine_id] = r.dph_total
    want = {}
    for collector, snapshots in spot.items():
        times = sorted(snapshots)
        for i in range(len(times) - length + 1):
            machine, paid, moves = None, 0, -1
            for t in times[i:i + length]:
                if machine not in snapshots[t]:
                    machine, moves = min(snapshots[t], key=lambda m: (snapshots[t][m], m)), moves + 1
                paid += snapshots[t][machine] / 12
            ask = asks[collector].get(times[i])
            want[collector, times[i]] = (paid, moves, min(ask.values()) * length / 12 if ask else None)
    got = planning.job_cost_backtest(clean, length, length / 12).collect()
    assert len(got) == len(want) > 0
    for r in got:
        paid, moves, ask = want[r.collector, r.start_ts]
        assert (r.spot_cost, r.moves) == (pytest.approx(paid), moves)
        assert r.on_demand_cost == (None if ask is None else pytest.approx(ask))


def test_bids_hold_nine_prices_of_ten(spark, data_root):
    clean = jobs.clean_offers_table(spark, f"{data_root}/odd").cache()
    guide = {(r.machine_id, r.hour): r for r in planning.spot_bid_guide(clean).collect()}
    spot = planning.priced(clean.where("num_gpus = 1"), "bid").select("machine_id", F.date_trunc("hour", "ts").alias("hour"), "dph_total").collect()
    first, last, found = {}, max(r.hour for r in spot), collections.Counter((r.machine_id, r.hour) for r in spot)
    for r in spot:
        first[r.machine_id] = min(first.get(r.machine_id, r.hour), r.hour)
    assert {k for k in guide if k[1] <= last} == {k for k in found if k[1] > first[k[0]]}
    assert {k[0] for k in guide if k[1] > last} == set(first)
    assert all(r.prices == found[k] and 0 < r.suggested_bid < 1e6 for k, r in guide.items())
    pairs = np.array([(r.dph_total, guide[r.machine_id, r.hour].suggested_bid) for r in spot if (r.machine_id, r.hour) in guide])
    price, bid = pairs.T
    assert 0.85 <= (price <= bid).mean() <= 0.95
    cost = lambda b: np.where(price > b, 9 * (price - b), b - price).mean()
    assert cost(bid) <= 0.5 * cost(np.quantile(price, 0.9))

    middle = sorted({h for _, h in guide})[len({h for _, h in guide}) // 2]
    changed = clean.withColumn("dph_total", F.when(F.col("ts") >= F.lit(middle), F.col("dph_total") * 7).otherwise(F.col("dph_total")))
    after = {(r.machine_id, r.hour): r.suggested_bid for r in planning.spot_bid_guide(changed).collect()}
    assert all(after[k] == pytest.approx(r.suggested_bid) for k, r in guide.items() if k[1] <= middle)


def test_no_offers(spark):
    none = offers(spark, [])
    for job in (planning.cluster_cost_series, planning.job_cost_backtest, planning.spot_bid_guide):
        assert job(none).count() == 0
    assert [r.prices for r in planning.spot_bid_guide(offers(spark, [("bid", "c", 5, 1, 1, 2.0)])).collect()] == [0]
