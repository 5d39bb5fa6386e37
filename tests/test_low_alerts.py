"""Alerts on new lowest prices: the same whatever the order in which responses land."""

import collections

from offerscope.sources.responses import ingest_responses
from offerscope.streaming import alerts, live
from offerscope.streaming.ingest import run_ingest


def expected(rows):
    """Alerts by plain Python over the clean stream rows."""
    listings, found = collections.defaultdict(list), set()
    for r in rows:
        if r.machine_id is not None and r.dph_total is not None and r.dph_total > 0:
            listings[r.side, r.machine_id, r.num_gpus].append((r.ts, r.id, r.dph_total))
    for listing, prices in listings.items():
        low = None
        for ts, id, price in sorted(prices, key=lambda p: p[0]):
            if low is not None and price < low:
                found.add((*listing, ts, id, price, low))
            low = price if low is None else min(low, price)
    return found


def test_alerts_follow_late_and_repeated_responses(spark, data_root, scratch):
    landed = spark.read.parquet(f"{data_root}/odd/offer_responses.parquet")
    parts = landed.randomSplit([1.0] * 3, seed=2)  # so most responses come after later ones
    parts.append(parts[0].unionByName(parts[1]))  # repeated deliveries
    landing, history, lows = f"{scratch}/landing", f"{scratch}/history", f"{scratch}/lows"
    seen = landed.limit(0)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        run_ingest(spark, landing, history, f"{scratch}/checkpoint", on_batch=alerts.low_refresher(spark, history, lows))
        seen = seen.unionByName(part)
        got = [tuple(r) for r in alerts.alerts_of(spark.read.parquet(lows)).collect()]
        want = expected(live.clean_stream_rows(ingest_responses(seen)).collect())
        assert len(got) == len(want) > 0 and set(got) == want
