"""Answers for renters and hosts: offers worth considering, rental rates by price, spot bids replayed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.functions.stats import no_nan, value_counts, w_median, w_rows
from offerscope.operators.cleaning import single_gpu
from offerscope.operators.prices import with_price_band

#: What a renter gets for the price; more is better.
QUALITIES = ["cpu_cores", "cpu_ram", "inet_up", "inet_down", "reliability2"]
#: Maximum bids that the replay tries, US cents per hour.
BIDS = range(10, 101, 10)


def undominated_offers(clean: DataFrame) -> DataFrame:
    """Clean asks that no other ask of the same minute and size beats on price and every quality.

    An offer beats another if it costs no more, is no worse in any quality and
    differs in one of the six values; equal offers stay or go together. Offers
    lacking one of the values are left out.

    In order of price, then qualities, an offer can only be beaten by an
    earlier one, so a task compares each row with the offers kept so far. The
    first pass drops what is beaten within its partition; only the rest is
    shuffled by minute and size for the second.
    """
    columns = ["source_file", "line_no", "ts", "num_gpus", "machine_id", "id", "dph_total", *QUALITIES]
    offers = clean.where(F.col("side") == "ask").select(*columns)
    for c in ("dph_total", *QUALITIES):
        offers = offers.where(no_nan(F.col(c).cast("double")).isNotNull())
    order = [F.col("ts"), F.col("num_gpus"), F.col("dph_total"), *[F.col(c).desc() for c in QUALITIES]]

    def unbeaten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, last, stays, kept, n = None, None, True, np.empty((64, 1 + len(QUALITIES))), 0
        for batch in batches:
            values = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("dph_total", *QUALITIES)])
            values[:, 0] *= -1
            groups = zip(batch.column("ts").cast(pa.int64()).to_pylist(), batch.column("num_gpus").to_pylist())
            mask = []
            for here, row in zip(groups, values):
                if here != group:
                    group, last, n = here, None, 0
                if last is None or (row != last).any():
                    stays, last = not (kept[:n] >= row).all(axis=1).any(), row
                    if stays:
                        if n == len(kept):
                            kept = np.concatenate([kept, np.empty_like(kept)])
                        kept[n] = row
                        n += 1
                mask.append(stays)
            yield batch.filter(pa.array(mask, pa.bool_()))

    first = offers.sortWithinPartitions(*order).mapInArrow(unbeaten, offers.schema)
    return first.repartition("ts", "num_gpus").sortWithinPartitions(*order).mapInArrow(unbeaten, offers.schema)


def rental_rate_by_price(clean: DataFrame) -> DataFrame:
    """Per price band of 1-GPU asks: offers, how many were rented before the next sighting, and for how long.

    A machine comes back from a rental under another offer id, so two
    successive sightings with different ids enclose a rental; its hours run
    from one sighting to the next. Offers without a price form the null band.
    """
    asks = with_price_band(single_gpu(clean)).where(
        (F.col("side") == "ask") & F.col("machine_id").isNotNull() & F.col("id").isNotNull()
    )
    w = Window.partitionBy("machine_id").orderBy("ts")
    hours = (F.unix_seconds(F.lead("ts").over(w)) - F.unix_seconds("ts")) / F.lit(3600.0)
    rows = asks.select("band", F.when(F.lead("id").over(w) != F.col("id"), hours).alias("hours"))
    rentals = F.coalesce(F.sum(F.when(F.col("hours").isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint")
    return value_counts(rows, ["band"], "hours").groupBy("band").agg(
        w_rows().alias("offers"), rentals.alias("rentals"),
        (rentals / w_rows()).alias("rental_rate"), w_median("hours").alias("median_hours"),
    )


def next_batches(lines: DataFrame) -> DataFrame:
    """Each batch (``collector``, ``timestamp``) with the collector's ``next`` one; null for its last.

    The next batch is looked up within the day, and at a day's end from a
    table of one row per day, so no window spans a collector's history.
    """
    batches = lines.where(F.col("timestamp").isNotNull()).select("collector", "timestamp").distinct()
    batches = batches.withColumn("_day", F.to_date("timestamp"))
    days = batches.groupBy("collector", "_day").agg(F.min("timestamp").alias("_first"))
    days = days.select("collector", "_day", F.lead("_first").over(Window.partitionBy("collector").orderBy("_day")).alias("_later"))
    within = F.lead("timestamp").over(Window.partitionBy("collector", "_day").orderBy("timestamp"))
    return batches.withColumn("_next", within).join(days, ["collector", "_day"]).select(
        "collector", "timestamp", F.coalesce("_next", "_later").alias("next"))


def spot_bid_backtest(lines: DataFrame, bids=BIDS) -> DataFrame:
    """Per maximum bid: machines held, batches held, mean price paid, and how holdings ended.

    The renter holds every 1-GPU machine in every batch of a collector where
    its spot price is at or below the bid. In the collector's next batch a
    held machine may be priced above the bid (``outbid``) or absent
    (``taken``). ``lines`` may hold copies of a line.

    Prices are reduced to the lowest bid that holds them, and counted per
    machine, before the bids are spread out.
    """
    spot = lines.where(F.col("side") == "bid")
    seen = spot.where(F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull() & (F.col("num_gpus") == 1) & F.col("dph_total").isNotNull())
    prices = seen.groupBy("collector", "timestamp", "machine_id").agg(F.min("dph_total").alias("price"))

    def least_bid(price: str):
        """The lowest bid that holds a price; one beyond all bids if none does, null for no price."""
        chain = F.when(F.col(price).isNull(), F.lit(None).cast("int"))
        for b in bids:
            chain = chain.when(F.col(price) <= F.lit(b / 100), b)
        return chain.otherwise(max(bids) + 1)

    w = Window.partitionBy("collector", "machine_id").orderBy("timestamp")
    after = prices.withColumns({"_seen": F.lead("timestamp").over(w), "_price": F.lead("price").over(w)})
    after = after.join(next_batches(spot), ["collector", "timestamp"]).withColumn("_price", F.when(F.col("_seen") == F.col("next"), F.col("_price")))
    counts = (after.select("machine_id", "price", least_bid("price").alias("least"), least_bid("_price").alias("later"), F.col("next").isNull().alias("ends"))
              .where(F.col("least") <= max(bids)).groupBy("machine_id", "least", "later", "ends")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("paid")))
    every = F.array(*[F.lit(b) for b in bids])
    held = counts.select("*", F.explode(F.filter(every, lambda b: b >= F.col("least"))).alias("max_bid_cents"))
    # One empty row per bid: a bid that holds nothing has a row as well.
    none = lines.sparkSession.range(1).select(F.explode(every).alias("max_bid_cents"))
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")
    return held.unionByName(none, allowMissingColumns=True).groupBy("max_bid_cents").agg(
        F.count_distinct("machine_id").alias("machines"),
        total(F.lit(True)).alias("held"),
        F.try_divide(F.sum("paid"), F.sum("n").cast("double")).alias("mean_price"),
        total(~F.col("ends") & (F.col("later") > F.col("max_bid_cents"))).alias("outbid"),
        total(~F.col("ends") & F.col("later").isNull()).alias("taken"),
    )


def market_utilization(clean: DataFrame) -> DataFrame:
    """Per UTC hour: machine hours rented and idle of single-GPU asks, the rented share, and dollars paid.

    An offer gets another id when its machine comes back from a rental. So the
    time between two sightings of a machine was rented if the ids differ, and
    idle if not; it is split at the hours. Renters pay the price last seen.
    """
    seen = single_gpu(clean).where("side = 'ask' AND machine_id IS NOT NULL AND id IS NOT NULL")
    later = Window.partitionBy("machine_id").orderBy("ts")
    spans = seen.select("ts", "id", F.coalesce("dph_total", F.lit(0.0)).alias("price"), F.lead("ts").over(later).alias("end"), F.lead("id").over(later).alias("next_id"))
    hours = F.sequence(F.date_trunc("hour", "ts"), F.date_trunc("hour", "end"), F.expr("INTERVAL 1 HOUR"))
    split = spans.where("end IS NOT NULL").withColumn("hour", F.explode(hours))
    inside = F.least(F.unix_seconds("end"), F.unix_seconds("hour") + 3600) - F.greatest(F.unix_seconds("ts"), F.unix_seconds("hour"))
    rented, idle = (F.sum(F.when(c, F.col("seconds")).otherwise(0)) / 3600 for c in (F.col("id") != F.col("next_id"), F.col("id") == F.col("next_id")))
    paid = F.sum(F.when(F.col("id") != F.col("next_id"), F.col("seconds") * F.col("price")).otherwise(0)) / 3600
    return (split.withColumn("seconds", inside).where("seconds > 0").groupBy("hour")
            .agg(rented.alias("rented_hours"), idle.alias("idle_hours"), paid.alias("paid"))
            .select("hour", "rented_hours", "idle_hours", (F.col("rented_hours") / (F.col("rented_hours") + F.col("idle_hours"))).alias("utilization"), "paid"))


def latest_snapshots(snapshots: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quotes (``quote_id``, ``num_gpus``, ``listed_at``) with ``snapshot_ts``, the latest snapshot of their size so far.

    Snapshots and quotes are put in order within each day; what earlier days
    left comes from a table of one row per size and day.
    """
    none = F.lit(None).cast("long")
    events = snapshots.select("num_gpus", F.col("ts").alias("at"), "ts", none.alias("quote_id")).unionByName(
        quotes.select("num_gpus", F.col("listed_at").alias("at"), F.lit(None).cast("timestamp").alias("ts"), "quote_id")).withColumn("day", F.to_date("at"))
    days = events.groupBy("num_gpus", "day").agg(F.max("ts").alias("last"))
    earlier = Window.partitionBy("num_gpus").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("num_gpus", "day", F.max("last").over(earlier).alias("earlier"))
    so_far = Window.partitionBy("num_gpus", "day").orderBy("at")  # by range: a snapshot of the same instant counts
    placed = events.withColumn("today", F.max("ts").over(so_far)).where("quote_id IS NOT NULL").join(days, ["num_gpus", "day"])
    return placed.select("quote_id", "num_gpus", F.coalesce("today", "earlier").alias("snapshot_ts"))


def quote_market_rank(clean: DataFrame, quotes: DataFrame) -> DataFrame:
    """Where each quoted price stands among the asks of its size in the latest snapshot before it.

    ``offers`` counts these asks, ``cheaper`` those below the quote's price per
    GPU; the median is exact. Each snapshot is gathered once for all quotes.
    """
    market = clean.where("side = 'ask' AND price_per_gpu IS NOT NULL").select("num_gpus", "ts", "price_per_gpu")
    wanted = latest_snapshots(market.select("num_gpus", "ts").distinct(), quotes.where("num_gpus IS NOT NULL")).where("snapshot_ts IS NOT NULL")
    snapshots = (market.withColumnRenamed("ts", "snapshot_ts").join(wanted.select("num_gpus", "snapshot_ts").distinct(), ["num_gpus", "snapshot_ts"], "left_semi")
                 .groupBy("num_gpus", "snapshot_ts").agg(F.collect_list("price_per_gpu").alias("prices"), F.percentile("price_per_gpu", 0.5).alias("market_median")))
    found = wanted.join(snapshots, ["num_gpus", "snapshot_ts"]).drop("num_gpus")
    own = F.when((F.col("dph_total") > 0) & (F.col("num_gpus") > 0), F.col("dph_total") / F.col("num_gpus"))
    ranked = quotes.select("quote_id", own.alias("own")).join(found, "quote_id", "left")
    below = F.size(F.filter(F.coalesce("prices", F.array().cast("array<double>")), lambda p: p < F.col("own")))
    return ranked.select("quote_id", F.col("own").alias("price_per_gpu"), "snapshot_ts", F.coalesce(F.size("prices"), F.lit(0)).cast("long").alias("offers"),
                         F.when(F.col("own").isNotNull(), below).cast("long").alias("cheaper"), "market_median")
