"""What a rental will cost: many GPUs at once, a job on spot machines, and the bid that keeps a machine."""

from itertools import groupby
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.functions.naming import collector_of_file
from offerscope.functions.stats import no_nan
from offerscope.operators.cleaning import single_gpu
from offerscope.operators.listings import batch_index

#: GPUs that a cluster may need.
CLUSTERS = (8, 16, 32, 64)
#: Snapshots of work in four hours, and job starts that one task replays together.
JOB_SNAPSHOTS, JOB_HOURS, STARTS = 48, 4, 288
#: A machine's price level comes from its last hours with prices, the spread around levels from the market's.
LEVEL_HOURS, SPREAD_HOURS = 6, 24
#: Spread of the logarithm of prices above their level while nothing is known of it.
FIRST_SPREAD = log(1.2)


def priced(clean: DataFrame, side: str) -> DataFrame:
    """Clean rows of one side with a machine and a price above 0."""
    return clean.where((F.col("side") == side) & F.col("machine_id").isNotNull() & (no_nan("dph_total") > 0))


def cheapest_totals(offers: list, gpus: list[int]) -> list[float]:
    """The lowest cost of each number of ``gpus`` or more, from (machine, size, price) offers, one per machine at most."""
    need = np.arange(max(gpus) + 1)
    best = np.where(need == 0, 0.0, np.inf)  # of a number of GPUs or more, from the machines so far
    for _, own in groupby(sorted(offers), key=lambda o: o[0]):
        best = np.minimum.reduce([best, *(best[np.maximum(need - size, 0)] + price for _, size, price in own)])
    return best[gpus].tolist()


def cluster_cost_series(clean: DataFrame, gpus=CLUSTERS) -> DataFrame:
    """Per snapshot and number of GPUs: the lowest cost of renting that many or more on demand, null if too few are offered.

    Offers are rented whole, and a machine's offers share its GPUs, so each
    machine counts once. No best choice needs more machines than GPUs. So an
    offer beyond that many cheaper ones of its size can be exchanged for one
    of them whose machine is free, and only the cheapest offers of each size
    are gathered.
    """
    gpus, most = list(gpus), max(gpus)
    offers = priced(clean, "ask").select("ts", "machine_id", "num_gpus", "dph_total")
    supply = offers.groupBy("ts", "machine_id").agg(F.max("num_gpus").alias("n")).groupBy("ts").agg(F.sum("n").alias("available_gpus"))
    cheapest = Window.partitionBy("ts", "num_gpus").orderBy("dph_total", "machine_id")
    few = offers.withColumn("place", F.row_number().over(cheapest)).where(F.col("place") <= most)

    @F.pandas_udf("array<double>")
    def totals(machines: pd.Series, sizes: pd.Series, prices: pd.Series) -> pd.Series:
        return pd.Series([cheapest_totals(list(zip(*o)), gpus) for o in zip(machines, sizes, prices)])

    lists = few.groupBy("ts").agg(F.collect_list(F.struct("machine_id", "num_gpus", "dph_total")).alias("o"))
    costs = lists.select("ts", totals("o.machine_id", "o.num_gpus", "o.dph_total").alias("costs"))
    per_size = costs.select("ts", F.explode(F.arrays_zip(F.array(*map(F.lit, gpus)).alias("gpus"), F.col("costs").alias("cost"))).alias("x"))
    cost = F.when(F.col("x.cost") < float("inf"), F.col("x.cost"))
    return per_size.join(supply, "ts").select("ts", "x.gpus", cost.alias("cost"), "available_gpus")


def replayed_jobs(block: int, rows: pd.DataFrame, length: int) -> list[tuple]:
    """Start time, cost sum and moves of each job that starts in ``block``, from its snapshots' prices."""
    rows = rows.sort_values(["n", "dph_total", "machine_id"])
    prices: dict[int, dict[int, float]] = {}
    for n, machine, price in zip(rows.n, rows.machine_id, rows.dph_total):
        prices.setdefault(n, {})[machine] = price
    cheapest = {n: next(iter(p)) for n, p in prices.items()}
    times, jobs = dict(zip(rows.n, rows.ts)), []
    for start in range(block * STARTS, (block + 1) * STARTS):
        if start + length - 1 not in prices:
            break
        machine, paid, moves = cheapest[start], 0.0, 0
        for n in range(start, start + length):
            if machine not in prices[n]:
                machine, moves = cheapest[n], moves + 1
            paid += prices[n][machine]
        jobs.append((times[start], paid, moves))
    return jobs


def job_cost_backtest(clean: DataFrame, length: int = JOB_SNAPSHOTS, hours: float = JOB_HOURS) -> DataFrame:
    """What a single-GPU job would have cost on spot from each snapshot of a collector on, beside on demand.

    The job runs through ``length`` successive snapshots, ``hours`` in all. It
    takes the cheapest machine, pays its current price, and moves to the then
    cheapest one only when its machine is gone. Jobs are replayed in blocks of
    successive starts; a snapshot goes to each block whose jobs reach it.
    """
    single = single_gpu(clean).withColumn("collector", collector_of_file("source_file"))
    spot = priced(single, "bid").select("side", "collector", F.col("ts").alias("timestamp"), "machine_id", "dph_total")
    n = (F.col("batch_no") - 1).cast("long")
    block = lambda at: F.floor(at / STARTS)
    numbered = spot.join(batch_index(spot), ["side", "collector", "timestamp"]).select(
        "collector", F.col("timestamp").alias("ts"), "machine_id", "dph_total", n.alias("n"),
        F.explode(F.sequence(block(F.greatest(n - (length - 1), F.lit(0))), block(n))).alias("block"))

    def replay(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        jobs = pd.DataFrame(replayed_jobs(int(key[1]), rows, length), columns=["start_ts", "paid", "moves"])
        return jobs.assign(collector=key[0])[["collector", "start_ts", "paid", "moves"]]

    jobs = numbered.groupBy("collector", "block").applyInPandas(replay, "collector string, start_ts timestamp, paid double, moves int")
    asks = priced(single, "ask").groupBy("collector", F.col("ts").alias("start_ts")).agg(F.min("dph_total").alias("lowest"))
    return jobs.join(asks, ["collector", "start_ts"], "left").select(
        "collector", "start_ts", (F.col("paid") * hours / length).alias("spot_cost"), "moves", (F.col("lowest") * hours).alias("on_demand_cost"))


def spot_bid_guide(clean: DataFrame, share: float = 0.9) -> DataFrame:
    """Per single-GPU machine and hour: the bid that ``share`` of the hour's spot prices should not exceed.

    Rows are the hours in which a machine has prices, and the hour after the
    last one; a machine's first hour has none. The bid is the machine's price
    level over its last hours times a spread, which is learned from how far
    prices of all machines lay above their levels in the market's last hours.
    Only rows before an hour decide its bids.
    """
    hour, machine = F.date_trunc("hour", "ts"), Window.partitionBy("machine_id").orderBy("hour")
    hourly = (priced(single_gpu(clean), "bid").groupBy("machine_id", hour.alias("hour"))
              .agg(F.collect_list(F.ln("dph_total")).alias("logs"), F.count("*").alias("prices"), F.sum(F.ln("dph_total")).alias("total")))
    upcoming = F.expr("hour + INTERVAL 1 HOUR")
    coming = hourly.agg(F.max(upcoming).alias("hour")).where("hour IS NOT NULL")  # one row
    hourly = hourly.unionByName(hourly.select("machine_id").distinct().join(F.broadcast(coming), F.lit(True)), allowMissingColumns=True)
    lately = machine.rowsBetween(-LEVEL_HOURS, -1)
    levels = hourly.withColumn("level", F.sum("total").over(lately) / F.sum("prices").over(lately))

    # Without an earlier level, a price is held against the others of its hour.
    others = lambda x: F.try_divide(F.col("total") - x, (F.col("prices") - 1).cast("double"))
    above = levels.where("prices > 0").select("hour", F.explode(F.transform("logs", lambda x: F.round(x - F.coalesce("level", others(x)), 3))).alias("above"))
    counts = above.where("above IS NOT NULL").groupBy("hour", "above").agg(F.count("*").alias("n"))
    later = Window.orderBy("hour").rowsBetween(1, SPREAD_HOURS)  # over one row per hour
    reach = levels.select("hour").distinct().withColumn("later", F.collect_list("hour").over(later))
    spreads = (counts.join(reach, "hour").select("above", "n", F.explode("later").alias("hour"))
               .groupBy("hour").agg(F.percentile("above", share, F.col("n")).alias("spread")))
    bid: Column = F.exp(F.col("level") + F.coalesce("spread", F.lit(FIRST_SPREAD)))
    return levels.where("level IS NOT NULL").join(spreads, "hour", "left").select(
        "machine_id", "hour", F.coalesce("prices", F.lit(0)).cast("long").alias("prices"), bid.alias("suggested_bid"))
