"""Matching on-demand (ask) and spot (bid) offers of one listing and minute.

A pair is one clean ask row and one clean bid row with equal ``ts``,
``machine_id`` and ``num_gpus`` (a null machine matches a null one, as the
keep-first step treats null as one value). Cleaning leaves at most one row
per key and side, so the join is one-to-one. Sides whose timestamps straddle
a minute boundary do not match. ``spread = ask - bid``; ``min_bid`` plays no
part.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.operators.cleaning import single_gpu

PAIR_KEYS = ["ts", "machine_id", "num_gpus"]
SIDE_COLUMNS = [
    "timestamp", "id", "host_id", "dph_total", "min_bid", "gpu_ram", "cpu_cores",
    "cpu_ram", "cpu_ghz", "disk_space", "disk_bw", "inet_up", "inet_down",
    "geolocation", "reliability2", "pci_gen", "pcie_bw", "price_per_gpu",
]


def match_listings(clean: DataFrame, suffixes=("_ask", "_bid"), columns=SIDE_COLUMNS, parts: int | None = None) -> DataFrame:
    """Pairs of clean asks and bids on (ts, machine_id, num_gpus), any bundle size, with ``spread``.

    Clean rows hold at most one row per side and key, so the inner join of
    the two sides is a group by the key that keeps groups holding both
    sides. Grouping treats a null machine as one value, exactly the
    null-safe join, and needs one exchange of the clean rows where a join
    would shuffle each side separately. The rows go through it as they are:
    merged before it, they would only grow, as a key's two sides rarely lie
    in one scanned piece. ``parts`` is the number of partitions, by default
    the session's; few columns compress so well that merged ones hold millions
    of rows.
    """
    is_ask, is_bid = F.col("side") == "ask", F.col("side") == "bid"
    aggs = [F.count_if(is_ask).alias("_asks"), F.count_if(is_bid).alias("_bids")]
    for suffix, cond in ((suffixes[0], is_ask), (suffixes[1], is_bid)):
        aggs += [F.max(F.when(cond, F.col(c))).alias(f"{c}{suffix}") for c in columns]
    spread = clean.repartition(parts, *PAIR_KEYS) if parts else clean.repartition(*PAIR_KEYS)
    grouped = spread.groupBy(*PAIR_KEYS).agg(*aggs).where("_asks > 0 AND _bids > 0")
    ordered = PAIR_KEYS + [f"{c}{suffixes[0]}" for c in columns] + [f"{c}{suffixes[1]}" for c in columns]
    return with_spread(grouped.select(*ordered), suffixes)


def match_by_listing(clean: DataFrame, suffixes=("_ask", "_bid"), parts: int | None = None) -> DataFrame:
    """The matched pairs table: 1-GPU asks joined to 1-GPU bids of the same listing and minute."""
    return match_listings(single_gpu(clean), suffixes, parts=parts)


def with_spread(pairs: DataFrame, suffixes=("_ask", "_bid")) -> DataFrame:
    """``spread = dph_total_ask - dph_total_bid``; null when either price is null."""
    return pairs.withColumn(
        "spread", F.col(f"dph_total{suffixes[0]}") - F.col(f"dph_total{suffixes[1]}")
    )


def match_by_offer_id(clean: DataFrame, suffixes=("_ondemand", "_spot")) -> DataFrame:
    """Clean asks joined to clean bids with equal ``ts`` and offer ``id`` (null matches null).

    Valid within one snapshot only: ids change over time and old ids return.
    Several rows may share (ts, id) when one id is listed for several machines.
    """
    o, s = suffixes
    offer = F.struct("machine_id", "num_gpus", "dph_total")
    sides = {o: F.collect_list(F.when(F.col("side") == "ask", offer)).alias(o), s: F.collect_list(F.when(F.col("side") == "bid", offer)).alias(s)}
    gathered = clean.groupBy("ts", "id").agg(*sides.values())
    # A snapshot has few offers with one id; the pairs are unrolled within it.
    paired = gathered.select("ts", "id", s, F.explode(o).alias("a")).select("ts", "id", "a", F.explode(s).alias("b"))
    return paired.select(
        "ts", "id", *[F.col(f"{side}.{c}").alias(f"{c}{suffix}") for c in ("machine_id", "num_gpus", "dph_total") for side, suffix in (("a", o), ("b", s))],
        (F.col("a.dph_total") - F.col("b.dph_total")).alias("spread"),
    )


def with_premium(pairs: DataFrame) -> DataFrame:
    """``premium`` (= spread, dollars) and ``premium_pct = (ask / bid - 1) * 100``.

    The percentage is null when either price is null or the bid is 0.
    """
    return pairs.withColumns({
        "premium": F.col("spread"),
        "premium_pct": (F.try_divide(F.col("dph_total_ask"), F.col("dph_total_bid")) - F.lit(1.0))
        * F.lit(100.0),
    })


def with_spread_regime(pairs: DataFrame) -> DataFrame:
    """``regime``: 'positive', 'zero' or 'negative' by the sign of the spread; null without one."""
    s = F.col("spread")
    return pairs.withColumn(
        "regime",
        F.when(s > 0, F.lit("positive")).when(s == 0, F.lit("zero")).when(s < 0, F.lit("negative")),
    )
