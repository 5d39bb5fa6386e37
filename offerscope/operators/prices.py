"""Price statistics of clean offers: per-minute series, whole-history ladders, bundles, segments.

Per-minute groups are one batch per side and collector, so an exact
``percentile`` per group is cheap. Whole-history, per-day or per-segment
groups can hold a large share of all rows; they count (group, value) first
(``value_counts``) and take every statistic from those counts, so no task
ever buffers a huge group's rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.functions.stats import (
    no_nan, percentiles, unpack, value_counts, w_median, w_percentiles, w_rows,
)
from offerscope.operators.cleaning import ask_listed_bundles, single_gpu
from offerscope.schema import BAND_CUTS, PRICE_FRACTIONS, RELIABILITY_CUTS


def _names(fractions):
    return [f"p{int(round(f * 100))}" for f in fractions]


def price_percentiles(clean: DataFrame, fractions=PRICE_FRACTIONS) -> DataFrame:
    """Per side and minute: exact percentiles of the 1-GPU bundle price over all single rows."""
    names = _names(fractions)
    agg = single_gpu(clean).groupBy("side", "ts").agg(
        percentiles(no_nan("dph_total"), fractions).alias("_p")
    )
    return agg.select("side", "ts", *unpack("_p", names))


def approx_price_percentiles(clean: DataFrame, fractions=PRICE_FRACTIONS, accuracy: int = 10000) -> DataFrame:
    """Per side and minute: approximate 1-GPU price percentiles (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per group instead of a value
    map, for histories where even per-minute distinct prices are too many.
    """
    names = _names(fractions)
    agg = single_gpu(clean).groupBy("side", "ts").agg(
        F.percentile_approx(no_nan("dph_total"), [float(f) for f in fractions], accuracy).alias("_p")
    )
    return agg.select("side", "ts", *[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)])


def ask_supply(clean: DataFrame) -> DataFrame:
    """Number of 1-GPU ask rows per minute, null prices included; absent minutes are absent."""
    return (
        single_gpu(clean).where(F.col("side") == "ask")
        .groupBy("ts").agg(F.count(F.lit(1)).alias("offers"))
    )


def unit_price_series(clean: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Median per-GPU price per side, bundle size and minute, over sizes listed on the ask side (see ``ask_listed_bundles``)."""
    return ask_listed_bundles(clean, listed).groupBy("side", "num_gpus", "ts").agg(
        F.percentile(no_nan("price_per_gpu"), 0.5).alias("median_price_per_gpu")
    )


def percentile_ladder(clean: DataFrame, fractions=PRICE_FRACTIONS) -> DataFrame:
    """Whole-history 1-GPU price percentiles per side, and their ``gap`` (ask - bid).

    The gap subtracts percentiles of unmatched sides; it is not a matched spread.
    Every row counts, so a listing seen often weighs more.
    """
    prices = single_gpu(clean).select("side", no_nan("dph_total").alias("price"))
    per_side = value_counts(prices, ["side"], "price").groupBy("side").agg(
        w_percentiles("price", fractions).alias("pct")
    )
    both = per_side.agg(
        F.max(F.when(F.col("side") == "ask", F.col("pct"))).alias("ask"),
        F.max(F.when(F.col("side") == "bid", F.col("pct"))).alias("bid"),
    )
    levels = F.array(*[F.lit(int(round(f * 100))) for f in fractions])
    rows = F.transform(
        F.sequence(F.lit(1), F.lit(len(fractions))),
        lambda i: F.struct(
            F.element_at(levels, i).alias("percentile"),
            F.element_at("ask", i).alias("ask"),
            F.element_at("bid", i).alias("bid"),
        ),
    )
    return both.select(F.inline(rows)).withColumn("gap", F.col("ask") - F.col("bid"))


def price_range(lines: DataFrame, size: int = 1) -> DataFrame:
    """Min, median and max raw price per side for one bundle size, and the premium of medians.

    ``lines`` are distinct history lines (not cleaned). ``premium_pct`` =
    (ask median / bid median - 1) * 100 on both rows; null when either median
    is null or the bid median is 0.
    """
    rows = lines.where(F.col("num_gpus") == size).select("side", no_nan("dph_total").alias("price"))
    per_side = value_counts(rows, ["side"], "price").groupBy("side").agg(
        F.min("price").alias("min_price"), w_median("price").alias("median_price"),
        F.max("price").alias("max_price"),
    )
    # At most two rows (one per side): a global window over them is free.
    everything = Window.partitionBy()
    ask_m = F.max(F.when(F.col("side") == "ask", F.col("median_price"))).over(everything)
    bid_m = F.max(F.when(F.col("side") == "bid", F.col("median_price"))).over(everything)
    return per_side.select(
        "side", "min_price", "median_price", "max_price",
        ((F.try_divide(ask_m, bid_m) - F.lit(1.0)) * F.lit(100.0)).alias("premium_pct"),
    )


def bundle_comparison(clean: DataFrame, base: int = 1) -> DataFrame:
    """Per ask-listed bundle size: distinct ask ids, per-GPU medians per side, discount vs ``base``.

    ``offers`` counts a null id as one value. Deltas are
    (median - base median) / base median * 100 per side, null when the base
    is null or 0. Negative means cheaper per GPU. One pass: the per-(size,
    side, price, id) counts feed every statistic, and sizes without asks
    are dropped at the end instead of by a semi-join.
    """
    rows = clean.select("num_gpus", "side", no_nan("price_per_gpu").alias("ppg"), F.struct("id").alias("_id"))
    counted = value_counts(rows, ["num_gpus", "side"], "ppg", carry=["_id"])
    is_ask, is_bid = F.col("side") == "ask", F.col("side") == "bid"
    table = counted.groupBy("num_gpus").agg(
        F.count_distinct(F.when(is_ask, F.col("_id"))).alias("offers"),
        F.percentile(F.when(is_ask, F.col("ppg")), 0.5, F.col("_n")).alias("ask_median"),
        F.percentile(F.when(is_bid, F.col("ppg")), 0.5, F.col("_n")).alias("bid_median"),
        F.sum(F.when(is_ask, F.col("_n"))).alias("_asks"),
    ).where(F.col("_asks") > 0)
    return bundle_discount(table.drop("_asks"), base)


def bundle_discount(by_size: DataFrame, base: int = 1) -> DataFrame:
    """Add ``ask_delta_pct`` and ``bid_delta_pct``: each side's median against the ``base`` size's.

    ``by_size`` has one row per bundle size (at most the four standard
    sizes) with ``ask_median`` and ``bid_median``; a global window over it
    finds the base row, and rows survive a missing base with null deltas.
    """
    everything = Window.partitionBy()
    ask_base = F.max(F.when(F.col("num_gpus") == base, F.col("ask_median"))).over(everything)
    bid_base = F.max(F.when(F.col("num_gpus") == base, F.col("bid_median"))).over(everything)

    def delta(m, b):
        return F.try_divide(F.col(m) - b, b) * F.lit(100.0)

    return by_size.select(
        *by_size.columns,
        delta("ask_median", ask_base).alias("ask_delta_pct"),
        delta("bid_median", bid_base).alias("bid_delta_pct"),
    )


def bundle_price_distribution(clean: DataFrame) -> DataFrame:
    """Per side and bundle size: rows and the box-plot statistics of the per-GPU price.

    Minimum, quartiles and maximum over non-null ``price_per_gpu`` of all
    clean rows (every sighting counts), from one (side, size, price) count.
    """
    rows = clean.select("side", "num_gpus", no_nan("price_per_gpu").alias("ppg"))
    agg = value_counts(rows, ["side", "num_gpus"], "ppg").groupBy("side", "num_gpus").agg(
        w_rows().alias("rows"), F.min("ppg").alias("min_price_per_gpu"),
        w_percentiles("ppg", [0.25, 0.5, 0.75]).alias("q"), F.max("ppg").alias("max_price_per_gpu"),
    )
    return agg.select("side", "num_gpus", "rows", "min_price_per_gpu",
                      *unpack("q", ["p25", "p50", "p75"]), "max_price_per_gpu")


def with_price_band(offers: DataFrame, cuts=BAND_CUTS) -> DataFrame:
    """``band`` on the bundle price: cheap below cuts[0], mid below cuts[1], else expensive; null price no band."""
    p = F.col("dph_total")
    return offers.withColumn(
        "band",
        F.when(p < cuts[0], F.lit("cheap")).when(p < cuts[1], F.lit("mid")).when(p >= cuts[1], F.lit("expensive")),
    )


def band_share_series(clean: DataFrame, cuts=BAND_CUTS) -> DataFrame:
    """Per side and minute: 1-GPU rows in each price band, and rows without a price."""
    banded = with_price_band(single_gpu(clean), cuts)
    b = F.col("band")
    return banded.groupBy("side", "ts").agg(
        F.count_if(b == "cheap").alias("cheap"),
        F.count_if(b == "mid").alias("mid"),
        F.count_if(b == "expensive").alias("expensive"),
        F.count_if(F.col("dph_total").isNull()).alias("unpriced"),
    )


def daily_price_summary(clean: DataFrame) -> DataFrame:
    """Per side, UTC day and bundle size: rows, machines and per-GPU price quartiles.

    One pass: counts per (group, price, machine) feed rows, distinct
    machines and weighted exact quartiles.
    """
    keys = ["side", "day", "num_gpus"]
    rows = clean.select("side", F.to_date("ts").alias("day"), "num_gpus", "machine_id",
                        no_nan("price_per_gpu").alias("ppg"))
    agg = value_counts(rows, keys, "ppg", carry=["machine_id"]).groupBy(*keys).agg(
        w_rows().alias("rows"), F.count_distinct("machine_id").alias("machines"),
        w_percentiles("ppg", [0.25, 0.5, 0.75]).alias("q"),
    )
    return agg.select(*keys, "rows", "machines", *unpack("q", ["p25", "p50", "p75"]))


def _segment(clean: DataFrame, key_col, key_name: str, machines: bool) -> DataFrame:
    keys = ["side", key_name]
    rows = single_gpu(clean).select("side", key_col.alias(key_name), "machine_id",
                                    no_nan("dph_total").alias("price"))
    carry = ["machine_id"] if machines else []
    aggs = [w_rows().alias("offers")]
    if machines:
        aggs.append(F.count_distinct("machine_id").alias("machines"))
    aggs.append(w_median("price").alias("median_price"))
    # Grouping keeps a null location or tier as a group of its own.
    return value_counts(rows, keys, "price", carry=carry).groupBy(*keys).agg(*aggs)


def segment_prices_location(clean: DataFrame) -> DataFrame:
    """1-GPU offers, machines and median price per side and location, as stored (null is a group)."""
    return _segment(clean, F.col("geolocation"), "geolocation", machines=True)


def reliability_tier(c="reliability2", cuts=RELIABILITY_CUTS):
    """Tier label of a reliability score; null for a null score."""
    r = F.col(c) if isinstance(c, str) else c
    lo, hi = cuts
    return (
        F.when(r < lo, F.lit(f"below_{lo}"))
        .when(r < hi, F.lit(f"{lo}_to_{hi}"))
        .when(r >= hi, F.lit(f"{hi}_and_above"))
    )


def segment_prices_reliability(clean: DataFrame) -> DataFrame:
    """1-GPU offers and median price per side and reliability tier."""
    return _segment(clean, reliability_tier(), "tier", machines=False)


def market_depth(clean: DataFrame) -> DataFrame:
    """Per side, minute and price: 1-GPU rows at that price and at or below it.

    The running sum is partitioned by (side, ts): one minute's batch.
    """
    priced = single_gpu(clean).where(F.col("dph_total").isNotNull())
    at = priced.groupBy("side", "ts", "dph_total").agg(F.count(F.lit(1)).alias("offers_at_price"))
    w = Window.partitionBy("side", "ts").orderBy("dph_total").rowsBetween(Window.unboundedPreceding, 0)
    return at.withColumn("cumulative_offers", F.sum("offers_at_price").over(w))


def market_price_index(clean: DataFrame) -> DataFrame:
    """Hourly price index per side over the same listings from hour to hour, 100 in the side's first hour.

    A listing's price in an hour is its latest one above zero. The index moves
    by the geometric mean of new to old price over the listings priced in this
    and the side's previous hour with prices, so listings that come or go
    don't move it; without any such listing it stays. The running sum goes
    over one row per side and hour.
    """
    listing = ["side", "machine_id", "num_gpus"]
    priced = clean.where(F.col("machine_id").isNotNull() & (no_nan("dph_total") > 0))
    hourly = priced.groupBy(*listing, F.date_trunc("hour", "ts").alias("hour")).agg(F.max_by("price_per_gpu", "ts").alias("price"))
    w = Window.partitionBy(*listing).orderBy("hour")
    moves = hourly.select("side", "hour", F.lag("hour").over(w).alias("before"), F.ln(F.col("price") / F.lag("price").over(w)).alias("move"))
    # Per side, hour and the listing's own previous hour; only the side's previous hour counts in the end.
    steps = moves.groupBy("side", "hour", "before").agg(F.count(F.lit(1)).alias("n"), F.sum("move").alias("moved"))
    side = Window.partitionBy("side").orderBy("hour")
    hours = steps.groupBy("side", "hour").agg(
        F.sum("n").alias("listings"), F.max("before").alias("latest"), F.max_by(F.struct("n", "moved"), "before").alias("step"))
    follows = F.col("latest") == F.lag("hour").over(side)
    hours = hours.select("side", "hour", "listings", F.when(follows, F.col("step")).alias("step"))
    total = F.sum(F.coalesce(F.col("step.moved") / F.col("step.n"), F.lit(0.0))).over(side.rowsBetween(Window.unboundedPreceding, 0))
    return hours.select("side", "hour", "listings", F.coalesce("step.n", F.lit(0)).cast("bigint").alias("matched"), (F.exp(total) * 100).alias("price_index"))
