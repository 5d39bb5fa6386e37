"""Statistics of matched spreads (on-demand minus spot price of one listing and minute)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.functions.stats import no_nan, percentiles, unpack, value_counts, w_mean, w_median, w_rows
from offerscope.operators.matching import with_premium
from offerscope.operators.prices import reliability_tier
from offerscope.schema import SPREAD_FRACTIONS


def spread_percentiles(pairs: DataFrame, fractions=SPREAD_FRACTIONS) -> DataFrame:
    """Per minute with pairs: exact percentiles of the matched spread."""
    names = [f"p{int(round(f * 100))}" for f in fractions]
    agg = pairs.groupBy("ts").agg(percentiles(no_nan("spread"), fractions).alias("_p"))
    return agg.select("ts", *unpack("_p", names))


def match_coverage(pairs: DataFrame) -> DataFrame:
    """One row: first and last minute with pairs, distinct minutes, and number of pairs."""
    return pairs.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("ts").alias("batches"),
        F.count(F.lit(1)).alias("matched_pairs"),
    )


def spread_summary(pairs: DataFrame) -> DataFrame:
    """One row: exact median and mean of the matched spread over all pairs (null without any)."""
    counted = value_counts(pairs.select(no_nan("spread").alias("spread")), [], "spread")
    return counted.agg(w_median("spread").alias("median_spread"), w_mean("spread").alias("mean_spread"))


def premium_pct_series(pairs: DataFrame) -> DataFrame:
    """Per minute with pairs: number of pairs and median percentage premium of ask over bid."""
    return with_premium(pairs).groupBy("ts").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile(no_nan("premium_pct"), 0.5).alias("median_premium_pct"),
    )


def negative_spread_listings(pairs: DataFrame) -> DataFrame:
    """Machines whose spot price exceeded on-demand at least once: how often and by how much."""
    s = F.col("spread")
    agg = pairs.where(F.col("machine_id").isNotNull()).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(s < 0).alias("negative_pairs"),
        F.min(no_nan("spread")).alias("min_spread"),
    )
    return agg.where("negative_pairs > 0").select(
        "machine_id", "pairs", "negative_pairs",
        (F.col("negative_pairs") / F.col("pairs")).alias("negative_share"), "min_spread",
    )


def hourly_spread_profile(pairs: DataFrame) -> DataFrame:
    """Per UTC hour of day (0-23): pairs, median and mean matched spread."""
    rows = pairs.select(F.hour("ts").alias("hour"), no_nan("spread").alias("spread"))
    return value_counts(rows, ["hour"], "spread").groupBy("hour").agg(
        w_rows().alias("pairs"), w_median("spread").alias("median_spread"), w_mean("spread").alias("mean_spread"),
    )


def spread_by_location(pairs: DataFrame) -> DataFrame:
    """Per ask-side location (as received, null kept as a group): pairs, median and mean spread.

    Shows where spot discounts are deepest. Rows are counted per
    (location, spread) first, so a location holding most pairs is combined
    map-side and spread over tasks by value before the per-location median.
    """
    rows = pairs.select(F.col("geolocation_ask").alias("geolocation"), no_nan("spread").alias("spread"))
    return value_counts(rows, ["geolocation"], "spread").groupBy("geolocation").agg(
        w_rows().alias("pairs"), w_median("spread").alias("median_spread"), w_mean("spread").alias("mean_spread"),
    )


def spread_by_reliability(pairs: DataFrame) -> DataFrame:
    """Per reliability tier of the ask side (null score kept as a group): pairs, median and mean spread.

    The tiers are those of the per-tier price segments, so both read alike.
    Rows are counted per (tier, spread) first, so a tier holding most pairs
    is combined map-side before its median.
    """
    rows = pairs.select(reliability_tier("reliability2_ask").alias("tier"), no_nan("spread").alias("spread"))
    return value_counts(rows, ["tier"], "spread").groupBy("tier").agg(
        w_rows().alias("pairs"), w_median("spread").alias("median_spread"), w_mean("spread").alias("mean_spread"),
    )


def spread_by_bundle_size(all_size_pairs: DataFrame) -> DataFrame:
    """Per bundle size with pairs: pairs, median spread and median spread per GPU."""
    rows = all_size_pairs.select("num_gpus", no_nan("spread").alias("spread"))
    counted = value_counts(rows, ["num_gpus"], "spread").withColumn(
        "spread_per_gpu", F.try_divide(F.col("spread"), F.col("num_gpus").cast("double"))
    )
    return counted.groupBy("num_gpus").agg(
        w_rows().alias("pairs"), w_median("spread").alias("median_spread"),
        w_median("spread_per_gpu").alias("median_spread_per_gpu"),
    )


def high_availability_spread(pairs: DataFrame, presence: DataFrame, min_share: float = 0.5,
                             fractions=SPREAD_FRACTIONS) -> DataFrame:
    """Spread percentiles per minute over pairs of consistently available 1-GPU ask listings.

    A machine qualifies when, in any collector, its 1-GPU ask listing appears
    in at least ``min_share`` of that collector's ask batches.
    """
    steady = (
        presence.where((F.col("side") == "ask") & (F.col("num_gpus") == 1) & (F.col("share") >= min_share))
        .select("machine_id").distinct()
    )
    kept = pairs.join(steady, "machine_id", "left_semi")
    return spread_percentiles(kept, fractions)
