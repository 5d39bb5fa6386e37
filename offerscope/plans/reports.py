"""The project's two reports as long-format DataFrames.

Each report is one DataFrame plan built from the operators over a single
``clean`` frame, which is best a stored table: every branch reads it, and its
rows are counted.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.operators.matching import match_by_listing
from offerscope.operators.prices import ask_supply, bundle_comparison, percentile_ladder, price_percentiles, unit_price_series
from offerscope.operators.spreads import match_coverage, spread_percentiles, spread_summary
from offerscope.runtime import task_count

SUMMARY_COLUMNS = ["section", "label", "num_gpus", "value", "text"]
SERIES_COLUMNS = ["series", "side", "num_gpus", "ts", "label", "value"]


def _long(df: DataFrame, ids, values, label="label", value="value") -> DataFrame:
    return df.select(*ids, *[F.col(v).cast("double").alias(v) for v in values]).unpivot(ids, values, label, value)


def market_summary_report(clean: DataFrame) -> DataFrame:
    """Coverage, whole-history percentile ladder, spread summary and per-size bundle table.

    Rows: ``section`` (coverage, ladder, spread, bundles), ``label`` (the
    statistic), ``num_gpus`` for bundle rows, ``value`` (number) and
    ``text`` (times of the coverage range).
    """
    pairs = match_by_listing(clean, parts=task_count(clean))
    cov = match_coverage(pairs)
    coverage = cov.select(
        F.lit("coverage").alias("section"), F.explode(F.array(
            F.struct(F.lit("first_ts").alias("label"), F.lit(None).cast("double").alias("value"),
                     F.date_format("first_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("text")),
            F.struct(F.lit("last_ts").alias("label"), F.lit(None).cast("double").alias("value"),
                     F.date_format("last_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("text")),
            F.struct(F.lit("batches").alias("label"), F.col("batches").cast("double").alias("value"),
                     F.lit(None).cast("string").alias("text")),
            F.struct(F.lit("matched_pairs").alias("label"), F.col("matched_pairs").cast("double").alias("value"),
                     F.lit(None).cast("string").alias("text")),
        )).alias("r"),
    ).select("section", "r.label", F.lit(None).cast("int").alias("num_gpus"), "r.value", "r.text")
    ladder = _long(percentile_ladder(clean), ["percentile"], ["ask", "bid", "gap"], "stat").select(
        F.lit("ladder").alias("section"),
        F.concat(F.lit("p"), F.col("percentile").cast("string"), F.lit("."), F.col("stat")).alias("label"),
        F.lit(None).cast("int").alias("num_gpus"), "value", F.lit(None).cast("string").alias("text"),
    )
    spread = _long(spread_summary(pairs).withColumn("_k", F.lit(0)), ["_k"], ["median_spread", "mean_spread"]).select(
        F.lit("spread").alias("section"), "label", F.lit(None).cast("int").alias("num_gpus"), "value",
        F.lit(None).cast("string").alias("text"),
    )
    bundles = _long(
        bundle_comparison(clean), ["num_gpus"],
        ["offers", "ask_median", "bid_median", "ask_delta_pct", "bid_delta_pct"],
    ).select(F.lit("bundles").alias("section"), "label", "num_gpus", "value", F.lit(None).cast("string").alias("text"))
    return coverage.unionByName(ladder).unionByName(spread).unionByName(bundles)


def market_time_series_report(clean: DataFrame) -> DataFrame:
    """Price bands, spread bands, ask supply and per-GPU medians per size, as one long table."""
    none_int = F.lit(None).cast("int")
    prices = _long(price_percentiles(clean), ["side", "ts"], ["p1", "p5", "p10", "p25", "p50", "p75", "p95"]).select(
        F.lit("price_bands").alias("series"), "side", none_int.alias("num_gpus"), "ts", "label", "value"
    )
    spreads = _long(spread_percentiles(match_by_listing(clean, parts=task_count(clean))), ["ts"], ["p10", "p25", "p50", "p75", "p90"]).select(
        F.lit("spread_bands").alias("series"), F.lit(None).cast("string").alias("side"), none_int.alias("num_gpus"),
        "ts", "label", "value",
    )
    supply = ask_supply(clean).select(
        F.lit("supply").alias("series"), F.lit("ask").alias("side"), F.lit(1).alias("num_gpus"), "ts",
        F.lit("offers").alias("label"), F.col("offers").cast("double").alias("value"),
    )
    medians = unit_price_series(clean).select(
        F.lit("per_gpu_median").alias("series"), "side", "num_gpus", "ts",
        F.lit("median_price_per_gpu").alias("label"), F.col("median_price_per_gpu").alias("value"),
    )
    return prices.unionByName(spreads).unionByName(supply).unionByName(medians)


def _measures(df: DataFrame, section: str, key: str | None = None) -> DataFrame:
    """Every column of ``df`` but ``key`` as a measure; times as epoch seconds."""
    item = F.col(key).cast("int") if key else F.lit(0)
    values = [c for c in df.columns if c != key]
    return _long(df.withColumn("item", item), ["item"], values, "measure").select(F.lit(section).alias("section"), "item", "measure", "value")


def import_report(clean: DataFrame, loaded: DataFrame) -> DataFrame:
    """The market summary of freshly loaded files beside the import's own counts (``loaded``, one row).

    One row per ``section``, ``item`` and ``measure``; the item is the
    percentile or bundle size where a section has several.
    """
    pairs = match_by_listing(clean, parts=task_count(clean))
    parts = [_measures(match_coverage(pairs), "coverage"), _measures(spread_summary(pairs), "spread"),
             _measures(percentile_ladder(clean), "percentile", "percentile"),
             _measures(bundle_comparison(clean), "bundle", "num_gpus"), _measures(loaded, "import")]
    return reduce(DataFrame.unionByName, parts)
