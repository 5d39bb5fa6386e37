"""Per-minute views over the streamed history, kept current as responses land.

After each micro-batch is stored, every view recomputes only the minutes
that micro-batch touched, from all stored rows of those minutes, and
replaces them in its table (partitioned by date; touched days are
rewritten through a reliable checkpoint). A late response therefore revises
its own minute, and the view over the whole stream equals the batch result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.operators.cleaning import (
    align_snapshots, dedupe_listings, standard_bundles, with_unit_price,
)
from offerscope.operators.matching import match_by_listing
from offerscope.operators.prices import ask_supply, price_percentiles
from offerscope.operators.spreads import spread_percentiles
from offerscope.runtime import ensure_checkpoint_dir, has_data


def clean_stream_rows(rows: DataFrame) -> DataFrame:
    """Clean streamed history rows: standard sizes, minute ts, first row by timestamp, request, seq."""
    aligned = align_snapshots(standard_bundles(rows))
    kept = dedupe_listings(aligned, order=("timestamp", "request_id", "seq"))
    return with_unit_price(kept)


def live_price_view(clean: DataFrame) -> DataFrame:
    """1-GPU price percentiles per side and minute."""
    return price_percentiles(clean)


def live_supply_view(clean: DataFrame) -> DataFrame:
    """1-GPU ask offers per minute."""
    return ask_supply(clean)


def live_spread_view(clean: DataFrame) -> DataFrame:
    """Matched spread percentiles per minute."""
    return spread_percentiles(match_by_listing(clean))


VIEWS = {
    "live_price_percentiles": live_price_view,
    "live_supply": live_supply_view,
    "live_spread_percentiles": live_spread_view,
}


def refresh_minutes(spark: SparkSession, new_rows: DataFrame, history_path: str, view_path: str, compute) -> None:
    """Recompute the minutes touched by ``new_rows`` and replace them in the view at ``view_path``."""
    ensure_checkpoint_dir(spark)
    touched = (
        new_rows.where(F.col("timestamp").isNotNull())
        .select(F.date_trunc("minute", "timestamp").alias("ts")).distinct()
        .withColumn("date", F.to_date("ts")).checkpoint()
    )
    days = [r[0] for r in touched.select("date").distinct().collect()]
    if not days:
        return
    lo, hi = touched.agg(F.min("ts"), F.max("ts")).first()
    # Days prune partitions; the time range lets Parquet statistics skip the
    # files of other micro-batches within those days.
    history = spark.read.parquet(history_path).where(
        F.col("date").isin(days) & (F.col("timestamp") >= F.lit(lo))
        & (F.col("timestamp") < F.lit(hi) + F.expr("INTERVAL 1 MINUTE"))
    )
    rows = history.withColumn("_ts", F.date_trunc("minute", "timestamp")).join(
        touched.select(F.col("ts").alias("_ts")), "_ts", "left_semi"
    ).drop("_ts")
    fresh = compute(clean_stream_rows(rows)).withColumn("date", F.to_date("ts"))
    if has_data(spark, view_path):
        old = spark.read.parquet(view_path).where(F.col("date").isin(days))
        old = old.join(touched.select("ts"), "ts", "left_anti")
        fresh = old.unionByName(fresh.select(*old.columns))
    fresh = fresh.checkpoint()
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("date").parquet(view_path))


def view_refresher(spark: SparkSession, history_path: str, view_paths: dict):
    """An ``on_batch`` callback that refreshes each named view after a micro-batch."""
    def on_batch(rows: DataFrame, batch_id: int) -> None:
        for name, path in view_paths.items():
            refresh_minutes(spark, rows, history_path, path, VIEWS[name])
    return on_batch


def read_view(spark: SparkSession, view_path: str, columns) -> DataFrame:
    """A maintained view as a DataFrame without its storage partition column."""
    return spark.read.parquet(view_path).select(*columns)
