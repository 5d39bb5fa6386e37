"""Alerts on new lowest prices of a listing, kept current as responses land.

One table holds, per listing and day, the day's lowest price and its alerts. A
micro-batch reads the stored history only from its earliest day on, which is
normally today, and takes earlier prices from the table's lows. So a late
response adds, changes and withdraws alerts of its own and later days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.functions.stats import no_nan
from offerscope.runtime import ensure_checkpoint_dir, has_data
from offerscope.streaming.live import clean_stream_rows

LISTING = ["side", "machine_id", "num_gpus"]


def listing_lows(rows: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Per listing and day of clean stream rows: ``low`` and ``alerts``, the prices below all before them.

    ``earlier`` has the listings' lowest price (``earlier``) before these rows.
    """
    prices = rows.where(F.col("machine_id").isNotNull()).select(
        *LISTING, "date", "ts", "id", F.when(no_nan("dph_total") > 0, F.col("dph_total")).alias("dph_total"))
    before = F.min("dph_total").over(Window.partitionBy(*LISTING).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1))
    prices = prices.withColumn("previous_low", before)
    if earlier is not None:
        prices = prices.join(earlier, LISTING, "left").withColumn("previous_low", F.least("previous_low", "earlier"))
    alert = F.when(F.col("dph_total") < F.col("previous_low"), F.struct("ts", "id", "dph_total", "previous_low"))
    return prices.groupBy(*LISTING, "date").agg(F.min("dph_total").alias("low"), F.collect_list(alert).alias("alerts"))


def low_refresher(spark: SparkSession, history_path: str, lows_path: str):
    """An ``on_batch`` callback that brings the table at ``lows_path`` up to date after a micro-batch."""
    def on_batch(new_rows: DataFrame, batch_id: int) -> None:
        first = new_rows.agg(F.min("date")).first()[0]
        if first is None:
            return
        earlier = None
        if has_data(spark, lows_path):
            earlier = spark.read.parquet(lows_path).where(F.col("date") < first).groupBy(*LISTING).agg(F.min("low").alias("earlier"))
        rows = clean_stream_rows(spark.read.parquet(history_path).where(F.col("date") >= first))
        ensure_checkpoint_dir(spark)
        lows = listing_lows(rows, earlier).checkpoint()  # read before its days are replaced
        lows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(lows_path)
    return on_batch


def alerts_of(lows: DataFrame) -> DataFrame:
    """One row per alert of the table of lows."""
    return lows.select(*LISTING, F.explode("alerts").alias("a")).select(*LISTING, "a.ts", "a.id", "a.dph_total", "a.previous_low")
