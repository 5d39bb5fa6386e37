"""Audits of the landed catalogue responses: failures, health, lateness, filters, model mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.functions.naming import interval_of
from offerscope.functions.stats import no_nan
from offerscope.schema import POLL_MINUTES
from offerscope.sources.responses import classify_responses, distinct_offers, search_tests


def response_failures(responses: DataFrame) -> DataFrame:
    """Per request: outcome 'failed', 'empty' or 'ok' and its number of offers (before search)."""
    classified = classify_responses(responses).dropDuplicates(["request_id"])
    return classified.select("request_id", "side", "fetched_at", "outcome", "offers")


def collection_health(responses: DataFrame, minutes: int = POLL_MINUTES) -> DataFrame:
    """Per polling interval from the first to the last: requests, offers and whether both sides succeeded.

    Intervals without any request appear with zero counts and ``healthy``
    false, standing in for a missed heartbeat. The grid has one row per
    interval of the span.
    """
    req = response_failures(responses).withColumn("interval_start", interval_of("fetched_at", minutes))
    side, ok = F.col("side"), F.col("outcome") != "failed"
    per = req.groupBy("interval_start").agg(
        F.count_if(side == "ask").alias("ask_requests"),
        F.count_if(side == "bid").alias("bid_requests"),
        F.coalesce(F.sum(F.when((side == "ask") & ok, F.col("offers"))), F.lit(0)).cast("bigint").alias("ask_offers"),
        F.coalesce(F.sum(F.when((side == "bid") & ok, F.col("offers"))), F.lit(0)).cast("bigint").alias("bid_offers"),
        F.bool_and(ok).alias("_all_ok"),
    )
    span = req.agg(F.min("interval_start").alias("_lo"), F.max("interval_start").alias("_hi"))
    grid = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {int(minutes)} MINUTES"))).alias("interval_start")
    )
    joined = grid.join(per, "interval_start", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "interval_start",
        *[F.coalesce(c, zero).alias(c) for c in ["ask_requests", "bid_requests", "ask_offers", "bid_offers"]],
        F.coalesce(
            (F.col("ask_requests") > 0) & (F.col("bid_requests") > 0) & F.col("_all_ok"), F.lit(False)
        ).alias("healthy"),
    )


def late_response_audit(responses: DataFrame) -> DataFrame:
    """Per request: landing delay in seconds, and whether a later request of its side landed first.

    ``overtaken`` needs the minimum landing time over all later requests of
    the side. It is split in two so no task holds a whole side: an exact
    window inside each (side, minute of fetch) bucket, plus a suffix minimum
    over the per-bucket table (one row per side and minute of the span) for
    all later minutes.
    """
    req = responses.dropDuplicates(["request_id"]).select("request_id", "side", "fetched_at", "landed_at")
    req = req.withColumn("_bucket", F.date_trunc("minute", "fetched_at"))
    inside = Window.partitionBy("side", "_bucket").orderBy(F.unix_micros("fetched_at")).rangeBetween(
        1, Window.unboundedFollowing
    )
    req = req.withColumn("_in", F.min("landed_at").over(inside))
    buckets = req.groupBy("side", "_bucket").agg(F.min("landed_at").alias("_bmin"))
    later = Window.partitionBy("side").orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    buckets = buckets.select("side", "_bucket", F.min("_bmin").over(later).alias("_after"))
    out = req.join(buckets, ["side", "_bucket"], "left")
    first_later = F.least("_in", "_after")
    return out.select(
        "request_id", "side", "fetched_at", "landed_at",
        ((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1e6)).alias("delay_seconds"),
        F.coalesce(first_later < F.col("landed_at"), F.lit(False)).alias("overtaken"),
    )


def filter_rejections(responses: DataFrame, criteria=None) -> DataFrame:
    """Per side and search criterion: all catalogue offers and those failing that criterion."""
    offers = distinct_offers(responses)
    tests = search_tests(criteria)
    agg = offers.groupBy("side").agg(
        F.count(F.lit(1)).alias("offers"),
        *[F.count_if(~F.coalesce(t, F.lit(False))).alias(name) for name, t in tests.items()],
    )
    return agg.unpivot(["side", "offers"], list(tests), "criterion", "failing").select(
        "side", "criterion", "offers", F.col("failing").cast("bigint").alias("failing")
    )


def catalogue_model_mix(responses: DataFrame) -> DataFrame:
    """Per side, GPU model and hour: catalogue offers and median per-GPU price."""
    offers = distinct_offers(responses)
    ppg = F.when(F.col("num_gpus") > 0, F.try_divide(no_nan("dph_total"), F.col("num_gpus").cast("double")))
    return offers.groupBy("side", "gpu_name", F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.percentile(ppg, 0.5).alias("median_price_per_gpu"),
    )
