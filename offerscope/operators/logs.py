"""Collector process logs: daily outcomes, process runs and the heartbeat rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.functions.naming import interval_of, utc_date
from offerscope.schema import (
    MSG_EMPTY, MSG_FAILED, MSG_FETCHED, MSG_RETRY, MSG_SHUTDOWN, MSG_START, POLL_MINUTES,
)


def collector_error_summary(log: DataFrame) -> DataFrame:
    """Per collector and UTC day: fetched, empty and failed requests, retries, restarts, offers."""
    m = F.col("msg")
    return log.groupBy("hostname", utc_date("time").alias("date")).agg(
        F.count_if(m == MSG_FETCHED).alias("fetched"),
        F.count_if(m == MSG_EMPTY).alias("empty"),
        F.count_if(m == MSG_FAILED).alias("failed"),
        F.count_if(m == MSG_RETRY).alias("retries"),
        F.count_if(m == MSG_START).alias("restarts"),
        F.coalesce(F.sum(F.when(m == MSG_FETCHED, F.col("count"))), F.lit(0)).cast("bigint").alias("offers"),
    )


def process_runs(log: DataFrame) -> DataFrame:
    """Per (hostname, pid) run: first and last line, clean shutdown, requests and failures."""
    m = F.col("msg")
    return log.groupBy("hostname", "pid").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.bool_or(m == MSG_SHUTDOWN).alias("shutdown"),
        F.count_if(m.isin(MSG_FETCHED, MSG_EMPTY, MSG_FAILED)).alias("requests"),
        F.count_if(m == MSG_FAILED).alias("failed"),
    )


def heartbeat_intervals(log: DataFrame, minutes: int = POLL_MINUTES) -> DataFrame:
    """Per collector and interval with outcome lines: each side ok, and both (the heartbeat rule).

    A side is ok with a success line ('Fetched offers' or 'No offers found')
    and no 'Scrape failed' line in the interval; an empty result is a success.
    """
    m, t = F.col("msg"), F.col("type")
    outcome = log.where(m.isin(MSG_FETCHED, MSG_EMPTY, MSG_FAILED) & t.isin("ask", "bid"))
    ok = m.isin(MSG_FETCHED, MSG_EMPTY)
    fail = m == MSG_FAILED

    def side_ok(side):
        return F.bool_or(ok & (t == side)) & ~F.bool_or(fail & (t == side))

    agg = outcome.groupBy("hostname", interval_of("time", minutes).alias("interval_start")).agg(
        side_ok("ask").alias("ask_ok"), side_ok("bid").alias("bid_ok")
    )
    return agg.withColumn("heartbeat", F.col("ask_ok") & F.col("bid_ok"))
