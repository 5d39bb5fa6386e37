"""Audits of how the history was collected: batches, polls, clocks, files, validity, logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.functions.naming import date_of_file, interval_of, minute_of, side_of_file, utc_date
from offerscope.functions.stats import no_nan
from offerscope.schema import MSG_FETCHED, POLL_MINUTES, REQUEST_LIMIT, STANDARD_SIZES
from offerscope.sources.snapshots import distinct_lines

SIDES = ("ask", "bid")


def batch_sizes(lines: DataFrame) -> DataFrame:
    """Rows per request batch: one row per collector, side and non-null timestamp."""
    return (
        lines.where(F.col("timestamp").isNotNull())
        .groupBy("collector", "side", "timestamp").agg(F.count(F.lit(1)).alias("rows"))
    )


def volume_profile(lines: DataFrame) -> DataFrame:
    """Per side: batches, first and last timestamp, rows and mean rows per batch."""
    timed = lines.where(F.col("timestamp").isNotNull())
    agg = timed.groupBy("side").agg(
        F.count_distinct("collector", "timestamp").alias("batches"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.withColumn("mean_rows", F.col("rows") / F.col("batches"))


def truncated_batches(lines: DataFrame, limit: int = REQUEST_LIMIT) -> DataFrame:
    """Batches with ``limit`` rows or more: their statistics describe only the cheapest offers."""
    return batch_sizes(lines).where(F.col("rows") >= limit)


def double_poll_minutes(lines: DataFrame) -> DataFrame:
    """Minutes in which a collector stored more than one batch for a side.

    ``first_batch`` is the earliest timestamp (the one cleaning keeps);
    ``rows`` counts the lines of the later batches.
    """
    per_batch = batch_sizes(lines).withColumn("minute", minute_of("timestamp"))
    agg = per_batch.groupBy("collector", "side", "minute").agg(
        F.count(F.lit(1)).alias("batches"),
        F.min("timestamp").alias("first_batch"),
        F.sum("rows").alias("_all"),
        F.min_by("rows", "timestamp").alias("_first_rows"),
    )
    return agg.where("batches >= 2").select(
        "collector", "side", "minute", "batches", "first_batch",
        (F.col("_all") - F.col("_first_rows")).alias("rows"),
    )


def missed_polls(lines: DataFrame, minutes: int = POLL_MINUTES) -> DataFrame:
    """Polling intervals, between a collector's first and last batch, with no batch of a side.

    The expected grid is one row per collector, side and interval of its own
    span, built with ``sequence``; stored intervals are removed by an anti-join.
    """
    timed = lines.where(F.col("timestamp").isNotNull()).withColumn(
        "interval_start", interval_of("timestamp", minutes)
    )
    spans = timed.groupBy("collector").agg(
        F.min("interval_start").alias("_lo"), F.max("interval_start").alias("_hi")
    )
    grid = spans.select(
        "collector",
        F.explode(F.array(*[F.lit(s) for s in SIDES])).alias("side"),
        F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {int(minutes)} MINUTES"))).alias("interval_start"),
    )
    stored = timed.select("collector", "side", "interval_start").distinct()
    return grid.join(stored, ["collector", "side", "interval_start"], "left_anti")


def side_clock_skew(lines: DataFrame, within_ms: int = 1000) -> DataFrame:
    """Pair each ask batch with the same collector's nearest bid batch within ``within_ms``.

    A range join by buckets: each ask batch probes the bid batches of its own
    and the neighbouring ``within_ms`` buckets, so the join stays an equi-join
    on (collector, bucket). Ties go to the earlier bid.
    """
    batches = lines.where(F.col("timestamp").isNotNull()).select("collector", "side", "timestamp").distinct()
    ms = F.unix_millis("timestamp")
    asks = batches.where(F.col("side") == "ask").select(
        "collector", F.col("timestamp").alias("ask_timestamp"),
        F.explode(F.array(*[F.floor(ms / within_ms) + d for d in (-1, 0, 1)])).alias("_bucket"),
    )
    bids = batches.where(F.col("side") == "bid").select(
        F.col("collector").alias("_c"), F.col("timestamp").alias("_bid"),
        F.floor(ms / within_ms).alias("_b"),
    )
    gap = F.unix_millis("_bid") - F.unix_millis("ask_timestamp")
    cand = asks.join(
        bids,
        (F.col("collector") == F.col("_c")) & (F.col("_bucket") == F.col("_b")) & (F.abs(gap) <= within_ms),
        "left",
    )
    nearest = cand.groupBy("collector", "ask_timestamp").agg(
        F.min(F.when(F.col("_bid").isNotNull(), F.struct(F.abs(gap).alias("d"), F.col("_bid").alias("t")))).alias("_m")
    )
    bid_ts = F.col("_m.t")
    return nearest.select(
        "collector", "ask_timestamp", bid_ts.alias("bid_timestamp"),
        (F.unix_millis(bid_ts) - F.unix_millis("ask_timestamp")).alias("skew_ms"),
        F.when(bid_ts.isNotNull(), minute_of(bid_ts) == minute_of("ask_timestamp")).alias("same_minute"),
    )


def history_file_audit(snapshots: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """Per landed file: lines, repeated rows, batches, time range, off-date lines, late lines.

    A line is late when an earlier line of the same file has a later
    timestamp (the batch was appended out of time order). The running
    maximum is exact but never windows a whole file: lines are cut into
    chunks of ``chunk_lines``, each chunk gets the maximum of all earlier
    chunks from a small per-chunk table, and the window runs inside a chunk.
    """
    per_line = snapshots.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("timestamp", ignorenulls=True).alias("timestamp")
    ).withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
    chunks = per_line.groupBy("source_file", "_chunk").agg(F.max("timestamp").alias("_cmax"))
    earlier = Window.partitionBy("source_file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("source_file", "_chunk", F.max("_cmax").over(earlier).alias("_before"))
    inside = Window.partitionBy("source_file", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    marked = per_line.withColumn("_in", F.max("timestamp").over(inside)).join(
        chunks, ["source_file", "_chunk"], "left"
    ).withColumns({
        "_prev_max": F.greatest("_in", "_before"),
        "_file_date": date_of_file("source_file"),
    })
    return marked.groupBy("source_file").agg(
        F.first("_file_date").alias("file_date"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_distinct("timestamp").alias("batches"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(utc_date("timestamp") != F.col("_file_date")).alias("other_date_lines"),
        F.count_if(F.col("timestamp") < F.col("_prev_max")).alias("late_lines"),
    ).select(
        "source_file", side_of_file("source_file").alias("file_side"), "file_date", "lines",
        "repeated_rows", "batches", "first_timestamp", "last_timestamp", "other_date_lines", "late_lines",
    )


def validate_history(snapshots: DataFrame, sizes=STANDARD_SIZES) -> DataFrame:
    """Per distinct line of every file: the sorted names of failed checks, and ``valid``."""
    g, p, r, ts = F.col("num_gpus"), F.col("dph_total"), F.col("reliability2"), F.col("timestamp")
    gap_days = F.abs(F.datediff(utc_date(ts), date_of_file("source_file")))
    checks = [
        ("no_side", side_of_file("source_file").isNull()),
        ("null_timestamp", ts.isNull()),
        ("null_listing", F.col("machine_id").isNull() | g.isNull()),
        ("nonstandard_size", g.isNotNull() & ~g.isin(list(sizes))),
        ("null_price", p.isNull()),
        ("bad_price", p <= 0),
        ("bad_reliability", (r < 0) | (r > 1)),
        ("date_gap", gap_days > 1),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    problems = F.array_sort(F.filter(flags, lambda x: x.isNotNull()))
    # Only the findings go through the exchange, not the values that they come from.
    checked = snapshots.select("source_file", "line_no", problems.alias("problems"))
    return distinct_lines(checked).withColumn("valid", F.size("problems") == 0)


def log_batch_reconciliation(lines: DataFrame, log: DataFrame, minutes: int = POLL_MINUTES) -> DataFrame:
    """Offers logged as fetched versus history lines stored, per collector, side and interval."""
    keys = ["collector", "side", "interval_start"]
    logged = (
        log.where((F.col("msg") == MSG_FETCHED) & F.col("type").isNotNull())
        .select(F.col("hostname").alias("collector"), F.col("type").alias("side"),
                interval_of("time", minutes).alias("interval_start"), "count")
        .groupBy(*keys).agg(F.sum("count").alias("logged"))
    )
    stored = (
        lines.where(F.col("timestamp").isNotNull())
        .withColumn("interval_start", interval_of("timestamp", minutes))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("stored"))
    )
    both = logged.join(stored, keys, "full_outer").select(
        *keys,
        F.coalesce("logged", F.lit(0)).cast("bigint").alias("logged"),
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
    )
    return both.where((F.col("logged") != 0) | (F.col("stored") != 0)).withColumn(
        "matches", F.col("logged") == F.col("stored")
    )


def entity_cardinality(lines: DataFrame) -> DataFrame:
    """Per side: distinct offer ids, machines and hosts (non-null)."""
    return lines.groupBy("side").agg(
        F.count_distinct("id").alias("offers"),
        F.count_distinct("machine_id").alias("machines"),
        F.count_distinct("host_id").alias("hosts"),
    )


ENTITIES = {"offers": "id", "machines": "machine_id", "hosts": "host_id"}


def entity_sketches(lines: DataFrame, log_k: int = 14) -> DataFrame:
    """Per file day and side a mergeable sketch of the distinct ids, machines and hosts, of at most ``2**log_k`` bytes or so."""
    return lines.withColumn("file_date", date_of_file("source_file")).groupBy("file_date", "side").agg(
        *[F.hll_sketch_agg(c, log_k).alias(name) for name, c in ENTITIES.items()])


def approx_entity_cardinality(sketches: DataFrame) -> DataFrame:
    """Per side: estimated distinct ids, machines and hosts over the days of ``entity_sketches`` (standard error under 1%)."""
    return sketches.groupBy("side").agg(*[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in ENTITIES])


def bundle_distribution(lines: DataFrame, sizes=STANDARD_SIZES) -> DataFrame:
    """Distinct non-null offer ids per side and standard bundle size."""
    return (
        lines.where(F.col("num_gpus").isin(list(sizes)))
        .groupBy("side", "num_gpus").agg(F.count_distinct("id").alias("offers"))
    )


def hardware_ranges(lines: DataFrame) -> DataFrame:
    """Per side: min and max of cores, RAM, network speeds and reliability."""
    cols = ["cpu_cores", "cpu_ram", "inet_up", "inet_down", "reliability2"]
    aggs = []
    for c in cols:
        v = F.col(c) if c == "cpu_ram" else no_nan(c)
        aggs += [F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}")]
    return lines.groupBy("side").agg(*aggs)
