"""Listings over time: presence, churn, id changes, sessions, price moves, host concentration.

A listing is (machine_id, num_gpus); its offer ``id`` changes when it is
rented and relisted, and old ids come back. Windows here are partitioned by
listing over rows already reduced to one per minute or batch, or run over
small per-day tables, never over a whole side or collector.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.functions.stats import value_counts, w_count_if, w_median, w_rows

LISTING_KEYS = ["side", "collector", "machine_id", "num_gpus"]


def listing_rows(lines: DataFrame) -> DataFrame:
    """History lines with a timestamp and a complete listing key."""
    return lines.where(
        F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull() & F.col("num_gpus").isNotNull()
    )


def listing_days(lines: DataFrame) -> DataFrame:
    """Per UTC date, side, collector and listing: ``seen``, a bitmap of the day's batches that show the listing.

    Batches are numbered through each day. A row without a machine and size
    holds all batches of the collector's day. Copies of a line change nothing.
    The history is scanned once, reduced to one row per batch, and a new day
    needs only its own lines. ``part`` tells the bitmaps of a day apart that
    has more batches than one holds.
    """
    listing = F.when(F.col("machine_id").isNotNull() & F.col("num_gpus").isNotNull(), F.struct("machine_id", "num_gpus"))
    batches = lines.where(F.col("timestamp").isNotNull()).groupBy("side", "collector", "timestamp").agg(F.collect_set(listing).alias("listings"))
    day = Window.partitionBy("side", "collector", "date").orderBy("timestamp")
    numbered = batches.withColumn("date", F.to_date("timestamp")).withColumn("batch", F.row_number().over(day))
    rows = numbered.select("date", "side", "collector", "batch", F.explode(F.array_append("listings", F.lit(None))).alias("listing"))
    keys = ["date", "side", "collector", F.col("listing.machine_id").alias("machine_id"), F.col("listing.num_gpus").alias("num_gpus"),
            F.bitmap_bucket_number("batch").alias("part")]
    bits = rows.groupBy(*keys).agg(F.bitmap_construct_agg(F.bitmap_bit_position("batch")).alias("bits"), F.max(F.bitmap_bit_position("batch")).alias("last"))
    return bits.select("date", "side", "collector", "machine_id", "num_gpus", "part",
                       F.substring("bits", F.lit(1), F.floor(F.col("last") / 8).cast("int") + 1).alias("seen"))


def listing_presence(days: DataFrame) -> DataFrame:
    """Per side, collector and listing: batches it appears in, the collector's batches, and the share; from ``listing_days``."""
    counted = days.groupBy(*LISTING_KEYS).agg(F.sum(F.bitmap_count("seen")).alias("presence"))
    batches = counted.where("machine_id IS NULL").select("side", "collector", F.col("presence").alias("batches"))
    return counted.where("machine_id IS NOT NULL").join(batches, ["side", "collector"]).select(
        *LISTING_KEYS, "presence", "batches",
        (F.col("presence") / F.col("batches")).alias("share"),
    )


def churn_summary(presence: DataFrame, high: int = 70, low: int = 10) -> DataFrame:
    """Per side: listings, median presence, listings present in >= ``high`` and in < ``low`` batches."""
    rows = presence.select("side", F.col("presence").cast("double").alias("p"))
    return value_counts(rows, ["side"], "p").groupBy("side").agg(
        w_rows().alias("listings"), w_median("p").alias("median_presence"),
        w_count_if(F.col("p") >= high).alias("high_listings"),
        w_count_if(F.col("p") < low).alias("low_listings"),
    )


def high_availability(lines: DataFrame, presence: DataFrame, min_share: float = 0.5) -> DataFrame:
    """History lines of listings present in at least ``min_share`` of their collector's batches."""
    steady = presence.where(F.col("share") >= min_share).select(*LISTING_KEYS)
    return listing_rows(lines).join(steady, LISTING_KEYS, "left_semi")


def id_stability(lines: DataFrame) -> DataFrame:
    """Per side: listings, listings with exactly one distinct id, listings with several."""
    per_listing = (
        lines.where(F.col("machine_id").isNotNull() & F.col("num_gpus").isNotNull())
        .groupBy("side", "machine_id", "num_gpus").agg(F.count_distinct("id").alias("ids"))
    )
    return per_listing.groupBy("side").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("ids") == 1).alias("single_id_listings"),
        F.count_if(F.col("ids") >= 2).alias("multi_id_listings"),
    )


def offer_id_timeline(clean: DataFrame) -> DataFrame:
    """Per listing, the minutes where its id first appears, changes, or returns to an earlier id."""
    rows = clean.where(
        F.col("machine_id").isNotNull() & F.col("num_gpus").isNotNull() & F.col("id").isNotNull()
    )
    listing = ["side", "machine_id", "num_gpus"]
    w = Window.partitionBy(*listing).orderBy("ts")
    first_of_id = F.min("ts").over(Window.partitionBy(*listing, "id"))
    marked = rows.select(
        *listing, "ts", "id",
        F.lag("id").over(w).alias("previous_id"),
        F.row_number().over(w).alias("_n"),
        first_of_id.alias("_first_ts"),
    )
    events = marked.where((F.col("_n") == 1) | (F.col("id") != F.col("previous_id")))
    return events.select(
        *listing, "ts", "id", "previous_id",
        F.when(F.col("_n") == 1, F.lit("first"))
        .when(F.col("_first_ts") < F.col("ts"), F.lit("returned"))
        .otherwise(F.lit("changed")).alias("event"),
    )


def listing_lifetimes(clean: DataFrame) -> DataFrame:
    """Per listing and side: first and last minute, lifetime, sightings, distinct ids and id changes.

    An id change is a sighting whose id differs from the listing's previous
    non-null id; returns to an earlier id count as changes. ``id_changes_per_day``
    sizes relisting churn over the lifetime and is null for a listing seen in
    one minute only. The window and the aggregate share the listing keys, so
    the rows are exchanged once.
    """
    listing = ["side", "machine_id", "num_gpus"]
    rows = clean.where(F.col("machine_id").isNotNull() & F.col("num_gpus").isNotNull())
    earlier = Window.partitionBy(*listing).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.select(*listing, "ts", "id", F.last("id", ignorenulls=True).over(earlier).alias("_prev_id"))
    agg = marked.groupBy(*listing).agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"), F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("id") != F.col("_prev_id")).alias("id_changes"),
    )
    seconds = F.unix_timestamp("last_seen") - F.unix_timestamp("first_seen")
    return agg.select(
        *listing, "first_seen", "last_seen", (seconds / 3600.0).alias("lifetime_hours"),
        "sightings", "distinct_ids", "id_changes",
        F.when(seconds > 0, F.col("id_changes") / (seconds / 86400.0)).alias("id_changes_per_day"),
    )


def batch_index(lines: DataFrame) -> DataFrame:
    """Per side and collector, each distinct batch timestamp with its position in time order.

    Exact numbering without windowing a whole collector: batches are
    numbered within each UTC day, and each day adds the count of the
    collector's batches on earlier days, from a per-day table with one row
    per side, collector and day.
    """
    batches = (
        lines.where(F.col("timestamp").isNotNull()).select("side", "collector", "timestamp").distinct()
        .withColumn("_day", F.to_date("timestamp"))
    )
    days = batches.groupBy("side", "collector", "_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("side", "collector").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("side", "collector", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("side", "collector", "_day").orderBy("timestamp")
    numbered = batches.withColumn("_rn", F.row_number().over(within)).join(days, ["side", "collector", "_day"])
    return numbered.select("side", "collector", "timestamp", (F.col("_offset") + F.col("_rn")).alias("batch_no"))


def listing_sessions(lines: DataFrame) -> DataFrame:
    """Runs of consecutive batches in which a listing appears: start, end and length."""
    seen = listing_rows(lines).select(*LISTING_KEYS, "timestamp").distinct()
    numbered = seen.join(batch_index(lines), ["side", "collector", "timestamp"], "inner")
    w = Window.partitionBy(*LISTING_KEYS).orderBy("batch_no")
    islands = numbered.withColumn("_run", F.col("batch_no") - F.row_number().over(w))
    return islands.groupBy(*LISTING_KEYS, "_run").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("batches"),
    ).drop("_run")


def price_movers(clean: DataFrame) -> DataFrame:
    """Listings whose price changed: observations, changes, first and last price, percent move."""
    listing = ["side", "machine_id", "num_gpus"]
    priced = clean.where(
        F.col("machine_id").isNotNull() & F.col("num_gpus").isNotNull() & F.col("dph_total").isNotNull()
    )
    w = Window.partitionBy(*listing).orderBy("ts")
    marked = priced.withColumn("_prev", F.lag("dph_total").over(w))
    agg = marked.groupBy(*listing).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("dph_total") != F.col("_prev"))).alias("changes"),
        F.min_by("dph_total", "ts").alias("first_price"),
        F.max_by("dph_total", "ts").alias("last_price"),
    )
    return agg.where("changes > 0").withColumn(
        "pct_change", (F.try_divide(F.col("last_price"), F.col("first_price")) - F.lit(1.0)) * F.lit(100.0)
    )


def host_concentration(clean: DataFrame) -> DataFrame:
    """Share of clean ask rows (all sizes) per host, ranked; ties share a rank.

    Ranks and the total come from the table of distinct per-host row counts,
    which has at most sqrt(2 * rows) entries, so the ordered window over it
    stays small however many hosts there are.
    """
    asks = clean.where(F.col("side") == "ask")
    hosts = asks.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("machine_id", "num_gpus").alias("listings"),
    )
    levels = hosts.groupBy("rows").agg(F.count(F.lit(1)).alias("_hosts"))
    above = Window.orderBy(F.col("rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    ranked = levels.select(
        "rows",
        (F.lit(1) + F.coalesce(F.sum("_hosts").over(above), F.lit(0))).cast("int").alias("rank"),
        F.sum(F.col("rows") * F.col("_hosts")).over(whole).alias("_total"),
    )
    return hosts.join(ranked, "rows", "inner").select(
        "host_id", "rows", "listings", (F.col("rows") / F.col("_total")).alias("share"), "rank"
    )


def listing_state(clean: DataFrame) -> DataFrame:
    """Current state per listing: first and last minute, sightings, and the latest row's id, price, host."""
    rows = clean.where(F.col("machine_id").isNotNull() & F.col("num_gpus").isNotNull())
    latest = F.max_by(
        F.struct("id", "dph_total", "host_id"), F.struct("ts", "timestamp", "line_no")
    )
    agg = rows.groupBy("side", "machine_id", "num_gpus").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"), latest.alias("_last"),
    )
    return agg.select(
        "side", "machine_id", "num_gpus", "first_seen", "last_seen", "sightings",
        F.col("_last.id").alias("last_id"), F.col("_last.dph_total").alias("last_dph_total"),
        F.col("_last.host_id").alias("last_host_id"),
    )


def price_versions(clean: DataFrame) -> DataFrame:
    """Versioned price history per listing: one version per run of identical prices.

    A null price equals only null. ``valid_to`` is the next version's start,
    null for the current one.
    """
    listing = ["side", "machine_id", "num_gpus"]
    rows = clean.where(F.col("machine_id").isNotNull() & F.col("num_gpus").isNotNull())
    w = Window.partitionBy(*listing).orderBy("ts")
    marked = rows.select(
        *listing, "ts", "dph_total",
        F.lag("dph_total").over(w).alias("_prev"), F.row_number().over(w).alias("_n"),
    )
    starts = marked.where((F.col("_n") == 1) | ~F.col("dph_total").eqNullSafe(F.col("_prev")))
    v = Window.partitionBy(*listing).orderBy("ts")
    return starts.select(
        *listing, F.col("ts").alias("valid_from"),
        F.lead("ts").over(v).alias("valid_to"), "dph_total",
    ).withColumn("is_current", F.col("valid_to").isNull())


def host_lifetimes(clean: DataFrame) -> DataFrame:
    """Per host, both sides together: machines, listings, first and last minute and the minutes between.

    Rows are reduced to one per host and listing first, so a host with a large
    part of all offers is a small group in the end. Gaps don't shorten a
    lifetime; a machine counts for every host that it was seen under.
    """
    per_listing = clean.where(F.col("host_id").isNotNull()).groupBy("host_id", "machine_id", "num_gpus").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    hosts = per_listing.groupBy("host_id").agg(
        F.count_distinct("machine_id").alias("machines"), F.count("machine_id").alias("listings"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    minutes = (F.unix_seconds("last_ts") - F.unix_seconds("first_ts")) / 60
    return hosts.withColumn("lifetime_minutes", minutes.cast("bigint"))
