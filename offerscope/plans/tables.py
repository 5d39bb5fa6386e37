"""Maintained tables: keyed appends, compaction, listing ledger, listing state and price versions.

Tables are plain Parquet folders partitioned by ``date`` (and ``side``).
Writes are idempotent by key: new rows are anti-joined against what the
table already holds, joining on the partition columns too so Spark prunes
the existing table to the touched days. Rewrites of a table go through a
reliable ``checkpoint`` first, so a job may overwrite what it read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.operators.listings import price_versions
from offerscope.runtime import ensure_checkpoint_dir, has_data, run_dir


def append_new_keys(df: DataFrame, path: str, keys, partition_by=("date", "side"),
                    range_column: str | None = None) -> None:
    """Append rows of ``df`` whose key is not yet in the table at ``path``.

    Rows are deduplicated on ``keys`` first, so repeated lines are stored
    once and a rerun on the same input appends nothing. Against an existing
    table the increment is checkpointed, its few distinct days are read, and
    the existing table is restricted to those days before the anti-join, so
    an append reads the touched days' keys, not the whole history. With
    ``range_column`` (a column equal on all copies of a key, such as the
    request time), the existing rows are further restricted to the
    increment's [min, max] of it, which Parquet statistics turn into file
    skipping.
    """
    spark = df.sparkSession
    keys, parts = list(keys), list(partition_by)
    fresh = df.dropDuplicates(keys)
    if has_data(spark, path):
        ensure_checkpoint_dir(spark)
        fresh = fresh.checkpoint()
        cols = list(dict.fromkeys(parts + keys + ([range_column] if range_column else [])))
        have = spark.read.parquet(path).select(*cols)
        if "date" in parts:
            days = [r[0] for r in fresh.select("date").distinct().collect()]
            known = [d for d in days if d is not None]
            pruned = F.col("date").isin(known)
            if len(known) < len(days):
                pruned = pruned | F.col("date").isNull()
            have = have.where(pruned)
        if range_column:
            lo, hi, nulls = fresh.agg(F.min(range_column), F.max(range_column),
                                      F.count_if(F.col(range_column).isNull())).first()
            within = F.col(range_column).between(lo, hi) if lo is not None else F.lit(False)
            have = have.where(within | F.col(range_column).isNull() if nulls else within)
        match = [fresh[c].eqNullSafe(have[c]) for c in dict.fromkeys(parts + keys)]
        fresh = fresh.join(have, match, "left_anti")
    rebalanced(fresh, parts).write.mode("append").partitionBy(*parts).parquet(path)


def rebalanced(df: DataFrame, partition_by) -> DataFrame:
    """``df`` clustered by its output partition columns in evenly sized tasks (``REBALANCE``).

    Without it every task of the last shuffle writes one small file per day
    and side it holds; with it adaptive execution groups rows of one output
    partition into few tasks and splits a skewed (busy) partition instead of
    sending it to one task.
    """
    return df.hint("rebalance", *partition_by)


def write_partitioned(df: DataFrame, path: str, partition_by=("date", "side"), mode="overwrite") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``, in few files per partition."""
    rebalanced(df, partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)


def compact_closed_days(spark: SparkSession, history_path: str, compacted_path: str,
                        rows_per_file: int = 2_000_000, schema=None) -> DataFrame:
    """Rewrite every closed day (date before the latest) of the history into few large files.

    Each (date, side) goes to its own partition of the compacted table, split
    into ``ceil(rows / rows_per_file)`` files by a hash of the line key. Every
    file has a task of its own, so none sorts more than a file's rows. Only days and sides whose number of
    rows differs from the compacted copy are written, late rows included; a
    second run leaves every file in place.
    The open day and rows without a date stay in the history untouched.
    Returns the whole history as compacted: closed days from the compacted
    table plus the rest from the original. ``schema``, when given, is the
    history's schema (so an empty history reads too).
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    history = reader.parquet(history_path)
    latest = history.agg(F.max("date")).first()[0]
    if latest is None:
        return history
    closed = history.where(F.col("date") < F.lit(latest))
    sizes = closed.groupBy("date", "side").agg(F.count(F.lit(1)).alias("_rows"))
    if has_data(spark, compacted_path):
        done = spark.read.schema(history.schema).parquet(compacted_path).groupBy("date", "side").agg(F.count(F.lit(1)).alias("_rows"))
        sizes = sizes.join(done, ["date", "side", "_rows"], "left_anti")
    ensure_checkpoint_dir(spark)
    sizes = sizes.checkpoint()  # the write below replaces partitions that this reads
    sizes = sizes.withColumn("_files", F.ceil(F.col("_rows") / F.lit(rows_per_file))).drop("_rows")
    # One row per day and side: small enough to number all files in one task and to send to every task.
    upto = F.sum("_files").over(Window.orderBy("date", "side"))
    sizes = sizes.withColumn("_first", upto - F.col("_files"))
    files = sizes.agg(F.sum("_files")).first()[0]
    if files:
        numbered = closed.join(F.broadcast(sizes), ["date", "side"], "inner").withColumn(
            "_file", (F.col("_first") + F.pmod(F.xxhash64("source_file", "line_no"), F.col("_files"))).cast("int")
        )
        out = numbered.repartitionById(files, "_file").drop("_files", "_first", "_file")
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", "side").parquet(compacted_path))
    rest = history.where(F.col("date").isNull() | (F.col("date") >= F.lit(latest)))
    if not has_data(spark, compacted_path):
        return rest  # no closed day yet: the history is all open
    compacted = spark.read.parquet(compacted_path).where(F.col("date") < F.lit(latest))
    return compacted.unionByName(rest.select(*compacted.columns))


LEDGER_KEY = ["side", "ts", "machine_id", "num_gpus"]
LISTING = ["side", "machine_id", "num_gpus"]
#: What listing states and price versions are made from; the order of a minute's rows included.
LEDGER_COLUMNS = [*LEDGER_KEY, "timestamp", "line_no", "source_file", "id", "host_id", "dph_total"]
BUCKETS = 64


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new work folder and read back: compressed columns, where a checkpoint keeps whole rows."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_listing_ledger(spark: SparkSession, clean: DataFrame, ledger_path: str):
    """Merge clean rows into the ledger of kept rows per listing and minute.

    The ledger keeps, per (side, ts, listing), the first row by timestamp,
    line and file, so merging increments in any order, or twice, leaves the
    same ledger. It has only the columns that its tables need. The clean rows
    are computed once. Only the touched days are rewritten. Returns the touched
    listings and the sorted list of touched days (a handful per increment).
    """
    ensure_checkpoint_dir(spark)
    incoming = _stored(clean.select(*LEDGER_COLUMNS).withColumn("date", F.to_date("ts")), "ledger-increment")
    days = sorted(r[0] for r in incoming.select("date").distinct().collect())
    known = has_data(spark, ledger_path)
    rows = incoming
    if known:
        rows = spark.read.schema(incoming.schema).parquet(ledger_path).where(F.col("date").isin(days)).unionByName(incoming)
    w = Window.partitionBy(*LEDGER_KEY).orderBy("timestamp", "line_no", "source_file")
    kept = rows.repartition(*LEDGER_KEY).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    if known:
        kept = _stored(kept, "ledger-days")  # the write below replaces days that this reads
    (rebalanced(kept, ["date"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("date").parquet(ledger_path))
    touched = incoming.where(F.col("machine_id").isNotNull() & F.col("num_gpus").isNotNull()).select(*LISTING).distinct()
    return touched, days


def _bucket():
    return F.pmod(F.xxhash64("side", "machine_id", "num_gpus"), F.lit(BUCKETS))


def _replace_listings(spark, table_path, fresh_rows, touched, columns):
    """Replace the touched listings' rows of a bucketed table; only touched buckets are rewritten."""
    fresh = fresh_rows.select(*columns).withColumn("bucket", _bucket())
    buckets = [r[0] for r in touched.select(_bucket().alias("b")).distinct().collect()]
    if has_data(spark, table_path):
        old = spark.read.parquet(table_path).where(F.col("bucket").isin(buckets))
        keep = old.join(touched, LISTING, "left_anti")
        fresh = keep.unionByName(fresh.select(*keep.columns))
    fresh = fresh.checkpoint()
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket").parquet(table_path))
    return spark.read.schema(fresh.schema).parquet(table_path).select(*columns)


def listing_day_states(ledger_rows: DataFrame) -> DataFrame:
    """Exact partial state per listing and day: first and last minute, sightings, latest row."""
    rows = ledger_rows.where(F.col("machine_id").isNotNull() & F.col("num_gpus").isNotNull())
    return rows.groupBy(*LISTING, "date").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.max(F.struct("ts", "timestamp", "line_no")).alias("last_key"),
        F.max_by(F.struct("id", "dph_total", "host_id"), F.struct("ts", "timestamp", "line_no")).alias("last"),
    )


def combine_day_states(day_states: DataFrame) -> DataFrame:
    """Listing state from its per-day partial states (min, max, sum and latest: all associative)."""
    agg = day_states.groupBy(*LISTING).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"), F.max_by("last", "last_key").alias("_last"),
    )
    return agg.select(
        *LISTING, "first_seen", "last_seen", "sightings",
        F.col("_last.id").alias("last_id"), F.col("_last.dph_total").alias("last_dph_total"),
        F.col("_last.host_id").alias("last_host_id"),
    )


STATE_COLUMNS = ["side", "machine_id", "num_gpus", "first_seen", "last_seen", "sightings",
                 "last_id", "last_dph_total", "last_host_id"]
VERSION_COLUMNS = ["side", "machine_id", "num_gpus", "valid_from", "valid_to", "dph_total", "is_current"]


def upsert_listing_state(spark: SparkSession, clean: DataFrame, ledger_path: str, state_path: str,
                         day_states_path: str | None = None) -> DataFrame:
    """Merge clean rows into the listing state table: new listings inserted, known ones updated.

    Per-(listing, day) partial states are recomputed for the touched days
    only, from the ledger's touched days; the state of each touched listing
    then combines its partials, one row per day it was seen. Merging
    increments in any order, or twice, gives the table of one full run,
    and a merge reads the increment's days, not the whole history.
    """
    day_states_path = day_states_path or state_path.rstrip("/") + "_by_day"
    touched, days = merge_listing_ledger(spark, clean, ledger_path)
    if not days:
        if has_data(spark, state_path):
            return spark.read.parquet(state_path).select(*STATE_COLUMNS)
        return combine_day_states(listing_day_states(clean.withColumn("date", F.to_date("ts"))))
    ledger = spark.read.parquet(ledger_path).where(F.col("date").isin(days))
    partials = listing_day_states(ledger).checkpoint()
    (partials.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("date").parquet(day_states_path))
    states = spark.read.schema(partials.schema).parquet(day_states_path).join(touched, LISTING, "left_semi")
    return _replace_listings(spark, state_path, combine_day_states(states), touched, STATE_COLUMNS)


def merge_price_versions(spark: SparkSession, clean: DataFrame, ledger_path: str, versions_path: str) -> DataFrame:
    """Merge clean rows into the versioned price table, closing each listing's previous current version.

    Only versions from the last one starting before the earliest touched
    day can change. All ledger rows inside that version's run share its
    price, so it is re-seeded with one row at its start and followed by the
    ledger rows from the earliest touched day on; earlier versions stay as
    they are. Late or repeated increments give the table of one full run.
    """
    touched, days = merge_listing_ledger(spark, clean, ledger_path)
    if not days:
        if has_data(spark, versions_path):
            return spark.read.parquet(versions_path).select(*VERSION_COLUMNS)
        return price_versions(clean).select(*VERSION_COLUMNS)
    bound = F.to_timestamp(F.lit(days[0].isoformat()))
    recent = (spark.read.parquet(ledger_path).where(F.col("date") >= F.lit(days[0]))
              .join(touched, LISTING, "left_semi").select(*LISTING, "ts", "dph_total"))
    if has_data(spark, versions_path):
        old = spark.read.parquet(versions_path).join(touched, LISTING, "left_semi")
        seeds = old.where(F.col("valid_from") < bound).groupBy(*LISTING).agg(
            F.max_by(F.struct(F.col("valid_from").alias("ts"), "dph_total"), "valid_from").alias("_s")
        ).select(*LISTING, "_s.ts", "_s.dph_total")
        rows = recent.unionByName(seeds)
        before = old.join(seeds.withColumnRenamed("ts", "_seed_ts").drop("dph_total"), LISTING, "left").where(
            F.col("_seed_ts").isNotNull() & (F.col("valid_from") < F.col("_seed_ts"))
        ).select(*VERSION_COLUMNS)
        fresh = before.unionByName(price_versions(rows).select(*VERSION_COLUMNS))
    else:
        fresh = price_versions(recent)
    return _replace_listings(spark, versions_path, fresh, touched, VERSION_COLUMNS)
