"""Tables kept from collector CSV files: a folder loaded at once, or day by day into lasting tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.functions.naming import date_of_file, side_of_file, utc_date
from offerscope.operators.cleaning import clean_offers
from offerscope.operators.collection import entity_sketches
from offerscope.operators.listings import listing_days
from offerscope.operators.matching import match_by_listing
from offerscope.plans.tables import write_partitioned
from offerscope.runtime import ensure_checkpoint_dir, has_data, task_count
from offerscope.sources import snapshots as snap

RUN_COLUMNS = ("run_date date, new_lines bigint, quarantined_lines bigint, history_lines bigint, "
               "clean_rows bigint, matched_pairs bigint")


def load_lines(lines: DataFrame, out: str, by_name: bool = False) -> DataFrame:
    """Load raw CSV lines (``source_file``, ``line_no``, ``line``) into tables below the folder ``out``.

    * ``rejected_files``: files whose first line isn't the collector's header. With ``by_name``
      any header will do that names a timestamp and no column twice, and columns are taken by name;
    * ``quarantine``: lines of other files that haven't their header's number of fields, or whose file name gives no side;
    * ``offer_snapshots.parquet``: all other lines, typed, by date and side. Every job can read ``out``.

    Returns one row: ``files_rejected``, ``lines_loaded``, ``lines_quarantined``.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    headers = snap.file_headers(lines)
    known = snap.named_headers(headers) if by_name else [snap.CSV_HEADER]
    headed = headers.where(F.col("header").isin(known))
    rejected = lines.select("source_file").distinct().join(headed, "source_file", "left_anti")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_files")
    body = lines.dropDuplicates(snap.LINE_KEY).join(headed, "source_file").where("line != header")
    split = snap.split_lines(body.checkpoint(), known)  # both tables below read it
    good = F.col("fields").isNotNull() & side_of_file("source_file").isNotNull()
    bad = split.where(~good).select("source_file", "line_no", "line")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    typed = snap.with_file_fields(snap.typed_lines(split.where(good)))
    history = typed.withColumn("date", utc_date("timestamp")).select(*snap.HISTORY_COLUMNS)
    write_partitioned(history, f"{out}/offer_snapshots.parquet")
    rows = lambda df, name, count: spark.read.schema(df.schema).parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias(count))
    return (rows(rejected, "rejected_files", "files_rejected").join(rows(history, "offer_snapshots.parquet", "lines_loaded"))
            .join(rows(bad, "quarantine", "lines_quarantined")))


def _replace(df: DataFrame, path: str, parts: list[str]) -> None:
    """Write ``df`` over the partitions it has rows for; the others stay.

    A day's rows fall into few partitions, so each task writes few files as
    it is; gathering them first would send all rows through one more exchange.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def _table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A lasting table, empty before its first rows."""
    return spark.read.schema(schema).parquet(path) if has_data(spark, path) else spark.createDataFrame([], schema)


def add_day(rows: DataFrame, day: dt.date, out: str) -> tuple[int, int, int]:
    """Add the files of one day to the tables below ``out``; returns the sizes of history, clean offers and pairs.

    The history keeps each day's files apart, so adding them again replaces
    the same rows. Clean offers, pairs and the listings' presence are built anew
    for the UTC dates that the files touch, from all files stored so far. A run that stopped midway is
    thus repaired by repeating it.
    """
    spark = rows.sparkSession
    history = snap.load_history(rows).withColumn("run_date", F.lit(day))
    _replace(history, f"{out}/history", ["run_date", "date", "side"])
    stored = _table(spark, f"{out}/history", history.schema)
    touched = [r[0] for r in stored.where((F.col("run_date") == F.lit(day)) & F.col("date").isNotNull()).select("date").distinct().collect()]
    clean = clean_offers(stored.where(F.col("date").isin(touched)))
    _replace(clean, f"{out}/clean", ["date", "side"])
    whole = _table(spark, f"{out}/clean", clean.schema)
    whole_days = whole.where(F.col("date").isin(touched))
    pairs = match_by_listing(whole_days, parts=task_count(whole_days)).withColumn("date", F.to_date("ts"))
    _replace(pairs, f"{out}/pairs", ["date"])
    _replace(listing_days(snap.with_file_fields(stored.where(F.col("date").isin(touched)))), f"{out}/presence", ["date"])
    _replace(entity_sketches(stored.where(F.col("run_date") == F.lit(day))), f"{out}/entities", ["file_date"])
    unsided = snap.unsided_lines(rows).withColumn("run_date", F.lit(day))
    _replace(unsided, f"{out}/quarantine", ["run_date"])
    return stored.count(), whole.count(), _table(spark, f"{out}/pairs", pairs.schema).count()


def refresh_daily_tables(snapshots: DataFrame, out: str, landing: str) -> DataFrame:
    """Add the files of every day, oldest first, to the lasting tables below ``out``; one row per day's run.

    Files grow by whole lines: a day whose numbers of lines are those of its
    last finished run is skipped. Lines are counted by their keys alone; only
    those of the other days are read whole and put apart by day in the new
    folder ``landing``, so that each day's run reads its own.
    """
    spark = snapshots.sparkSession
    dated = snapshots.withColumn("run_date", date_of_file("source_file")).where(F.col("run_date").isNotNull())
    sided = side_of_file("source_file").isNotNull()
    days = (dated.select("run_date", *snap.LINE_KEY).distinct().groupBy("run_date")
            .agg(F.count_if(sided).alias("new"), F.count_if(~sided).alias("bad")).orderBy("run_date").collect())
    runs = f"{out}/runs"
    done = {(r.run_date, r.new_lines, r.quarantined_lines) for r in _table(spark, runs, RUN_COLUMNS).collect()}  # one row per day
    if days := [day for day in days if tuple(day) not in done]:
        # Copies of a line go when its day is added.
        write_partitioned(dated.where(F.col("run_date").isin([d.run_date for d in days])), landing, ["run_date"])
        lines = spark.read.schema(dated.schema).parquet(landing)
    for day in days:
        sizes = add_day(lines.where(F.col("run_date") == F.lit(day.run_date)).drop("run_date"), day.run_date, out)
        _replace(spark.createDataFrame([(*day, *sizes)], RUN_COLUMNS), runs, ["run_date"])
    return _table(spark, runs, RUN_COLUMNS).select(*[c.split()[0] for c in RUN_COLUMNS.split(", ")])
