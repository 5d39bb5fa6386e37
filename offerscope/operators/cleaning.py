"""Cleaning: standard bundle sizes, minute snapshots, first row per listing, per-GPU price.

Order matters: size filter, minute floor, keep-first, per-GPU price, then any
bundle or price filter. The kept row of a listing and minute is the earliest
batch and, within it, the earliest line; never the cheapest one. A price
filter moved ahead of this choice would change which row is first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.functions.naming import minute_of, side_of_file, utc_date
from offerscope.runtime import task_count
from offerscope.schema import HISTORY_COLUMNS, STANDARD_SIZES

LISTING = ["machine_id", "num_gpus"]


def standard_bundles(offers: DataFrame, sizes=STANDARD_SIZES) -> DataFrame:
    """Rows whose bundle size is one of ``sizes``; null sizes are dropped."""
    return offers.where(F.col("num_gpus").isin(list(sizes)))


def align_snapshots(offers: DataFrame, unit: str = "minute") -> DataFrame:
    """Add ``ts``, the batch timestamp floored (not rounded) to ``unit``; null timestamps dropped."""
    return offers.where(F.col("timestamp").isNotNull()).withColumn(
        "ts", F.date_trunc(unit, "timestamp") if unit != "minute" else minute_of("timestamp")
    )


def dedupe_listings(offers: DataFrame, order=("timestamp", "line_no", "source_file"), parts: int | None = None) -> DataFrame:
    """Keep the first row per side, ``ts`` and listing (a null machine is one value).

    ``row_number() == 1`` over a (side, ts, machine, size) window. The rows are
    spread by this key first: a group limit before the exchange would sort
    each scanned piece whole, millions of rows where files compress well.
    ``parts`` is the number of partitions, by default the session's.
    Identical copies of a line tie, and either one is the same row.
    """
    keys = ["side", "ts", *LISTING]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    spread = offers.repartition(parts, *keys) if parts else offers.repartition(*keys)
    return spread.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def with_unit_price(offers: DataFrame) -> DataFrame:
    """``price_per_gpu = dph_total / num_gpus``; null for a null price or zero size."""
    return offers.withColumn(
        "price_per_gpu", F.try_divide(F.col("dph_total"), F.col("num_gpus").cast("double"))
    )


def select_bundle(clean: DataFrame, size: int = 1) -> DataFrame:
    """Rows of one bundle size, so prices are comparable."""
    return clean.where(F.col("num_gpus") == F.lit(size))


def clean_offers(snapshots: DataFrame, sizes=STANDARD_SIZES) -> DataFrame:
    """The clean offer table from raw snapshot rows of sided files.

    Columns: the history columns, ``ts`` and ``price_per_gpu``; one row per
    kept line. Copies of a line need no separate dedupe: they tie in the
    keep-first window and one survives.
    """
    sided = snapshots.withColumn("side", side_of_file("source_file")).where(
        F.col("side").isNotNull()
    )
    rows = align_snapshots(standard_bundles(sided, sizes))
    kept = dedupe_listings(rows, parts=task_count(snapshots))
    return with_unit_price(kept.withColumn("date", utc_date("timestamp"))).select(
        *HISTORY_COLUMNS, "ts", "price_per_gpu"
    )


def single_gpu(clean: DataFrame) -> DataFrame:
    """Clean 1-GPU rows."""
    return select_bundle(clean, 1)


def ask_listed_sizes(clean: DataFrame) -> DataFrame:
    """Distinct bundle sizes that occur among clean ask rows."""
    return clean.where(F.col("side") == "ask").select("num_gpus").distinct()


def ask_listed_bundles(clean: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Clean rows whose size is listed on the ask side (a bid-only size is left out).

    ``listed`` may give the uncleaned rows with ``side`` and ``timestamp``:
    they show the same sizes, without cleaning the history a second time. The
    standard sizes are at most four, so the semi-join side is tiny.
    """
    rows = clean if listed is None else standard_bundles(listed.where(F.col("timestamp").isNotNull()))
    return clean.join(F.broadcast(ask_listed_sizes(rows)), "num_gpus", "left_semi")


def bundle_sizes(clean: DataFrame) -> DataFrame:
    """Sorted distinct bundle sizes among clean asks."""
    return ask_listed_sizes(clean).orderBy("num_gpus")
