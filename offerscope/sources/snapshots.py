"""The offer history: typed lines of the collectors' daily ask and bid CSV files.

The snapshot table holds one row per file line (``source_file``, ``line_no``)
plus the offer record. Copies of a line are identical rows, so every line is
counted once. The side lives only in the file name; files whose name gives no
side are quarantined rather than guessed.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from offerscope.functions.naming import collector_of_file, side_of_file, utc_date
from offerscope.runtime import task_count
from offerscope.schema import HISTORY_COLUMNS, OFFER_COLUMNS, OFFER_FIELDS

LINE_KEY = ["source_file", "line_no"]


def with_file_fields(snapshots: DataFrame) -> DataFrame:
    """Add ``side`` and ``collector`` read from ``source_file`` (no shuffle)."""
    return snapshots.withColumns(
        {"side": side_of_file("source_file"), "collector": collector_of_file("source_file")}
    )


def sided_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of sided files with ``side`` and ``collector``, copies of a line included.

    For statistics that only count distinct values (ids, machines, batches,
    intervals) or take extremes, copies change nothing, so the line dedupe
    and its exchange are skipped.
    """
    return with_file_fields(snapshots).where(F.col("side").isNotNull())


def distinct_lines(snapshots: DataFrame) -> DataFrame:
    """One row per line (source_file, line_no), whatever its copies.

    Rows are spread by the key before copies are sought. Sought first in each
    scanned piece, all its rows would be sorted at once, and a piece of a well
    compressed file holds millions. The rows are counted first, so that tasks
    stay small however many there are.
    """
    return snapshots.repartition(task_count(snapshots), *LINE_KEY).dropDuplicates(LINE_KEY)


def history_lines(snapshots: DataFrame) -> DataFrame:
    """Distinct history lines of sided files, with ``side`` and ``collector``; one exchange on the evenly spread line key."""
    return with_file_fields(distinct_lines(snapshots.where(side_of_file("source_file").isNotNull())))


def history_by_file(snapshots: DataFrame, lines: int = 100_000) -> DataFrame:
    """``load_history`` with stretches of so many ``lines`` of a file in one partition, sorted by date and side.

    A file has one side and hardly more than a day or two, so the rows can be
    written by date and side as they lie; finding copies and gathering days
    takes one exchange. No partition holds a whole file, however large it is.
    """
    sided = snapshots.where(side_of_file("source_file").isNotNull()).withColumn("_stretch", F.floor(F.col("line_no") / lines))
    distinct = sided.repartition("source_file", "_stretch").dropDuplicates([*LINE_KEY, "_stretch"])
    dated = with_file_fields(distinct).withColumn("date", utc_date("timestamp")).select(*HISTORY_COLUMNS)
    return dated.sortWithinPartitions("date", "side")


def load_history(snapshots: DataFrame) -> DataFrame:
    """The typed history table: one row per sided line, with ``side`` and UTC ``date``.

    Values are kept exactly as read; ``date`` comes from the timestamp, never
    from the file name, which carries the collector's local day.
    """
    return (
        history_lines(snapshots)
        .withColumn("date", utc_date("timestamp"))
        .select(*HISTORY_COLUMNS)
    )


def unsided_lines(snapshots: DataFrame) -> DataFrame:
    """Quarantine rows: distinct lines of files whose name gives no side."""
    return (
        with_file_fields(snapshots)
        .where(F.col("side").isNull())
        .transform(distinct_lines)
        .withColumn("reason", F.lit("no_side"))
        .select("source_file", "line_no", "reason", *OFFER_COLUMNS)
    )


# CSV reading -----------------------------------------------------------------

ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"
CSV_HEADER = ",".join(OFFER_COLUMNS)
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def read_csv_history(spark: SparkSession, paths) -> DataFrame:
    """Read daily collector CSV files into snapshot rows (``source_file``, ``line_no``, offer).

    A file whose first line isn't the collectors' header fails the query,
    whichever columns that reads, and so does a line without 19 fields.
    ``load_lines`` sets such files and lines aside instead. The text ``NA``
    stays a value; only an empty field is null. The header is line 1.
    """
    fault = lambda text: F.raise_error(F.concat(F.lit(text), F.col("source_file"), F.lit(", line "), F.col("line_no")))
    body = F.when(F.col("line_no") > 1, F.lit(True)).when(F.col("line") == CSV_HEADER, F.lit(False))
    lines = read_csv_lines(spark, paths).where(body.otherwise(fault("another header: ").cast("boolean")))
    return typed_lines(split_lines(lines).withColumn("fields", F.coalesce("fields", fault("not 19 fields: "))))


def numbered_lines(scanned: DataFrame, first: int) -> DataFrame:
    """Add ``source_file`` and ``line_no`` (``first`` for a file's first row) to scanned rows with ``_path``, ``_block``, ``_pos``.

    Lines are numbered within each scan split, plus the rows of the file's
    earlier splits from a per-split count table: exact, and no task holds a
    whole file however large it is.
    """
    blocks = scanned.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_path", "_block").orderBy("_pos")
    numbered = scanned.withColumn("_rn", F.row_number().over(within)).join(blocks, ["_path", "_block"])
    return numbered.withColumns({
        "source_file": relative_file_name(F.col("_path")),
        "line_no": (F.col("_offset") + F.col("_rn") + (first - 1)).cast("bigint"),
    }).drop("_path", "_block", "_pos", "_rn", "_offset")


def read_csv_lines(spark: SparkSession, paths) -> DataFrame:
    """The raw lines of all CSV files at or below ``paths``: ``source_file``, ``line_no`` (from 1) and ``line``."""
    raw = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(paths)
    scanned = raw.select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos"))
    return numbered_lines(scanned, first=1).select("source_file", "line_no", "line")


def file_headers(lines: DataFrame) -> DataFrame:
    """The first line (``header``) of every file that has one."""
    return lines.where("line_no = 1").select("source_file", F.col("line").alias("header")).distinct()


def named_headers(headers: DataFrame) -> list[str]:
    """The distinct headers that name a ``timestamp`` and no column twice: one for each format the files ever had."""
    found = [r.header for r in headers.where(F.col("header").rlike('(^|,)"?timestamp"?(,|$)')).select("header").distinct().collect()]
    names = {header: next(csv.reader([header])) for header in found}
    return sorted(h for h, n in names.items() if "timestamp" in n and len(set(n)) == len(n))


def split_lines(lines: DataFrame, headers: list[str] | None = None) -> DataFrame:
    """Each line with its ``fields``, the offer columns as text; null unless it has as many CSV fields as the header.

    Without ``headers`` every file has the collectors' own. Otherwise the
    column ``header`` tells which of them a line's file has; fields are taken
    by name, those it lacks are null and others are left out. All formats are
    read in one pass.
    """
    def fields(header: str) -> Column:
        names = next(csv.reader([header]))
        schema = ", ".join(f"c{i} string" for i in range(len(names))) + ", _bad string"
        parsed = F.from_csv("line", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad", "quote": '"', "escape": '"'})
        by_name = lambda p: F.struct(*[(p[f"c{names.index(c)}"] if c in names else F.lit(None).cast("string")).alias(c) for c in OFFER_COLUMNS])
        own = F.get(F.transform(F.array(parsed), lambda p: F.when(p["_bad"].isNull(), by_name(p))), F.lit(0))
        # The parser takes an empty line for one of empty fields.
        return F.when(F.col("line").contains(","), own) if len(names) > 1 else own

    if not headers:
        return lines.withColumn("fields", fields(CSV_HEADER))
    return lines.withColumn("fields", F.coalesce(*[F.when(F.col("header") == h, fields(h)) for h in headers]))


def typed_lines(split: DataFrame) -> DataFrame:
    """Snapshot rows from split lines: empty and unreadable times and numbers are null, text stays as it is."""
    def value(name: str, kind):
        text = F.col("fields").getField(name)
        if isinstance(kind, T.StringType):
            return text
        if isinstance(kind, T.TimestampType):
            return F.try_to_timestamp(text, F.lit(ISO_TIME))
        return F.when(text.rlike(NUMBER), text.try_cast(kind))

    return split.select("source_file", "line_no", *[value(name, kind).alias(name) for name, kind in OFFER_FIELDS])


def parse_timestamps(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """ISO-8601 text with an offset (``2026-02-01T10:00:00.100Z``) to a UTC instant; bad text is null."""
    text = F.col(column).cast("string")
    return df.withColumn(column, F.try_to_timestamp(text, F.lit(ISO_TIME)))


def relative_file_name(path_col):
    """``collector/file.csv``: the last two components of a file path."""
    parts = F.split(path_col, "/")
    n = F.size(parts)
    return F.concat_ws("/", F.element_at(parts, n - 1), F.element_at(parts, n))
