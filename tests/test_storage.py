"""CSV reading and export, keyed appends and compaction of the history tables."""

import os

import pytest

import compare
from pyspark.sql import functions as F

from offerscope.plans import tables
from offerscope.runtime import count_files
from offerscope.schema import OFFER_COLUMNS, OFFER_SCHEMA
from offerscope.sources import export, snapshots as snap

HEADER = ",".join(OFFER_COLUMNS)
# Made-up collector lines: quoted location with doubled quotes, the text NA,
# three-decimal prices, and empty fields.
LINES = [
    '2026-02-01T10:00:00.100Z,11,1,100,0.3000,0.1800,1,32607,64,65536,3.50,250.0,2100.5,410.2,820.0,"Oregon, US",0.9910,5,52.0',
    '2026-02-01T10:00:00.100Z,21,1,200,0.400,,1,32607,96,98304,,512.0,1800.0,95.5,300.1,,0.950,4,24.8',
    '2026-02-01T10:00:00.100Z,22,1,201,0.5000,,2,32607,96,98304,,512.0,1800.0,95.5,300.1,"Ontario, ""CA""",0.9500,4,24.8',
    '2026-02-02T03:00:00.000Z,23,1,202,0.6000,,1,32607,96,98304,,512.0,1800.0,95.5,300.1,NA,0.9500,4,24.8',
]


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_read_csv_dialect(spark, scratch):
    write(f"{scratch}/c1/2026-02-01-asks.csv", HEADER + "\n" + "\n".join(LINES) + "\n")
    write(f"{scratch}/c1/2026-02-01-bids.csv", HEADER + "\n")  # header-only file
    rows = snap.read_csv_history(spark, f"{scratch}/c1/*.csv").orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4, 5]
    assert {r.source_file for r in rows} == {"c1/2026-02-01-asks.csv"}
    assert rows[0].geolocation == "Oregon, US" and rows[2].geolocation == 'Ontario, "CA"'
    assert rows[3].geolocation == "NA" and rows[1].geolocation is None
    assert rows[1].dph_total == 0.4 and rows[1].min_bid is None
    history = snap.load_history(snap.read_csv_history(spark, f"{scratch}/c1/*.csv"))
    dates = {r.line_no: str(r.date) for r in history.collect()}
    assert dates[5] == "2026-02-02"  # the UTC day, not the day in the file name


def test_reordered_header_is_rejected(spark, scratch):
    cols = OFFER_COLUMNS[:]
    cols[4], cols[5] = cols[5], cols[4]
    write(f"{scratch}/c1/2026-02-01-asks.csv", ",".join(cols) + "\n" + LINES[0] + "\n")
    rows = snap.read_csv_history(spark, f"{scratch}/c1/2026-02-01-asks.csv")
    for query in (rows, rows.select("geolocation"), rows.groupBy().count()):  # also if it reads neither column
        with pytest.raises(Exception, match="another header"):
            query.collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_round_trip(spark, data_root, scratch, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/offer_snapshots.parquet")
    history = snap.load_history(rows)
    out = f"{scratch}/csv"
    export.write_history_csv(history, out)
    dialect = {"header": "true", "escape": '"', "enforceSchema": "false", "mode": "FAILFAST", "nullValue": "", "timestampFormat": snap.ISO_TIME}
    back = spark.read.options(**dialect).schema(OFFER_SCHEMA).csv(out)
    cols = [*OFFER_COLUMNS, "date", "side"]
    assert compare.same_rows(back.select(*cols), history.select(*cols))
    first = sorted(os.listdir(out))
    assert any(d.startswith("date=") for d in first)
    lines = export.history_csv_lines(history).where("csv_line LIKE '%\"%'").limit(1).collect()
    assert not lines or lines[0].csv_line.count('"') % 2 == 0


def test_append_is_idempotent(spark, data_root, scratch):
    rows = snap.load_history(spark.read.parquet(f"{data_root}/sf0.001/offer_snapshots.parquet"))
    path = f"{scratch}/history"
    tables.append_new_keys(rows, path, ["source_file", "line_no"])
    first = spark.read.parquet(path).count()
    tables.append_new_keys(rows, path, ["source_file", "line_no"])
    assert first == rows.select("source_file", "line_no").distinct().count()
    assert spark.read.parquet(path).count() == first


def test_compaction_keeps_rows_and_is_stable(spark, data_root, scratch):
    rows = snap.load_history(spark.read.parquet(f"{data_root}/sf0.01/offer_snapshots.parquet"))
    hist = f"{scratch}/history"
    rows.repartition(16).write.partitionBy("date", "side").parquet(hist)
    out = f"{scratch}/compacted"
    whole = tables.compact_closed_days(spark, hist, out)
    cols = snap.HISTORY_COLUMNS
    assert compare.same_rows(whole.select(*cols), rows.select(*cols))
    files = count_files(spark, out, ".parquet")
    closed = spark.read.parquet(out).select("date", "side").distinct().count()
    assert files == closed
    snapshot = compare.spark_rows(spark.read.parquet(out).select(*cols))
    tables.compact_closed_days(spark, hist, out)
    assert sorted(map(repr, compare.spark_rows(spark.read.parquet(out).select(*cols)))) == sorted(map(repr, snapshot))
    assert count_files(spark, out, ".parquet") == files


def test_unsided_rows_are_quarantined(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/offer_snapshots.parquet")
    q = snap.unsided_lines(rows)
    assert q.count() > 0 and q.where(~F.col("source_file").endswith("-undefineds.csv")).count() == 0
    assert snap.load_history(rows).where(F.col("source_file").endswith("-undefineds.csv")).count() == 0


def test_parse_timestamps(spark):
    # Made-up timestamp texts: an ISO instant, one without milliseconds, and junk.
    df = spark.createDataFrame([("2026-02-01T10:00:00.100Z",), ("2026-02-01T10:00:00+01:00",), ("junk",)], "timestamp string")
    got = [r.timestamp for r in snap.parse_timestamps(df).collect()]
    assert [str(g) if g else None for g in got] == ["2026-02-01 10:00:00.100000", "2026-02-01 09:00:00", None]


def test_line_numbers_across_splits(spark, scratch):
    # A made-up file large enough to be read in several splits.
    body = "\n".join(LINES[0].replace(",11,", f",{i},", 1) for i in range(20000))
    write(f"{scratch}/c2/2026-02-01-asks.csv", HEADER + "\n" + body + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = snap.read_csv_history(spark, f"{scratch}/c2/2026-02-01-asks.csv")
        rows = df.select("line_no", "id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.id) for r in rows) == [(i + 2, i) for i in range(20000)]


def test_export_finds_copies_and_gathers_days_in_one_exchange(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/offer_snapshots.parquet")
    lines = snap.history_by_file(rows.unionByName(rows), lines=100)
    assert lines._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert compare.same_rows(lines, snap.load_history(rows))


def test_each_compacted_file_has_its_own_task(spark, data_root, scratch):
    rows = snap.load_history(spark.read.parquet(f"{data_root}/sf0.01/offer_snapshots.parquet"))
    rows.write.partitionBy("date", "side").parquet(f"{scratch}/history")
    whole = tables.compact_closed_days(spark, f"{scratch}/history", f"{scratch}/compacted", rows_per_file=1000)
    assert compare.same_rows(whole.select(*snap.HISTORY_COLUMNS), rows)
    days = spark.read.parquet(f"{scratch}/compacted").groupBy("date", "side").count().collect()
    assert count_files(spark, f"{scratch}/compacted", ".parquet") == sum(-(-day["count"] // 1000) for day in days)
