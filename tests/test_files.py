"""Tables kept from collector CSV files: a folder at once, and day by day. All lines and prices are made up."""

import datetime as dt
import glob
import os

import compare
from pyspark.sql import functions as F

from offerscope import jobs
from offerscope.plans import files
from offerscope.schema import OFFER_COLUMNS
from offerscope.sources import snapshots as snap

HEADER = ",".join(OFFER_COLUMNS)


def line(minute, machine, price, place="NA"):
    return f"2026-02-01T10:{minute:02}:00.100Z,{machine}1,7,{machine},{price},,1,32607,8,64000,3.50,100.0,900.0,50.0,60.0,{place},0.9900,4,20.0"


FILES = {
    "c1/2026-02-01-asks.csv": [HEADER, line(0, 1, "0.5000"), line(0, 2, "n/a", '"Paris, ""X"", FR"'), HEADER, line(5, 1, "0.6000"), line(5, 2, "0.7")[:40], line(5, 3, "0.7")[:60] + line(5, 4, "0.8"), ""],
    "c1/2026-02-01-bids.csv": [HEADER, line(0, 1, "0.2000"), line(5, 1, "0.4000", "")],
    "c1/2026-02-02-asks.csv": [line(9, 1, "0.1000"), line(9, 2, "0.1000")],
    "c2/2026-02-01-asks.csv": [HEADER.replace("id,host_id", "host_id,id", 1), line(9, 1, "0.1000")],
    "c2/2026-02-01-undefineds.csv": [HEADER, line(9, 1, "0.1000")],
}


def write_files(folder):
    for name, lines in FILES.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")


def test_folder_report_loads_good_lines_and_sets_others_aside(spark, scratch):
    write_files(f"{scratch}/csv")
    out = f"{scratch}/tables"
    rows = jobs.csv_folder_report(spark, "", folder=f"{scratch}/csv", target=out).collect()
    got = {(r.section, r.item, r.measure): r.value for r in rows}
    assert len(got) == len(rows)
    assert [got["import", 0, m] for m in ("files_rejected", "lines_loaded", "lines_quarantined")] == [2, 5, 4]
    assert got["coverage", 0, "matched_pairs"] == 2
    assert got["coverage", 0, "first_ts"] == dt.datetime(2026, 2, 1, 10, tzinfo=dt.timezone.utc).timestamp()
    assert abs(got["spread", 0, "median_spread"] - 0.25) < 1e-9 and abs(got["percentile", 50, "ask"] - 0.55) < 1e-9
    assert got["bundle", 1, "offers"] == 2
    loaded = {(r.side, r.line_no): r for r in spark.read.parquet(f"{out}/offer_snapshots.parquet").collect()}
    assert loaded["ask", 3].dph_total is None and loaded["ask", 3].geolocation == 'Paris, "X", FR'
    assert loaded["ask", 2].geolocation == "NA" and loaded["bid", 3].geolocation is None and loaded["ask", 2].gpu_ram == 32607
    bad = {(r.source_file, r.line_no): r.line for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert bad == {(n, i): FILES[n][i - 1] for n, i in [("c1/2026-02-01-asks.csv", i) for i in (6, 7, 8)] + [("c2/2026-02-01-undefineds.csv", 2)]}
    assert {r.source_file for r in spark.read.parquet(f"{out}/rejected_files").collect()} == {"c1/2026-02-02-asks.csv", "c2/2026-02-01-asks.csv"}
    assert glob.glob(f"{out}/offer_snapshots.parquet/date=2026-02-01/side=ask")
    assert jobs.ask_supply(spark, out).count() == 2  # other jobs read the loaded folder


def test_exported_history_loads_back(spark, data_root):
    base = f"{data_root}/odd"
    text = jobs.export_history_csv(spark, base).select("source_file", (F.col("line_no") + 1).alias("line_no"), F.col("csv_line").alias("line"))
    back = snap.typed_lines(snap.split_lines(text))
    want = jobs.load_csv_history(spark, base)
    columns = ["source_file", "timestamp", "id", "num_gpus", "cpu_cores", "geolocation"]
    assert back.where("dph_total is null").count() == want.where("dph_total is null").count()
    assert compare.same_rows(back.select(*columns), want.select(*columns))


def test_daily_tables_equal_full_builds_and_repeats_change_nothing(spark, data_root, scratch):
    base, out = f"{data_root}/odd", f"{scratch}/daily"
    source = spark.read.parquet(f"{base}/offer_snapshots.parquet")
    # Made up: the same rows as a second collector's file of the day before, so that both runs touch the same minutes.
    other = F.regexp_replace(F.regexp_replace("source_file", "^[^/]*", "other"), r"\d{4}-\d\d-\d\d", "2020-01-01")
    both = source.unionByName(source.where("line_no % 3 = 0").withColumn("source_file", other))
    both.write.parquet(f"{scratch}/base/offer_snapshots.parquet")
    runs = jobs.daily_table_refresh(spark, f"{scratch}/base", target=out).orderBy("run_date").collect()
    assert runs[0].run_date == dt.date(2020, 1, 1) and len(runs) >= 2
    assert sum(r.new_lines for r in runs) == runs[-1].history_lines == jobs.load_csv_history(spark, f"{scratch}/base").count()
    clean, pairs = jobs.clean_offers_table(spark, f"{scratch}/base"), jobs.matched_pairs_table(spark, f"{scratch}/base")
    assert (runs[-1].clean_rows, runs[-1].matched_pairs) == (clean.count(), pairs.count())
    assert compare.same_rows(spark.read.parquet(f"{out}/clean").select(*clean.columns), clean)
    assert compare.same_rows(spark.read.parquet(f"{out}/pairs").select(*pairs.columns), pairs)
    before = sorted(glob.glob(f"{out}/**/*.parquet", recursive=True))
    assert sorted(jobs.daily_table_refresh(spark, f"{scratch}/base", target=out).collect()) == runs
    assert sorted(glob.glob(f"{out}/**/*.parquet", recursive=True)) == before
    # A day added again, as after a run that stopped midway, leaves the same rows.
    day = runs[0].run_date
    sizes = files.add_day(both.where(F.col("source_file").contains(str(day))), day, out)
    assert sizes == (runs[-1].history_lines, runs[-1].clean_rows, runs[-1].matched_pairs)


def test_columns_are_aligned_by_name(spark, scratch):
    short = "timestamp,machine_id,extra,num_gpus,geolocation"
    stamp = "2026-01-10T10:00:00.000Z"
    # Made up: dropped, moved and further columns, a broken line, a repeated header, and headers that are none.
    changed = {
        "c1/2026-01-10-asks.csv": [HEADER, line(0, 1, "0.5000"), ""],
        "c1/2026-01-11-asks.csv": [short, f'{stamp},5,x,2,"Ohio, US"', short, f"{stamp},6", f'{stamp},7,x,n/a,NA', f'{stamp},8,x,1,"Ohio, US'],
        "c1/2026-01-12-bids.csv": ["num_gpus,timestamp", f"4,{stamp}", "4,junk"],
        "c1/2026-01-13-undefineds.csv": [short, f"{stamp},5,x,2,"],
        "c1/2026-01-14-asks.csv": [f"{stamp},5,x,2,"],
        "c1/2026-01-15-asks.csv": ["timestamp,id,id", f"{stamp},5,6"],
        "c1/2026-01-16-asks.csv": ["Timestamp,id", f"{stamp},5"],
    }
    rows = [(name, i, text) for name, lines in changed.items() for i, text in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows + rows[:4] + [("c1/2026-01-17-asks.csv", 2, "no first line")], "source_file string, line_no bigint, line string")
    lines.write.parquet(f"{scratch}/csv_archive.parquet")
    got = {(r.source_file[3:13], r.line_no): (r.side, str(r.date), r.machine_id, r.num_gpus, r.geolocation)
           for r in jobs.changed_csv_history(spark, scratch, target=f"{scratch}/out").collect()}
    assert got == {("2026-01-10", 2): ("ask", "2026-02-01", 1, 1, "NA"), ("2026-01-11", 2): ("ask", "2026-01-10", 5, 2, "Ohio, US"),
                   ("2026-01-11", 5): ("ask", "2026-01-10", 7, None, "NA"), ("2026-01-12", 2): ("bid", "2026-01-10", None, 4, None),
                   ("2026-01-12", 3): ("bid", "None", None, 4, None), ("2026-01-11", 6): ("ask", "2026-01-10", 8, 1, "Ohio, US")}
    bad = {(r.source_file[3:13], r.line_no) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert bad == {("2026-01-10", 3), ("2026-01-11", 4), ("2026-01-13", 2)}
    assert {r.source_file[3:13] for r in spark.read.parquet(f"{scratch}/out/rejected_files").collect()} == {f"2026-01-{d}" for d in (14, 15, 16, 17)}


def test_quarantined_lines_of_all_loads_stay(spark, data_root, scratch):
    source = spark.read.parquet(f"{data_root}/odd/offer_snapshots.parquet")
    source.write.parquet(f"{scratch}/a/offer_snapshots.parquet")
    source.where("source_file NOT LIKE '%undefineds%'").write.parquet(f"{scratch}/b/offer_snapshots.parquet")
    jobs.load_csv_history(spark, f"{scratch}/a", target=f"{scratch}/out")
    before = spark.read.parquet(f"{scratch}/out/quarantine").count()
    for folder in "ba":
        jobs.load_csv_history(spark, f"{scratch}/{folder}", target=f"{scratch}/out")
        assert spark.read.parquet(f"{scratch}/out/quarantine").count() == before > 0


def test_a_days_rows_are_exchanged_once_to_be_stored(spark, data_root, scratch):
    history = snap.load_history(spark.read.parquet(f"{data_root}/sf0.001/offer_snapshots.parquet"))
    spark.sparkContext.setJobGroup(scratch, "store a day")
    try:
        files._replace(history, f"{scratch}/history", ["date", "side"])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)) == 2  # the exchange and the write
