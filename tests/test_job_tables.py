"""Jobs that own a table write it, partitioned as described, and reruns add nothing."""

import glob
import os

from offerscope import jobs
from offerscope.plans import tables
from offerscope.sources import responses as resp


def newest(root, pattern):
    found = sorted(glob.glob(os.path.join(root, pattern)), key=os.path.getmtime)
    assert found, pattern
    return found[-1]


def test_tables_are_written_partitioned(spark, data_root):
    root = spark.conf.get("spark.checkpoint.dir")
    base = f"{data_root}/sf0.001"
    jobs.clean_offers_table(spark, base)
    clean = newest(root, "clean-*/offers")
    assert glob.glob(f"{clean}/date=*/side=ask") and glob.glob(f"{clean}/date=*/side=bid")
    jobs.matched_pairs_table(spark, base)
    assert glob.glob(newest(root, "pairs-*/pairs") + "/date=*")
    quarantined = jobs.validate_history(spark, base).where("NOT valid").count()
    assert spark.read.parquet(newest(root, "validation-*/quarantine")).count() == quarantined
    jobs.load_csv_history(spark, base)
    assert spark.read.parquet(newest(root, "history-*/quarantine")).count() > 0
    assert glob.glob(newest(root, "history-*/history") + "/date=*/side=*")


def test_ingest_rerun_adds_nothing(spark, data_root, scratch):
    rows = resp.ingest_responses(spark.read.parquet(f"{data_root}/odd/offer_responses.parquet"))
    path = f"{scratch}/history"
    tables.append_new_keys(rows, path, ["request_id", "seq"], range_column="timestamp")
    first = spark.read.parquet(path).count()
    tables.append_new_keys(rows, path, ["request_id", "seq"], range_column="timestamp")
    assert spark.read.parquet(path).count() == first == rows.count()
    assert glob.glob(f"{path}/date=*/side=*")
