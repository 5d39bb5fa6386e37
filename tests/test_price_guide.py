"""Suggested prices for new machines: accurate on machines not learned from, and independent of the machine's own price."""

import numpy as np
from pyspark.sql import functions as F

from offerscope.plans.models import new_machine_price_guide


def test_suggestions_beat_the_median_and_ignore_own_prices(spark, data_root):
    quotes = spark.read.parquet(f"{data_root}/sf0.001/machine_quotes.parquet")
    rows = new_machine_price_guide(quotes).collect()
    assert len(rows) == quotes.count() and all(0 < r.suggested_per_gpu < 1e6 for r in rows)
    priced = [r for r in rows if r.price_per_gpu is not None]
    actual = np.array([r.price_per_gpu for r in priced])
    error = np.abs(np.log(np.array([r.suggested_per_gpu for r in priced]) / actual)).mean()
    assert error < 0.4 * np.abs(np.log(np.median(actual) / actual)).mean()

    machine = quotes.where("machine_id is not null").agg(F.min("machine_id")).first()[0]
    own = {r.quote_id for r in quotes.where(F.col("machine_id") == machine).collect()}
    changed = quotes.withColumn("dph_total", F.when(F.col("machine_id") == machine, F.col("dph_total") * 50).otherwise(F.col("dph_total")))
    before = {r.quote_id: r.suggested_per_gpu for r in rows}
    after = {r.quote_id: r.suggested_per_gpu for r in new_machine_price_guide(changed).collect()}
    assert all(abs(after[q] - before[q]) < 1e-9 for q in own)


def test_few_or_no_prices(spark):
    schema = spark.createDataFrame([], "quote_id long, machine_id long, num_gpus int, dph_total double, cpu_cores double, cpu_ram long, cpu_ghz double, "
                                   "disk_space double, disk_bw double, inet_up double, inet_down double, geolocation string, reliability2 double, pci_gen double, pcie_bw double").schema
    empty = [None] * (len(schema) - 4)
    none = new_machine_price_guide(spark.createDataFrame([(1, None, None, None, *empty), (2, 5, 0, 1.0, *empty)], schema)).collect()
    assert [(r.price_per_gpu, r.suggested_per_gpu) for r in none] == [(None, 1.0), (None, 1.0)]
    one = new_machine_price_guide(spark.createDataFrame([(i, i, 2, 3.0, *empty) for i in range(9)], schema)).collect()
    assert all(abs(r.suggested_per_gpu - 1.5) < 1e-6 for r in one)
    assert new_machine_price_guide(spark.createDataFrame([], schema)).count() == 0
