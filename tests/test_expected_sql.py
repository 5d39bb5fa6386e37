"""Each job equals its expected SQL run in DuckDB, row for row, on the small and the dirty tables."""

import pytest

import compare
from offerscope import jobs, expected_sql

NAMES = sorted(expected_sql.QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = compare.spark_rows(getattr(jobs, name)(spark, base))
    want = compare.duck_rows(compare.duck(base), expected_sql.QUERIES[name])
    only_spark, only_duck = compare.diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)
    assert len(got) == len(want)
