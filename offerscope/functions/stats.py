"""Exact statistics with linear interpolation, as aggregate expressions.

Percentiles are exact: at fraction q over n sorted non-null values, the value
at 0-based rank q*(n-1), interpolated between neighbours. Spark's
``percentile`` does exactly this and keeps one value -> count map per group,
so its memory grows with distinct values, not rows.

For large groups (a side, a bundle size, a day, a location) ``value_counts``
first counts each (group, value) with a map-side-combined hash aggregate that
spreads over all reducers, and the ``w_*`` aggregates then read those counts
as frequencies, so the final task of a huge group receives each distinct
value once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def no_nan(c) -> Column:
    """NaN as null, so that averages and percentiles skip it."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def percentiles(c, fractions) -> Column:
    """Array of exact percentiles of ``c`` at ``fractions``; null when no value."""
    x = F.col(c) if isinstance(c, str) else c
    return F.percentile(x, [float(f) for f in fractions])


def unpack(arr: str, names) -> list:
    """Columns ``names[i] = arr[i]``, for a percentile array column."""
    return [F.col(arr)[i].alias(n) for i, n in enumerate(names)]


# Weighted statistics over per-value counts ------------------------------------
#
# ``value_counts`` reduces rows to one row per (group, value[, carried
# columns]) with the count ``_n``; the functions below then compute row
# counts, means, extremes and exact percentiles of the group from those
# counts in one further aggregation. A query thus scans and shuffles its
# input once, and the final task of a group sees each distinct value once
# (per carried column value), never the group's rows.

def value_counts(df: DataFrame, keys, value: str, carry=()) -> DataFrame:
    """One row per (keys, value, carry) with ``_n`` = number of rows; map-side combined."""
    return df.groupBy(*keys, value, *carry).agg(F.count(F.lit(1)).alias("_n"))


def w_rows() -> Column:
    """Number of rows of the group."""
    return F.sum("_n")


def w_count_if(cond) -> Column:
    """Number of rows of the group meeting ``cond`` (a condition on the value or keys)."""
    return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")


def w_percentiles(value: str, fractions) -> Column:
    """Exact interpolated percentiles of the non-null values, weighted by their counts."""
    return F.percentile(F.col(value), [float(f) for f in fractions], F.col("_n"))


def w_median(value: str) -> Column:
    """Exact interpolated median of the non-null values."""
    return F.percentile(F.col(value), 0.5, F.col("_n"))


def w_mean(value: str) -> Column:
    """Mean of the non-null values; null when there is none."""
    v = F.col(value)
    return F.try_divide(F.sum(v * F.col("_n")), F.sum(F.when(v.isNotNull(), F.col("_n"))).cast("double"))
