"""Fixed-decimal rounding: half away from zero on the exact binary value."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from offerscope.functions.rounding import fixed_text, shortest_text, to_fixed

CASES = [(1.005, 2, 1.00), (2.675, 2, 2.67), (0.125, 2, 0.13), (-0.125, 2, -0.13),
         (1234.565, 2, 1234.57), (0.00005, 4, 0.0001)]


def exact(x, d):
    return float(Decimal(x).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("x,d,want", CASES)
def test_known_cases(spark, x, d, want):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(to_fixed("x", d)).first()[0] == want


def test_many_near_ties_match_exact_decimal(spark):
    rnd = random.Random(5)
    vals = []
    for _ in range(3000):
        d = rnd.choice([1, 2, 4])
        vals.append(((rnd.randint(0, 10 ** 6) + 0.5) / 10 ** d) * rnd.choice([1, -1]))
        vals.append(rnd.random() * 10 ** rnd.randint(-4, 4))
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    rows = df.select("x", *[to_fixed("x", d).alias(f"r{d}") for d in (1, 2, 4)]).collect()
    for r in rows:
        for d in (1, 2, 4):
            if r.x is None:
                assert r[f"r{d}"] is None
            else:
                assert r[f"r{d}"] == exact(r.x, d) or (r[f"r{d}"] == 0 and exact(r.x, d) == 0)


def test_text_forms(spark):
    df = spark.createDataFrame([(0.3, 32.0), (0.1234, 12.5), (None, None)], "p double, c double")
    got = df.select(fixed_text("p", 4), shortest_text("c")).collect()
    assert [tuple(r) for r in got] == [("0.3000", "32"), ("0.1234", "12.5"), (None, None)]
