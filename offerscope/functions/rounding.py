"""Fixed-decimal rounding and text formatting of measures.

The collector writes each rounded measure with a fixed number of decimals,
rounding half away from zero on the exact binary value of the double, so
1.005 becomes 1.00 and 0.125 becomes 0.13 at two decimals. Spark's ``round``
rounds the shortest decimal text instead (1.005 -> 1.01) and ``format_number``
rounds half to even (0.125 -> 0.12); each is right on a different subset, so
the expression below picks the right one per value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerscope.schema import DECIMALS


def _as_col(c):
    return F.col(c) if isinstance(c, str) else c


def to_fixed(c, decimals: int) -> Column:
    """Round a double to ``decimals`` places, half away from zero on its exact value.

    A value is an exact tie when ``|x| * 2**(decimals + 1)`` is an odd integer;
    ties and values below one unit of the last place go through ``round``,
    everything else through ``format_number`` (exact, half-even, never a tie
    here). Nulls and NaN become null.
    """
    x = _as_col(c)
    scale = float(2 ** (decimals + 1))
    tie = (F.abs(x) * F.lit(scale)) % F.lit(2.0) == F.lit(1.0)
    tiny = F.abs(x) < F.lit(10.0 ** -decimals)
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    formatted = F.call_function("format_number", x, F.lit(pattern)).cast("double")
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double"))
        .when(tie | tiny, F.round(x, decimals))
        .otherwise(formatted)
    )


def round_measures(df, decimals=None):
    """Round every measure column present in ``df`` to its fixed decimals."""
    decimals = DECIMALS if decimals is None else decimals
    present = {k: v for k, v in decimals.items() if k in df.columns}
    return df.withColumns({k: to_fixed(k, d) for k, d in present.items()})


def fixed_text(c, decimals: int) -> Column:
    """Text of a number with exactly ``decimals`` places, trailing zeros kept."""
    return _as_col(c).cast(f"decimal(38,{decimals})").cast("string")


def shortest_text(c) -> Column:
    """Text of a double in its shortest form: ``32`` rather than ``32.0``."""
    x = _as_col(c)
    number = x.cast("decimal(38,0)")
    return F.when(number.cast("double") == x, number.cast("string")).otherwise(x.cast("string"))
