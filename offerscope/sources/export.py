"""Export of the history as the collector's daily CSV files, in its fixed format and decimals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.functions.rounding import fixed_text, shortest_text
from offerscope.schema import DECIMALS, OFFER_COLUMNS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
SHORTEST = ("cpu_cores", "pci_gen")


def _field_text(name: str) -> Column:
    c = F.col(name)
    if name == "timestamp":
        return F.date_format(c, TIMESTAMP_FORMAT)
    if name in DECIMALS:
        return fixed_text(c, DECIMALS[name])
    if name in SHORTEST:
        return shortest_text(c)
    return c.cast("string")


def csv_quote(text: Column) -> Column:
    """Quote a field containing a comma, quote or line break, doubling inner quotes."""
    needs = text.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def formatted_fields(history: DataFrame) -> DataFrame:
    """The 19 CSV fields as text (null stays null), beside the line key, date and side."""
    return history.select(
        "source_file", "line_no", "date", "side", *[_field_text(c).alias(c) for c in OFFER_COLUMNS]
    )


def csv_lines(formatted: DataFrame) -> DataFrame:
    """``csv_line`` per formatted line: quoted fields joined by commas, nulls as empty fields."""
    fields = [F.coalesce(csv_quote(F.col(c)), F.lit("")) for c in OFFER_COLUMNS]
    return formatted.select("source_file", "line_no", "date", "side", F.concat_ws(",", *fields).alias("csv_line"))


def write_csv_files(formatted: DataFrame, path: str) -> None:
    """Write formatted lines as one folder per UTC date and side of CSV files with one header each.

    The fields are already text, so the CSV writer only quotes: nulls are
    empty fields and numbers keep their fixed decimals. Each partition writes
    a file for every day and side that it holds.
    """
    f = formatted.select("date", "side", *OFFER_COLUMNS)
    (f.write.mode("overwrite").partitionBy("date", "side")
        .option("header", "true").option("quote", '"').option("escape", '"')
        .option("nullValue", "").option("emptyValue", '""')
        # The writer trims values by default; locations keep their spaces.
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def history_csv_lines(history: DataFrame) -> DataFrame:
    """One row per history line with ``csv_line``: its text in the collector's format, no line end."""
    return csv_lines(formatted_fields(history))


def write_history_csv(history: DataFrame, path: str) -> None:
    """Write the history as daily CSV files per side in the collector's format, each day and side in few evenly sized files."""
    write_csv_files(formatted_fields(history.hint("rebalance", "date", "side")), path)
