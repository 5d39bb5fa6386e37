"""Helpers that the corpus operators share."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.runtime import run_dir

#: White space that ends a word: space, tab and the four line and page breaks.
SPACES = " \t\n\x0b\x0c\r"
#: Bytes of column data sent to a Python worker at once, so that long texts don't pile up there.
ARROW_BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Settings for texts.

    Bytes bound the memory of Python workers; a row count alone doesn't, as
    texts differ in length. Shuffle files go when a query ends: jobs of several
    steps write what later steps read.
    """
    # Python workers find the package where the driver has it, whatever folder they start in.
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return spark


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A Parquet table of ``folder``."""
    return prepare(spark).read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Later steps then read the same rows even if executors are lost, and the
    work that made them isn't repeated.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: str) -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def columns(batch: pa.RecordBatch, *names: str) -> zip:
    """The batch's rows as tuples of Python values."""
    return zip(*(batch.column(n).to_pylist() for n in names))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
