"""Incremental ingest of landed responses into the offer history with Structured Streaming.

The landing folder is read as a file stream in landing order. Each
micro-batch runs the same batch transformation as ``ingest_responses``
(search, cheapest cut, projection, rounding) and appends only offers whose
(request_id, seq) the history does not hold yet, so a delivery repeated in a
later micro-batch, or a micro-batch replayed after a restart, adds nothing.
No watermark is used: responses landing hours late are still added, and a
failed or empty response simply yields no rows without holding back others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from offerscope.plans.tables import append_new_keys
from offerscope.runtime import ensure_checkpoint_dir, is_file
from offerscope.sources.responses import ingest_responses

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

HISTORY_KEY = ["request_id", "seq"]


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed response rows from a Parquet landing folder (or one file in a folder)."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def start_ingest(spark: SparkSession, landing_path: str, history_path: str, checkpoint_path: str,
                 trigger: str = "availableNow", on_batch=None, max_files_per_trigger: int | None = None):
    """Start the ingest stream; ``trigger`` is 'availableNow' or a processing interval like '5 minutes'.

    ``on_batch(rows, batch_id)``, when given, runs after each micro-batch is
    stored, with the rows that micro-batch produced (for maintained views).
    Progress is tracked in ``checkpoint_path``; a restart resumes after the
    last committed micro-batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ingest_responses(batch)
        if on_batch is not None:
            ensure_checkpoint_dir(spark)
            rows = rows.checkpoint()  # the history and every view read them
        # Copies of a delivery share their request time: only existing rows in
        # the micro-batch's time range can hold its keys.
        append_new_keys(rows, history_path, HISTORY_KEY, range_column="timestamp")
        if on_batch is not None:
            on_batch(rows, batch_id)

    writer = landing_stream(spark, landing_path, max_files_per_trigger).writeStream.foreachBatch(handle)
    writer = writer.option("checkpointLocation", checkpoint_path)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_ingest(spark: SparkSession, landing_path: str, history_path: str, checkpoint_path: str,
               on_batch=None, max_files_per_trigger: int | None = None) -> None:
    """Ingest everything landed so far, then stop (an ``availableNow`` run)."""
    q = start_ingest(spark, landing_path, history_path, checkpoint_path, "availableNow", on_batch,
                     max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
