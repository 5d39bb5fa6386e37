"""Job entry points: each takes a session and the folder holding the source tables.

The folder holds ``offer_snapshots``, ``offer_responses`` and
``collector_log`` as Parquet. Every job reads the whole tables; jobs that
own a table write it under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back. Those that
take a ``target`` folder keep their table there instead: a later run adds to
it, a stream resumes from the checkpoint beside it, and a rerun adds nothing.

Price, spread and listing jobs take ``tables``, a folder of tables derived from
the history (``clean``, ``pairs``, ``presence``, ``entities``), as
``daily_table_refresh`` keeps them. They read these in place of the history.
One that is missing is built from ``base`` and stored there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.operators import catalogue, cleaning, collection, listings, logs, matching, planning, prices, renting, spreads
from offerscope.plans import files, models, reports, tables
from offerscope.plans.tables import write_partitioned
from offerscope.runtime import has_data, path_exists, run_dir, task_count
from offerscope.schema import HISTORY_SCHEMA
from offerscope.sources import export, responses as resp, snapshots as snap
from offerscope.streaming import alerts, live
from offerscope.streaming.ingest import run_ingest


def prepare(spark: SparkSession) -> SparkSession:
    """All times are UTC instants; the session renders and floors them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last one counts, as in most JSON parsers
    return spark


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One source table of the folder ``base``."""
    prepare(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _read_back(spark: SparkSession, path: str, written: DataFrame, columns) -> DataFrame:
    """A table this job wrote, read with the schema it was written with (so empty tables read too)."""
    return spark.read.schema(written.schema).parquet(path).select(*columns)


def _snapshots(spark, base):
    return read(spark, base, "offer_snapshots")


def _lines(spark, base):
    return snap.history_lines(_snapshots(spark, base))


def _sided(spark, base):
    return snap.sided_rows(_snapshots(spark, base))


def _kept(spark, tables, name, build, partition_by=("date", "side")):
    """The table ``name`` of the folder ``tables``; if it isn't there yet, it is built and stored."""
    path = f"{tables.rstrip('/')}/{name}"
    if path_exists(spark, f"{path}/_SUCCESS") and has_data(spark, path):
        return spark.read.parquet(path)
    rows = build()
    write_partitioned(rows, path, partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def _clean(spark, base, tables=None):
    """Clean offers: from the history in ``base``, or the stored ones of ``tables``."""
    build = lambda: cleaning.clean_offers(_snapshots(spark, base))
    return _kept(prepare(spark), tables, "clean", build) if tables else build()


def _matched(spark, base, tables, match):
    """Clean offers matched by ``match``, in as many tasks as their rows need; unless stored, they are at most the history's."""
    clean = _clean(spark, base, tables)
    return match(clean, parts=task_count(clean if tables else _snapshots(spark, base)))


def _pairs(spark, base, tables=None):
    """Matched pairs: from clean offers, or the stored ones of ``tables``."""
    build = lambda: _matched(spark, base, tables, matching.match_by_listing)
    if not tables:
        return build()
    return _kept(prepare(spark), tables, "pairs", lambda: build().withColumn("date", F.to_date("ts")), ["date"]).drop("date")


def _presence(spark, base, tables=None):
    """Presence of all listings, from one scan of the history or the stored days of ``tables``."""
    days = _kept(prepare(spark), tables or run_dir(spark, "presence"), "presence",
                 lambda: listings.listing_days(_sided(spark, base)), ["date"])
    return listings.listing_presence(days)


# History loading, validation and storage -------------------------------------

def load_csv_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Typed history with side and UTC date; unsided rows quarantined; stored once per line."""
    rows = _snapshots(spark, base)
    out = (target or run_dir(spark, "history"))
    tables.append_new_keys(snap.unsided_lines(rows), f"{out}/quarantine", snap.LINE_KEY, partition_by=())
    history = snap.load_history(rows)
    tables.append_new_keys(history, f"{out}/history", ["source_file", "line_no"])
    return _read_back(spark, f"{out}/history", history, snap.HISTORY_COLUMNS)


def validate_history(spark: SparkSession, base: str) -> DataFrame:
    """Validity problems of every line; lines with problems also go to a quarantine table."""
    checked = collection.validate_history(_snapshots(spark, base))
    out = run_dir(spark, "validation")
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    stored.where(~F.col("valid")).write.mode("append").parquet(f"{out}/quarantine")
    return stored


def history_file_audit(spark, base):
    return collection.history_file_audit(_snapshots(spark, base))


def export_history_csv(spark: SparkSession, base: str) -> DataFrame:
    """Daily CSV files per date and side in the collector's format; returns each line's text."""
    # Formatted for the files and again for the returned lines: keeping the text between them takes more disk than the history.
    formatted = export.formatted_fields(snap.history_by_file(_snapshots(spark, base)))
    export.write_csv_files(formatted, run_dir(spark, "export") + "/csv")
    return export.csv_lines(formatted)


def compact_closed_days(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the history, then rewrite its closed days into a compacted table of few files."""
    out = (target or run_dir(spark, "compaction"))
    history = snap.load_history(_snapshots(spark, base))
    tables.append_new_keys(history, f"{out}/history", snap.LINE_KEY)
    whole = tables.compact_closed_days(spark, f"{out}/history", f"{out}/compacted", schema=history.schema)
    return whole.select(*snap.HISTORY_COLUMNS)


def clean_offers_table(spark: SparkSession, base: str) -> DataFrame:
    """The clean offer table, written partitioned by date and side."""
    path = run_dir(spark, "clean") + "/offers"
    clean = _clean(spark, base)
    tables.write_partitioned(clean, path)
    return _read_back(spark, path, clean, snap.HISTORY_COLUMNS + ["ts", "price_per_gpu"])


def csv_folder_report(spark: SparkSession, base: str, folder: str | None = None, target: str | None = None) -> DataFrame:
    """Load collector CSV files and summarise their market; bad files and lines are set aside.

    The files are those below ``folder``, or the lines of the ``csv_files``
    table of ``base``. The loaded tables lie in ``target`` (default: a new
    folder), which every other job takes as its ``base``.
    """
    prepare(spark)
    lines = snap.read_csv_lines(spark, folder) if folder else read(spark, base, "csv_files")
    out = target or run_dir(spark, "csv-folder")
    loaded = files.load_lines(lines, out)
    return reports.import_report(_written_clean(spark, out, "csv-report"), loaded)


def changed_csv_history(spark: SparkSession, base: str, folder: str | None = None, target: str | None = None) -> DataFrame:
    """One history of CSV files whose columns were added, dropped or moved over time, aligned by name.

    The files are those below ``folder``, or the lines of the ``csv_archive``
    table of ``base``. The loaded tables lie in ``target`` (default: a new
    folder), with the rejected files and quarantined lines beside them.
    """
    prepare(spark)
    lines = snap.read_csv_lines(spark, folder) if folder else read(spark, base, "csv_archive")
    out = target or run_dir(spark, "csv-archive")
    files.load_lines(lines, out, by_name=True)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/offer_snapshots.parquet").select(*snap.HISTORY_COLUMNS)


def daily_table_refresh(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Bring lasting history, clean and pair tables up to date with each day's files; one row per day."""
    return files.refresh_daily_tables(_snapshots(spark, base), target or run_dir(spark, "daily"), run_dir(spark, "file-days"))


# Batches and polls ------------------------------------------------------------

def batch_sizes(spark, base):
    return collection.batch_sizes(_lines(spark, base))


def volume_profile(spark, base):
    return collection.volume_profile(_lines(spark, base))


def truncated_batches(spark, base):
    return collection.truncated_batches(_lines(spark, base))


def double_poll_minutes(spark, base):
    return collection.double_poll_minutes(_lines(spark, base))


def missed_polls(spark, base):
    return collection.missed_polls(_sided(spark, base))


def side_clock_skew(spark, base):
    return collection.side_clock_skew(_sided(spark, base))


def log_batch_reconciliation(spark, base):
    return collection.log_batch_reconciliation(_lines(spark, base), read(spark, base, "collector_log"))


# Landed responses ---------------------------------------------------------------

def ingest_responses_batch(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """All landed responses to history rows, merged by (request_id, seq) into a dated table."""
    rows = resp.ingest_responses(read(spark, base, "offer_responses"))
    path = (target or run_dir(spark, "ingest")) + "/history"
    tables.append_new_keys(rows, path, ["request_id", "seq"], range_column="timestamp")
    return _read_back(spark, path, rows, resp.INGESTED_COLUMNS)


def dedupe_landed_responses(spark: SparkSession, base: str) -> DataFrame:
    """One landing row per request with its delivery count, written as a table."""
    path = run_dir(spark, "landing") + "/responses"
    resp.dedupe_responses(read(spark, base, "offer_responses")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def response_failures(spark, base):
    return catalogue.response_failures(read(spark, base, "offer_responses"))


def late_response_audit(spark, base):
    return catalogue.late_response_audit(read(spark, base, "offer_responses"))


def filter_rejections(spark, base):
    return catalogue.filter_rejections(read(spark, base, "offer_responses"))


def catalogue_model_mix(spark, base):
    return catalogue.catalogue_model_mix(read(spark, base, "offer_responses"))


def collection_health(spark: SparkSession, base: str) -> DataFrame:
    """One health row per polling interval, written as a table, empty intervals included."""
    path = run_dir(spark, "health") + "/intervals"
    catalogue.collection_health(read(spark, base, "offer_responses")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Inventory ----------------------------------------------------------------------

def bundle_comparison(spark, base, tables=None):
    return prices.bundle_comparison(_clean(spark, base, tables))


def bundle_price_distribution(spark, base, tables=None):
    """Box-plot statistics of the per-GPU price per side and bundle size."""
    return prices.bundle_price_distribution(_clean(spark, base, tables))


def bundle_distribution(spark, base):
    return collection.bundle_distribution(_sided(spark, base))


def entity_cardinality(spark, base):
    return collection.entity_cardinality(_sided(spark, base))


def approx_entity_cardinality(spark, base, tables=None):
    """Estimated distinct offers, machines and hosts; sketches kept in ``tables`` count for the days that they hold."""
    build = lambda: collection.entity_sketches(_sided(spark, base))
    return collection.approx_entity_cardinality(_kept(prepare(spark), tables, "entities", build, ["file_date"]) if tables else build())


def hardware_ranges(spark, base):
    return collection.hardware_ranges(_sided(spark, base))


def host_concentration(spark, base, tables=None):
    return listings.host_concentration(_clean(spark, base, tables))


# Listings -----------------------------------------------------------------------

def listing_presence(spark, base, tables=None):
    return _presence(spark, base, tables)


def churn_summary(spark, base, tables=None):
    return listings.churn_summary(_presence(spark, base, tables))


def high_availability(spark, base, tables=None):
    kept = listings.high_availability(_lines(spark, base), _presence(spark, base, tables))
    return kept.select("source_file", "line_no", "side", "collector", "machine_id", "num_gpus",
                       "timestamp", "dph_total")


def id_stability(spark, base):
    return listings.id_stability(_sided(spark, base))


def listing_lifetimes(spark, base, tables=None):
    return listings.listing_lifetimes(_clean(spark, base, tables))


def host_lifetimes(spark, base, tables=None):
    return listings.host_lifetimes(_clean(spark, base, tables))


def offer_id_timeline(spark, base, tables=None):
    return listings.offer_id_timeline(_clean(spark, base, tables))


def listing_sessions(spark, base):
    return listings.listing_sessions(_sided(spark, base))


def price_movers(spark, base, tables=None):
    return listings.price_movers(_clean(spark, base, tables))


def listing_state_upsert(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge the clean offers into a listing state table."""
    out = (target or run_dir(spark, "listing-state"))
    return tables.upsert_listing_state(spark, _clean(spark, base), f"{out}/ledger", f"{out}/state")


def listing_price_scd2(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge the clean offers into a versioned price table."""
    out = (target or run_dir(spark, "price-versions"))
    return tables.merge_price_versions(spark, _clean(spark, base), f"{out}/ledger", f"{out}/versions")


# Prices -------------------------------------------------------------------------

def price_percentiles(spark, base, tables=None):
    return prices.price_percentiles(_clean(spark, base, tables))


def approx_price_percentiles(spark, base, tables=None):
    return prices.approx_price_percentiles(_clean(spark, base, tables))


def ask_supply(spark, base, tables=None):
    return prices.ask_supply(_clean(spark, base, tables))


def unit_price_series(spark, base, tables=None):
    # Stored offers show the listed sizes at no cost; otherwise the raw rows do, without cleaning them twice.
    return prices.unit_price_series(_clean(spark, base, tables), None if tables else _sided(spark, base))


def percentile_ladder(spark, base, tables=None):
    return prices.percentile_ladder(_clean(spark, base, tables))


def price_range(spark, base):
    # Copies of a line are identical, so the size filter can go before the line dedupe and reach the scan.
    return prices.price_range(snap.history_lines(_snapshots(spark, base).where(F.col("num_gpus") == 1)))


def with_price_band(spark, base, tables=None):
    return prices.with_price_band(_clean(spark, base, tables)).select(
        "source_file", "line_no", "side", "ts", "num_gpus", "dph_total", "band"
    )


def band_share_series(spark, base, tables=None):
    return prices.band_share_series(_clean(spark, base, tables))


def daily_price_summary(spark, base, tables=None):
    return prices.daily_price_summary(_clean(spark, base, tables))


def segment_prices_location(spark, base, tables=None):
    return prices.segment_prices_location(_clean(spark, base, tables))


def segment_prices_reliability(spark, base, tables=None):
    return prices.segment_prices_reliability(_clean(spark, base, tables))


def market_depth(spark, base, tables=None):
    return prices.market_depth(_clean(spark, base, tables))


def market_price_index(spark, base, tables=None):
    return prices.market_price_index(_clean(spark, base, tables))


def undominated_offers(spark, base, tables=None):
    return renting.undominated_offers(_clean(spark, base, tables))


def rental_rate_by_price(spark, base, tables=None):
    return renting.rental_rate_by_price(_clean(spark, base, tables))


def market_utilization(spark, base, tables=None):
    return renting.market_utilization(_clean(spark, base, tables))


def cluster_cost_series(spark, base, tables=None):
    return planning.cluster_cost_series(_clean(spark, base, tables))


def job_cost_backtest(spark, base, tables=None):
    return planning.job_cost_backtest(_clean(spark, base, tables))


def spot_bid_guide(spark, base, tables=None):
    return planning.spot_bid_guide(_clean(spark, base, tables))


def quote_market_rank(spark, base, tables=None):
    return renting.quote_market_rank(_clean(spark, base, tables), read(spark, base, "machine_quotes"))


def bundle_sizes(spark, base, tables=None):
    """Bundle sizes that the ask side lists."""
    return cleaning.bundle_sizes(_clean(spark, base, tables))


def spot_bid_backtest(spark, base):
    return renting.spot_bid_backtest(_sided(spark, base))


# Matched pairs --------------------------------------------------------------------

def matched_pairs_table(spark: SparkSession, base: str) -> DataFrame:
    """The 1-GPU matched pairs, written partitioned by the UTC date of ``ts``."""
    path = run_dir(spark, "pairs") + "/pairs"
    pairs = _pairs(spark, base)
    dated = pairs.withColumn("date", F.to_date("ts"))
    tables.write_partitioned(dated, path, ["date"])
    return _read_back(spark, path, dated, pairs.columns)


def match_by_offer_id(spark, base, tables=None):
    return matching.match_by_offer_id(_clean(spark, base, tables))


def with_premium(spark, base, tables=None):
    return matching.with_premium(_pairs(spark, base, tables)).select("ts", "machine_id", "premium", "premium_pct")


def with_spread_regime(spark, base, tables=None):
    return matching.with_spread_regime(_pairs(spark, base, tables)).select("ts", "machine_id", "spread", "regime")


def spread_percentiles(spark, base, tables=None):
    return spreads.spread_percentiles(_pairs(spark, base, tables))


def match_coverage(spark, base, tables=None):
    return spreads.match_coverage(_pairs(spark, base, tables))


def spread_summary(spark, base, tables=None):
    return spreads.spread_summary(_pairs(spark, base, tables))


def premium_pct_series(spark, base, tables=None):
    return spreads.premium_pct_series(_pairs(spark, base, tables))


def negative_spread_listings(spark, base, tables=None):
    return spreads.negative_spread_listings(_pairs(spark, base, tables))


def hourly_spread_profile(spark, base, tables=None):
    return spreads.hourly_spread_profile(_pairs(spark, base, tables))


def high_availability_spread(spark, base, tables=None):
    return spreads.high_availability_spread(_pairs(spark, base, tables), _presence(spark, base, tables))


def spread_by_location(spark, base, tables=None):
    return spreads.spread_by_location(_pairs(spark, base, tables))


def spread_by_reliability(spark, base, tables=None):
    return spreads.spread_by_reliability(_pairs(spark, base, tables))


def spread_by_bundle_size(spark, base, tables=None):
    return spreads.spread_by_bundle_size(_matched(spark, base, tables, matching.match_listings))


# Collector logs -------------------------------------------------------------------

def collector_error_summary(spark, base):
    return logs.collector_error_summary(read(spark, base, "collector_log"))


def process_runs(spark, base):
    return logs.process_runs(read(spark, base, "collector_log"))


def heartbeat_intervals(spark, base):
    return logs.heartbeat_intervals(read(spark, base, "collector_log"))


# Reports and models ---------------------------------------------------------------

def _written_clean(spark, base, name):
    """The clean table written once under the work folder and read back.

    A report runs several analyses over the same clean rows; reading a
    written table is cheaper than repeating the cleaning exchange per branch,
    and it cuts the lineage if executors are lost.
    """
    path = run_dir(spark, name) + "/clean"
    clean = _clean(spark, base)
    clean.write.mode("overwrite").parquet(path)
    return _read_back(spark, path, clean, clean.columns)


def market_summary_report(spark, base):
    return reports.market_summary_report(_written_clean(spark, base, "summary-report"))


def market_time_series_report(spark, base):
    return reports.market_time_series_report(_written_clean(spark, base, "series-report"))


def hardware_price_model(spark, base, tables=None):
    return models.hardware_price_model(_clean(spark, base, tables))


def new_machine_price_guide(spark, base):
    return models.new_machine_price_guide(read(spark, base, "machine_quotes"))


# Streaming ----------------------------------------------------------------------

def _empty(spark, columns_ddl):
    return spark.createDataFrame([], columns_ddl)


INGESTED_DDL = (
    "request_id bigint, side string, timestamp timestamp, date date, seq int, id bigint, host_id bigint, "
    "machine_id bigint, dph_total double, min_bid double, num_gpus int, gpu_ram bigint, cpu_cores double, "
    "cpu_ram bigint, cpu_ghz double, disk_space double, disk_bw double, inet_up double, inet_down double, "
    "geolocation string, reliability2 double, pci_gen double, pcie_bw double"
)
LIVE_DDL = {
    "live_price_percentiles": "side string, ts timestamp, p1 double, p5 double, p10 double, p25 double, "
                              "p50 double, p75 double, p95 double",
    "live_supply": "ts timestamp, offers bigint",
    "live_spread_percentiles": "ts timestamp, p10 double, p25 double, p50 double, p75 double, p90 double",
}


def ingest_responses_stream(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Stream the landed responses into a dated history until caught up; returns the history."""
    out = (target or run_dir(spark, "ingest-stream"))
    run_ingest(spark, f"{base.rstrip('/')}/offer_responses.parquet", f"{out}/history", f"{out}/checkpoint")
    if not has_data(spark, f"{out}/history"):
        return _empty(spark, INGESTED_DDL)
    return spark.read.parquet(f"{out}/history").select(*resp.INGESTED_COLUMNS)


def _live(spark: SparkSession, base: str, name: str, target: str | None) -> DataFrame:
    out = target or run_dir(spark, name.replace("_", "-"))
    history, view = f"{out}/history", f"{out}/view"
    run_ingest(spark, f"{base.rstrip('/')}/offer_responses.parquet", history, f"{out}/checkpoint",
               on_batch=live.view_refresher(spark, history, {name: view}))
    columns = [c.split()[0] for c in LIVE_DDL[name].split(", ")]
    if not has_data(spark, view):
        return _empty(spark, LIVE_DDL[name])
    return live.read_view(spark, view, columns)


def live_price_percentiles(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """1-GPU price percentiles per side and minute, maintained from the landing stream."""
    return _live(spark, base, "live_price_percentiles", target)


def live_supply(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """1-GPU ask offers per minute, maintained from the landing stream."""
    return _live(spark, base, "live_supply", target)


def live_spread_percentiles(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Matched spread percentiles per minute, maintained from the landing stream."""
    return _live(spark, base, "live_spread_percentiles", target)


def new_low_alerts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Offers priced below all earlier prices of their listing, maintained from the landing stream."""
    out = target or run_dir(prepare(spark), "new-low-alerts")
    history, lows = f"{out}/history", f"{out}/lows"
    run_ingest(spark, f"{base.rstrip('/')}/offer_responses.parquet", history, f"{out}/checkpoint",
               on_batch=alerts.low_refresher(spark, history, lows))
    if not has_data(spark, lows):
        return _empty(spark, "side string, machine_id bigint, num_gpus int, ts timestamp, id bigint, dph_total double, previous_low double")
    return alerts.alerts_of(spark.read.parquet(lows))
