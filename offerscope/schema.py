"""Schemas and fixed constants of the offer data model."""

from pyspark.sql import types as T

# The offer record in the collector's CSV column order, with its Spark types.
OFFER_FIELDS = [
    ("timestamp", T.TimestampType()),
    ("id", T.LongType()),
    ("host_id", T.LongType()),
    ("machine_id", T.LongType()),
    ("dph_total", T.DoubleType()),
    ("min_bid", T.DoubleType()),
    ("num_gpus", T.IntegerType()),
    ("gpu_ram", T.LongType()),
    ("cpu_cores", T.DoubleType()),
    ("cpu_ram", T.LongType()),
    ("cpu_ghz", T.DoubleType()),
    ("disk_space", T.DoubleType()),
    ("disk_bw", T.DoubleType()),
    ("inet_up", T.DoubleType()),
    ("inet_down", T.DoubleType()),
    ("geolocation", T.StringType()),
    ("reliability2", T.DoubleType()),
    ("pci_gen", T.DoubleType()),
    ("pcie_bw", T.DoubleType()),
]
OFFER_COLUMNS = [name for name, _ in OFFER_FIELDS]

OFFER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in OFFER_FIELDS])

# Columns of the typed history table.
HISTORY_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()), *OFFER_SCHEMA.fields,
])
HISTORY_COLUMNS = HISTORY_SCHEMA.names

# Decimal places the collector writes for each rounded measure.
DECIMALS = {
    "dph_total": 4,
    "min_bid": 4,
    "reliability2": 4,
    "cpu_ghz": 2,
    "disk_space": 1,
    "disk_bw": 1,
    "inet_up": 1,
    "inet_down": 1,
    "pcie_bw": 1,
}

# Bundle sizes kept by the cleaning step.
STANDARD_SIZES = (1, 2, 4, 8)

# File-name suffixes that carry the side of a history file.
SIDE_SUFFIXES = {"ask": "-asks.csv", "bid": "-bids.csv"}

# Row cap of one search request, cheapest first.
REQUEST_LIMIT = 512

# Default search of the collector: GPU model, minimum disk, minimum rental
# duration in seconds, rentable, verified, minimum reliability, resource type.
SEARCH_DEFAULTS = {
    "gpu_name": ("RTX 5090",),
    "disk_space": 8.0,
    "duration": 21600.0,
    "rentable": True,
    "verified": True,
    "reliability2": 0.9,
    "resource_type": "gpu",
}

# Fields that exist only in the unfiltered catalogue answer.
CATALOGUE_FIELDS = [
    ("gpu_name", T.StringType()),
    ("duration", T.DoubleType()),
    ("rentable", T.BooleanType()),
    ("verified", T.BooleanType()),
    ("total_flops", T.DoubleType()),
    ("resource_type", T.StringType()),
]

# One element of the response's offers array: the offer record without its
# timestamp, plus the catalogue fields. Unknown keys are dropped by the parser.
# JSON has one kind of number, so whole numbers are read as doubles first.
RESPONSE_OFFER_SCHEMA = T.StructType([
    T.StructField(n, T.DoubleType() if isinstance(t, T.IntegralType) else t, True)
    for n, t in OFFER_FIELDS[1:] + CATALOGUE_FIELDS
])

# Percentile ladders used by the reports.
PRICE_FRACTIONS = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.95)
SPREAD_FRACTIONS = (0.10, 0.25, 0.50, 0.75, 0.90)

# Price bands on the bundle price, dollars per hour.
BAND_CUTS = (0.40, 0.70)

# Reliability tiers for segment statistics.
RELIABILITY_CUTS = (0.95, 0.99)

# Polling interval of the collectors, minutes.
POLL_MINUTES = 5

# Log messages written by the collector processes.
MSG_FETCHED = "Fetched offers"
MSG_EMPTY = "No offers found"
MSG_FAILED = "Scrape failed"
MSG_RETRY = "Retrying request"
MSG_START = "Starting scraper"
MSG_SHUTDOWN = "Shutting down"
