"""Landed marketplace responses: classification, flattening, search, cheapest cut, projection.

A landed row is one delivery of one request (``request_id``, ``side``,
``fetched_at``, ``landed_at``, ``body``). A good body is a JSON object
``{"offers": [...]}``; each element becomes one offer row whose ``seq`` is
its 0-based position. The collector's search (model, disk, duration,
rentable, verified, reliability, resource type) and its cheapest-512 order
are applied here to an unfiltered catalogue, then the fields are projected
and rounded exactly as the collector writes them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.functions.naming import utc_date
from offerscope.functions.rounding import round_measures
from offerscope.schema import (
    CATALOGUE_FIELDS, OFFER_COLUMNS, OFFER_FIELDS, REQUEST_LIMIT, RESPONSE_OFFER_SCHEMA,
    SEARCH_DEFAULTS,
)

OFFER_VALUE_COLUMNS = OFFER_COLUMNS[1:]
INGESTED_COLUMNS = ["request_id", "side", "timestamp", "date", "seq"] + OFFER_VALUE_COLUMNS


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One landing row per request, with ``deliveries`` = how often it was delivered.

    Repeated deliveries are identical rows, so any copy's fields stand for all.
    """
    return responses.groupBy("request_id").agg(
        F.any_value("side").alias("side"),
        F.any_value("fetched_at").alias("fetched_at"),
        F.any_value("landed_at").alias("landed_at"),
        F.any_value("body").alias("body"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def _bodies(element: str) -> Column:
    """The body as the only element of a JSON array of objects, its offers read as ``element``.

    Text after the object makes the array invalid, so that it is null. Offers
    are null where one of them isn't an ``element``, or where there are none.
    """
    return F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<struct<offers: array<{element}>>>")


def _one_object(bodies: str) -> Column:
    """Whether the whole body is one JSON object: a successful request, even without offers."""
    return F.coalesce((F.size(bodies) == 1) & F.get(bodies, 0).isNotNull(), F.lit(False))


def _offers(bodies: str, otherwise) -> Column:
    """The offers of a body read once; ``otherwise`` makes them of the elements' texts where one isn't an object."""
    return F.coalesce(F.get(bodies, 0)["offers"], otherwise(F.get(_bodies("string"), 0)["offers"]))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Per delivery: ``outcome`` failed / empty / ok and ``offers`` (0 unless ok); body dropped."""
    read = responses.withColumn("_bodies", _bodies("struct<id: string>"))
    offers = _offers("_bodies", lambda texts: F.transform(texts, lambda t: F.struct(t.alias("id"))))
    counted = read.withColumn("_n", F.when(_one_object("_bodies"), F.coalesce(F.size(offers), F.lit(0))))
    return counted.select(
        "request_id", "side", "fetched_at", "landed_at",
        F.when(F.col("_n").isNull(), F.lit("failed")).when(F.col("_n") <= 0, F.lit("empty")).otherwise(F.lit("ok")).alias("outcome"),
        F.greatest(F.coalesce("_n", F.lit(0)), F.lit(0)).alias("offers"),
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One row per offer element: request fields, ``seq`` and every offer and catalogue field.

    A body is parsed once. Only where an element isn't an object are the
    elements parsed one by one, so that it gives a row of nulls and the others
    keep their values. A field of the wrong type (such as ``"dph_total": "n/a"``)
    becomes null, unknown keys are dropped, missing keys are null, and a stray
    ``timestamp`` key is not part of the schema. Whole numbers may be written
    with decimals (``32607.0``). Bodies that are null, not one object, or
    without an offers array give no rows.
    """
    element = RESPONSE_OFFER_SCHEMA.simpleString()
    read = responses.select("request_id", "side", "fetched_at", "body", _bodies(element).alias("_bodies"))
    offers = _offers("_bodies", lambda texts: F.transform(texts, lambda t: F.from_json(t, RESPONSE_OFFER_SCHEMA)))
    # An outer explode: for an inner one Spark infers a filter that parses the body again.
    exploded = read.select("request_id", "side", "fetched_at", F.posexplode_outer(F.when(_one_object("_bodies"), offers)).alias("seq", "_o"))

    def value(name: str, kind: str) -> Column:
        field = F.col("_o").getField(name)
        return F.when(field == F.floor(field), field.cast(kind)) if kind in ("bigint", "int") else field

    return exploded.where("seq IS NOT NULL").select(
        "request_id", "side", "fetched_at", F.col("seq").cast("int").alias("seq"),
        *[value(name, kind.simpleString()).alias(name) for name, kind in OFFER_FIELDS[1:] + CATALOGUE_FIELDS],
    )


def search_tests(criteria=None) -> dict:
    """Name -> predicate of each search criterion; a null or missing value fails (is not true)."""
    c = dict(SEARCH_DEFAULTS if criteria is None else criteria)
    return {
        "gpu_name": F.col("gpu_name").isin(list(c["gpu_name"])),
        "disk_space": F.col("disk_space") >= F.lit(float(c["disk_space"])),
        "duration": F.col("duration") >= F.lit(float(c["duration"])),
        "rentable": F.col("rentable") == F.lit(bool(c["rentable"])),
        "verified": F.col("verified") == F.lit(bool(c["verified"])),
        "reliability2": F.col("reliability2") >= F.lit(float(c["reliability2"])),
        "resource_type": F.col("resource_type") == F.lit(c["resource_type"]),
    }


def search_offers(offers: DataFrame, criteria=None) -> DataFrame:
    """Offers passing every search criterion (a conjunction; null fails)."""
    cond = None
    for test in search_tests(criteria).values():
        t = F.coalesce(test, F.lit(False))
        cond = t if cond is None else cond & t
    return offers.where(cond)


def cheapest_offers(offers: DataFrame, k: int = REQUEST_LIMIT, request_keys=("request_id",)) -> DataFrame:
    """Per request, the ``k`` offers first by price, then flops (ascending, nulls last), then ``seq``.

    Repeated deliveries of a request are collapsed on (request, seq) first,
    with a map-side-combined aggregate, so copies never reach the ranking
    window together; Spark then limits each request's group before the
    window's exchange.
    """
    single = offers.dropDuplicates([*request_keys, "seq"])
    w = Window.partitionBy(*request_keys).orderBy(
        F.col("dph_total").asc_nulls_last(), F.col("total_flops").asc_nulls_last(), F.col("seq").asc()
    )
    return single.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def project_offers(offers: DataFrame) -> DataFrame:
    """History columns: ``timestamp`` is the request start, never a key in the payload."""
    return offers.select(
        "request_id", "side", F.col("fetched_at").alias("timestamp"),
        utc_date("fetched_at").alias("date"), "seq", *OFFER_VALUE_COLUMNS,
    )


def ingest_responses(responses: DataFrame, criteria=None, k: int = REQUEST_LIMIT) -> DataFrame:
    """Landed responses to offer history rows: flatten, search, cheapest ``k``, project, round.

    Parsing and the search are narrow; only offers that passed the search
    are shuffled (a dedupe of repeated deliveries, then the per-request cut).
    """
    passing = search_offers(flatten_responses(responses), criteria)
    return round_measures(project_offers(cheapest_offers(passing, k))).select(*INGESTED_COLUMNS)


def distinct_offers(responses: DataFrame) -> DataFrame:
    """Offer elements of each distinct request (repeated deliveries counted once)."""
    return flatten_responses(responses).dropDuplicates(["request_id", "seq"])
