"""A hedonic price model: per-GPU on-demand price against hardware, reliability and location.

Heterogeneous offers become comparable through their residual: the actual
per-GPU price minus the price the model expects for that hardware, so a
negative residual marks an offer cheap for what it provides. The model is a
Spark ML pipeline (imputation, one-hot location and size, linear
regression solved from distributed normal equations); nothing is collected.
Rows with missing features are imputed, never dropped; only rows without a
price are left out of the fit (they are still scored).
"""

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.functions.stats import no_nan
from offerscope.runtime import ensure_checkpoint_dir

NUMERIC_FEATURES = [
    "cores_per_gpu", "ram_gb_per_gpu", "cpu_ghz", "disk_space", "disk_bw", "inet_up", "inet_down",
    "reliability2", "pci_gen", "pcie_bw",
]


def country_of(geolocation="geolocation"):
    """Country code from free-text location: the two letters after the last comma, upper case.

    Anything else (no comma, a long place name, punctuation only) is UNKNOWN.
    """
    g = F.col(geolocation)
    last = F.element_at(F.split(g, ","), -1)
    code = F.upper(F.regexp_replace(last, r"[^A-Za-z]", ""))
    return F.when(g.contains(",") & (F.length(code) == 2), code).otherwise(F.lit("UNKNOWN"))


def model_features(clean: DataFrame) -> DataFrame:
    """Clean ask rows with the model's feature columns and the label ``price_per_gpu``."""
    asks = clean.where(F.col("side") == "ask")
    g = F.col("num_gpus").cast("double")
    return asks.select(
        "machine_id", "num_gpus", "ts", "price_per_gpu",
        F.try_divide(F.col("cpu_cores"), g).alias("cores_per_gpu"),
        F.try_divide(F.col("cpu_ram").cast("double") / F.lit(1024.0), g).alias("ram_gb_per_gpu"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES[2:]],
        country_of().alias("country"),
        F.col("num_gpus").cast("string").alias("size"),
    )


def price_model_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Imputer -> indexers -> one-hot -> assembler -> linear regression."""
    imputed = [f"{c}_f" for c in NUMERIC_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=["country", "size"], outputCols=["country_i", "size_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["country_i", "size_i"], outputCols=["country_v", "size_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + ["country_v", "size_v"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="price_per_gpu", predictionCol="fitted",
                         regParam=reg_param, elasticNetParam=0.0),
    ])


def fit_price_model(features: DataFrame, reg_param: float = 0.01):
    """Fit the pipeline on rows with a price."""
    return price_model_pipeline(reg_param).fit(features.where(F.col("price_per_gpu").isNotNull()))


def hardware_price_model(clean: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Per ask listing: observations, mean per-GPU price, mean fitted price and mean residual.

    ``residual_pct`` = mean residual / mean fitted * 100; negative means the
    listing is cheaper than its hardware and location predict.
    """
    # The pipeline passes over its input once per stage; materialise the
    # features once (a reliable checkpoint) instead of re-cleaning each time.
    ensure_checkpoint_dir(clean.sparkSession)
    features = model_features(clean).checkpoint()
    if features.where(F.col("price_per_gpu").isNotNull()).isEmpty():
        # Nothing to fit: every listing gets no fitted price.
        scored = features.withColumns({"fitted": F.lit(None).cast("double"), "residual": F.lit(None).cast("double")})
    else:
        model = fit_price_model(features, reg_param)
        scored = model.transform(features).withColumn("residual", F.col("price_per_gpu") - F.col("fitted"))
    per = scored.groupBy("machine_id", "num_gpus").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("price_per_gpu").alias("mean_price_per_gpu"),
        F.avg("fitted").alias("mean_fitted"),
        F.avg("residual").alias("mean_residual"),
        F.max("country").alias("country"),
    )
    return per.withColumn("residual_pct", F.try_divide(F.col("mean_residual"), F.col("mean_fitted")) * F.lit(100.0))


# Prices for newly listed machines ---------------------------------------------

QUOTE_MEASURES = ["cpu_cores", "cpu_ram", "disk_space", "disk_bw", "inet_up", "inet_down", "pcie_bw"]


def quote_features(quotes: DataFrame, folds: int) -> DataFrame:
    """Quotes with ``price_per_gpu``, its logarithm as ``label``, the numeric features and a ``fold`` per machine.

    Sizes and speeds act by factors, so they count as logarithms. Missing
    values take the column's median, a missing location or size is a category.
    """
    n = F.when(F.col("num_gpus") > 0, F.col("num_gpus").cast("double"))
    log = lambda c: F.when(no_nan(c) > 0, F.ln(c))
    per_gpu = {"cpu_cores", "cpu_ram"}
    measures = {f"{c}_x": log(F.col(c).cast("double") / (F.coalesce(n, F.lit(1.0)) if c in per_gpu else F.lit(1.0))) for c in QUOTE_MEASURES}
    measures |= {f"{c}_x": no_nan(F.col(c).cast("double")) for c in ("cpu_ghz", "reliability2", "pci_gen")}
    price = F.when(no_nan("dph_total") > 0, F.col("dph_total")) / n
    rows = quotes.select(
        "quote_id", price.alias("price_per_gpu"), F.ln(price).alias("label"),
        F.coalesce("geolocation", F.lit("unknown")).alias("place"), F.coalesce(n.cast("string"), F.lit("unknown")).alias("size"),
        # A quote without a machine is a machine of its own.
        F.pmod(F.xxhash64("machine_id", F.when(F.col("machine_id").isNull(), F.col("quote_id"))), F.lit(folds)).alias("fold"),
        *[c.alias(name) for name, c in measures.items()])
    medians = rows.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in measures]).first().asDict()
    return rows.fillna({c: m if m is not None else 0.0 for c, m in medians.items()})


def new_machine_price_guide(quotes: DataFrame, folds: int = 5, reg_param: float = 0.001, default: float = 1.0) -> DataFrame:
    """Per quote its per-GPU price and the one to expect for its hardware, size, reliability and location.

    A linear model of the log price is fitted once per fold of machines, on
    the other folds only: no machine's own prices shape its suggestions, which
    stay within the range of the prices learned from. Without any other
    priced machine the suggestion is ``default``.
    """
    ensure_checkpoint_dir(quotes.sparkSession)
    rows = quote_features(quotes, folds).checkpoint()  # read once per fold
    numbers = [c for c in rows.columns if c.endswith("_x")]
    prepared = Pipeline(stages=[
        StringIndexer(inputCols=["place", "size"], outputCols=["place_i", "size_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["place_i", "size_i"], outputCols=["place_v", "size_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*numbers, "place_v", "size_v"], outputCol="features"),
    ]).fit(rows).transform(rows)
    parts = []
    for fold in range(folds):
        own, others = prepared.where(F.col("fold") == fold), prepared.where((F.col("fold") != fold) & F.col("label").isNotNull())
        low, high = others.agg(F.min("label"), F.max("label")).first()
        if low is None:
            expected = F.lit(default)
        else:
            own = LinearRegression(predictionCol="fitted", regParam=reg_param).fit(others).transform(own)
            expected = F.exp(F.least(F.greatest("fitted", F.lit(low)), F.lit(high)))
        parts.append(own.select("quote_id", "price_per_gpu", expected.alias("suggested_per_gpu")))
    return reduce(DataFrame.unionByName, parts)
