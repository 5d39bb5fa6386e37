"""The hardware price model predicts held-out per-GPU prices better than a constant."""

from pyspark.sql import functions as F

from offerscope.operators import cleaning
from offerscope.plans import models


def test_held_out_accuracy(spark, data_root):
    clean = cleaning.clean_offers(spark.read.parquet(f"{data_root}/sf0.01/offer_snapshots.parquet"))
    feats = models.model_features(clean).where(F.col("price_per_gpu").isNotNull())
    # Hold out a fifth of the observations (listing and minute), chosen by hash.
    fold = F.pmod(F.xxhash64("machine_id", "num_gpus", "ts"), F.lit(5))
    train, test = feats.where(fold != 0), feats.where(fold == 0)
    model = models.fit_price_model(train)
    mean = train.agg(F.avg("price_per_gpu")).first()[0]
    scored = model.transform(test)
    errs = scored.agg(
        F.avg(F.pow(F.col("price_per_gpu") - F.col("fitted"), 2)).alias("model"),
        F.avg(F.pow(F.col("price_per_gpu") - F.lit(mean), 2)).alias("constant"),
    ).first()
    assert errs.model < errs.constant


def test_every_priced_listing_is_scored(spark, data_root):
    clean = cleaning.clean_offers(spark.read.parquet(f"{data_root}/odd/offer_snapshots.parquet"))
    out = models.hardware_price_model(clean)
    listings = clean.where("side = 'ask'").select("machine_id", "num_gpus").distinct().count()
    assert out.count() == listings
    assert out.where(F.col("mean_fitted").isNull()).count() == 0


def test_country_codes(spark):
    # Made-up location texts in the shapes the collector sees.
    texts = [("Ohio, US ",), (" Ontario,CA",), ('Ontario, "CA"',), ("NA",), ("São Paulo, BR",),
             ("Somewhere with a very long name, Region",), (None,)]
    df = spark.createDataFrame(texts, "geolocation string")
    got = [r[0] for r in df.select(models.country_of()).collect()]
    assert got == ["US", "CA", "CA", "UNKNOWN", "BR", "UNKNOWN", "UNKNOWN"]
