"""Per-address traffic features, a bot classifier learnt from the blocklist, and
behaviour clusters.

Features come from one aggregate per address (map-side partial, so a crawler
costs nothing extra). Training and scoring use Spark ML, which runs
distributed over the address rows; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions import epoch_second
from viewpulse.operators.blocklist import blocked_keys, KEY
from viewpulse.workspace import stored

FEATURES = ("log_views", "log_span", "log_rate", "log_peak", "log_burst", "item_spread",
            "device_count", "share_ios", "share_android", "share_other", "null_item_share")


def _distinct_items_and_devices(views: DataFrame) -> DataFrame:
    """Estimated numbers of different items and devices per address that has any.

    An address's sketches take far more room than most addresses' items. So the
    different values are gathered by address first, and a window makes the sketches
    of one address at a time, where an aggregate would hold those of all.
    """
    devices = F.when(F.col("device_id") != "NULL", F.col("device_id")).alias("device_id")
    known = views.where(F.col("user_ip").isNotNull())
    values = (known.where(F.col("item_id").isNotNull()).select("user_ip", "item_id").distinct()
              .unionByName(known.select("user_ip", devices).where(F.col("device_id").isNotNull()).distinct(), allowMissingColumns=True))
    address = Window.partitionBy("user_ip")
    return (values.select("user_ip", F.approx_count_distinct("item_id", 0.02).over(address).alias("items"),
                          F.approx_count_distinct("device_id", 0.02).over(address).alias("device_count"))
            .groupBy("user_ip").agg(F.max("items").alias("items"), F.max("device_count").alias("device_count")))


def address_features(views: DataFrame) -> DataFrame:
    """One row per non-null address with traffic features.

    rate is views with an item per second of span (span at least one second),
    peak the most views in one second, burst the views per second the address
    was active in, item_spread the distinct items per view, and the shares the
    device-type mix. Burst features come from a per-(address, second) count,
    rolled up per address, so no address's rows are gathered in one place.
    """
    sec = epoch_second("ts")
    per_second = (views.where(F.col("user_ip").isNotNull() & F.col("ts").isNotNull())
                  .groupBy("user_ip", sec.alias("sec")).agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("user_ip")
                  .agg(F.max("n").alias("peak"), (F.sum("n") / F.count(F.lit(1))).alias("burst")))
    dt = F.lower(F.trim(F.col("device_type")))
    agg = (views.where(F.col("user_ip").isNotNull())
           .groupBy("user_ip")
           .agg(F.count(F.lit(1)).alias("views"),
                F.count("item_id").alias("item_views"),
                (F.max(sec) - F.min(sec)).alias("span"),
                F.count_if(dt == "mobile:ios").alias("ios"),
                F.count_if(dt == "mobile:android").alias("android")))
    span = F.greatest(F.coalesce(F.col("span"), F.lit(0)), F.lit(1)).cast("double")
    agg = agg.join(per_second, "user_ip", "left").join(_distinct_items_and_devices(views), "user_ip", "left")
    return agg.select(
        "user_ip", "views",
        F.log1p(F.coalesce(F.col("peak"), F.lit(0))).alias("log_peak"),
        F.log1p(F.coalesce(F.col("burst"), F.lit(0.0))).alias("log_burst"),
        F.log1p("views").alias("log_views"),
        F.log1p(F.coalesce(F.col("span"), F.lit(0))).alias("log_span"),
        F.log1p(F.col("item_views") / span).alias("log_rate"),
        (F.coalesce("items", F.lit(0)) / F.col("views")).alias("item_spread"),
        F.coalesce("device_count", F.lit(0)).cast("double").alias("device_count"),
        (F.col("ios") / F.col("views")).alias("share_ios"),
        (F.col("android") / F.col("views")).alias("share_android"),
        ((F.col("views") - F.col("ios") - F.col("android")) / F.col("views")).alias("share_other"),
        ((F.col("views") - F.col("item_views")) / F.col("views")).alias("null_item_share"))


def labelled_features(views: DataFrame, puts: DataFrame) -> DataFrame:
    """Address features with label 1.0 for blocklisted addresses (exact text), else 0.0."""
    feats = address_features(views)
    keys = blocked_keys(puts).select(F.col(KEY).alias("user_ip"), F.lit(1.0).alias("label"))
    return feats.join(keys, "user_ip", "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0.0)))


def weighted_by_class(labelled: DataFrame) -> DataFrame:
    """Labelled addresses with a weight ``w``, by which bots and others count the same in all."""
    rate = labelled.agg(F.avg("label").alias("p")).first()["p"] or 0.0
    return labelled.withColumn(
        "w", F.when(F.col("label") == 1.0, F.lit(1.0 - rate)).otherwise(F.lit(max(rate, 1e-6))))


def bot_classifier() -> Pipeline:
    """A weighted logistic regression on standardised address features."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                           maxIter=50, regParam=0.01),
    ])


def train_bot_classifier(labelled: DataFrame, seed: int = 11, holdout: float = 0.3):
    """Fit a class-weighted logistic regression, holding out a share of addresses.

    Returns (model, held-out area under ROC). The split hashes the address, so it
    is the same however the rows are ordered or recomputed. Labelled addresses
    are rare, so each class is weighted by the other's share.
    """
    weighted = weighted_by_class(labelled)
    bucket = F.pmod(F.xxhash64(F.col("user_ip"), F.lit(seed)), F.lit(1000))
    in_test = bucket < F.lit(int(holdout * 1000))
    train, test = weighted.where(~in_test), weighted.where(in_test)
    model = bot_classifier().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return model, auc


def score_addresses(model, features: DataFrame) -> DataFrame:
    """Every address with its bot probability and whether it is blocklisted."""
    return model.transform(features).select("user_ip", "label", bot_probability())


def bot_probability() -> Column:
    """A fitted classifier's chance that the address is a bot."""
    return vector_to_array("probability")[1].alias("bot_probability")


def behaviour_clusters(views: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Addresses grouped by k-means on standardised rate, span, item spread and device mix."""
    feats = stored(address_features(views), "address-features")
    if feats.isEmpty():
        return feats.selectExpr("user_ip", "0 AS cluster", "views", "log_rate AS rate", "log_span AS span_s", "item_spread",
                                "device_count", "share_ios", "share_android", "share_other")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "user_ip", F.col("cluster").cast("int").alias("cluster"), "views",
        F.expm1("log_rate").alias("rate"), F.expm1("log_span").alias("span_s"), "item_spread",
        "device_count", "share_ios", "share_android", "share_other")
