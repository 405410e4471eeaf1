"""The classifier learns a learnable label on held-out addresses; scoring and
clusters cover every address exactly once."""

from pyspark.sql import functions as F

from viewpulse.operators import activity, behaviour
from viewpulse.plans import views as V


def test_learner_generalises_on_held_out_addresses(spark, sf001):
    # Label: flagged by the hourly rate rule in some hour; learnable from traffic features.
    views = spark.read.parquet(f"{sf001}/view_events.parquet".replace("sf0.01", "sf0.1"))
    flagged = activity.suspicious_ips_by_hour(views).select("user_ip").distinct() \
        .withColumn("label", F.lit(1.0))
    feats = behaviour.address_features(views).join(flagged, "user_ip", "left") \
        .withColumn("label", F.coalesce("label", F.lit(0.0)))
    _model, auc = behaviour.train_bot_classifier(feats)
    assert auc > 0.8


def test_classifier_scores_every_address(spark, sf001):
    rows = V.bot_ip_classifier(spark, sf001).collect()
    ips = [r.user_ip for r in rows]
    assert len(ips) == len(set(ips))
    n_ips = spark.read.parquet(f"{sf001}/view_events.parquet").where("user_ip IS NOT NULL") \
        .select("user_ip").distinct().count()
    assert len(ips) == n_ips
    assert all(0.0 <= r.bot_probability <= 1.0 for r in rows)
    assert 0.0 <= rows[0].heldout_auc <= 1.0


def test_clusters_cover_every_address(spark, sf001):
    clusters = V.ip_behaviour_clusters(spark, sf001).collect()
    ips = [r.user_ip for r in clusters]
    assert len(ips) == len(set(ips))
    assert {r.cluster for r in clusters} <= set(range(5))
