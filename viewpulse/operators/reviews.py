"""People's verdicts on addresses: measuring the bot rate rule by them, and learning whom to review next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.operators.activity import ip_activity, is_bot_rate
from viewpulse.operators.behaviour import address_features, bot_classifier, bot_probability, weighted_by_class
from viewpulse.workspace import stored

MAX_RATES = (0.05, 0.1, 0.2, 0.5, 1.0, 2.0, 5.0)


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Each address's latest ``bot`` or ``human`` verdict; other verdicts do not count."""
    return (reviews.where(F.col("user_ip").isNotNull() & F.col("verdict").isin("bot", "human"))
            .groupBy("user_ip").agg(F.max_by("verdict", F.struct("reviewed_ts", "review_id")).alias("verdict")))


def bot_rule_tuning(views: DataFrame, reviews: DataFrame, max_rates=MAX_RATES) -> DataFrame:
    """Bots and people that the rate rule flags and passes, one row per rate limit.

    Only addresses with a verdict and a view count. Precision and recall are null
    where nothing was flagged or no bot was judged.
    """
    judged = ip_activity(views).join(latest_verdicts(reviews), "user_ip")

    def number(verdict: str, flagged: bool, rate: float):
        hit = F.coalesce(is_bot_rate("number_of_events", "ts_diff", rate), F.lit(False))
        return F.count_if((F.col("verdict") == verdict) & (hit if flagged else ~hit))

    rows = judged.agg(F.array(*[
        F.struct(F.lit(float(r)).alias("max_rate"),
                 number("bot", True, r).alias("bots_flagged"), number("bot", False, r).alias("bots_passed"),
                 number("human", True, r).alias("humans_flagged"), number("human", False, r).alias("humans_passed"))
        for r in max_rates]).alias("rates"))
    return rows.select(F.inline("rates")).select(
        "*", F.expr("try_divide(bots_flagged, bots_flagged + humans_flagged)").alias("precision"),
        F.expr("try_divide(bots_flagged, bots_flagged + bots_passed)").alias("recall"))


def bot_review_queue(views: DataFrame, reviews: DataFrame, as_of) -> DataFrame:
    """Addresses without a verdict at ``as_of``, each with the chance that it is a bot.

    A logistic regression learns from the verdicts given before ``as_of`` how the
    traffic of bots and of people differs; later verdicts are not looked at. Each
    kind weighs the same, however few were judged. Until both kinds have been
    judged, addresses rank by their rate alone.
    """
    features = stored(address_features(views), "address-features")
    known = latest_verdicts(reviews.where(F.col("reviewed_ts") < F.lit(as_of).cast("timestamp")))
    open_cases = features.join(known, "user_ip", "left_anti")
    labelled = features.join(known, "user_ip").withColumn("label", (F.col("verdict") == "bot").cast("double"))
    if labelled.select("label").distinct().count() < 2:
        return open_cases.select("user_ip", (1 - F.exp(-F.col("log_rate"))).alias("score"))
    scored = bot_classifier().fit(weighted_by_class(labelled)).transform(open_cases)
    return scored.select("user_ip", bot_probability().alias("score"))
