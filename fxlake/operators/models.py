"""Learned summaries of landed trades: a trade-count forecast and a rejection
model.  Both train on the cluster with DataFrame aggregations and Spark MLlib."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.operators.lookups import trim_space
from fxlake.operators.trade_reports import REJECTED_STATUSES, VALID_STATUSES


def hourly_counts(trades: DataFrame, start: str, end: str) -> DataFrame:
    """Trades per UTC hour in ``[start, end)``, with 0 for hours without trades."""
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    counts = (
        trades.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trades"))
    )
    hours = trades.sparkSession.range(1).select(
        F.explode(F.sequence(lo, hi - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    return hours.join(counts, "hour_start", "left").select("hour_start", F.coalesce("trades", F.lit(0)).alias("trades"))


def forecast_hourly_trades(trades: DataFrame, forecast_day: str) -> DataFrame:
    """Forecast of trades per hour of ``forecast_day`` from all trades before it.

    Hourly counts come in request bursts with no steady hour-of-day shape, so the
    forecast is the median hourly count since the first trade: the constant that
    minimises absolute error when hours vary around a common level, and far steadier
    than an earlier count for the same hour."""
    first = trades.where(F.col("timestamp") < F.to_timestamp(F.lit(forecast_day))).agg(F.min(F.to_date("timestamp"))).first()[0]
    history = hourly_counts(trades, (first or datetime.date.fromisoformat(forecast_day)).isoformat(), forecast_day)
    level = history.agg(F.median(F.col("trades").cast("double")).alias("forecast_trades"))
    hours = trades.sparkSession.range(24).select(
        (F.to_timestamp(F.lit(forecast_day)) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour_start")
    )
    return hours.join(level.hint("broadcast"), how="left").select(
        "hour_start", F.greatest(F.col("forecast_trades"), F.lit(0.0)).alias("forecast_trades")
    )


FEATURES = ["broker", "currency_pair", "volume", "region", "hour"]


def rejection_examples(trades: DataFrame) -> DataFrame:
    """Trades with a valid status and a trade time, with the model's categorical
    features (missing values are a category of their own) and the label."""
    return trades.where(F.col("status").isin(VALID_STATUSES) & F.col("timestamp").isNotNull()).select(
        "seq_no",
        "timestamp",
        F.coalesce(trim_space(F.col("broker")), F.lit("(none)")).alias("broker"),
        F.coalesce(F.col("currency_pair"), F.lit("(none)")).alias("currency_pair"),
        F.coalesce(F.col("volume").cast("string"), F.lit("(none)")).alias("volume"),
        F.coalesce(F.col("region"), F.lit("(none)")).alias("region"),
        F.hour("timestamp").cast("string").alias("hour"),
        F.col("status").isin(REJECTED_STATUSES).cast("double").alias("label"),
    )


def rejection_pipeline(features: list[str], reg_param: float = 0.01) -> Pipeline:
    """One-hot categorical features into a logistic regression; with no features
    the model learns the base rate alone."""
    stages = [StringIndexer(inputCol=f, outputCol=f"{f}_idx", handleInvalid="keep") for f in features]
    if features:
        stages.append(OneHotEncoder(inputCols=[f"{f}_idx" for f in features], outputCols=[f"{f}_vec" for f in features]))
        stages.append(VectorAssembler(inputCols=[f"{f}_vec" for f in features], outputCol="features"))
    else:
        stages.append(VectorAssembler(inputCols=["_bias"], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50))
    return Pipeline(stages=stages)


def feature_gains(examples: DataFrame, smoothing: int = 100) -> dict[str, float]:
    """How much better each feature's rejection rates of the earlier three quarters of
    the period predict the latest quarter than the overall rate does, as a gain in log
    likelihood.  Rates of values with few trades are drawn to the overall rate by
    ``smoothing`` trades.  One aggregation finds all gains."""
    cut = examples.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.75).alias("c")).first()["c"]
    if cut is None:
        return {}
    late, rejected = F.unix_micros("timestamp") >= cut, F.col("label") == 1
    values = examples.select(
        late.alias("late"),
        rejected.alias("rejected"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])).alias("v"),
    )
    counts = values.groupBy("v.feature", "v.value").agg(
        F.count_if(~F.col("late")).alias("early"),
        F.count_if(~F.col("late") & F.col("rejected")).alias("early_rejected"),
        F.count_if(F.col("late") & F.col("rejected")).alias("late_rejected"),
        F.count_if(F.col("late") & ~F.col("rejected")).alias("late_accepted"),
    )
    overall = examples.where(~late).agg(F.avg("label").alias("rate")).first()["rate"]
    if not overall or overall == 1:
        return {}
    rate = (F.col("early_rejected") + smoothing * overall) / (F.col("early") + smoothing)
    gain = F.col("late_rejected") * F.log(rate / overall) + F.col("late_accepted") * F.log((1 - rate) / (1 - overall))
    return {r.feature: r.gain for r in counts.groupBy("feature").agg(F.sum(gain).alias("gain")).collect()}


def select_features(examples: DataFrame, min_gain: float = 2.0) -> list[str]:
    """Features whose earlier rejection rates carry over to later trades.  Others add
    noise that lowers ranking quality."""
    gains = feature_gains(examples)
    return [f for f in FEATURES if gains.get(f, 0.0) >= min_gain]


def score_rejections(trades: DataFrame, train_before: str, features: list[str] | None = None) -> DataFrame:
    """Trains on trades before ``train_before`` (selecting features unless given)
    and returns ``seq_no, p_reject`` for the trades from then on."""
    examples = rejection_examples(trades).withColumn("_bias", F.array(F.lit(1.0)))
    examples = examples.withColumn("_bias", array_to_vector(F.col("_bias")))
    cutoff = F.to_timestamp(F.lit(train_before))
    train = examples.where(F.col("timestamp") < cutoff).cache()
    chosen = select_features(train) if features is None else features
    model = rejection_pipeline(chosen).fit(train)
    scored = model.transform(examples.where(F.col("timestamp") >= cutoff))
    return scored.select("seq_no", vector_to_array("probability")[1].alias("p_reject"))
