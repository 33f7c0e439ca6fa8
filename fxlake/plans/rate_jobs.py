"""FX rate history, lookups and conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.operators import rates
from fxlake.operators.lookups import attach_code_description, attach_currency_fields, attach_exchange_code
from fxlake.plans.common import table, trades_from_archive
from fxlake.session import materialize, new_run_dir
from fxlake.sources import documents
from fxlake.sources.tables import spread_small_input


def rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate history from the stored documents, computed once per job and
    checkpointed: every lookup joins it several times."""
    return materialize(documents.fx_rate_history(spread_small_input(table(spark, data_dir, "rate_docs"))))


def write_rate_history(history: DataFrame, path: str) -> None:
    """Stores the history as Parquet, clustered by base and target so that
    lookups of one pair read few row groups."""
    (
        history.repartitionByRange("base_currency", "target_currency", "rate_date")
        .sortWithinPartitions("base_currency", "target_currency", "rate_date")
        .write.mode("overwrite")
        .parquet(path)
    )


def load_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the rate documents into a stored history table and returns it."""
    path = new_run_dir(spark, "rate_history")
    write_rate_history(rate_history(spark, data_dir), path)
    return spark.read.parquet(path)


def latest_rate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.latest_snapshot(rate_history(spark, data_dir))


def _trades_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades_from_archive(
        spark, data_dir, ["base_currency", "target_currency", "timestamp", "volume", "current_rate"]
    )


def rate_for_pair_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rates.rate_asof(_trades_with_codes(spark, data_dir), rate_history(spark, data_dir), on_missing="null")
    return out.select("seq_no", "snapshot_date", "rate")


def rate_for_pair_exact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rates.rate_on_date(_trades_with_codes(spark, data_dir), rate_history(spark, data_dir), on_missing="null")
    return out.select("seq_no", "rate")


def rate_for_pair_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rates.rate_latest(_trades_with_codes(spark, data_dir), rate_history(spark, data_dir), on_missing="null")
    return out.select("seq_no", "rate")


def rates_for_base(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rates.rates_for_base(_trades_with_codes(spark, data_dir), rate_history(spark, data_dir))
    return out.select("seq_no", F.col("rate_target").alias("target_currency"), "snapshot_date", "rate")


def _same() -> F.Column:
    return F.col("base_currency") == F.col("target_currency")


def convert_volume_float(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rates.rate_asof(_trades_with_codes(spark, data_dir), rate_history(spark, data_dir), on_missing="null")
    return out.select("seq_no", rates.convert_float(F.col("volume"), F.col("rate"), _same()).alias("converted"))


def convert_volume_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = _trades_with_codes(spark, data_dir)
    rates.require_exact_amount(trades, "volume")
    out = rates.rate_asof(trades, rate_history(spark, data_dir), on_missing="null")
    return out.select("seq_no", rates.convert_exact(F.col("volume"), F.col("rate"), _same()).alias("converted"))


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.coverage_gaps(rate_history(spark, data_dir))


def rate_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.revision_audit(documents.fx_rate_candidates(table(spark, data_dir, "rate_docs")))


def rate_path_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.best_paths(rate_history(spark, data_dir))


def stale_rate_check(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    out = rates.rate_asof(_trades_with_codes(spark, data_dir), rate_history(spark, data_dir), rate_name="asof_rate", on_missing="null")
    rel = F.try_divide(F.abs(F.col("current_rate") - F.col("asof_rate").cast("double")), F.col("asof_rate").cast("double"))
    return (
        out.where(F.col("current_rate").isNotNull() & F.col("asof_rate").isNotNull())
        .select("seq_no", "current_rate", "asof_rate", rel.alias("rel_diff"))
        .where(F.col("rel_diff") > threshold)
    )


def enriched_trades(
    trades: DataFrame, history: DataFrame, trade_codes: DataFrame, currencies: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Trades with as-of rate, converted amount, USD rate and notional, code text,
    currency names and resolved exchange code."""
    t = trades.withColumn("_usd", F.lit("USD")).withColumn("exchange_name", F.col("stock_exchange.name"))
    index = rates.SnapshotIndex(history)
    t = rates.rate_asof(t, index, rate_name="asof_rate", snapshot_name="_snap", on_missing="null")
    t = rates.rate_asof(t, index, target_col="_usd", rate_name="usd_rate", snapshot_name="_usd_snap", on_missing="null")
    t = attach_code_description(t, trade_codes)
    t = attach_currency_fields(t, currencies, "name", {"base_currency": "base", "target_currency": "target"})
    t = attach_exchange_code(t, exchanges)
    converted = rates.convert_float(F.col("volume"), F.col("asof_rate"), _same())
    usd_notional = F.col("volume").cast("double") * F.col("usd_rate").cast("double")
    return t.select(
        "*", converted.alias("converted"), usd_notional.alias("usd_notional")
    ).drop("_usd", "_snap", "_usd_snap")


ENRICHED_COLUMNS = [
    "seq_no", "asof_rate", "converted", "usd_rate", "usd_notional", "description", "base_name", "target_name", "exchange_code",
]


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_trades(
        trades_from_archive(
            spark, data_dir, ["base_currency", "target_currency", "timestamp", "volume", "trade_code", "stock_exchange"]
        ),
        rate_history(spark, data_dir),
        table(spark, data_dir, "trade_codes"),
        table(spark, data_dir, "currencies"),
        table(spark, data_dir, "exchanges"),
    )


def enrich_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select(*ENRICHED_COLUMNS)


def usd_notional_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = trades_from_archive(spark, data_dir, ["timestamp", "region", "base_currency", "volume"]).where(
        F.col("timestamp").isNotNull()
    )
    t = trades.withColumn("_usd", F.lit("USD"))
    t = rates.rate_asof(t, rate_history(spark, data_dir), target_col="_usd", rate_name="usd_rate", snapshot_name="_s", on_missing="null")
    notional = F.col("volume").cast("double") * F.col("usd_rate").cast("double")
    return (
        t.withColumn("_n", notional)
        .groupBy("region", F.to_date("timestamp").alias("trade_date"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.coalesce(F.sum("_n"), F.lit(0.0)).alias("usd_notional"),
            F.count_if(F.col("_n").isNull()).alias("unpriced_trades"),
        )
    )


def top_pairs_by_notional(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    trades = trades_from_archive(
        spark, data_dir, ["status", "timestamp", "currency_pair", "base_currency", "volume"]
    ).where(
        (F.col("status") == "FILLED") & F.col("timestamp").isNotNull() & F.col("currency_pair").isNotNull()
    )
    t = trades.withColumn("_usd", F.lit("USD"))
    t = rates.rate_asof(t, rate_history(spark, data_dir), target_col="_usd", rate_name="usd_rate", snapshot_name="_s", on_missing="null")
    notional = F.col("volume").cast("double") * F.col("usd_rate").cast("double")
    daily = t.groupBy(F.to_date("timestamp").alias("trade_date"), "currency_pair").agg(
        F.coalesce(F.sum(notional), F.lit(0.0)).alias("usd_notional")
    )
    rank = F.row_number().over(
        Window.partitionBy("trade_date").orderBy(F.col("usd_notional").desc(), F.col("currency_pair").asc())
    )
    return daily.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "trade_date", "rank", "currency_pair", "usd_notional"
    )
