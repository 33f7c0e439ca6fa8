"""What was known of a broker at the moment of each trade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.lookups import trim_space
from fxlake.operators.tickets import REJECTED_STATUSES

WINDOW_HOURS = 24
_HOUR = 3_600_000_000


def broker_track_record(trades: DataFrame, window_hours: int = WINDOW_HOURS) -> DataFrame:
    """``seq_no, past_trades, past_rejected, rejected_share, last_rejected_at`` of every trade
    with a timestamp and a broker: how many of the broker's trades of the last
    ``window_hours`` had arrived by then, and how many of these were rejected.

    A trade joins the record once it is in the past and has arrived, and leaves it when it is
    too old.  Running sums over these two moments give the record at any time.  A busy
    broker's moments are cut into hours, each of which starts from the sums of those before."""
    known = trades.where(F.col("timestamp").isNotNull() & F.col("broker").isNotNull()).select(
        "seq_no",
        trim_space(F.col("broker")).alias("broker"),
        F.unix_micros("timestamp").alias("made"),
        F.greatest(F.unix_micros("timestamp") + 1, F.unix_micros("arrived_at")).alias("joins"),
        (F.unix_micros("timestamp") + window_hours * _HOUR + 1).alias("leaves"),
        F.coalesce(F.col("status").isin(REJECTED_STATUSES), F.lit(False)).cast("bigint").alias("rejected"),
    )

    def moment(at: Column, sign: int, seq_no: Column, rejected_at: Column) -> Column:
        return F.struct(
            at.alias("at"),
            seq_no.alias("seq_no"),
            F.lit(sign).cast("bigint").alias("trades"),
            (F.lit(sign) * F.col("rejected")).alias("rejections"),
            rejected_at.alias("rejected_at"),
        )

    none = F.lit(None).cast("bigint")
    rejected_at = F.when(F.col("rejected") == 1, F.col("made"))
    stays = F.array(moment(F.col("joins"), 1, none, rejected_at), moment(F.col("leaves"), -1, none, none))
    asked = F.array(moment(F.col("made"), 0, F.col("seq_no"), none))
    moments = F.when(F.col("joins") < F.col("leaves"), F.concat(stays, asked)).otherwise(asked)
    events = known.select("broker", F.explode(moments).alias("m")).select("broker", "m.*", F.floor(F.col("m.at") / _HOUR).alias("hour"))
    sums = ["trades", "rejections"]
    hours = events.groupBy("broker", "hour").agg(*(F.sum(c).alias(c) for c in sums), F.max("rejected_at").alias("rejected_at"))
    earlier = Window.partitionBy("broker").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(
        "broker", "hour", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in sums), F.max("rejected_at").over(earlier).alias("rejected_at")
    )
    # Sums carried over have no time and come first; a trade sees what happens up to its moment.
    order = Window.partitionBy("broker", "hour").orderBy(F.col("at").asc_nulls_first(), F.col("seq_no").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.unionByName(carried, allowMissingColumns=True).select(
        "seq_no", "at", *(F.sum(c).over(so_far).alias(c) for c in sums), F.max("rejected_at").over(so_far).alias("last")
    )
    # The latest rejection is the last to leave: once it has, there is none.
    return running.where("seq_no is not null").select(
        "seq_no",
        F.col("trades").alias("past_trades"),
        F.col("rejections").alias("past_rejected"),
        F.try_divide(F.col("rejections"), F.col("trades")).cast("double").alias("rejected_share"),
        F.when(F.col("last") >= F.col("at") - window_hours * _HOUR, F.timestamp_micros("last")).alias("last_rejected_at"),
    )
