"""Daily sales of the coming weeks, and how well the same method would have done on the last known ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.config import CHANNELS, DEFAULT_CONFIG, WarehouseConfig
from tillstar.plans.customers import sales
from tillstar.sources.catalog import SourceTables

HORIZON_DAYS = 28
HISTORY_WEEKS = 8


def sales_forecast(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """(channel_id, day, period, actual, forecast) for the four weeks before the cut-off (``test``) and the four after it (``future``).

    A day's forecast is the channel's mean sales on the same weekday over the HISTORY_WEEKS before its period begins, days without sales counted
    as 0. So shop closures and weekends carry over, and no forecast knows any sales of its own period.
    """
    future = cfg.cutoff.date() + dt.timedelta(days=1)
    starts = {"test": future - dt.timedelta(days=HORIZON_DAYS), "future": future}
    daily = sales(src).groupBy("channel_id", F.to_date("order_date").alias("day")).agg(F.sum("total_amount").cast("decimal(22,2)").alias("actual"))
    before = lambda start: F.col("day").between(F.lit(start - dt.timedelta(weeks=HISTORY_WEEKS)), F.lit(start - dt.timedelta(days=1)))
    known = F.filter(F.array(*(F.when(before(start), F.lit(period)) for period, start in starts.items())), lambda p: p.isNotNull())
    weekdays = daily.select("channel_id", F.weekday("day").alias("_weekday"), F.explode(known).alias("period"), "actual")
    usual = weekdays.groupBy("channel_id", "_weekday", "period").agg((F.sum("actual").cast("double") / HISTORY_WEEKS).alias("_usual"))
    days = F.sequence(F.lit(starts["test"]), F.lit(future + dt.timedelta(days=HORIZON_DAYS - 1)))
    channels = F.array(*(F.lit(c[1]).cast("long") for c in CHANNELS))
    grid = src.spark.range(1).select(F.explode(days).alias("day")).select(F.explode(channels).alias("channel_id"), "day")
    grid = grid.withColumns({"period": F.when(F.col("day") < F.lit(future), "test").otherwise("future"), "_weekday": F.weekday("day")})
    out = grid.join(daily, ["channel_id", "day"], "left").join(usual, ["channel_id", "_weekday", "period"], "left")
    actual = F.when(F.col("period") == "test", F.coalesce("actual", F.lit(0))).cast("decimal(22,2)")
    return out.select("channel_id", "day", "period", actual.alias("actual"), F.greatest(F.coalesce("_usual", F.lit(0.0)), F.lit(0.0)).alias("forecast"))
