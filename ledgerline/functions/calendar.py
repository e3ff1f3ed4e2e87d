"""Dense calendars: every week or month between the first and last one observed.

The calendar is built from the bounds of an already aggregated table, so its size is
set by the time span (one row per week or month), never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dense_weeks(weekly: DataFrame, key: str = "week_end") -> DataFrame:
    """Left-join ``weekly`` onto every week-ending date from its first to its last."""
    bounds = weekly.agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias(key))
    return F.broadcast(calendar).join(weekly, key, "left")


def dense_months(monthly: DataFrame, key: str = "month_end") -> DataFrame:
    """Left-join ``monthly`` onto every month-end date from its first to its last."""
    bounds = monthly.agg(F.trunc(F.min(key), "MM").alias("lo"), F.trunc(F.max(key), "MM").alias("hi"))
    starts = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("start"))
    calendar = starts.select(F.last_day("start").alias(key))
    return F.broadcast(calendar).join(monthly, key, "left")


def latest_period(table: DataFrame, key: str, days_back: int = 0) -> DataFrame:
    """Rows of ``table`` whose ``key`` date is ``days_back`` days before its latest one.

    The latest date is one aggregated row, broadcast into an equi-join, so no rows are
    gathered into a single partition to find it.
    """
    target = table.agg(F.date_sub(F.max(key), days_back).alias("__target"))
    return table.join(F.broadcast(target), F.col(key) == F.col("__target"), "inner").drop("__target")
