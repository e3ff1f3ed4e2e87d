"""Processing delays of each record: how long it took to finish, upload, export and
reach the archive, and how those delays are distributed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import dense_weeks
from ledgerline.functions.times import elapsed_seconds, week_end

# Delay name, later time, earlier time.
DELAYS: tuple[tuple[str, str, str], ...] = (
    ("completion_time_s", "finished_on", "started_on"),
    ("export_delay_s", "exported_on", "finished_on"),
    ("upload_delay_s", "uploaded_on", "finished_on"),
    ("archive_delay_s", "created_on", "finished_on"),
)
DELAY_NAMES: tuple[str, ...] = tuple(d[0] for d in DELAYS)
DENSITY_POINTS = 200
APPROX_ACCURACY = 10_000


def record_delays(ledger: DataFrame, wrap_day: bool = False) -> DataFrame:
    """Per ledger row, whole seconds of each delay (floored; null if a time is missing)."""
    return ledger.select(
        "record_id",
        "instance_guid",
        "study_id",
        "started_on",
        *[elapsed_seconds(later, earlier, wrap_day).alias(name) for name, later, earlier in DELAYS],
    )


def _long(delays: DataFrame, *keep: str) -> DataFrame:
    pairs = F.inline(F.array(*[F.struct(F.lit(d).alias("delay"), F.col(d).alias("value")) for d in DELAY_NAMES]))
    return delays.select(*keep, pairs)


def delay_medians(delays: DataFrame) -> DataFrame:
    """Per delay: the count of values and their exact median (interpolated for even counts)."""
    agg = delays.agg(
        *[F.count(d).cast("long").alias("n_" + d) for d in DELAY_NAMES],
        *[F.median(d).cast("double").alias("m_" + d) for d in DELAY_NAMES],
    )
    rows = F.inline(
        F.array(*[F.struct(F.lit(d).alias("delay"), F.col("n_" + d).alias("n"), F.col("m_" + d).alias("median")) for d in DELAY_NAMES])
    )
    return agg.select(rows)


def _weekly_medians(delays: DataFrame, approximate: bool) -> DataFrame:
    rows = delays.where(F.col("started_on").isNotNull()).withColumn("week_end", week_end("started_on"))
    if approximate:
        aggs = [F.percentile_approx(d, 0.5, APPROX_ACCURACY).cast("double").alias(d) for d in DELAY_NAMES]
    else:
        aggs = [F.median(d).cast("double").alias(d) for d in DELAY_NAMES]
    weekly = rows.groupBy("week_end").agg(*aggs)
    return dense_weeks(weekly).select("week_end", *DELAY_NAMES)


def weekly_delay_medians(delays: DataFrame) -> DataFrame:
    """Exact median of each delay per week of start, every week from first to last."""
    return _weekly_medians(delays, approximate=False)


def approx_weekly_delay_medians(delays: DataFrame) -> DataFrame:
    """Weekly medians from ``percentile_approx``: bounded memory for very large weeks."""
    return _weekly_medians(delays, approximate=True)


def weekly_delays_long(weekly: DataFrame) -> DataFrame:
    """Weekly medians as ``week_end, delay, value``."""
    return _long(weekly, "week_end").select("week_end", "delay", F.col("value").cast("double").alias("value"))


def delay_density(delays: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of each delay on an evenly spaced grid.

    Bandwidth follows Scott's rule, ``h = s * n^(-1/5)``; the grid runs from
    ``min - 3h`` to ``max + 3h``. Values are first counted per distinct value, and the
    grid (``points`` rows per delay) is broadcast, so the work grows with the number
    of distinct delay values, not with the row count.
    """
    values = _long(delays).where(F.col("value").isNotNull()).select("delay", F.col("value").cast("double").alias("v"))
    stats = values.groupBy("delay").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("v").alias("s"),
        F.min("v").alias("lo_v"),
        F.max("v").alias("hi_v"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n").cast("double"), -0.2)
    grid = (
        stats.withColumn("h", h)
        .withColumn("lo", F.col("lo_v") - 3 * F.col("h"))
        .withColumn("hi", F.col("hi_v") + 3 * F.col("h"))
        .select("delay", "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .withColumn("x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    )
    weights = values.groupBy("delay", "v").agg(F.count(F.lit(1)).alias("w"))
    # The grid holds `points` rows per delay, so it is broadcast whatever the data size.
    joined = weights.join(F.broadcast(grid), "delay", "inner")
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.col("w") * F.exp(-0.5 * z * z)
    summed = joined.groupBy("delay", "point", "x", "n", "h").agg(F.sum(kernel).alias("k"))
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    return summed.select(
        "delay", F.col("point").cast("int").alias("point"), "x", (F.col("k") / norm).alias("density")
    )
