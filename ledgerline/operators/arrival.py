"""How long completed assessments take to reach the archive and the study view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.stats import percent
from ledgerline.functions.times import SECONDS_PER_DAY, elapsed_seconds, epoch_ms_instant


def arrival_curve(ledger: DataFrame, archive_uploads: DataFrame, study_view_records: DataFrame, resolved_assets: DataFrame) -> DataFrame:
    """``(stage, days, n, pct)``: completed records that arrived within so many whole days of their finish.

    The first upload and the first sighting in a study's view count. Records that never arrive
    count in the percentage's total, so the curve ends at the share that does.
    """
    views = resolved_assets.select("view_id").where("view_id is not null").distinct()
    first_seen = {
        "in_archive": archive_uploads.groupBy("record_id").agg(epoch_ms_instant(F.min("created_on")).alias("arrived")),
        "in_study": study_view_records.join(views, "view_id", "left_semi").groupBy("record_id").agg(F.min("created_on").alias("arrived")),
    }
    finished = ledger.where("was_completed = 1 and finished_on is not null")
    parts = []
    for stage, seen in first_seen.items():
        reached = finished.where(F.col(stage) == 1).join(seen, "record_id").select(
            F.greatest(F.floor(elapsed_seconds("arrived", "finished_on") / SECONDS_PER_DAY), F.lit(0)).cast("long").alias("days")
        )
        per_day = reached.groupBy("days").agg(F.count("*").alias("n"))
        all_rows = finished.agg(F.count("*").alias("n")).select(F.lit(None).cast("long").alias("days"), "n")
        parts.append(per_day.unionByName(all_rows).withColumn("stage", F.lit(stage)))
    # One row per day that occurs and one for all records: a few thousand rows at most.
    days = Window.partitionBy("stage")
    counted = parts[0].unionByName(parts[1]).select(
        "stage", "days",
        F.sum(F.when(F.col("days").isNotNull(), F.col("n"))).over(days.orderBy(F.col("days").asc_nulls_last())).alias("n"),
        F.max(F.when(F.col("days").isNull(), F.col("n"))).over(days).alias("total"),
    )
    return counted.where("days is not null").select("stage", "days", "n", percent(F.col("n"), F.col("total")).alias("pct"))
