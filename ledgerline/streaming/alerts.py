"""Alerts on completed assessments whose upload is overdue, raised while the data streams in.

The job keeps one row per completed assessment of a participant with its first finish, one per
uploaded instance with its first arrival, and one with the latest arrival of all, which serves as
the clock. These only ever move to an earlier finish or arrival and to a later clock, so the order
and repetition of rows change nothing. After every micro-batch the alerts that hold by then are
stored as a new version; an alert goes again if a timely upload turns up late in the stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.times import epoch_ms_instant
from ledgerline.operators.cohort import consented_adherence
from ledgerline.sources.snapshots import SnapshotStore
from ledgerline.streaming.sinks import batch_run_id, upsert_by_key
from ledgerline.streaming.tagged import split_batch, tagged_stream

ALERT_TABLES = ["adherence_records", "archive_uploads"]
DAYS = 7


def sightings(rows: dict[str, DataFrame], eligible: DataFrame) -> DataFrame:
    """``(kind, instance_guid, user_id, study_id, seen_on)`` of a batch: what was finished, what arrived, and the clock."""
    found = []
    if "adherence_records" in rows:
        finished = consented_adherence(rows["adherence_records"], eligible).where("was_completed = 1 and instance_guid is not null")
        found.append(finished.select(F.lit("finished").alias("kind"), "instance_guid", "user_id", "study_id", F.col("finished_on").alias("seen_on")))
    if "archive_uploads" in rows:
        nobody = [F.lit(None).cast("string").alias(name) for name in ("user_id", "study_id")]
        uploads = rows["archive_uploads"].select("instance_guid", epoch_ms_instant("created_on").alias("seen_on"))
        found.append(uploads.where("instance_guid is not null").select(F.lit("arrived").alias("kind"), "instance_guid", *nobody, "seen_on"))
        clock = uploads.agg(F.max("seen_on").alias("seen_on"))
        found.append(clock.select(F.lit("clock").alias("kind"), F.lit(None).cast("string").alias("instance_guid"), *nobody, "seen_on"))
    return reduce(DataFrame.unionByName, found).where("seen_on is not null")


def overdue(seen: DataFrame, days: int = DAYS) -> DataFrame:
    """Completed assessments without an upload within ``days`` days of their finish, with a later upload's time."""
    clock = seen.where("kind = 'clock'").agg(F.max("seen_on")).first()[0]
    finished = seen.where("kind = 'finished'").select("user_id", "instance_guid", "study_id", F.col("seen_on").alias("finished_on"))
    arrived = seen.where("kind = 'arrived'").select("instance_guid", F.col("seen_on").alias("arrived_on"))
    deadline = F.col("finished_on") + F.make_dt_interval(F.lit(days))
    late = finished.where(deadline < F.lit(clock).cast("timestamp")).join(arrived, "instance_guid", "left")
    return late.where(F.col("arrived_on").isNull() | (F.col("arrived_on") > deadline)).select(
        "user_id", "instance_guid", "study_id", "finished_on", "arrived_on"
    )


def start_upload_alerts(
    spark: SparkSession,
    sources: dict[str, str],
    eligible: DataFrame,
    root: str,
    checkpoint: str,
    days: int = DAYS,
    query_name: str = "upload_alerts",
) -> StreamingQuery:
    """Process every file now in ``sources`` (table -> folder) and stop; rerun to pick up new files.

    The alerts are the latest version of the store ``<root>/alerts``. A batch writes the hash buckets
    of ``<root>/seen`` that it touches, and reads all of them to find what is overdue.
    """
    seen, alerts = SnapshotStore(spark, f"{root}/seen"), SnapshotStore(spark, f"{root}/alerts")
    moment = F.unix_micros("seen_on")
    better = F.when(F.col("kind") == "clock", moment).otherwise(-moment)
    update = upsert_by_key(seen, ["kind", "instance_guid", "user_id"], better, query_name, checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables = split_batch(batch, ALERT_TABLES)
        if not tables:
            return
        rows = sightings(tables, eligible).persist()
        try:
            update(rows, batch_id)
            run_id = batch_run_id(spark, query_name, checkpoint, batch_id)
            alerts.write(overdue(seen.read_stored(schema=rows.schema), days), run_id=run_id)
        finally:
            rows.unpersist()

    return (
        tagged_stream(spark, sources)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
