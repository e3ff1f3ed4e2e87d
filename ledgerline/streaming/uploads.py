"""The last upload of every record, maintained while the archive file view streams in.

A streaming aggregation keyed by ``record_id`` holds, in Spark's state store, the
best upload seen so far (latest upload time, a null or unparseable time counting
as latest, then the largest file id) and the set of the record's file ids. Late
rows simply update the state; repeated rows change nothing. Updated records are
upserted into a stored table after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.times import iso_instant
from ledgerline.schema import INPUT_SCHEMAS
from ledgerline.sources.snapshots import SnapshotStore
from ledgerline.streaming.sinks import upsert_by_key

KEPT = ("file_id", "uploaded_on", "health_code", "participant_version", "instance_guid")


def latest_uploads_updates(uploads: DataFrame) -> DataFrame:
    """Streaming aggregate: one row per record with its kept upload and ``n_files``."""
    ts = iso_instant("uploaded_on")
    rank = F.struct(ts.isNull().alias("undated"), ts.alias("ts"), F.col("file_id"))
    best = F.max_by(
        F.struct(
            F.col("file_id"),
            ts.alias("uploaded_on"),
            F.col("health_code"),
            F.col("participant_version"),
            F.col("instance_guid"),
        ),
        rank,
    )
    # The file-id set of one record holds its re-uploads only: a handful of ids.
    agg = uploads.groupBy("record_id").agg(best.alias("best"), F.collect_set("file_id").alias("files"))
    return agg.select(
        "record_id", *[F.col(f"best.{c}").alias(c) for c in KEPT], F.size("files").cast("long").alias("n_files")
    )


def start_latest_uploads(
    spark: SparkSession, source: str, store: SnapshotStore, checkpoint: str, query_name: str = "latest_uploads"
) -> StreamingQuery:
    """Process every upload file now in ``source`` and stop; rerun to pick up new files."""
    uploads = spark.readStream.schema(INPUT_SCHEMAS["archive_uploads"]).parquet(source)
    newest = F.struct(F.col("uploaded_on").isNull(), "uploaded_on", "file_id", "n_files")
    return (
        latest_uploads_updates(uploads)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_by_key(store, ["record_id"], newest, query_name, checkpoint))
        .trigger(availableNow=True)
        .start()
    )
