"""Per-stage record id sets, maintained while the study view, Parquet and score rows
stream in.

Study-view and score ids only ever grow, so each micro-batch adds its new ids. A
Parquet folder's ids can shrink: once a row of the current dataset layout arrives,
the folder's older-layout ids no longer count. The job therefore keeps the folder's
raw rows and recomputes the ids of the folders a batch touched, replacing their
previous contribution. The stage locations come from the study registry and the
asset catalog, read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources import stage_scans
from ledgerline.sources.snapshots import SnapshotStore
from ledgerline.streaming.sinks import batch_run_id, stored_or_empty
from ledgerline.streaming.tagged import split_batch, tagged_stream

STAGE_TABLES = ["study_view_records", "parquet_records", "score_records"]


class PresenceState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def store(self, name: str) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.root}/{name}")

    def presence(self) -> DataFrame:
        return self.store("presence").read_stored()


def merge_presence_batch(state: PresenceState, resolved_assets: DataFrame, rows: dict[str, DataFrame], run_id: str) -> None:
    """Fold one batch of stage rows into the stored id sets and the presence table."""
    out = state.store("presence")
    if out.version_of_run(run_id) is not None:
        return

    def grow(name: str, new: DataFrame) -> DataFrame:
        store = state.store(name)
        store.append(new.subtract(stored_or_empty(store, new)), run_id=run_id)
        return store.read_stored(schema=new.schema)

    empty_ids = state.spark.createDataFrame([], "record_id string")
    views = rows.get("study_view_records")
    view_ids = grow("view_ids", stage_scans.study_view_ids(resolved_assets, views) if views is not None else empty_ids)
    scores = rows.get("score_records")
    score_ids = grow(
        "score_ids",
        stage_scans.scan_score_files(resolved_assets, scores).select("record_id") if scores is not None else empty_ids,
    )

    parquet = rows.get("parquet_records")
    parquet_ids_store = state.store("parquet_ids")
    id_schema = "study_id string, folder_id string, record_id string"
    parquet_ids = stored_or_empty(parquet_ids_store, state.spark.createDataFrame([], id_schema))
    if parquet is not None:
        all_rows = grow("parquet_rows", parquet)
        touched = parquet.select("folder_id").distinct()
        folders = resolved_assets.select("study_id", F.col("parquet_folder_id").alias("folder_id"))
        recomputed = stage_scans.scan_parquet_fallback(
            resolved_assets, all_rows.join(touched, "folder_id", "left_semi")
        ).join(folders, "study_id", "inner").select("study_id", "folder_id", "record_id")
        kept = parquet_ids.join(touched, "folder_id", "left_anti")
        parquet_ids_store.write(kept.unionByName(recomputed), run_id=run_id)
        parquet_ids = parquet_ids_store.read_stored(schema=kept.schema)

    presence = (
        view_ids.select(F.lit("in_study").alias("stage"), "record_id")
        .unionByName(parquet_ids.select(F.lit("in_parquet").alias("stage"), "record_id").distinct())
        .unionByName(score_ids.select(F.lit("in_scores").alias("stage"), "record_id"))
    )
    out.write(presence, run_id=run_id)


def start_presence_sets(
    spark: SparkSession,
    sources: dict[str, str],
    resolved_assets: DataFrame,
    state: PresenceState,
    checkpoint: str,
    query_name: str = "presence_sets",
) -> StreamingQuery:
    """Process every stage file now in ``sources`` (table -> folder) and stop."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            run_id = batch_run_id(spark, query_name, checkpoint, batch_id)
            merge_presence_batch(state, resolved_assets, split_batch(cached, STAGE_TABLES), run_id)
        finally:
            cached.unpersist()

    return (
        tagged_stream(spark, sources)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
