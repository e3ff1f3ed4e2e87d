"""Upserting a stream's micro-batches into a stored table.

Each micro-batch becomes a new version of a snapshot store, written under a run id
made of the stream's own id and the batch id. A stream started with a new checkpoint
has a new id, so its batches never count as ones already stored. A batch that Spark replays after a stop (its commit to the
checkpoint was lost) therefore either finds its version already stored, or writes
the same rows again; nothing is lost or doubled.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.snapshots import SnapshotStore, bucket_of


def stored_or_empty(store: SnapshotStore, like: DataFrame) -> DataFrame:
    if store.latest_version() is None:
        return like.sparkSession.createDataFrame([], like.schema)
    return store.read_stored(schema=like.schema)


def batch_run_id(spark: SparkSession, query_name: str, checkpoint: str, batch_id: int) -> str:
    """The run id of a micro-batch; a running stream's id stands in its checkpoint folder."""
    stream = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    return f"{query_name}-{stream}-{batch_id}"


def upsert_by_key(
    store: SnapshotStore, keys: list[str], newest: Column, query_name: str, checkpoint: str, buckets: int = 64
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that keeps, of stored and arriving rows with equal keys, that of largest ``newest``.

    A stream that starts afresh may bring rows older than the stored ones; those change nothing.
    Only the hash buckets that the batch's keys fall into are written.
    """
    key = F.concat_ws("/", *keys)

    def merge(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(store.spark, query_name, checkpoint, batch_id)
        if store.version_of_run(run_id) is not None:
            return
        changed = [r[0] for r in batch.select(bucket_of(key, buckets)).distinct().collect()]
        stored = store.read_stored(schema=batch.schema, buckets=changed) if store.latest_version() else None
        rows = batch if stored is None else stored.unionByName(batch)
        best = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), newest).alias("best"))
        store.write_buckets(best.select("best.*"), key, buckets, changed, run_id)

    return merge
