"""Keep a stored ledger current by merging arriving batches instead of rebuilding it.

State lives in snapshot stores under one root: the ledger itself and every input
row seen so far for the tables that grow (adherence records, archive uploads,
study view, Parquet and score rows). Merging a batch:

1. appends the batch's new rows to each input store (a replay has none, and the new ledger
   version then shares all rows with the one before);
2. finds the *touched* records: record ids of the batch's uploads, ids whose stage
   presence changed, and the match keys ``(instance_guid, external_id)`` of new
   activity records, of the touched records' old and new uploads;
3. recomputes the ledger rows of that region from the stored state, and replaces
   the region's old rows in a new ledger version. The ledger is stored in hash buckets
   of the record id, and only buckets with such rows are written; the new version
   shares all others with the one before.

A batch that is large beside what is stored touches most records. Finding its region would
move more than building the ledger anew from the stored inputs, which is then done instead.

Rows outside the region stay as they were, so after any sequence of
batches the ledger equals a full build over everything seen, and replaying a
batch leaves it as it was. Each store write carries the batch id as its run id,
which makes a batch that was fully committed before a stop a no-op when rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.reconcile import build_completion_ledger
from ledgerline.plans.ledger import plan_ledger
from ledgerline.schema import CONSENT_CUTOFF, LEDGER_COLUMNS
from ledgerline.session import shared_dir
from ledgerline.sources.snapshots import SnapshotStore, bucket_of, read_ledger_snapshot
from ledgerline.sources.tables import LedgerInputs

GROWING = ("adherence_records", "archive_uploads", "study_view_records", "parquet_records", "score_records")
KEY = ["instance_guid", "external_id"]

#: New rows per stored one from which on a batch has the whole ledger built anew.
LARGE_BATCH = 0.1


def ledger_key() -> Column:
    """What decides the bucket of a ledger row; rows known from the activity log only have no record id."""
    return F.coalesce("record_id", "instance_guid")


@dataclass
class LedgerState:
    """The stored ledger and the inputs it was built from. ``buckets`` must stay the same for good."""

    spark: SparkSession
    root: str
    buckets: int = 64

    def store(self, name: str) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.root.rstrip('/')}/{name}")

    @property
    def ledger(self) -> SnapshotStore:
        return self.store("ledger")

    def rows(self, table: str, like: DataFrame, before_run: str | None = None) -> DataFrame:
        """Stored rows of a growing input table.

        With ``before_run``, the rows as they were before that run was merged (a rerun
        after a stop must compare against the state the run started from). Before any
        write the result is empty, with ``like``'s schema.
        """
        store = self.store(table)
        versions = store.versions()
        if before_run is not None:
            done = store.version_of_run(before_run)
            if done is not None:
                versions = [v for v in versions if v < done]
        if not versions:
            return self.spark.createDataFrame([], like.schema)
        return store.read_stored(versions[-1], schema=like.schema)

    def unmerged(self, batch_id: str) -> bool:
        """Whether another batch than this one was stored, but stopped before the ledger held it."""
        runs = {t: {store.record(v)["run_id"] for v in store.versions()} for t in (*GROWING, "ledger") for store in [self.store(t)]}
        return bool(set().union(*[runs[t] for t in GROWING]) - runs["ledger"] - {batch_id})

    def current_ledger(self, buckets: list[int] | None = None) -> DataFrame:
        return read_ledger_snapshot(self.ledger, excluded=(), buckets=buckets)

    def write_ledger(self, rows: DataFrame, changed: list[int] | None, run_id: str) -> int:
        return self.ledger.write_buckets(rows, ledger_key(), self.buckets, changed, run_id)


def _keys(df: DataFrame) -> DataFrame:
    return df.select(*KEY).where(F.col("instance_guid").isNotNull()).distinct()


def _with_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    k = keys.select(F.col("instance_guid").alias("__i"), F.col("external_id").alias("__e"))
    cond = (F.col("instance_guid") == F.col("__i")) & F.col("external_id").eqNullSafe(F.col("__e"))
    return df.join(k, cond, "left_semi")


def _with_record(df: DataFrame, records: DataFrame) -> DataFrame:
    return df.join(records.select("record_id").distinct(), "record_id", "left_semi")


def _without_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    k = keys.select(F.col("instance_guid").alias("__i"), F.col("external_id").alias("__e"))
    cond = (F.col("instance_guid") == F.col("__i")) & F.col("external_id").eqNullSafe(F.col("__e"))
    return df.join(k, cond, "left_anti")


def _with_fingerprint(df: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` with two hashes of the whole row, 128 bits in all, that tell rows apart."""
    values = [c for name in df.columns for c in (F.col(name).isNull(), F.col(name))]
    return df.select(*columns, F.xxhash64(*values).alias("__f1"), F.xxhash64(F.lit(1), *values).alias("__f2"))


def _new_rows(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Arrived rows that are not stored yet.

    Only fingerprints are moved, unless some of the rows are stored and others are not. Rows that
    repeat within a batch may stay, since the ledger counts them once.
    """
    typed = arrived.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored.schema.fields])
    marks = ["__f1", "__f2"]
    known = _with_fingerprint(typed).join(_with_fingerprint(stored), marks, "left_semi").count()
    if known == 0:
        return typed
    if known == typed.count():
        return typed.limit(0)
    distinct = _with_fingerprint(typed, F.col("*")).dropDuplicates(marks)
    return distinct.join(_with_fingerprint(stored), marks, "left_anti").select(*stored.columns)


def _presence_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of records that a stage holds only before or only after."""
    seen = before.withColumn("after", F.lit(0)).unionByName(after.withColumn("after", F.lit(1)))
    sides = seen.groupBy("stage", "record_id").agg(F.min("after").alias("first"), F.max("after").alias("last"))
    return sides.where("first = last").select("record_id").distinct()


def merge_batch(
    state: LedgerState,
    static: LedgerInputs,
    batch: dict[str, DataFrame],
    batch_id: str,
    consent_cutoff: str | None = CONSENT_CUTOFF,
) -> int:
    """Merge one batch of growing-table rows into the stored ledger; returns its version.

    ``static`` supplies the tables that do not grow (its growing tables are ignored);
    ``batch`` maps growing table names to their newly arrived rows.
    """
    ledger_store = state.ledger
    done = ledger_store.version_of_run(batch_id)
    if done is not None:
        return done

    before = {t: state.rows(t, getattr(static, t), before_run=batch_id) for t in GROWING}
    after = dict(before)
    for t, arrived in batch.items():
        state.store(t).append(_new_rows(arrived, before[t]), run_id=batch_id)
        after[t] = state.rows(t, getattr(static, t))

    def plan(**tables: DataFrame):
        return plan_ledger(static.replace(**{**after, **tables}), consent_cutoff)

    full = plan()
    if ledger_store.latest_version() is None:
        return state.write_ledger(full.ledger, None, batch_id)
    stored = state.current_ledger()
    rows_before = sum(rows.count() for rows in before.values())
    new_rows = sum(rows.count() for rows in after.values()) - rows_before
    if new_rows == 0 and not state.unmerged(batch_id):
        return state.write_ledger(stored.limit(0), [], batch_id)
    if new_rows > LARGE_BATCH * rows_before:
        return state.write_ledger(full.ledger, None, batch_id)

    # The region's small tables are checkpointed to the shared checkpoint folder: each
    # is reused several times below, and cutting their lineage keeps the final plan
    # from nesting several copies of the whole build.
    shared_dir(state.spark)
    presence = full.presence.checkpoint()
    old_presence = plan_ledger(static.replace(**before), consent_cutoff).presence
    touched = _presence_change(old_presence, presence)
    if "archive_uploads" in batch:
        touched = touched.unionByName(batch["archive_uploads"].select("record_id")).distinct()
    touched = touched.checkpoint()
    # A record's kept upload depends only on that record's own uploads.
    uploads = after["archive_uploads"]
    archive_touched = plan(archive_uploads=_with_record(uploads, touched)).archive

    keys = _keys(_with_record(stored, touched)).unionByName(_keys(archive_touched))
    if "adherence_records" in batch:
        arrived = batch["adherence_records"].select("instance_guid").distinct()
        keys = keys.unionByName(_keys(full.adherence.join(arrived, "instance_guid", "left_semi")))
    keys = keys.distinct().checkpoint()

    instances = keys.select("instance_guid").distinct()
    records_at_keys = uploads.join(instances, "instance_guid", "left_semi").select("record_id")
    archive_by_key = _with_key(plan(archive_uploads=_with_record(uploads, records_at_keys)).archive, keys)
    region = (
        touched.unionByName(archive_by_key.select("record_id"))
        .unionByName(_with_key(stored, keys).select("record_id"))
        .where(F.col("record_id").isNotNull())
        .distinct()
        .checkpoint()
    )
    rebuilt = build_completion_ledger(
        _with_key(full.adherence, keys),
        plan(archive_uploads=_with_record(uploads, region)).archive,
        _with_record(presence, region),
    ).select(*LEDGER_COLUMNS).checkpoint()
    replaced = _with_record(stored, region).unionByName(_with_key(stored.where(F.col("record_id").isNull()), keys))
    moved = rebuilt.select("record_id", "instance_guid").unionByName(replaced.select("record_id", "instance_guid"))
    changed = [r[0] for r in moved.select(bucket_of(ledger_key(), state.buckets)).distinct().collect()]

    stored = state.current_ledger(changed)
    kept = stored.where(F.col("record_id").isNotNull()).join(region, "record_id", "left_anti").unionByName(
        _without_key(stored.where(F.col("record_id").isNull()), keys)
    )
    return state.write_ledger(kept.select(*LEDGER_COLUMNS).unionByName(rebuilt), changed, batch_id)
