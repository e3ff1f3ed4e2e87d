"""Incremental and streaming maintenance end where a full build ends."""

import os

from pyspark.sql import functions as F

from ledgerline.operators import archive
from ledgerline.plans.ledger import plan_ledger
from ledgerline.plans.refresh import GROWING, LedgerState, merge_batch
from ledgerline.sources.snapshots import SnapshotStore
from ledgerline.sources.tables import LedgerInputs, read_table
from ledgerline.streaming.uploads import start_latest_uploads
from support import spark_rows


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _halves(df):
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(2))
    return [df.where(bucket == i) for i in range(2)]


def test_batches_merge_to_the_full_ledger(spark, scratch):
    inputs = LedgerInputs.load(spark, _root())
    state = LedgerState(spark, os.path.join(scratch, "state"))
    split = {t: _halves(getattr(inputs, t)) for t in GROWING}
    for i in range(2):
        merge_batch(state, inputs, {t: parts[i] for t, parts in split.items()}, batch_id=f"b{i}")
    # A batch replayed under a new id changes nothing.
    merge_batch(state, inputs, {t: parts[0] for t, parts in split.items()}, batch_id="b0-again")
    assert spark_rows(state.current_ledger()) == spark_rows(plan_ledger(inputs).ledger)


def test_a_large_batch_builds_the_ledger_without_a_search_for_touched_records(spark, scratch, monkeypatch):
    def search(*_):
        raise AssertionError("the touched records were searched for")

    monkeypatch.setattr("ledgerline.plans.refresh._presence_change", search)
    inputs = LedgerInputs.load(spark, _root())
    state = LedgerState(spark, os.path.join(scratch, "state"), buckets=4)
    split = {t: _halves(getattr(inputs, t)) for t in GROWING}
    for i in range(2):
        merge_batch(state, inputs, {t: parts[i] for t, parts in split.items()}, batch_id=f"b{i}")
    assert spark_rows(state.current_ledger()) == spark_rows(plan_ledger(inputs).ledger)


def test_small_batches_merge_to_the_full_ledger(spark, scratch):
    inputs = LedgerInputs.load(spark, _root())
    state = LedgerState(spark, os.path.join(scratch, "state"), buckets=4)
    late = {t: F.pmod(F.xxhash64(*getattr(inputs, t).columns), F.lit(25)) == 0 for t in GROWING}
    merge_batch(state, inputs, {t: getattr(inputs, t).where(~is_late) for t, is_late in late.items()}, batch_id="early")
    merge_batch(state, inputs, {t: getattr(inputs, t).where(is_late) for t, is_late in late.items()}, batch_id="late")
    assert spark_rows(state.current_ledger()) == spark_rows(plan_ledger(inputs).ledger)


def test_a_partly_repeated_batch_stores_its_new_rows_only(spark, scratch):
    inputs = LedgerInputs.load(spark, _root())
    state = LedgerState(spark, os.path.join(scratch, "state"), buckets=4)
    scores = inputs.score_records.distinct()
    for i, batch in enumerate((_halves(scores)[0], scores, scores)):
        merge_batch(state, inputs, {"score_records": batch}, batch_id=f"b{i}")
    assert state.rows("score_records", scores).count() == scores.count()


def test_streamed_uploads_keep_the_latest(spark, scratch):
    uploads = read_table(spark, _root(), "archive_uploads")
    source, store = os.path.join(scratch, "source"), SnapshotStore(spark, os.path.join(scratch, "result"))
    for part in _halves(uploads) + _halves(uploads)[:1]:
        part.write.mode("append").parquet(source)
        start_latest_uploads(spark, source, store, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert spark_rows(store.read_stored()) == spark_rows(archive.latest_uploads(uploads))


def test_a_small_batch_writes_only_the_buckets_it_touches(spark, scratch):
    inputs = LedgerInputs.load(spark, _root())
    late = inputs.score_records.where(F.col("recordid").isNotNull()).orderBy("recordid").limit(1).checkpoint()
    early = inputs.score_records.join(late.select("recordid"), "recordid", "left_anti").select(*late.columns)
    state = LedgerState(spark, os.path.join(scratch, "state"), buckets=16)
    first = merge_batch(state, inputs, {t: getattr(inputs, t) for t in GROWING} | {"score_records": early}, batch_id="all")
    second = merge_batch(state, inputs, {"score_records": late}, batch_id="late")
    before, after = (state.ledger.record(v)["parts"] for v in (first, second))
    assert before.keys() == after.keys() and len(after) == 16
    assert sum(before[b] != after[b] for b in after) <= 1
    scores = state.store("score_records")
    assert len(scores.record(scores.latest_version())["parts"]) == 2


def test_a_replayed_batch_writes_no_ledger_rows(spark, scratch):
    inputs = LedgerInputs.load(spark, _root())
    state = LedgerState(spark, os.path.join(scratch, "state"), buckets=4)
    batch = {t: getattr(inputs, t) for t in GROWING}
    first, again = (merge_batch(state, inputs, batch, batch_id=name) for name in ("all", "all-again"))
    assert again == first + 1
    assert state.ledger.record(first)["parts"] == state.ledger.record(again)["parts"]


def test_an_older_upload_never_replaces_a_later_one(spark, scratch):
    uploads = read_table(spark, _root(), "archive_uploads")
    newest = archive.latest_uploads(uploads).select("file_id")
    store = SnapshotStore(spark, os.path.join(scratch, "result"))
    for name, part in (("all", uploads), ("older", uploads.join(newest, "file_id", "left_anti").select(*uploads.columns))):
        # Each stream starts with a checkpoint of its own.
        part.write.parquet(os.path.join(scratch, name))
        start_latest_uploads(spark, os.path.join(scratch, name), store, os.path.join(scratch, f"checkpoint-{name}")).awaitTermination()
    assert spark_rows(store.read_stored()) == spark_rows(archive.latest_uploads(uploads))


def test_many_appended_parts_become_one(spark, scratch, monkeypatch):
    monkeypatch.setattr("ledgerline.sources.snapshots.MOST_PARTS", 3)
    store = SnapshotStore(spark, os.path.join(scratch, "appended"))
    for i in range(5):
        store.append(spark.range(i, i + 1))
    assert [len(store.record(v)["parts"]) for v in store.versions()] == [1, 2, 3, 1, 2]
    assert sorted(r.id for r in store.read_stored().collect()) == [0, 1, 2, 3, 4]
    assert [r.id for r in store.read_stored(2).orderBy("id").collect()] == [0, 1]
