"""The snapshot store: round trips, commits, restarts and older column names."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frames import frame
from ledgerline.schema import LEDGER_SCHEMA
from ledgerline.sources.snapshots import SnapshotStore, read_ledger_history, read_ledger_snapshot


def _ledger(spark):
    # Made-up rows; the text holds separators a CSV writer must quote.
    return frame(
        spark,
        LEDGER_SCHEMA,
        [
            {"record_id": "r1", "was_completed": 1, "in_archive": 1, "in_study": 0, "in_parquet": 0, "in_scores": 0,
             "assessment_id": "a, \"quoted\"\nnext line", "started_on": dt.datetime(2024, 1, 2, 3, 4, 5, 678000),
             "event_timestamp": dt.datetime(2023, 5, 1), "languages": '["en","es"]'},
            {"record_id": "r2", "was_completed": None, "in_archive": 0, "in_study": 1, "in_parquet": 1, "in_scores": 1,
             "assessment_id": "", "device_name": None},
            {"record_id": "r4", "was_completed": 1, "assessment_id": "  padded\t", "device_name": " "},
            {"record_id": "r3", "was_completed": 0, "in_archive": 1, "in_study": 1, "in_parquet": 1, "in_scores": 1,
             "assessment_id": "fnamea"},
        ],
    )


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_keeps_values(spark, scratch, fmt):
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    ledger = _ledger(spark)
    version = store.write(ledger, fmt=fmt)
    back = read_ledger_snapshot(store, version, excluded=())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ledger.collect()))


def test_older_name_is_mapped_and_unscored_rows_removed(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    store.write(_ledger(spark).withColumnRenamed("event_timestamp", "event_timestamp_x"), fmt="csv")
    back = read_ledger_snapshot(store)
    assert back.columns == list(LEDGER_SCHEMA.fieldNames())
    rows = {r["record_id"]: r for r in back.collect()}
    assert set(rows) == {"r1", "r2", "r4"}
    assert rows["r1"]["event_timestamp"] == dt.datetime(2023, 5, 1)


def test_uncommitted_attempt_is_invisible_and_versions_have_no_gaps(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    ledger = _ledger(spark)
    store.stage(ledger.limit(1), version=1)
    assert store.versions() == []
    assert store.write(ledger, run_id="run-a") == 1
    assert store.write(ledger, run_id="run-a") == 1
    assert store.write(ledger.where(F.col("record_id") == "r1"), run_id="run-b") == 2
    assert store.versions() == [1, 2]
    assert read_ledger_snapshot(store, 1, excluded=()).count() == 4
    with pytest.raises(ValueError):
        store.write(ledger, version=2)


def test_history_stacks_versions_by_name(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    ledger = _ledger(spark)
    store.write(ledger.drop("device_name").withColumnRenamed("event_timestamp", "event_timestamp_x"), version=7)
    store.write(ledger, version=8)
    history = read_ledger_history(store, floor=7)
    counts = {r["version"]: r["count"] for r in history.groupBy("version").count().collect()}
    assert counts == {7: 3, 8: 3}


def test_ledger_snapshot_stores_lineage_and_step_counts(spark, scratch):
    from ledgerline.plans import jobs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    version = jobs.write_ledger_snapshot(spark, root, store, run_id="r")
    counts = {r["step"]: r["n"] for r in store.read_counts(version).collect()}
    assert counts["ledger"] == read_ledger_snapshot(store, version, excluded=()).count()
    assert len(counts) == 9
    assert store.read_lineage(version).count() > 8


def test_text_with_backslashes_survives_csv(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "backslashes"))
    texts = ["\\N", "\\\\N", "\\", "a\\b", "", None, ' "x" ', "line\nbreak"]
    store.write(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string"), fmt="csv")
    stored = store.read_stored(schema=store.spark.createDataFrame([], "i int, t string").schema)
    assert [r.t for r in stored.orderBy("i").collect()] == texts


def test_versions_are_stored_in_the_smaller_form(spark, scratch):
    store = SnapshotStore(spark, scratch)
    store.write(spark.range(3))
    assert all(name.endswith(".zstd.parquet") for name in (f.split("/")[-1] for f in store.read_stored().inputFiles()))
