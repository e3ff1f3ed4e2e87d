"""Shape of the physical plans: Spark expressions only, pruned scans, no cartesian products."""

import os

from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.plans.ledger import build_row_counts
from ledgerline.schema import DOWNSTREAM_STAGES
from ledgerline.sources.snapshots import SnapshotStore, read_ledger_snapshot


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_ledger_plan_has_no_python_and_no_cartesian(spark):
    text = _plan_text(jobs.ledger_plan(spark, _root()).ledger)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_scans_read_only_used_columns(spark):
    text = _plan_text(jobs.latest_uploads(spark, _root()))
    scan = [line for line in text.splitlines() if "archive_uploads" in line and "ReadSchema" in line][0]
    assert "client_info" not in scan and "file_name" not in scan


def test_parquet_stage_filter_is_pushed_to_the_scan(spark):
    text = _plan_text(jobs.funnel_all_time(spark, _root()))
    assert "PushedFilters" in text


def test_parquet_id_scan_reads_only_its_columns(spark):
    text = _plan_text(jobs.scan_parquet_fallback(spark, _root()))
    scans = [line for line in text.splitlines() if "parquet_records" in line and "ReadSchema" in line]
    assert scans and all("file_path" not in line for line in scans)


def test_results_do_not_depend_on_partition_count(spark):
    from support import spark_rows

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(jobs.completion_ledger(spark, _root()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(jobs.completion_ledger(spark, _root()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_reports_read_only_the_ledger_columns_they_use(spark):
    text = _plan_text(jobs.funnel_all_time(spark, _root()))
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "archive_uploads" in line]
    assert scans and all("schedule_guid" not in line and "client_info" not in line for line in scans)


def test_steps_are_counted_in_the_stored_ledger(spark, scratch):
    store = SnapshotStore(spark, scratch)
    version = jobs.write_ledger_snapshot(spark, _root(), store)
    plan, stored = jobs.ledger_plan(spark, _root()), read_ledger_snapshot(store, version, excluded=())
    assert "archive_uploads" not in _plan_text(build_row_counts(plan, stored))
    found = {r.step: r.n for r in store.read_counts(version).collect()}
    assert found["ledger"] == plan.ledger.count() and found["archive_records"] == plan.archive.count()
    for step, stage in (("study_ids", "in_study"), ("parquet_ids", "in_parquet"), ("score_ids", "in_scores")):
        assert found[step] == plan.presence.where(f"stage = '{stage}'").count()


def test_archive_records_meet_their_stage_flags_where_they_are(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        text = _plan_text(jobs.ledger_plan(spark, _root()).ledger)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The activity log and the archive are joined last: nothing is shuffled after it.
    lines = text.splitlines()
    joins = [i for i, line in enumerate(lines) if "FullOuter" in line]
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(joins) == 2 and joins[0] < shuffles[0]
    assert "instance_guid" in lines[joins[0]] or "__a_key" in lines[joins[0]]


def _times_moved(text: str, column: str) -> list[int]:
    """For each scan that reads ``column``, how often its rows are shuffled by hash on their way to the result."""
    lines, found = text.splitlines(), []
    depth = [len(line) - len(line.lstrip(" :+-*()0123456789")) for line in lines]
    for i, line in enumerate(lines):
        if "FileScan" in line and column in line:
            least, moves = depth[i], 0
            for j in range(i - 1, -1, -1):
                if depth[j] < least:
                    least, moves = depth[j], moves + ("Exchange hashpartitioning" in lines[j])
            found.append(moves)
    return found


def test_whole_rows_are_moved_once_per_side_and_join(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        text = _plan_text(jobs.ledger_plan(spark, _root()).ledger)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Uploads by record and instance; activity records by participant and instance.
    assert _times_moved(text, "schedule_guid") == [2]
    assert _times_moved(text, "session_guid") == [2]


def test_an_activity_record_of_two_uploads_counts_once(spark):
    rows = [("u", "i", "r1", 1), ("u", "i", "r2", 1), ("u", "j", None, 0), ("u", "j", None, 0), (None, "k", "r3", 1)]
    found = spark.createDataFrame(rows, "user_id string, instance_guid string, record_id string, in_archive int")
    none = {name: F.lit(None).cast("string") for name in ("external_id",)} | {s: F.lit(0) for s in DOWNSTREAM_STAGES}
    counts = {r.step: r.n for r in build_row_counts(jobs.ledger_plan(spark, _root()), found.withColumns(none)).collect()}
    assert (counts["consented_adherence"], counts["archive_records"], counts["ledger"]) == (3, 3, 5)
