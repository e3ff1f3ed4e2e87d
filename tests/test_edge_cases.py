"""Edge cases of the operators, on small hand-built rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from frames import frame
from ledgerline.functions.client_info import client_info_entries, client_info_pairs
from ledgerline.functions.membership import membership_parts
from ledgerline.functions.times import elapsed_seconds, month_end, week_end
from ledgerline.operators import archive, funnel, latency
from ledgerline.operators.reconcile import build_completion_ledger
from ledgerline.schema import INPUT_SCHEMAS, LEDGER_SCHEMA


def _utc(*args):
    return dt.datetime(*args)


def test_membership_first_pair_and_whole_text(spark):
    df = spark.createDataFrame([("|a=x|",), ("|a=x|b=y|",), ("|a|",), ("||",)], "m string")
    first = membership_parts("m")
    whole = membership_parts("m", first_pair=False)
    rows = df.select("m", *first, *whole).collect()
    got = {r[0]: tuple(r[1:]) for r in rows}
    assert got["|a=x|"] == ("a", "x", "a", "x")
    assert got["|a=x|b=y|"] == ("a", "x", "a", "x|b")
    assert got["|a|"] == ("a", None, "a", None)
    assert got["||"] == (None, None, None, None)


def test_client_info_shapes(spark):
    deep = '{"a": {"b": {"c": {"d": {"e": {"f": {"g": 1.50}}}}}}}'
    want = {
        '{"appVersion": 14, "type": "ClientInfo", "deviceInfo": {"screen": "1x2"}, "osName": null}': {
            "appVersion": "14", "deviceInfo.screen": "1x2", "osName": None
        },
        "ClientInfo [appVersion=14, deviceName=iPhone12,1, osName=null, appVersion=15]": {
            "appVersion": "15", "deviceName": "iPhone12,1", "osName": None
        },
        deep: {"a.b.c.d.e.f.g": "1.50"},
        '{"note": "{\\"x\\": 1}", "on": true, "n": "null"}': {"note": '{"x": 1}', "on": "true", "n": None},
        '{"n": [1, 2.50, "x"], "o": [{"x": 1}], "e": []}': {"n": '[1,2.50,"x"]', "o": '[{"x":1}]', "e": "[]"},
        '{"a": {"b": 1}, "a": {"c": 2}}': {"a.c": "2"},
        "ClientInfo [a=b\nc, d=e]": {"a": "b\nc", "d": "e"},
        '{"appVersion": 27} trailing': {},
        "junk": {},
        '{"appVersion": 2': {},
        "": {},
    }
    rows = client_info_pairs(spark.createDataFrame([(t,) for t in want], "client_info string")).collect()
    found = {t: {} for t in want}
    for r in rows:
        found[r["client_info"]][r["key"]] = r["value"]
    assert found == want
    top = spark.createDataFrame([(list(want)[0],)], "c string").select(F.inline(client_info_entries("c"))).collect()
    assert {r["key"]: r["value"] for r in top} == {"appVersion": "14", "deviceInfo": '{"screen":"1x2"}', "osName": None}


def test_week_and_month_boundaries(spark):
    df = spark.createDataFrame(
        [(_utc(2024, 1, 7, 23, 59, 59, 999000),), (_utc(2024, 1, 8),), (_utc(2024, 2, 29, 12),)], "t timestamp"
    )
    rows = df.select(week_end("t").alias("w"), month_end("t").alias("m")).collect()
    assert [r["w"] for r in rows] == [dt.date(2024, 1, 7), dt.date(2024, 1, 14), dt.date(2024, 3, 3)]
    assert rows[2]["m"] == dt.date(2024, 2, 29)


def test_elapsed_seconds_true_and_wrapped(spark):
    base = _utc(2024, 1, 1, 10)
    df = spark.createDataFrame(
        [(base, base + dt.timedelta(hours=25)), (base, base - dt.timedelta(seconds=1)), (base, None)],
        "a timestamp, b timestamp",
    )
    rows = df.select(elapsed_seconds("b", "a").alias("s"), elapsed_seconds("b", "a", wrap_day=True).alias("w")).collect()
    assert [(r["s"], r["w"]) for r in rows] == [(90000, 3600), (-1, 86399), (None, None)]


def test_latest_upload_null_time_wins(spark):
    uploads = frame(
        spark,
        INPUT_SCHEMAS["archive_uploads"],
        [
            {"file_id": 1, "record_id": "r", "uploaded_on": "2024-01-01T10:00:00.000Z", "exported_on": 0, "created_on": 0, "modified_on": 0},
            {"file_id": 2, "record_id": "r", "uploaded_on": "2024-01-01T11:00:00.000Z", "exported_on": 0, "created_on": 0, "modified_on": 0},
            {"file_id": 3, "record_id": "r", "uploaded_on": None, "exported_on": 0, "created_on": 0, "modified_on": 0},
            {"file_id": 3, "record_id": "r", "uploaded_on": None, "exported_on": 0, "created_on": 0, "modified_on": 0},
        ],
    )
    row = archive.latest_uploads(uploads).collect()
    assert [(r["file_id"], r["n_files"]) for r in row] == [(3, 3)]


ADHERENCE = StructType(
    [
        StructField("user_id", StringType()),
        StructField("study_id", StringType()),
        StructField("instance_guid", StringType()),
        StructField("session_guid", StringType()),
        StructField("assessment_guid", StringType()),
        StructField("started_on", TimestampType()),
        StructField("finished_on", TimestampType()),
        StructField("declined", LEDGER_SCHEMA["declined"].dataType),
        StructField("event_timestamp", TimestampType()),
        StructField("client_time_zone", StringType()),
        StructField("external_id", StringType()),
        StructField("was_completed", IntegerType()),
    ]
)
ARCHIVE = StructType(
    [StructField(c, LEDGER_SCHEMA[c].dataType if c in LEDGER_SCHEMA.fieldNames() else StringType()) for c in archive.ARCHIVE_COLUMNS]
)
PRESENCE = "stage string, record_id string"


def _ledger(spark, a_rows, e_rows, p_rows=()):
    a = frame(spark, ADHERENCE, a_rows)
    e = frame(spark, ARCHIVE, [dict(r, in_archive=1) for r in e_rows])
    p = spark.createDataFrame(list(p_rows), PRESENCE)
    return build_completion_ledger(a, e, p).collect()


def test_reconcile_null_external_ids_match(spark):
    rows = _ledger(spark, [{"instance_guid": "i", "was_completed": 1}], [{"record_id": "r", "instance_guid": "i"}])
    assert len(rows) == 1 and rows[0]["record_id"] == "r" and rows[0]["was_completed"] == 1


def test_reconcile_null_instances_never_match(spark):
    rows = _ledger(
        spark,
        [{"instance_guid": None, "external_id": "x", "was_completed": 1}],
        [{"record_id": "r", "instance_guid": None, "external_id": "x"}],
        [("in_study", None)],
    )
    assert len(rows) == 2
    assert all(r["in_study"] == 0 for r in rows)


def test_two_records_of_one_instance_give_two_rows(spark):
    rows = _ledger(
        spark,
        [{"instance_guid": "i", "external_id": "x", "was_completed": 1}],
        [{"record_id": "r1", "instance_guid": "i", "external_id": "x"}, {"record_id": "r2", "instance_guid": "i", "external_id": "x"}],
    )
    assert sorted(r["record_id"] for r in rows) == ["r1", "r2"]
    assert all(r["was_completed"] == 1 for r in rows)


def test_downstream_only_ids_become_rows(spark):
    rows = _ledger(spark, [], [], [("in_scores", "orphan")])
    assert len(rows) == 1
    r = rows[0]
    assert (r["record_id"], r["was_completed"], r["in_archive"], r["in_scores"]) == ("orphan", None, 0, 1)


def _flags_ledger(spark, rows):
    return frame(spark, LEDGER_SCHEMA, rows)


def test_funnel_can_exceed_100_percent(spark):
    ledger = _flags_ledger(
        spark,
        [
            {"was_completed": 1, "in_archive": 1, "in_study": 0, "in_parquet": 0, "in_scores": 0},
            {"was_completed": 0, "in_archive": 1, "in_study": 0, "in_parquet": 0, "in_scores": 0},
        ],
    )
    got = {r["stage"]: r["pct"] for r in funnel.funnel_all_time(ledger).collect()}
    assert got["in_archive"] == pytest.approx(200.0)


def test_previous_week_is_kept_when_empty(spark):
    ledger = _flags_ledger(
        spark,
        [
            {"was_completed": 1, "started_on": _utc(2024, 1, 2), "in_archive": 1, "in_study": 1, "in_parquet": 1, "in_scores": 1},
            {"was_completed": 1, "started_on": _utc(2024, 1, 16), "in_archive": 1, "in_study": 1, "in_parquet": 1, "in_scores": 1},
        ],
    )
    previous = funnel.funnel_previous_week(funnel.funnel_weekly(ledger)).collect()
    assert {r["week_end"] for r in previous} == {dt.date(2024, 1, 14)}
    assert all(r["n"] == 0 and r["pct"] is None for r in previous)


def test_labels_round_half_to_even(spark):
    df = spark.createDataFrame([(12.5, 1234), (13.5, 5)], "pct double, n long")
    labels = [r[0] for r in df.select(funnel.funnel_label(F.col("pct"), F.col("n"))).collect()]
    assert labels == ["12%\n\nn=1,234", "14%\n\nn=5"]


def test_patterns_keep_unknown_completion(spark):
    ledger = _flags_ledger(spark, [{"record_id": "r", "in_archive": 1, "in_study": 0, "in_parquet": 0, "in_scores": 0}])
    assert funnel.presence_patterns(ledger).collect()[0]["was_completed"] is None
    assert funnel.presence_patterns(ledger, unknown_as_true=True).collect()[0]["was_completed"] == 1


def _table(spark, rows):
    return spark.createDataFrame(
        [("in_scores", v, c, m, p) for v, c, m, p in rows], "stage string, variable string, category string, missing long, present long"
    )


def test_participant_session_grid_fills_zero(spark):
    ledger = _flags_ledger(
        spark,
        [
            {"study_id": "s", "external_id": "x1", "session_guid": "a", "in_study": 1},
            {"study_id": "s", "external_id": "x2", "session_guid": "b", "in_study": 1},
            {"study_id": "s", "external_id": "x2", "session_guid": "b", "in_study": 1},
        ],
    )
    got = {(r["external_id"], r["session_guid"]): r["n"] for r in funnel.participant_session_matrix(ledger).collect()}
    assert got == {("x1", "a"): 1, ("x1", "b"): 0, ("x2", "a"): 0, ("x2", "b"): 2}


def test_delay_density_matches_direct_sum(spark):
    values = [3.0, 5.0, 5.0, 11.0]
    ledger = _flags_ledger(
        spark,
        [
            {"started_on": _utc(2024, 1, 1), "finished_on": _utc(2024, 1, 1) + dt.timedelta(seconds=v)}
            for v in values
        ],
    )
    dens = [r for r in latency.delay_density(latency.record_delays(ledger)).collect() if r["delay"] == "completion_time_s"]
    n = len(values)
    mean = sum(values) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = s * n ** (-0.2)
    lo, hi = min(values) - 3 * h, max(values) + 3 * h
    for r in dens:
        x = lo + r["point"] * (hi - lo) / 199
        want = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(want, rel=1e-9)
    assert len(dens) == 200


def test_snapshot_diff_reports_only_changed_flags(spark):
    from ledgerline.operators.history import snapshot_diff

    base = {"in_archive": 1, "in_study": 0, "in_parquet": 0, "in_scores": 0}
    before = _flags_ledger(spark, [dict(base, record_id="r1", was_completed=1), dict(base, record_id="r2")])
    after = _flags_ledger(
        spark,
        [dict(base, record_id="r1", was_completed=1, in_study=1), dict(base, record_id="r2"), dict(base, record_id="r3")],
    )
    got = {(r["record_id"], r["stage"]): (r["before"], r["after"]) for r in snapshot_diff(before, after).collect()}
    assert got == {("r1", "in_study"): (0, 1), ("r3", "in_archive"): (None, 1), ("r3", "in_study"): (None, 0),
                   ("r3", "in_parquet"): (None, 0), ("r3", "in_scores"): (None, 0)}
