"""Study reports on hand-built rows."""

import datetime as dt

from frames import frame
from ledgerline.operators.losses import loss_periods
from ledgerline.operators.study_report import REPORT_COLUMNS, study_report, write_details
from ledgerline.schema import INPUT_SCHEMAS, LEDGER_SCHEMA


def _ledger(spark, rows):
    return frame(spark, LEDGER_SCHEMA, [{"was_completed": 1, "in_archive": 1, "in_study": 1, "in_parquet": 1, "in_scores": 1} | r for r in rows])


def _day(n):
    return dt.datetime(2023, 5, n, 12, tzinfo=dt.timezone.utc)


def test_detail_tables_are_the_same_for_one_study_and_for_all(spark, scratch):
    rows = [{"study_id": s, "external_id": f"p{i % 3}", "session_guid": f"s{i % 2}", "started_on": _day(1 + i)} for s in ("one", "two", "gone") for i in range(6)]
    ledger = _ledger(spark, rows + [{"study_id": None}]).select(REPORT_COLUMNS)
    registry = frame(spark, INPUT_SCHEMAS["study_registry"], [{"study_id": s, "project_id": "x", "name": s} for s in ("one", "two", "none")])
    alone = registry.where("study_id = 'one'")
    write_details(ledger, registry, f"{scratch}/all")
    write_details(ledger, alone, f"{scratch}/one")
    for table, n in {"presence_matrix": 6, "participant_session_matrix": 6}.items():
        every, one = [spark.read.parquet(f"{scratch}/{place}/{table}") for place in ("all", "one")]
        assert {r.study_id for r in every.select("study_id").collect()} == {"one", "two"}
        mine = sorted(map(str, every.where("study_id = 'one'").collect()))
        assert len(mine) == n and mine == sorted(map(str, one.collect()))
    counts = {r.study_id: r for r in study_report(ledger, registry).collect()}
    assert (counts["one"].n_records, counts["one"].n_participants, counts["one"].n_sessions) == (6, 3, 2)
    assert counts["none"].n_records == 0 and counts["none"].first_started_on is None
    assert study_report(ledger, alone).collect() == [counts["one"]]


def test_loss_periods_take_the_first_of_equal_ones_and_none_without_excess(spark):
    # Losses per day of study "ties": 1 of 1 on days 2 and 5, 0 of 1 on the others.
    rows = [{"study_id": "ties", "started_on": _day(d), "in_study": int(d not in (2, 5))} for d in range(1, 7)]
    rows += [{"study_id": "all", "started_on": _day(d), "in_study": 0} for d in (1, 2)]
    rows += [{"study_id": "kept", "started_on": _day(1)}]
    (found,) = loss_periods(_ledger(spark, rows)).collect()
    assert (found.study_id, found.stage, found.n, found.n_lost) == ("ties", "in_study", 1, 1)
    assert found.first_day == found.last_day == dt.date(2023, 5, 2) and abs(found.excess - 2 / 3) < 1e-12
