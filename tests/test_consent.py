"""Consent checks carried from run to run, and records of people who opted out."""

import datetime as dt
import os

from ledgerline.plans import jobs
from ledgerline.plans.consent import ConsentChecks
from ledgerline.sources.snapshots import SnapshotStore, read_ledger_snapshot
from support import data_dir, spark_rows


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def test_runs_continue_from_the_stored_state(spark, scratch):
    root = os.path.join(scratch, "consent")
    cohort = spark.createDataFrame([("a", day(1)), ("b", day(2)), ("c", day(3)), ("d", day(4)), ("e", None)], "participant_id string, created_on timestamp")
    details = spark.createDataFrame([(p, "no_sharing") for p in "abbcde"] + [("c", None)], "participant_id string, sharing_scope string")
    ConsentChecks(spark, root).start(spark.createDataFrame([("x",), ("x",), ("c",), (None,)], "participant_id string"), cutoff="2024-01-01T00:00:00Z")
    # Each run has an object of its own, so that only the stored state links them.
    ConsentChecks(spark, root).run("one", cohort, details, before=day(4))
    ConsentChecks(spark, root).run("two", cohort, details)
    before = ConsentChecks(spark, root).report().collect()
    ConsentChecks(spark, root).run("two", cohort, details)
    ConsentChecks(spark, root).start(details.select("participant_id"))
    checks = ConsentChecks(spark, root)
    assert checks.report().collect() == before
    assert [(r.run, r.n_checked, r.n_new, r.n_opted_out) for r in before] == [("one", 2, 1, 3), ("two", 1, 1, 4)]
    assert sorted(r.participant_id for r in checks.opt_outs().collect()) == ["b", "c", "d", "x"]
    assert checks.cutoff() == day(4).replace(tzinfo=None)


def test_the_published_ledger_lacks_exactly_the_found_records(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "published"))
    found = {r.record_id: r.n_rows for r in jobs.opt_out_removal(spark, data_dir("sf0.001"), store).collect()}
    before, after = (spark_rows(read_ledger_snapshot(store, v, excluded=())) for v in (1, 2))
    gone = before - after
    assert found and not after - before
    assert sum(gone.values()) == sum(found.values()) and {row[0] for row in gone} == set(found)
