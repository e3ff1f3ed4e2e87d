"""Reports read from a stored ledger equal those of a ledger built anew."""

import pytest

from ledgerline import reference_sql
from ledgerline.plans import jobs
from ledgerline.sources.snapshots import SnapshotStore, StoredLedger
from support import assert_same_rows, duck_connection
from test_reference_sql import _root

REPORTS = ["funnel_all_time", "weekly_stage_rates", "missing_at_stage", "missingness_drivers", "delay_medians", "latest_app_share", "app_version_matrix", "loss_periods"]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    store = SnapshotStore(spark, str(tmp_path_factory.mktemp("ledger")))
    jobs.write_ledger_snapshot(spark, _root(), store, audit=False)
    return store


def test_names_of_studies_come_from_the_folder(spark, stored):
    report = jobs.last_scored_by_study(spark, StoredLedger(stored, _root(), version=1))
    assert_same_rows(report, duck_connection(_root()), reference_sql.statement("last_scored_by_study"))
