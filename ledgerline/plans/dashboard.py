"""Whole report runs over one ledger: the dashboard and the build script's overview.

A run reads its ledger once, keeps it cached for the duration of the run, and
derives every report table from that one copy.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.operators import funnel, latency, missingness, usage
from ledgerline.session import shared_dir
from ledgerline.sources.snapshots import SnapshotStore, read_ledger_history, read_ledger_snapshot


def dashboard_tables(ledger: DataFrame, study_registry: DataFrame, history: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every dashboard table for ``ledger`` (rows without the unscored assessments)."""
    weekly = funnel.funnel_weekly(ledger)
    all_time = funnel.funnel_all_time(ledger)
    previous, current = funnel.funnel_previous_week(weekly), funnel.funnel_current_week(weekly)
    delays = latency.record_delays(ledger)
    share = usage.app_version_share(usage.app_version_users(ledger))
    matrix = usage.app_version_matrix(share)
    monthly = usage.monthly_active_users(ledger)
    end = missingness.latest_start(ledger)
    supported = missingness.min_support(
        missingness.contingency(missingness.completed_in_range(ledger, missingness.DEFAULT_START, end))
    )
    drivers = missingness.drivers(missingness.odds(supported), missingness.chi_square(supported)).drop("stage")
    tables = {
        "funnel_all_time": all_time,
        "funnel_previous_week": previous,
        "funnel_current_week": current,
        "funnel_labels": funnel.funnel_labels(all_time, previous, current),
        "last_scored_by_study": funnel.last_scored_by_study(ledger, study_registry),
        "weekly_completed_count": funnel.weekly_completed_count(ledger),
        "weekly_stage_rates": funnel.weekly_stage_rates(ledger),
        "missingness_drivers": drivers,
        "presence_matrix": funnel.presence_matrix(ledger),
        "participant_session_matrix": funnel.participant_session_matrix(ledger),
        "weekly_delay_medians": latency.weekly_delay_medians(delays),
        "app_version_matrix": matrix,
        "latest_app_share": usage.latest_app_share(share),
        "monthly_active_users": monthly,
        "current_month_users": usage.current_month_users(monthly),
    }
    if history is not None:
        tables["snapshot_trend"] = funnel.snapshot_summary(history, by=("version",))
    return tables


def _write_counted(df: DataFrame, path: str) -> int:
    observed = Observation()
    df.observe(observed, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
    return int(observed.get["n"])


def completion_report(store: SnapshotStore, study_registry: DataFrame, out_root: str, floor: int = 7) -> DataFrame:
    """Write every dashboard table for the latest snapshot under ``out_root``.

    Returns ``report, n_rows``. The latest snapshot is read once and cached while the
    tables are written; the trend table reads the stored history from ``floor`` on, or
    the latest version alone while the store has none as high.
    """
    spark = store.spark
    ledger = read_ledger_snapshot(store).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        history = read_ledger_history(store, min(floor, store.latest_version()))
        tables = dashboard_tables(ledger, study_registry, history)
        counts = [(name, _write_counted(df, f"{out_root.rstrip('/')}/{name}")) for name, df in tables.items()]
    finally:
        ledger.unpersist()
    return spark.createDataFrame(counts, "report string, n_rows bigint")


def fill_start_from_upload(ledger: DataFrame) -> DataFrame:
    """Use the upload time as the start time of rows that have none."""
    return ledger.withColumn("started_on", F.coalesce("started_on", "uploaded_on"))


def overview_tables(ledger: DataFrame) -> dict[str, DataFrame]:
    """The build script's own report over rows with missing start times filled in."""
    filled = fill_start_from_upload(ledger)
    delays = latency.record_delays(filled)
    return {
        "presence_matrix": funnel.presence_matrix(filled),
        "presence_patterns": funnel.presence_patterns(filled),
        "weekly_stage_rates": funnel.weekly_stage_rates(filled),
        "stage_rates_by_dimension": funnel.stage_rates_by_dimension(filled),
        "delay_medians": latency.delay_medians(delays),
        "delay_density": latency.delay_density(delays),
        "weekly_delay_medians": latency.weekly_delay_medians(delays),
    }


def adherence_overview(ledger: DataFrame) -> DataFrame:
    """``report, n_rows`` of each overview table.

    The ledger is checkpointed to the shared checkpoint folder first, so the seven
    tables read one stored copy and a lost executor recomputes from that copy rather
    than from the whole build.
    """
    shared_dir(ledger.sparkSession)
    stored = ledger.checkpoint(eager=True)
    counts = [(name, df.count()) for name, df in overview_tables(stored).items()]
    return ledger.sparkSession.createDataFrame(counts, "report string, n_rows bigint")
