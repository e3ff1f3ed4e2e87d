"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job plans its work lazily over the landed tables and returns a DataFrame;
jobs that store a ledger snapshot write it under the cluster's shared folder
(``spark.checkpoint.dir``) before returning what was stored.

Every report also runs from a ledger version that is already stored, without building the
ledger again: pass ``StoredLedger(store, folder)`` in place of the folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.client_info import client_info_pairs
from ledgerline.functions.membership import membership_parts
from ledgerline.operators import archive, arrival, cohort, conflicts, funnel, latency, losses, missingness
from ledgerline.operators import recovery, removal, retention, score_shifts as shifts, scores, study_report as reports, usage
from ledgerline.operators.reconcile import order_ledger
from ledgerline.plans.ledger import LedgerPlan, build_row_counts as _row_counts, exclude_assessments, lineage_rows, plan_ledger
from ledgerline.schema import CONSENT_CUTOFF, DOWNSTREAM_STAGES
from ledgerline.plans import dashboard
from ledgerline.session import fresh_location, prepare_session, shared_dir
from ledgerline.sources import assets, stage_scans
from ledgerline.sources.snapshots import SnapshotStore, StoredLedger, read_ledger_snapshot
from ledgerline.sources.tables import LedgerInputs, read_table


def ledger_plan(spark: SparkSession, root: str) -> LedgerPlan:
    prepare_session(spark)
    return plan_ledger(LedgerInputs.load(spark, root))


def scored_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger without the unscored assessments: the input of every report.

    It is built from the tables in ``root``, or read if ``root`` is a ``StoredLedger``.
    """
    if isinstance(root, StoredLedger):
        prepare_session(spark)
        return read_ledger_snapshot(root.store, root.version)
    return exclude_assessments(ledger_plan(spark, root).ledger)


def write_ledger_snapshot(
    spark: SparkSession,
    root: str,
    store: SnapshotStore,
    run_id: str | None = None,
    fmt: str = "parquet",
    audit: bool = True,
) -> int:
    """Build the ledger, order it, and store it with its lineage as the next version.

    With ``audit`` the row counts of the build steps are stored beside it, most of them
    counted in the rows just written.
    """
    plan = ledger_plan(spark, root)
    counts = partial(_row_counts, plan) if audit else None
    return store.write(order_ledger(plan.ledger), run_id=run_id, fmt=fmt, lineage=lineage_rows(plan), counts=counts)


# -- the ledger and its build steps ------------------------------------------------


def completion_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Build the ledger, write it as the next snapshot, and return the stored rows."""
    store = SnapshotStore(spark, fresh_location(spark, "ledger"))
    version = write_ledger_snapshot(spark, root, store)
    return read_ledger_snapshot(store, version, excluded=())


def snapshot_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Lineage rows stored beside a freshly written ledger snapshot."""
    store = SnapshotStore(spark, fresh_location(spark, "ledger"))
    version = write_ledger_snapshot(spark, root, store)
    return store.read_lineage(version).select(F.lit(version).cast("int").alias("version"), "source", "location")


def build_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return _row_counts(ledger_plan(spark, root))


def consented_adherence(spark: SparkSession, root: str) -> DataFrame:
    return ledger_plan(spark, root).adherence


def archive_records(spark: SparkSession, root: str) -> DataFrame:
    return ledger_plan(spark, root).archive


def resolve_study_assets(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return assets.resolve_study_assets(read_table(spark, root, "study_registry"), read_table(spark, root, "study_assets"))


def presence_sets(spark: SparkSession, root: str) -> DataFrame:
    return ledger_plan(spark, root).presence


def scan_parquet_fallback(spark: SparkSession, root: str) -> DataFrame:
    plan = ledger_plan(spark, root)
    return stage_scans.scan_parquet_fallback(plan.resolved_assets, read_table(spark, root, "parquet_records"))


def scan_score_files(spark: SparkSession, root: str) -> DataFrame:
    plan = ledger_plan(spark, root)
    return stage_scans.scan_score_files(plan.resolved_assets, read_table(spark, root, "score_records"))


def eligible_participants(spark: SparkSession, root: str) -> DataFrame:
    return ledger_plan(spark, root).eligible


def new_opt_outs(spark: SparkSession, root: str) -> DataFrame:
    return ledger_plan(spark, root).new_opt_outs


def opt_out_union(spark: SparkSession, root: str) -> DataFrame:
    return ledger_plan(spark, root).opt_outs


def participant_high_water(spark: SparkSession, root: str) -> DataFrame:
    return cohort.participant_high_water(ledger_plan(spark, root).cohort, CONSENT_CUTOFF)


def latest_uploads(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return archive.latest_uploads(read_table(spark, root, "archive_uploads"))


def dropped_uploads(spark: SparkSession, root: str) -> DataFrame:
    plan = ledger_plan(spark, root)
    return archive.dropped_uploads(
        read_table(spark, root, "archive_uploads"), read_table(spark, root, "participant_versions"), plan.tracked_studies
    )


def upload_study_recovery(spark: SparkSession, root: str) -> DataFrame:
    """The study of uploads lost for want of a participant version, by what else names it."""
    prepare_session(spark)
    return recovery.upload_study_recovery(
        read_table(spark, root, "archive_uploads"),
        read_table(spark, root, "participant_versions"),
        read_table(spark, root, "adherence_records"),
        read_table(spark, root, "study_view_records"),
        resolve_study_assets(spark, root),
    )


def parse_membership(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct packed membership split both ways: first pair, and whole text."""
    prepare_session(spark)
    packed = read_table(spark, root, "participant_versions", "study_memberships")
    distinct = packed.where(F.col("study_memberships").isNotNull()).distinct()
    study, external = membership_parts("study_memberships", first_pair=True)
    study_ref, external_ref = membership_parts("study_memberships", first_pair=False)
    return distinct.select(
        "study_memberships",
        study.alias("study_id"),
        external.alias("external_id"),
        study_ref.alias("study_id_ref"),
        external_ref.alias("external_id_ref"),
    )


def client_info_fields(spark: SparkSession, root: str) -> DataFrame:
    """Key and value pairs of each distinct client-info text."""
    prepare_session(spark)
    texts = read_table(spark, root, "archive_uploads", "client_info")
    distinct = texts.where(F.col("client_info").isNotNull()).distinct()
    return client_info_pairs(distinct)


def downstream_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Downstream ids without an archive record, and whether any upload carries them."""
    plan = ledger_plan(spark, root)
    orphans = plan.presence.join(plan.archive.select("record_id"), "record_id", "left_anti")
    uploaded = read_table(spark, root, "archive_uploads", "record_id").distinct().withColumn("in_uploads", F.lit(True))
    return orphans.join(uploaded, "record_id", "left").select(
        "stage", "record_id", F.coalesce("in_uploads", F.lit(False)).alias("in_uploads")
    )


def reconciliation_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Instances that the ledger splits or counts twice, since activity log and archive disagree or repeat."""
    plan = ledger_plan(spark, root)
    return conflicts.reconciliation_conflicts(plan.adherence, plan.archive)


def opt_out_removal(spark: SparkSession, root: str, store: SnapshotStore | None = None) -> DataFrame:
    """Records of opted-out participants that the ledger still holds.

    Writes the ledger to ``store``, and a version without these records after it.
    """
    store = store or SnapshotStore(spark, fresh_location(spark, "removal"))
    ledger = read_ledger_snapshot(store, write_ledger_snapshot(spark, root, store, audit=False), excluded=())
    inputs = LedgerInputs.load(spark, root)
    theirs = removal.opted_out_uploads(
        opt_out_union(spark, root), inputs.participants, inputs.adherence_records, inputs.participant_versions, inputs.archive_uploads
    )
    shared_dir(spark)
    held = removal.held_records(ledger, theirs).checkpoint()
    store.write(order_ledger(ledger.join(held.select("record_id"), "record_id", "left_anti").select(*ledger.columns)))
    return held


def missing_at_stage(spark: SparkSession, root: str) -> DataFrame:
    return missingness.missing_at_stage(scored_ledger(spark, root))


# -- funnels -------------------------------------------------------------------------


def funnel_all_time(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_all_time(scored_ledger(spark, root))


def funnel_weekly(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_weekly(scored_ledger(spark, root))


def funnel_current_week(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_current_week(funnel.funnel_weekly(scored_ledger(spark, root)))


def funnel_previous_week(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_previous_week(funnel.funnel_weekly(scored_ledger(spark, root)))


def funnel_labels(spark: SparkSession, root: str) -> DataFrame:
    ledger = scored_ledger(spark, root)
    weekly = funnel.funnel_weekly(ledger)
    return funnel.funnel_labels(
        funnel.funnel_all_time(ledger), funnel.funnel_previous_week(weekly), funnel.funnel_current_week(weekly)
    )


def weekly_completed_count(spark: SparkSession, root: str) -> DataFrame:
    return funnel.weekly_completed_count(scored_ledger(spark, root))


def weekly_stage_rates(spark: SparkSession, root: str) -> DataFrame:
    return funnel.weekly_stage_rates(scored_ledger(spark, root))


def stage_rates_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return funnel.stage_rates_by_dimension(scored_ledger(spark, root))


def last_scored_by_study(spark: SparkSession, root: str) -> DataFrame:
    return funnel.last_scored_by_study(scored_ledger(spark, root), read_table(spark, root, "study_registry"))


def study_labels(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return funnel.study_labels(read_table(spark, root, "study_registry"))


def presence_patterns(spark: SparkSession, root: str, unknown_as_true: bool = False) -> DataFrame:
    return funnel.presence_patterns(scored_ledger(spark, root), unknown_as_true)


def presence_matrix(spark: SparkSession, root: str, study: str | None = None) -> DataFrame:
    return funnel.presence_matrix(scored_ledger(spark, root), study)


def participant_session_matrix(spark: SparkSession, root: str, stage: str = "in_study", study: str | None = None) -> DataFrame:
    return funnel.participant_session_matrix(scored_ledger(spark, root), stage, study)


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    return funnel.snapshot_summary(scored_ledger(spark, root))


def study_report(
    spark: SparkSession, root: str, study: str | None = None, stage: str = "in_study", place: str | None = None
) -> DataFrame:
    """A report row per tracked study, or for ``study`` alone.

    The presence matrix and the participant by session matrix of ``stage`` are written under ``place``
    (default: a new shared folder), with one folder per study.
    """
    registry, ledger = read_table(spark, root, "study_registry"), scored_ledger(spark, root)
    if study is not None:
        registry, ledger = registry.where(F.col("study_id") == study), ledger.where(F.col("study_id") == study)
    shared_dir(spark)
    place = place or fresh_location(spark, "study-report")
    rows = ledger.select(reports.REPORT_COLUMNS).checkpoint()
    reports.write_details(rows, registry, place, stage)
    return reports.study_report(rows, registry)


def participant_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention.participant_retention(consented_adherence(spark, root))


def score_release(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """The scores of participants who share data, written under ``place`` with one folder per study."""
    place = place or fresh_location(spark, "scores")
    found = scores.score_release(
        scored_ledger(spark, root), scores.released_scores(resolve_study_assets(spark, root), read_table(spark, root, "score_records"))
    )
    found.repartitionByRange("study_id", "record_id").write.partitionBy("study_id").parquet(place)
    return spark.read.schema(found.schema).parquet(place).select(found.columns)


def score_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Conditions under which an assessment's scores come out higher or lower."""
    shared_dir(spark)
    found = scores.released_scores(resolve_study_assets(spark, root), read_table(spark, root, "score_records"))
    return shifts.score_shifts(scored_ledger(spark, root), found)


# -- missing data ---------------------------------------------------------------------


def _at_risk(
    spark: SparkSession, root: str, start: str | None, end, variables: tuple[str, ...] = missingness.CONDITION_VARIABLES
) -> DataFrame:
    """Completed rows in the range: the stage flags and ``variables``."""
    ledger = scored_ledger(spark, root).select("started_on", *DOWNSTREAM_STAGES, *variables)
    if end is None:
        # The default end needs the whole ledger before the rows can be filtered, so
        # these columns are checkpointed once to the shared folder and read twice.
        shared_dir(spark)
        ledger = ledger.checkpoint(eager=True)
        end = missingness.latest_start(ledger)
    return missingness.completed_in_range(ledger, start, end)


def missingness_contingency(
    spark: SparkSession, root: str, stage: str = "in_scores", start: str | None = missingness.DEFAULT_START, end=None
) -> DataFrame:
    table = missingness.contingency(_at_risk(spark, root, start, end), (stage,))
    return table.select("variable", "category", "missing", "present")


def _supported(spark, root, stage, start, end) -> DataFrame:
    """Supported contingency rows, checkpointed: the odds and the test both read them."""
    shared_dir(spark)
    table = missingness.min_support(missingness.contingency(_at_risk(spark, root, start, end), (stage,)))
    return table.checkpoint(eager=True)


def contingency_min_support(
    spark: SparkSession, root: str, stage: str = "in_scores", start: str | None = missingness.DEFAULT_START, end=None
) -> DataFrame:
    return _supported(spark, root, stage, start, end).select("variable", "category", "missing", "present")


def missingness_chi_square(
    spark: SparkSession, root: str, stage: str = "in_scores", start: str | None = missingness.DEFAULT_START, end=None
) -> DataFrame:
    return missingness.chi_square(_supported(spark, root, stage, start, end)).drop("stage")


def missingness_odds(
    spark: SparkSession, root: str, stage: str = "in_scores", start: str | None = missingness.DEFAULT_START, end=None
) -> DataFrame:
    return missingness.odds(_supported(spark, root, stage, start, end)).select(
        "variable", "category", "missing", "present", "odds"
    )


def missingness_drivers(
    spark: SparkSession,
    root: str,
    stage: str = "in_scores",
    start: str | None = missingness.DEFAULT_START,
    end=None,
    p_cut: float = missingness.P_CUTOFF,
) -> DataFrame:
    supported = _supported(spark, root, stage, start, end)
    found = missingness.drivers(missingness.odds(supported), missingness.chi_square(supported), p_cut)
    return found.select("variable", "category", "missing", "present", "odds", "p_value")


def missingness_labels(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """``missingness_drivers`` with the same parameters, in display form."""
    return missingness.labels(missingness_drivers(spark, root, **parameters))


def missingness_model(
    spark: SparkSession,
    root: str,
    stage: str = "in_scores",
    start: str | None = missingness.DEFAULT_START,
    end=None,
    penalty: float = 0.001,
) -> DataFrame:
    """Which conditions still go with missing data once all the others are accounted for."""
    shared_dir(spark)
    rows = _at_risk(spark, root, start, end).checkpoint(eager=True)
    table = missingness.min_support(missingness.contingency(rows, (stage,)))
    return missingness.model(rows, table, stage, penalty)


def missingness_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """The chi-square tests of all three downstream stages from one aggregation."""
    rows = _at_risk(spark, root, missingness.DEFAULT_START, None)
    supported = missingness.min_support(missingness.contingency(rows, DOWNSTREAM_STAGES)).checkpoint(eager=True)
    return missingness.chi_square(supported)


def stage_loss(spark: SparkSession, root: str, start: str | None = missingness.DEFAULT_START, end=None) -> DataFrame:
    return missingness.stage_loss(_at_risk(spark, root, start, end, ("was_completed",)))


def stage_loss_by_study(
    spark: SparkSession, root: str, start: str | None = missingness.DEFAULT_START, end=None
) -> DataFrame:
    """``stage_loss`` per study: where in the pipeline each study loses its records."""
    rows = _at_risk(spark, root, start, end, ("was_completed", "study_id"))
    return missingness.stage_loss(rows.where(F.col("study_id").isNotNull()), by=("study_id",))


def loss_causes(spark: SparkSession, root: str) -> DataFrame:
    """Where each completed assessment with missing data was lost first, and why."""
    plan = ledger_plan(spark, root)
    stored = {
        "in_study": read_table(spark, root, "study_view_records", "record_id"),
        "in_parquet": read_table(spark, root, "parquet_records", "recordid"),
        "in_scores": read_table(spark, root, "score_records", "recordid"),
    }
    uploads = read_table(spark, root, "archive_uploads", "file_id", "record_id", "instance_guid")
    return losses.loss_causes(
        exclude_assessments(plan.ledger), plan.archive, uploads, dropped_uploads(spark, root), plan.resolved_assets, stored
    )


def loss_periods(spark: SparkSession, root: str) -> DataFrame:
    return losses.loss_periods(scored_ledger(spark, root))


# -- delays ------------------------------------------------------------------------


def record_delays(spark: SparkSession, root: str, wrap_day: bool = False) -> DataFrame:
    return latency.record_delays(scored_ledger(spark, root), wrap_day)


def delay_medians(spark: SparkSession, root: str) -> DataFrame:
    return latency.delay_medians(record_delays(spark, root))


def weekly_delay_medians(spark: SparkSession, root: str) -> DataFrame:
    return latency.weekly_delay_medians(record_delays(spark, root))


def approx_weekly_delay_medians(spark: SparkSession, root: str) -> DataFrame:
    return latency.approx_weekly_delay_medians(record_delays(spark, root))


def weekly_delays_long(spark: SparkSession, root: str) -> DataFrame:
    return latency.weekly_delays_long(latency.weekly_delay_medians(record_delays(spark, root)))


def delay_density(spark: SparkSession, root: str) -> DataFrame:
    return latency.delay_density(record_delays(spark, root))


def arrival_curve(spark: SparkSession, root: str) -> DataFrame:
    """How many completed assessments reach archive and study view within so many days."""
    ledger = scored_ledger(spark, root)
    return arrival.arrival_curve(
        ledger, read_table(spark, root, "archive_uploads"), read_table(spark, root, "study_view_records"), resolve_study_assets(spark, root)
    )


# -- usage -------------------------------------------------------------------------


def app_version_users(spark: SparkSession, root: str) -> DataFrame:
    return usage.app_version_users(scored_ledger(spark, root))


def approx_app_version_users(spark: SparkSession, root: str) -> DataFrame:
    return usage.approx_app_version_users(scored_ledger(spark, root))


def app_version_share(spark: SparkSession, root: str) -> DataFrame:
    return usage.app_version_share(usage.app_version_users(scored_ledger(spark, root)))


def _stored_share(spark: SparkSession, root: str) -> DataFrame:
    """The shares, checkpointed: finding the weeks reads them as well as the report."""
    shared_dir(spark)
    return app_version_share(spark, root).checkpoint()


def app_version_matrix(spark: SparkSession, root: str) -> DataFrame:
    return usage.app_version_matrix(_stored_share(spark, root))


def latest_app_share(spark: SparkSession, root: str) -> DataFrame:
    return usage.latest_app_share(_stored_share(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return usage.monthly_active_users(scored_ledger(spark, root))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return usage.approx_monthly_active_users(scored_ledger(spark, root))


def current_month_users(spark: SparkSession, root: str) -> DataFrame:
    return usage.current_month_users(usage.monthly_active_users(scored_ledger(spark, root)))


# -- whole report runs -------------------------------------------------------------


def adherence_overview(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the build script's overview tables, start times filled from uploads."""
    shared_dir(spark)
    return dashboard.adherence_overview(scored_ledger(spark, root))
