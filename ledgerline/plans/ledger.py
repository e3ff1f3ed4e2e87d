"""The ledger build as one lazy Spark plan.

``plan_ledger`` wires the operators together and keeps every intermediate result,
so audits (row counts, lineage) read the same plan that produces the ledger.
Nothing runs until an action; Catalyst prunes each input scan to the columns used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import archive, cohort, reconcile
from ledgerline.schema import CONSENT_CUTOFF, UNSCORED_ASSESSMENTS
from ledgerline.sources import assets, stage_scans
from ledgerline.sources.tables import LedgerInputs


@dataclass(frozen=True)
class LedgerPlan:
    tracked_studies: DataFrame
    cohort: DataFrame
    new_opt_outs: DataFrame
    opt_outs: DataFrame
    eligible: DataFrame
    adherence: DataFrame
    archive: DataFrame
    resolved_assets: DataFrame
    presence: DataFrame
    ledger: DataFrame


def plan_ledger(inputs: LedgerInputs, consent_cutoff: str | None = CONSENT_CUTOFF) -> LedgerPlan:
    """Plan the completion ledger and its intermediate steps over ``inputs``."""
    tracked = cohort.tracked_study_ids(inputs.study_registry)
    members = cohort.study_cohort(inputs.participants, tracked)
    new = cohort.new_opt_outs(members, inputs.participant_details, consent_cutoff)
    opt_outs = cohort.opt_out_union(inputs.known_opt_outs, new)
    eligible = cohort.eligible_participants(members, opt_outs)
    adherence = cohort.consented_adherence(inputs.adherence_records, eligible)
    archived = archive.archive_records(inputs.archive_uploads, inputs.participant_versions, tracked)
    resolved = assets.resolve_study_assets(inputs.study_registry, inputs.study_assets)
    sightings = stage_scans.stage_sightings(
        resolved, inputs.study_view_records, inputs.parquet_records, inputs.score_records
    )
    presence = sightings.distinct()
    ledger = reconcile.build_completion_ledger(adherence, archived, sightings)
    return LedgerPlan(
        tracked_studies=tracked,
        cohort=members,
        new_opt_outs=new,
        opt_outs=opt_outs,
        eligible=eligible,
        adherence=adherence,
        archive=archived,
        resolved_assets=resolved,
        presence=presence,
        ledger=ledger,
    )


def exclude_assessments(ledger: DataFrame, excluded: tuple[str, ...] = UNSCORED_ASSESSMENTS) -> DataFrame:
    """Drop rows of assessments that are never scored; rows without an assessment id stay."""
    aid = F.col("assessment_id")
    return ledger.where(aid.isNull() | ~aid.isin(*excluded))


def _activity_count(ledger: DataFrame) -> DataFrame:
    """How many activity records a ledger holds, as ``n``.

    Those of an instance stand there once for each archive record of it, or once if it has none.
    """
    instance = ["instance_guid", "external_id"]
    records = ledger.where(F.col("user_id").isNotNull()).groupBy(*instance, "record_id").count()
    return records.groupBy(*instance).agg(F.max("count").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))


def build_row_counts(plan: LedgerPlan, ledger: DataFrame | None = None) -> DataFrame:
    """Row counts after each build step, as one small DataFrame (``step, n``).

    The steps from the activity log on are counted in the ledger itself, which holds every row
    of theirs. Pass the stored rows as ``ledger`` to spare building it again.
    """
    ledger = plan.ledger if ledger is None else ledger
    count = F.count(F.lit(1)).cast("long")
    built = [
        ("participants_in_studies", plan.cohort),
        ("participants_with_sharing", plan.eligible),
    ]
    counts = [df.agg(count.alias("n")).select(F.lit(step).alias("step"), "n") for step, df in built]
    counts.append(_activity_count(ledger).select(F.lit("consented_adherence").alias("step"), "n"))
    # A record is one row of the archive, and one id of each stage that holds it.
    flags = {"archive_records": "in_archive", "study_ids": "in_study", "parquet_ids": "in_parquet", "score_ids": "in_scores"}
    # Rows that neither the archive nor the activity log has were seen downstream only.
    reconciled = F.count_if((F.col("in_archive") == 1) | F.col("user_id").isNotNull())
    records = ledger.groupBy("record_id").agg(
        *[F.max(flag).alias(step) for step, flag in flags.items()], reconciled.alias("reconciled"), count.alias("ledger")
    )
    steps = [*flags, "reconciled", "ledger"]
    totals = records.agg(*[F.coalesce(F.sum(step), F.lit(0)).cast("long").alias(step) for step in steps])
    out = totals.select(F.inline(F.array(*[F.struct(F.lit(step).alias("step"), F.col(step).alias("n")) for step in steps])))
    for c in counts:
        out = out.unionByName(c)
    return out


def lineage_rows(plan: LedgerPlan) -> DataFrame:
    """Inputs of a build: whole tables as ``*``, per-study stores by their resolved ids."""
    whole = [
        "study_registry",
        "study_assets",
        "participants",
        "participant_details",
        "known_opt_outs",
        "adherence_records",
        "archive_uploads",
        "participant_versions",
    ]
    spark = plan.ledger.sparkSession
    tables = spark.createDataFrame([(t, "*") for t in whole], "source string, location string")
    located = plan.resolved_assets.select(
        F.inline(
            F.array(
                F.struct(F.lit("study_view_records").alias("source"), F.col("view_id").alias("location")),
                F.struct(F.lit("parquet_records").alias("source"), F.col("parquet_folder_id").alias("location")),
                F.struct(F.lit("score_records").alias("source"), F.col("score_file_id").alias("location")),
            )
        )
    ).where(F.col("location").isNotNull())
    return tables.unionByName(located).distinct()
