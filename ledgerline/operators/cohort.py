"""Who is followed, and who has consented to share data.

A participant is followed in the first study of their enrolment list. Participants
created after the last consent check have their sharing scope looked up; those set
to ``no_sharing`` join the known opt-outs. The activity log keeps only records of
followed participants who share, for the study they are followed in.

This is not a privacy filter for the whole ledger: an opted-out participant's
uploads still reach the ledger from the archive side, with an unknown completion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.times import iso_instant
from ledgerline.schema import CONSENT_CUTOFF, NO_SHARING_SCOPE


def tracked_study_ids(study_registry: DataFrame) -> DataFrame:
    return study_registry.select("study_id").where(F.col("study_id").isNotNull()).distinct()


def study_cohort(participants: DataFrame, tracked_studies: DataFrame) -> DataFrame:
    """Participants whose first enrolled study is tracked.

    Returns ``participant_id, study_id, external_id, created_on`` with ``study_id`` the
    first study and ``created_on`` as an instant. Empty or null lists never qualify.
    """
    firsts = participants.select(
        "participant_id",
        F.get("study_ids", 0).alias("study_id"),
        "external_id",
        iso_instant("created_on").alias("created_on"),
    )
    return firsts.join(tracked_studies, "study_id", "left_semi").select(
        "participant_id", "study_id", "external_id", "created_on"
    )


def new_opt_outs(cohort: DataFrame, participant_details: DataFrame, cutoff: str | None = CONSENT_CUTOFF) -> DataFrame:
    """Cohort members created strictly after ``cutoff`` with a ``no_sharing`` scope.

    ``cutoff=None`` re-checks every cohort member.
    """
    candidates = cohort
    if cutoff is not None:
        candidates = cohort.where(F.col("created_on") > iso_instant(F.lit(cutoff)))
    refusing = participant_details.where(F.col("sharing_scope") == NO_SHARING_SCOPE).select("participant_id")
    return candidates.join(refusing, "participant_id", "left_semi").select("participant_id", "created_on")


def opt_out_union(known_opt_outs: DataFrame, new: DataFrame) -> DataFrame:
    """Known and newly found opt-outs, one row per id, tagged ``known`` or ``new``."""
    tagged = known_opt_outs.select("participant_id", F.lit(1).alias("known")).unionByName(
        new.select("participant_id", F.lit(0).alias("known"))
    )
    return tagged.groupBy("participant_id").agg(
        F.when(F.max("known") == 1, F.lit("known")).otherwise(F.lit("new")).alias("source")
    )


def eligible_participants(cohort: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Cohort members that are not opted out."""
    return cohort.join(opt_outs.select("participant_id"), "participant_id", "left_anti")


def consented_adherence(adherence_records: DataFrame, eligible: DataFrame) -> DataFrame:
    """Distinct activity records of eligible participants, in the study they are followed in.

    Exact repeated rows count once. Times become instants; ``was_completed`` is 1 when
    the record finished and was not declined (a null ``declined`` counts as false).
    """
    people = eligible.select(
        F.col("participant_id").alias("user_id"), F.col("study_id"), F.col("external_id")
    ).distinct()
    # Repeated rows are removed where the ledger joins the rows to the archive. In the partitions of
    # this join, all rows of a very active participant would have to stay in one task.
    kept = adherence_records.join(people, ["user_id", "study_id"], "inner").repartition("instance_guid").distinct()
    return kept.select(
        "user_id",
        "study_id",
        "instance_guid",
        "session_guid",
        "assessment_guid",
        iso_instant("started_on").alias("started_on"),
        iso_instant("finished_on").alias("finished_on"),
        "declined",
        iso_instant("event_timestamp").alias("event_timestamp"),
        "client_time_zone",
        "external_id",
        (F.col("finished_on").isNotNull() & ~F.coalesce(F.col("declined"), F.lit(False)))
        .cast("int")
        .alias("was_completed"),
    )


def participant_high_water(cohort: DataFrame, cutoff: str | None = CONSENT_CUTOFF) -> DataFrame:
    """Latest cohort creation time (the next consent cutoff) and how many are after ``cutoff``."""
    after = F.col("created_on") > iso_instant(F.lit(cutoff)) if cutoff is not None else F.col("created_on").isNotNull()
    return cohort.agg(
        F.max("created_on").alias("last_created_on"),
        F.count_if(after).cast("long").alias("n_after"),
    )
