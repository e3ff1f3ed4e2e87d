"""The study of uploads that are lost for want of a participant version.

An upload without its version has no study membership, so the ledger drops it. Other rows often
still name the study: another version of the same participant, the activity record of the same
instance, or the study's own data view. The first kind that names one decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.membership import membership_parts
from ledgerline.operators.archive import VERSION_KEYS, kept_upload_rows

#: Kinds of evidence, the most trusted first.
EVIDENCE = ("version", "activity", "view")
#: Stands above every version number, for uploads without one.
_ABOVE_ALL = 1 << 40


def uploads_without_version(archive_uploads: DataFrame, participant_versions: DataFrame) -> DataFrame:
    """The upload kept of each record, where no participant version matches it."""
    kept = kept_upload_rows(archive_uploads).select("file_id", "record_id", "instance_guid", *VERSION_KEYS)
    return kept.join(participant_versions.select(*VERSION_KEYS), VERSION_KEYS, "left_anti")


def nearest_version_study(wanted: DataFrame, participant_versions: DataFrame) -> DataFrame:
    """``(health_code, at, study_id)`` for every ``wanted(health_code, at)`` with a neighbouring version.

    That is the highest version below ``at``, else the lowest above it, among those that name a
    study. Wanted and known versions are sorted together, so the match takes no join over a range,
    and each distinct version stands once however many uploads ask for it.
    """
    known = participant_versions.select("health_code", F.col("participant_version").cast("long").alias("at"), membership_parts("study_memberships")[0].alias("study_id"))
    known = known.where("health_code is not null and at is not null and study_id is not null")
    known = known.groupBy("health_code", "at").agg(F.min("study_id").alias("study_id"))
    asked = wanted.where("health_code is not null").select("health_code", "at").distinct()
    line = known.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)

    def nearest(direction: int):
        ordered = Window.partitionBy("health_code").orderBy(F.col("at") * direction)
        return F.last("study_id", ignorenulls=True).over(ordered.rangeBetween(Window.unboundedPreceding, -1))

    found = line.select("health_code", "at", "asked", F.coalesce(nearest(1), nearest(-1)).alias("study_id"))
    return found.where("asked and study_id is not null").drop("asked")


def upload_study_recovery(
    archive_uploads: DataFrame, participant_versions: DataFrame, adherence_records: DataFrame,
    study_view_records: DataFrame, resolved_assets: DataFrame,
) -> DataFrame:
    """``(file_id, record_id, study_id, evidence)`` for every kept upload without a participant version.

    If the deciding evidence names several studies, the first in code point order counts. Both
    columns are null where nothing names a study, which need not be a tracked one.
    """
    lost = uploads_without_version(archive_uploads, participant_versions)
    lost = lost.withColumn("at", F.coalesce(F.col("participant_version").cast("long"), F.lit(_ABOVE_ALL)))
    by_activity = adherence_records.groupBy("instance_guid").agg(F.min("study_id").alias("study_id"))
    views = resolved_assets.where("view_id is not null").select("view_id", "study_id")
    by_view = study_view_records.join(views, "view_id").groupBy("record_id").agg(F.min("study_id").alias("study_id"))
    sources = (
        (nearest_version_study(lost, participant_versions), ["health_code", "at"]),
        (by_activity, ["instance_guid"]),
        (by_view, ["record_id"]),
    )
    # Inner joins leave out null keys, which would otherwise meet in one task.
    named = [
        lost.join(studies, keys).where("study_id is not null").select("file_id", F.struct(F.lit(rank).alias("rank"), "study_id").alias("first"))
        for rank, (studies, keys) in enumerate(sources)
    ]
    first = named[0].unionByName(named[1]).unionByName(named[2]).groupBy("file_id").agg(F.min("first").alias("first"))
    kind = F.get(F.array(*map(F.lit, EVIDENCE)), F.col("first.rank"))
    return lost.join(first, "file_id", "left").select("file_id", "record_id", F.col("first.study_id").alias("study_id"), kind.alias("evidence"))
