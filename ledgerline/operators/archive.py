"""The central archive's side of the ledger.

A record can be uploaded several times; only its last upload counts. The kept
upload is joined to the participant version that produced it, which carries the
study membership, and records of untracked studies are dropped. The upload is
chosen *before* the study filter, so a superseded upload never comes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.membership import membership_parts
from ledgerline.functions.times import epoch_ms_instant, iso_instant

VERSION_KEYS = ["health_code", "participant_version"]


def _upload_order() -> Window:
    # Latest upload first; a null or unparseable upload time counts as the latest of
    # all, and the largest file id breaks ties.
    return Window.partitionBy("record_id").orderBy(
        F.desc_nulls_first("uploaded_ts"), F.desc("file_id"), F.desc(_version_hash())
    )


def _version_hash() -> Column:
    """Settles which of several rows of one file is kept, should they name different versions."""
    return F.xxhash64(*VERSION_KEYS)


def ranked_uploads(archive_uploads: DataFrame) -> DataFrame:
    """Every distinct upload with ``uploaded_ts``, its rank within the record and ``n_files``.

    Uploads are hash-partitioned once on ``record_id``; the copy removal and the
    window both reuse that partitioning. Groups are bounded by the uploads of one
    record, so no task holds more than a handful of rows per key.
    """
    per_record = archive_uploads.repartition("record_id").dropDuplicates(["record_id", "file_id"])
    with_ts = per_record.withColumn("uploaded_ts", iso_instant("uploaded_on"))
    return with_ts.withColumn("upload_rank", F.row_number().over(_upload_order())).withColumn(
        "n_files", F.count(F.lit(1)).over(Window.partitionBy("record_id"))
    )


def latest_uploads(archive_uploads: DataFrame) -> DataFrame:
    """One row per record: its kept upload and the number of distinct files."""
    return ranked_uploads(archive_uploads).where(F.col("upload_rank") == 1).select(
        "record_id",
        "file_id",
        F.col("uploaded_ts").alias("uploaded_on"),
        "health_code",
        "participant_version",
        "instance_guid",
        F.col("n_files").cast("long").alias("n_files"),
    )


def kept_upload_rows(archive_uploads: DataFrame) -> DataFrame:
    """The full row of each record's kept upload (raw columns plus ``uploaded_ts``)."""
    latest = (
        archive_uploads.withColumn("uploaded_ts", iso_instant("uploaded_on"))
        .repartition("record_id")
        .withColumn("upload_rank", F.row_number().over(_upload_order()))
    )
    return latest.where(F.col("upload_rank") == 1).drop("upload_rank")


def version_memberships(participant_versions: DataFrame) -> DataFrame:
    """One row per (health_code, participant_version) with its membership and languages.

    When repeated version rows disagree, the smallest (memberships, languages) pair
    is kept so that every run makes the same choice.
    """
    return participant_versions.groupBy(*VERSION_KEYS).agg(
        F.min(F.struct("study_memberships", "languages")).alias("v")
    ).select(*VERSION_KEYS, F.col("v.study_memberships").alias("study_memberships"), F.col("v.languages").alias("languages"))


def kept_memberships(archive_uploads: DataFrame, versions: DataFrame) -> DataFrame:
    """Membership and languages of each record's kept upload, if its version is one of ``versions``.

    Only keys and these two texts are moved; the choice is that of ``kept_upload_rows``.
    """
    uploaded = iso_instant("uploaded_on")
    place = F.struct(uploaded.isNull(), uploaded, "file_id", _version_hash()).alias("place")
    placed = archive_uploads.select("record_id", *VERSION_KEYS, place)
    found = F.when(F.col("found"), F.struct("study_memberships", "languages"))
    joined = placed.join(versions.withColumn("found", F.lit(True)), VERSION_KEYS, "left")
    kept = joined.groupBy("record_id").agg(F.max_by(found, "place").alias("v"))
    return kept.where(F.col("v").isNotNull()).select("record_id", "v.*")


ARCHIVE_COLUMNS = [
    "record_id",
    "file_id",
    "health_code",
    "participant_version",
    "instance_guid",
    "study_id",
    "external_id",
    "study_memberships",
    "languages",
    "uploaded_on",
    "exported_on",
    "created_on",
    "modified_on",
    "event_timestamp_export",
    "assessment_id",
    "assessment_guid",
    "assessment_revision",
    "client_info",
    "client_time_zone",
    "schedule_guid",
    "session_instance_guid",
    "session_instance_start_day",
    "session_start_event_id",
    "in_archive",
]


def archive_records(
    archive_uploads: DataFrame, participant_versions: DataFrame, tracked_studies: DataFrame
) -> DataFrame:
    """Deduplicated archive uploads of tracked studies, one row per record.

    The join to participant versions is many-to-one. A load-test participant can hold
    a large share of all uploads; adaptive execution splits that hot join partition
    (skew join), and the version table is broadcast when it is small. Only the uploads' keys
    take part in it. Their other columns are moved once, by ``record_id``, as the joins that
    follow need them. Uploads without a version take part in the choice.
    """
    study_id, external_id = membership_parts("study_memberships")
    versions = version_memberships(participant_versions).withColumn("study_id", study_id)
    members = kept_memberships(archive_uploads, versions.join(tracked_studies, "study_id", "left_semi"))
    kept = kept_upload_rows(archive_uploads).join(members, "record_id")
    tracked = kept.withColumn("study_id", study_id).withColumn("external_id", external_id)
    return tracked.select(
        "record_id",
        "file_id",
        "health_code",
        "participant_version",
        "instance_guid",
        "study_id",
        "external_id",
        "study_memberships",
        "languages",
        F.col("uploaded_ts").alias("uploaded_on"),
        epoch_ms_instant("exported_on").alias("exported_on"),
        epoch_ms_instant("created_on").alias("created_on"),
        epoch_ms_instant("modified_on").alias("modified_on"),
        epoch_ms_instant("event_timestamp").alias("event_timestamp_export"),
        "assessment_id",
        "assessment_guid",
        "assessment_revision",
        "client_info",
        "client_time_zone",
        "schedule_guid",
        "session_instance_guid",
        "session_instance_start_day",
        "session_start_event_id",
        F.lit(1).alias("in_archive"),
    )


def dropped_uploads(
    archive_uploads: DataFrame, participant_versions: DataFrame, tracked_studies: DataFrame
) -> DataFrame:
    """Distinct uploads that do not supply an archive record, with the first reason.

    ``superseded``: a later upload of the same record is kept. ``no_version``: no
    participant version matches. ``untracked_study``: the membership's study is
    missing or not tracked.
    """
    ranked = ranked_uploads(archive_uploads)
    version_keys = version_memberships(participant_versions)
    with_version = ranked.join(
        version_keys.withColumn("__has_version", F.lit(True)), VERSION_KEYS, "left"
    )
    study_id, _ = membership_parts("study_memberships")
    with_study = with_version.withColumn("__study", study_id).join(
        tracked_studies.select(F.col("study_id").alias("__study"), F.lit(True).alias("__tracked")),
        "__study",
        "left",
    )
    reason = (
        F.when(F.col("upload_rank") > 1, F.lit("superseded"))
        .when(F.col("__has_version").isNull(), F.lit("no_version"))
        .when(F.col("__tracked").isNull(), F.lit("untracked_study"))
    )
    return with_study.select("file_id", "record_id", reason.alias("reason")).where(F.col("reason").isNotNull())
