"""Declared schemas of the inputs and of the completion ledger.

Inputs are read with these schemas rather than inferred ones, so every scan prunes
to the columns an operator uses and a drifted file fails loudly instead of
silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, B, D, T = StringType(), IntegerType(), LongType(), BooleanType(), DoubleType(), TimestampType()

INPUT_SCHEMAS: dict[str, StructType] = {
    "study_registry": _struct(("study_id", S), ("project_id", S), ("name", S), ("added_on", T)),
    "study_assets": _struct(
        ("parent_id", S), ("asset_id", S), ("name", S), ("type", S), ("position", I)
    ),
    "participants": _struct(
        ("participant_id", S),
        ("study_ids", ArrayType(S, True)),
        ("external_id", S),
        ("created_on", S),
        ("status", S),
    ),
    "participant_details": _struct(("participant_id", S), ("sharing_scope", S), ("fetched_on", T)),
    "known_opt_outs": _struct(("participant_id", S)),
    "adherence_records": _struct(
        ("user_id", S),
        ("study_id", S),
        ("instance_guid", S),
        ("session_guid", S),
        ("assessment_guid", S),
        ("started_on", S),
        ("finished_on", S),
        ("declined", B),
        ("event_timestamp", S),
        ("uploaded_on", S),
        ("client_time_zone", S),
        ("type", S),
    ),
    "archive_uploads": _struct(
        ("file_id", L),
        ("record_id", S),
        ("health_code", S),
        ("participant_version", I),
        ("instance_guid", S),
        ("uploaded_on", S),
        ("exported_on", L),
        ("created_on", L),
        ("modified_on", L),
        ("event_timestamp", L),
        ("assessment_id", S),
        ("assessment_guid", S),
        ("assessment_revision", I),
        ("client_info", S),
        ("client_time_zone", S),
        ("schedule_guid", S),
        ("session_instance_guid", S),
        ("session_instance_start_day", I),
        ("session_start_event_id", S),
        ("file_name", S),
    ),
    "participant_versions": _struct(
        ("health_code", S),
        ("participant_version", I),
        ("study_memberships", S),
        ("client_time_zone", S),
        ("languages", S),
        ("data_groups", S),
        ("created_on", L),
        ("modified_on", L),
    ),
    "study_view_records": _struct(
        ("view_id", S), ("file_id", L), ("record_id", S), ("created_on", T), ("content_size", L)
    ),
    "parquet_records": _struct(("folder_id", S), ("dataset", S), ("recordid", S), ("file_path", S)),
    "score_records": _struct(
        ("file_id", S), ("recordid", S), ("assessmentid", S), ("score_name", S), ("score_value", D)
    ),
}

INPUT_TABLES: tuple[str, ...] = tuple(INPUT_SCHEMAS)

# The four downstream presence flags of a ledger row, in pipeline order.
STAGE_FLAGS: tuple[str, ...] = ("in_archive", "in_study", "in_parquet", "in_scores")

# Funnel order: the completion flag first, then each storage stage.
FUNNEL_STAGES: tuple[str, ...] = ("was_completed",) + STAGE_FLAGS

# Stages filled from the per-study stores, and the stage a record must reach first.
DOWNSTREAM_STAGES: tuple[str, ...] = ("in_study", "in_parquet", "in_scores")
PRIOR_STAGE: dict[str, str | None] = {"in_study": None, "in_parquet": "in_study", "in_scores": "in_parquet"}

LEDGER_SCHEMA = _struct(
    ("record_id", S),
    ("was_completed", I),
    ("in_archive", I),
    ("in_study", I),
    ("in_parquet", I),
    ("in_scores", I),
    ("assessment_id", S),
    ("started_on", T),
    ("external_id", S),
    ("health_code", S),
    ("study_id", S),
    ("study_memberships", S),
    ("instance_guid", S),
    ("user_id", S),
    ("session_guid", S),
    ("assessment_guid", S),
    ("finished_on", T),
    ("declined", B),
    ("event_timestamp", T),
    ("client_time_zone", S),
    ("file_id", L),
    ("participant_version", I),
    ("uploaded_on", T),
    ("exported_on", T),
    ("created_on", T),
    ("modified_on", T),
    ("event_timestamp_export", T),
    ("assessment_revision", I),
    ("schedule_guid", S),
    ("session_instance_guid", S),
    ("session_instance_start_day", I),
    ("session_start_event_id", S),
    ("languages", S),
    ("app_version", S),
    ("os_name", S),
    ("os_version", S),
    ("device_name", S),
)

LEDGER_COLUMNS: tuple[str, ...] = tuple(f.name for f in LEDGER_SCHEMA.fields)

# Time columns of a stored ledger; they are re-typed when a snapshot is read back.
LEDGER_TIME_COLUMNS: tuple[str, ...] = tuple(
    f.name for f in LEDGER_SCHEMA.fields if isinstance(f.dataType, TimestampType)
)

# The client-info keys that become ledger columns.
CLIENT_INFO_COLUMNS: dict[str, str] = {
    "app_version": "appVersion",
    "os_name": "osName",
    "os_version": "osVersion",
    "device_name": "deviceName",
}

# Defaults taken from the monitored deployment.
CONSENT_CUTOFF = "2023-05-09T18:03:39.567Z"  # creation time of the last participant checked for consent
UNSCORED_ASSESSMENTS: tuple[str, ...] = ("fnamea",)  # assessments that never get a score file
NO_SHARING_SCOPE = "no_sharing"
