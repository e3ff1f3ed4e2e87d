"""Records of participants who share no data.

Opting out removes a participant from the activity log only. Their uploads carry no participant
id, so they are traced by the instances they acted on and by the external ids of their memberships.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.membership import membership_parts


def opted_out_uploads(
    opt_outs: DataFrame, participants: DataFrame, adherence_records: DataFrame, participant_versions: DataFrame, archive_uploads: DataFrame
) -> DataFrame:
    """Distinct ``record_id`` of every upload that belongs to an opted-out participant.

    An upload is theirs if they have an activity record of its instance, or if its health code has a
    membership in one of their studies under their external id. Superseded uploads count too.
    """
    ids = opt_outs.select("participant_id")
    instances = adherence_records.join(ids, F.col("user_id") == F.col("participant_id"), "left_semi").select("instance_guid").distinct()
    people = participants.join(ids, "participant_id", "left_semi").select(F.explode("study_ids").alias("study_id"), "external_id").distinct()
    pairs = participant_versions.select(
        "health_code", F.explode(F.split(F.btrim("study_memberships", F.lit("|")), r"\|")).alias("pair")
    )
    study_id, external_id = membership_parts("pair")
    memberships = pairs.select("health_code", study_id.alias("study_id"), external_id.alias("external_id")).distinct()
    health_codes = memberships.join(people, ["study_id", "external_id"], "left_semi").select("health_code").distinct()
    theirs = archive_uploads.join(instances, "instance_guid", "left_semi").select("record_id").unionByName(
        archive_uploads.join(health_codes, "health_code", "left_semi").select("record_id")
    )
    return theirs.where("record_id is not null").distinct()


def held_records(ledger: DataFrame, record_ids: DataFrame) -> DataFrame:
    """The ledger's records among ``record_ids``, with the stages that hold them and their number of rows."""
    stages = ("in_archive", "in_study", "in_parquet", "in_scores")
    held = ledger.join(record_ids, "record_id", "left_semi").groupBy("record_id")
    return held.agg(*[F.max(s).alias(s) for s in stages], F.count("*").alias("n_rows"))
