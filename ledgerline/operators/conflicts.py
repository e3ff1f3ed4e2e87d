"""Assessment instances on which the activity log and the archive disagree or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconciliation_conflicts(adherence: DataFrame, archive: DataFrame) -> DataFrame:
    """``(instance_guid, issue, n_activities, n_records, n_ledger_rows)``, one row per issue of an instance.

    The rows of both sides are counted per instance and external id, which tells everything without
    pairing them: sides that share an external id match, and those with different ones stay apart.
    """
    def side(rows: DataFrame, activity: int) -> DataFrame:
        return rows.where("instance_guid is not null").select(
            "instance_guid", "external_id", "study_id", F.lit(activity).alias("activity")
        )

    both = side(adherence, 1).unionByName(side(archive, 0))
    matches = both.groupBy("instance_guid", "external_id").agg(
        F.sum("activity").alias("a"), F.sum(1 - F.col("activity")).alias("e"),
        (F.min("study_id") != F.max("study_id")).alias("studies_differ"),
    )
    matched = (F.col("a") > 0) & (F.col("e") > 0)
    instances = matches.groupBy("instance_guid").agg(
        F.sum("a").alias("n_activities"),
        F.sum("e").alias("n_records"),
        F.sum(F.when(matched, F.col("a") * F.col("e")).otherwise(F.col("a") + F.col("e"))).alias("n_ledger_rows"),
        F.count("*").alias("external_ids"),
        F.bool_or(matched & F.col("studies_differ")).alias("studies_differ"),
    )
    issues = {
        "external_id_differs": (F.col("n_activities") > 0) & (F.col("n_records") > 0) & (F.col("external_ids") > 1),
        "study_differs": F.col("studies_differ"),
        "repeated_activity": F.col("n_activities") > 1,
        "repeated_record": F.col("n_records") > 1,
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(issue)) for issue, applies in issues.items()]))
    return instances.select("instance_guid", F.explode(found).alias("issue"), "n_activities", "n_records", "n_ledger_rows")
