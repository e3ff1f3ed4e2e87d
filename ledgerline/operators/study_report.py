"""One report per tracked study, and the detail tables behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.funnel import participant_session_matrix, presence_matrix, study_labels
from ledgerline.schema import FUNNEL_STAGES

REPORT_COLUMNS = ["study_id", "started_on", "external_id", "session_guid", *FUNNEL_STAGES]


def study_report(ledger: DataFrame, study_registry: DataFrame) -> DataFrame:
    """Size, progress and time span of every registry study; a study without records has zero counts."""
    counts = {"n_records": F.count("*"), "n_participants": F.count_distinct("external_id"), "n_sessions": F.count_distinct("session_guid")}
    counts |= {"n_" + stage.split("_")[1]: F.sum(stage) for stage in FUNNEL_STAGES}
    figures = ledger.groupBy("study_id").agg(
        *[n.alias(name) for name, n in counts.items()],
        F.min("started_on").alias("first_started_on"), F.max("started_on").alias("last_started_on"),
    )
    return study_labels(study_registry).join(figures, "study_id", "left").select(
        "study_id", "label", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts], "first_started_on", "last_started_on"
    )


def write_details(ledger: DataFrame, study_registry: DataFrame, place: str, stage: str = "in_study") -> None:
    """Write both matrices of every registry study, each table in one job with a folder per study.

    Rows are ranged by study and then by time or participant: a task writes few studies, and a large
    study is spread over many tasks.
    """
    rows = ledger.join(study_registry.select("study_id").distinct(), "study_id", "left_semi")
    tables = {
        "presence_matrix": presence_matrix(rows).repartitionByRange("study_id", "position"),
        "participant_session_matrix": participant_session_matrix(rows, stage).repartitionByRange("study_id", "external_id", "session_guid"),
    }
    for name, table in tables.items():
        table.write.partitionBy("study_id").parquet(f"{place}/{name}")
