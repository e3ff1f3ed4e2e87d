"""Record ids found at each downstream stage of the tracked studies.

The per-study stores are landed as three tables: files in each study's data view,
record ids in each study's Parquet folder (in a current or an older dataset layout),
and rows of the score files. Only locations resolved for a tracked study count.
The resolved location lists hold at most one id per registry study, so Spark
broadcasts them by their measured size and leaves the large record tables in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


CURRENT_LAYOUT = "dataset_archivemetadata_v1"
LEGACY_LAYOUT = "dataset_metadata"


def _locations(resolved_assets: DataFrame, column: str, alias: str) -> DataFrame:
    return resolved_assets.select("study_id", F.col(column).alias(alias)).where(F.col(alias).isNotNull())


def _view_rows(resolved_assets: DataFrame, study_view_records: DataFrame) -> DataFrame:
    views = _locations(resolved_assets, "view_id", "view_id").select("view_id").distinct()
    return (
        study_view_records.join(views, "view_id", "left_semi")
        .select("record_id")
        .where(F.col("record_id").isNotNull())
    )


def study_view_ids(resolved_assets: DataFrame, study_view_records: DataFrame) -> DataFrame:
    """Distinct record ids in the data views of tracked studies (``record_id``)."""
    return _view_rows(resolved_assets, study_view_records).distinct()


def _parquet_rows(resolved_assets: DataFrame, parquet_records: DataFrame) -> DataFrame:
    folders = _locations(resolved_assets, "parquet_folder_id", "folder_id")
    rows = parquet_records.join(folders, "folder_id", "inner")
    layout = rows.groupBy("folder_id").agg(
        F.when(F.max((F.col("dataset") == CURRENT_LAYOUT).cast("int")) == 1, F.lit(CURRENT_LAYOUT))
        .otherwise(F.lit(LEGACY_LAYOUT))
        .alias("chosen")
    )
    chosen = rows.join(layout, "folder_id", "inner").where(F.col("dataset") == F.col("chosen"))
    return chosen.where(F.col("recordid").isNotNull()).select(
        "study_id", F.col("recordid").alias("record_id"), "dataset"
    )


def scan_parquet_fallback(resolved_assets: DataFrame, parquet_records: DataFrame) -> DataFrame:
    """Record ids per study Parquet folder, current layout first, else the older one.

    A folder that holds any row of the current layout uses only those rows; otherwise
    its older-layout rows count. The per-folder choice is a small aggregate joined
    back, so a large folder is never gathered into one task.
    Columns: ``study_id, record_id, dataset``.
    """
    return _parquet_rows(resolved_assets, parquet_records).distinct()


def _score_rows(resolved_assets: DataFrame, score_records: DataFrame) -> DataFrame:
    files = _locations(resolved_assets, "score_file_id", "file_id")
    return score_records.join(files, "file_id", "inner").where(F.col("recordid").isNotNull())


def scan_score_files(resolved_assets: DataFrame, score_records: DataFrame) -> DataFrame:
    """Record ids per study's own score file, with the file's row count per record.

    Columns: ``study_id, record_id, n_rows``.
    """
    rows = _score_rows(resolved_assets, score_records)
    return rows.groupBy("study_id", F.col("recordid").alias("record_id")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def stage_sightings(
    resolved_assets: DataFrame,
    study_view_records: DataFrame,
    parquet_records: DataFrame,
    score_records: DataFrame,
) -> DataFrame:
    """Every ``(stage, record_id)`` sighting, repeats included.

    Consumers that aggregate by record id (the ledger's stage flags) read this
    directly, which spares one de-duplicating shuffle per stage.
    """
    views = _view_rows(resolved_assets, study_view_records).select(F.lit("in_study").alias("stage"), "record_id")
    parquet = _parquet_rows(resolved_assets, parquet_records).select(F.lit("in_parquet").alias("stage"), "record_id")
    scores = _score_rows(resolved_assets, score_records).select(
        F.lit("in_scores").alias("stage"), F.col("recordid").alias("record_id")
    )
    return views.unionByName(parquet).unionByName(scores)


def presence_sets(
    resolved_assets: DataFrame,
    study_view_records: DataFrame,
    parquet_records: DataFrame,
    score_records: DataFrame,
) -> DataFrame:
    """Distinct ``(stage, record_id)`` pairs for the study, Parquet and score stages."""
    return stage_sightings(resolved_assets, study_view_records, parquet_records, score_records).distinct()
