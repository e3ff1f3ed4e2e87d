"""Resolve each tracked study's storage locations from the asset catalog.

Every study project holds a raw data view, a participant versions table, a
``parquet`` folder and a ``scores`` folder; the score folder holds one or more score
files, of which the study's own is the first whose name contains its study id.
Names, types and ids match exactly: case and white space matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Name and type of each project-level asset, keyed by the output column.
PROJECT_ASSETS: dict[str, tuple[str, str]] = {
    "view_id": ("Raw Data View", "entityview"),
    "versions_id": ("Participant Versions", "table"),
    "parquet_folder_id": ("parquet", "folder"),
    "score_folder_id": ("scores", "folder"),
}
SCORE_FILE_TYPE = "file"


def _first_asset(candidates: DataFrame, key: str, out: str) -> DataFrame:
    """Per ``key``, the asset with the smallest position, then the smallest id."""
    return candidates.groupBy(key).agg(
        F.min_by("asset_id", F.struct("position", "asset_id")).alias(out)
    )


def resolve_study_assets(study_registry: DataFrame, study_assets: DataFrame) -> DataFrame:
    """One row per registry study with its view, versions table, folders and score file.

    Columns: ``study_id, project_id, name, view_id, versions_id, parquet_folder_id,
    score_folder_id, score_file_id``; an asset that cannot be found is null.
    """
    studies = study_registry.select("study_id", "project_id", "name")
    resolved = studies
    for out, (name, kind) in PROJECT_ASSETS.items():
        matches = study_assets.where((F.col("name") == name) & (F.col("type") == kind))
        first = _first_asset(matches, "parent_id", out).withColumnRenamed("parent_id", "project_id")
        resolved = resolved.join(first, "project_id", "left")

    folders = resolved.select("study_id", "score_folder_id").where(F.col("score_folder_id").isNotNull())
    files = study_assets.where(F.col("type") == SCORE_FILE_TYPE).select(
        F.col("parent_id").alias("score_folder_id"), "asset_id", "name", "position"
    )
    own = folders.join(files, "score_folder_id", "inner").where(F.col("name").contains(F.col("study_id")))
    score_file = _first_asset(own, "study_id", "score_file_id")
    resolved = resolved.join(score_file, "study_id", "left")
    return resolved.select(
        "study_id",
        "project_id",
        "name",
        "view_id",
        "versions_id",
        "parquet_folder_id",
        "score_folder_id",
        "score_file_id",
    )
