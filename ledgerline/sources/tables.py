"""Scans of the landed input tables.

Each table is one Parquet dataset under a root folder (``<root>/<name>.parquet``).
Reads always use the declared schema, so Catalyst prunes columns and pushes filters
into the scan; nothing is inferred from the files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schema import INPUT_SCHEMAS


def table_path(root: str | os.PathLike, name: str) -> str:
    return f"{os.fspath(root).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read one input table with its declared schema, optionally projecting columns."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


@dataclass(frozen=True)
class LedgerInputs:
    """The eleven inputs of a ledger build, as lazily scanned DataFrames."""

    study_registry: DataFrame
    study_assets: DataFrame
    participants: DataFrame
    participant_details: DataFrame
    known_opt_outs: DataFrame
    adherence_records: DataFrame
    archive_uploads: DataFrame
    participant_versions: DataFrame
    study_view_records: DataFrame
    parquet_records: DataFrame
    score_records: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "LedgerInputs":
        return cls(**{f.name: read_table(spark, root, f.name) for f in fields(cls)})

    def replace(self, **tables: DataFrame) -> "LedgerInputs":
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(tables)
        return LedgerInputs(**current)
