"""Several input tables as one stream.

Tables with different schemas are streamed as one ``(table, row)`` stream, where
``row`` is the JSON text of the original row, so a single query with a single
checkpoint covers all of them and each micro-batch sees every table's new rows
together. ``split_batch`` turns a micro-batch back into typed per-table frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import INPUT_SCHEMAS


def tagged_stream(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """Union of file streams, one per ``table -> folder`` entry."""
    streams = []
    for table, folder in sources.items():
        rows = spark.readStream.schema(INPUT_SCHEMAS[table]).parquet(folder)
        streams.append(rows.select(F.lit(table).alias("table"), F.to_json(F.struct("*")).alias("row")))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def split_batch(batch: DataFrame, tables: list[str]) -> dict[str, DataFrame]:
    """Typed rows of each table present in a micro-batch of a tagged stream."""
    present = {r["table"] for r in batch.select("table").distinct().collect()}
    out = {}
    for table in tables:
        if table in present:
            schema = INPUT_SCHEMAS[table]
            out[table] = batch.where(F.col("table") == table).select(F.from_json("row", schema).alias("r")).select("r.*")
    return out
