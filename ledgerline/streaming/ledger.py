"""The completion ledger, kept current while its growing inputs stream in.

Activity records, archive uploads and the three stage tables arrive as one tagged
file stream; the participant, consent, registry, catalog and version tables are
read whole. Every micro-batch is merged into the stored ledger with the same
region-wise merge as a batch refresh, so late and out-of-order rows (an upload that
supersedes an earlier one, an export whose activity record comes later, a score id
seen before its upload) end up as in a full build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.refresh import GROWING, LedgerState, merge_batch
from ledgerline.sources.tables import LedgerInputs
from ledgerline.streaming.sinks import batch_run_id
from ledgerline.streaming.tagged import split_batch, tagged_stream


def start_completion_ledger(
    spark: SparkSession,
    sources: dict[str, str],
    static: LedgerInputs,
    state: LedgerState,
    checkpoint: str,
    query_name: str = "completion_ledger",
) -> StreamingQuery:
    """Process every input file now in ``sources`` (growing table -> folder) and stop."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            rows = split_batch(cached, list(GROWING))
            if rows:
                merge_batch(state, static, rows, batch_run_id(spark, query_name, checkpoint, batch_id))
        finally:
            cached.unpersist()

    return (
        tagged_stream(spark, sources)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
