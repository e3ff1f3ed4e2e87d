"""What changed between two stored ledger versions.

The snapshot trend shows counts moving between versions; the diff names the records
behind the movement. Each version is reduced to one row per record id (the largest
value of each flag over the record's rows; a record can have several rows when its
instance has several activity records), and the two reductions are joined on the
record id, so both sides shuffle once by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import FUNNEL_STAGES


def _record_flags(ledger: DataFrame, prefix: str) -> DataFrame:
    return (
        ledger.where(F.col("record_id").isNotNull())
        .groupBy("record_id")
        .agg(*[F.max(s).alias(prefix + s) for s in FUNNEL_STAGES])
    )


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """``record_id, stage, before, after`` for every flag whose value differs.

    A record missing from one version has nulls on that side; an unknown completion
    on both sides is not a change.
    """
    joined = _record_flags(before, "b_").join(_record_flags(after, "a_"), "record_id", "full_outer")
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(s).alias("stage"), F.col("b_" + s).alias("before"), F.col("a_" + s).alias("after"))
                for s in FUNNEL_STAGES
            ]
        )
    )
    return joined.select("record_id", rows).where(~F.col("before").eqNullSafe(F.col("after")))
