"""Reconcile the activity log with the archive and the downstream stages.

Two full outer joins build the ledger:

1. archive records with the per-record stage flags, on ``record_id``. Ids seen only
   downstream become rows of their own. Only archive records have a record id, so the
   activity log need not take part in this join, and archive records arrive already
   partitioned by it.
2. adherence records with the result, on an equal, non-null ``instance_guid``
   and an equal-or-both-null ``external_id``. Unmatched rows of either side stand
   alone; an adherence record matching two archive records gives two rows. Adherence
   records arrive already partitioned by ``instance_guid``, which they always have.

Rows whose join key is null can never match, and a full outer join would send all
of them to the single task that owns the null hash. Archive records without an instance
and ids seen only downstream have their key replaced by a tagged hash, which matches
nothing on the other side and spreads those rows over all partitions. The hash takes few columns, so that a report reads and shuffles only the
ledger columns it uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.client_info import client_info_entries, entry_value
from ledgerline.schema import CLIENT_INFO_COLUMNS, DOWNSTREAM_STAGES, LEDGER_SCHEMA, STAGE_FLAGS

ADHERENCE_PREFERRED = ("study_id", "external_id", "instance_guid")
ARCHIVE_PREFERRED = ("assessment_guid", "client_time_zone")
SHARED = ADHERENCE_PREFERRED + ARCHIVE_PREFERRED


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) if c in SHARED else F.col(c) for c in df.columns])


def _merge_shared(df: DataFrame) -> DataFrame:
    merged = [F.coalesce(F.col("a_" + c), F.col("e_" + c)).alias(c) for c in ADHERENCE_PREFERRED]
    merged += [F.coalesce(F.col("e_" + c), F.col("a_" + c)).alias(c) for c in ARCHIVE_PREFERRED]
    rest = [F.col(c) for c in df.columns if not (c.startswith("a_") or c.startswith("e_"))]
    return df.select(*rest, *merged)


def _salted_key(key: str, side: str, columns: list[str]) -> Column:
    """``key``, or where it is null, a hash of ``columns`` that no other side can hold."""
    row_hash = F.xxhash64(*[F.col(c) for c in columns]).cast("string")
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000" + side), row_hash))


def reconcile_records(adherence: DataFrame, archive: DataFrame) -> DataFrame:
    """Full outer join of consented adherence rows and archive records."""
    a = _prefixed(adherence, "a_")
    e = _prefixed(archive, "e_")
    e = e.withColumn("__e_key", _salted_key("e_instance_guid", "e", ["record_id"]))
    # Written as a case, the second condition is no join key: activity records come partitioned by the first.
    same_id = F.when(F.col("a_external_id").isNull(), F.col("e_external_id").isNull()).otherwise(
        F.col("a_external_id") == F.col("e_external_id")
    )
    joined = a.join(e, (F.col("a_instance_guid") == F.col("__e_key")) & same_id, "full_outer").drop("__e_key")
    return _merge_shared(joined)


def stage_flags(presence: DataFrame) -> DataFrame:
    """One row per record id with a 0/1 flag per downstream stage; null ids never count."""
    return presence.where(F.col("record_id").isNotNull()).groupBy("record_id").agg(
        *[F.max((F.col("stage") == s).cast("int")).alias(s) for s in DOWNSTREAM_STAGES]
    )


def attach_stage_flags(archive: DataFrame, flags: DataFrame) -> DataFrame:
    """Full outer join on ``record_id``: archive records with their flags, and ids seen only downstream."""
    return archive.join(flags, "record_id", "full_outer")


def with_client_fields(archive: DataFrame) -> DataFrame:
    """Archive records with the ledger's client fields in place of the text that holds them."""
    # The ledger reads top-level keys only, so nested objects need not be expanded.
    parsed = archive.withColumn("__client", client_info_entries("client_info"))
    fields = [entry_value(F.col("__client"), key).alias(name) for name, key in CLIENT_INFO_COLUMNS.items()]
    return parsed.select("*", *fields).drop("client_info", "__client")


def ledger_projection(df: DataFrame) -> DataFrame:
    """Final ledger columns: flags never null (except ``was_completed``)."""
    cols = []
    for field in LEDGER_SCHEMA.fields:
        expr = F.coalesce(F.col(field.name), F.lit(0)) if field.name in STAGE_FLAGS else F.col(field.name)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def build_completion_ledger(adherence: DataFrame, archive: DataFrame, presence: DataFrame) -> DataFrame:
    """The completion ledger from its three inputs, unordered; see ``order_ledger``.

    Client information is parsed first, so that the joins move four short fields instead of the text.
    """
    records = attach_stage_flags(with_client_fields(archive), stage_flags(presence))
    return ledger_projection(reconcile_records(adherence, records))


def order_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows ordered by study, then start time, nulls last (a global range sort)."""
    return ledger.orderBy(F.asc_nulls_last("study_id"), F.asc_nulls_last("started_on"))

