"""Mixing sources to target weights by capped water-filling.

Sources share a budget of words by weight, but none is repeated more than ``max_epochs``
times: what a capped source leaves is shared again among the others, by weight, until no
source is above its cap. Documents are then taken as often as their source needs: whole
repetitions of everything, and a seeded random part for the fraction that remains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_BUCKETS = 1024


def source_targets(sources: DataFrame, total_ratio: float | None, max_epochs: float) -> DataFrame:
    """``sources(source, source_size, weight)`` with ``target``, the words to take from each.

    The budget is ``total_ratio`` times all sizes, or, if that is None, the sum of the weights.
    Sources are filled to a common level of words per weight, or to their cap where it is lower.
    Sorted by the level at which each one is full, running sums give that common level at once.
    A null, zero or negative weight takes nothing. The table has one row per source.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    rows = sources.withColumns({"weight_": weight, "cap_": F.when(weight > 0, F.col("source_size") * F.lit(float(max_epochs))).otherwise(0.0)})
    rows = rows.withColumn("full_at_", F.when(F.col("weight_") > 0, F.col("cap_") / F.col("weight_")).otherwise(0.0))
    everything = Window.partitionBy()
    earlier = Window.orderBy("full_at_", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("weight_").over(everything) if total_ratio is None else F.sum("source_size").over(everything) * total_ratio
    left = budget - F.coalesce(F.sum("cap_").over(earlier), F.lit(0.0))
    weights = F.sum("weight_").over(everything) - F.coalesce(F.sum("weight_").over(earlier), F.lit(0.0))
    rows = rows.withColumn("level_", F.when(weights > 0, left / weights).otherwise(0.0))
    level = F.max(F.when(F.col("full_at_") > F.col("level_"), F.col("level_"))).over(everything)
    return rows.select(*sources.columns, F.least("cap_", F.coalesce(level * F.col("weight_"), F.col("cap_"))).alias("target"))


def mix(
    docs: DataFrame,
    weigh: Callable[[DataFrame], DataFrame],
    total_ratio: float | None = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    keep_rows: bool = False,
) -> DataFrame:
    """Per row of ``docs``: ``(id, source, size, source_size, target, taken)``.

    ``size`` is the number of words of the whole text (null: 0), ``taken`` the words that the mix
    takes, repeats counted: ``taken // size`` whole repetitions and the first ``taken % size``
    words once more. A source's taken words sum to its target, rounded. ``weigh`` adds ``weight``
    to a table of ``(source, source_size)``. Null is a source like any other. The same rows, seed
    and weights always give the same mix. ``keep_rows`` adds the whole row as ``row``.
    """
    row = [F.struct(*docs.columns).alias("row")] if keep_rows else []
    sized = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("order"),
        *row,
    ).withColumn("bucket", F.pmod("order", F.lit(_BUCKETS)))
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(weigh(sizes), total_ratio, max_epochs)
    running = Window.partitionBy("source").orderBy("bucket")
    starts = buckets.select("source", "bucket", (F.sum("bucket_size").over(running) - F.col("bucket_size")).alias("start"))
    parts = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("part_source"), F.col("bucket").alias("part_bucket"), "start", "source_size", "target"
    )
    inside = Window.partitionBy("source", "bucket").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(parts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("bucket") == F.col("part_bucket")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - whole * F.col("source_size") - F.col("start") - F.col("inside")
    return placed.select(
        F.col("id").alias(id_column),
        F.col("source").alias(source_column),
        "size",
        "source_size",
        "target",
        (whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long").alias("taken"),
        *(["row"] if keep_rows else []),
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word, white space as it stands."""
    gap = r"(?<=[^\x20\x09-\x0D])[\x20\x09-\x0D]+(?=[^\x20\x09-\x0D])"
    split = F.split(text, F.lit(gap), (count + 1).cast("int"))
    rest = F.element_at(split, count.cast("int") + 1)
    return F.when(F.size(split) <= count, text).otherwise(F.rtrim(F.substring(text, F.lit(1), F.length(text) - F.length(rest)), F.lit(" \t\n\x0b\x0c\r")))


def mixed_documents(mixture: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of a mixture made with ``keep_rows``, as often as it takes them.

    A last partial repetition is cut to its words. Documents without words stay as they are.
    """
    size = F.greatest("size", F.lit(1))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / size)).cast("int")
    repeated = mixture.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    words = F.least(size, F.col("taken") - (F.col("copy") - 1) * size)
    whole = F.col("row").getField(text_column)
    text = F.when((F.col("size") > 0) & (words < size), first_words(whole, words)).otherwise(whole)
    return repeated.select(F.col("row").withField(text_column, text).alias("row")).select("row.*")
