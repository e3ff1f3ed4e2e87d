"""Removing lines that repeat across many sites.

Each line hash gets a HyperLogLog sketch of the sites it stands on; sketches merge in the
aggregation, so even a line on every page costs a few bytes per task. Lines whose estimate is
near the threshold are counted exactly. Of a line on too many sites, the document with the
smallest id keeps it, so that the text itself is not lost.

Short lines count too, since many notices are short. But short sentences also recur by chance, so
the shorter a line is, the more sites it must stand on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of a sketch's registers, and the relative error within which lines are counted exactly.
SKETCH_SIZE = 11
NEAR = 0.1


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(docs: DataFrame) -> DataFrame:
    """``(id, site, line, chars)`` for every line that is not blank, as its hash and length."""
    lines = docs.select("id", "site", F.explode(F.split("text", "\n")).alias("line")).where(F.rlike("line", F.lit(r"\S")))
    return lines.select("id", "site", _line_hash(F.col("line")).alias("line"), F.length(F.trim("line")).alias("chars"))


def repeated_lines(docs: DataFrame, min_sites: int, full_chars: int) -> DataFrame:
    """``(line, first_id)`` for line hashes on enough sites, from ``docs(id, site, text)``.

    Enough are ``min_sites`` for lines of ``full_chars`` or more, and for shorter ones as many times
    more as the line is shorter.
    """
    lines = _lines(docs)
    enough = F.ceil(F.lit(min_sites * full_chars) / F.least("chars", F.lit(full_chars)))
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_SIZE))).alias("sites"), F.min("id").alias("first_id"), F.min("chars").alias("chars")
    ).withColumn("enough", enough).where(F.col("sites") >= (1 - NEAR) * F.col("enough"))
    near = F.col("sites") <= (1 + NEAR) * F.col("enough")
    exact = (
        lines.select("line", "site").join(spread.where(near).select("line", "first_id", "enough"), "line")
        .groupBy("line", "first_id", "enough").agg(F.count_distinct("site").alias("exact"))
        .where(F.col("exact") >= F.col("enough"))
    )
    return spread.where(~near).select("line", "first_id").unionByName(exact.select("line", "first_id"))


def drop_repeated_lines(
    docs: DataFrame, min_sites: int = 3, full_chars: int = 30, id_column: str = "doc_id", text_column: str = "text", site_column: str = "source"
) -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` or more sites.

    Lines shorter than ``full_chars`` need more sites: one of half that length needs twice as many.
    Lines are compared without surrounding spaces. A removed line goes with its line feed. The
    document of smallest id that has such a line keeps it. A null site counts as one site more.
    Null texts stay null; rows without an id are counted but left as they are; rows that share an
    id count as one document. ``removed_lines`` is added, the number of lines taken out.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.concat(F.lit("s"), F.col(site_column)), F.lit("-")).alias("site"), F.col(text_column).alias("text")
    )
    repeated = repeated_lines(texts, min_sites, full_chars)
    unwanted = (
        _lines(texts).join(repeated, "line").where("id <> first_id")
        .groupBy(F.col("id").alias(id_column)).agg(F.collect_set("line").alias("unwanted_"))
    )
    joined = docs.join(unwanted, id_column, "left")
    lines = F.split(text_column, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("unwanted_", _line_hash(line)))
    cleaned = F.when(F.col("unwanted_").isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("unwanted_").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    others = [F.col(c) if c != text_column else cleaned.alias(c) for c in docs.columns]
    return joined.select(*others, removed.cast("long").alias("removed_lines"))
