r"""Training examples from conversations by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and
only that reply is trainable. The template marks a turn as ``<turn:role>text</turn>`` and
a line feed. Inside roles and texts, ``\``, ``<`` and ``>`` are written as ``\b``, ``\l``
and ``\g``, so no text can imitate a marker and everything can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control characters of the template and how they are written inside texts.
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}
TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_examples(turns: DataFrame, trainable_role: str = "assistant") -> DataFrame:
    """One row per example: ``(conv_id, example, formatted, loss_start, loss_length)``.

    Takes ``(conv_id, turn, role, text)``; rows of one conversation are ordered by turn, equal
    or null turn numbers (nulls first) by role and text. ``loss_start`` (from 0) and
    ``loss_length`` span the trainable text in ``formatted``, in code points. Turns after the
    last reply, or a conversation without one, give a last example with nothing to train on,
    so that no turn is lost. Null roles and texts count as empty; rows with a null ``conv_id``
    form one conversation. A conversation is one training text, so its turns meet in one row.
    """
    filled = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    grouped = filled.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    ends = F.transform(
        "turns", lambda t, i: F.when((t["role"] == trainable_role) | (i == F.size("turns") - 1), i + 1)
    )
    examples = grouped.select("conv_id", "turns", F.posexplode(F.array_compact(ends)).alias("example", "end"))
    marked = F.transform(
        F.slice("turns", 1, F.col("end")),
        lambda t: F.concat(F.lit("<turn:"), escape(t["role"]), F.lit(">"), escape(t["text"]), F.lit(TURN_END)),
    )
    last = F.element_at("turns", F.col("end"))
    length = F.when(last["role"] == trainable_role, F.length(escape(last["text"]))).otherwise(0)
    examples = examples.select(
        "conv_id", "example", F.array_join(marked, "").alias("formatted"), length.cast("long").alias("loss_length")
    )
    return examples.select(
        "conv_id", "example", "formatted",
        (F.length("formatted") - len(TURN_END) - F.col("loss_length")).cast("long").alias("loss_start"),
        "loss_length",
    )


def read_turns(formatted: Column) -> Column:
    """The array of ``(role, text)`` that an example's formatted text holds."""
    pieces = F.split(formatted, F.lit(TURN_END))
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(F.substring(p, len("<turn:") + 1, 2**31 - 1), ">", 1)).alias("role"),
            unescape(F.substring_index(p, ">", -1)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back: turns, and the text under the loss mask."""
    masked = examples.select(
        "conv_id", "example", "formatted",
        unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length"))).alias("target"),
    )
    read = masked.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "target"))), lambda e: e["target"]), "").alias("trained"),
    )
    turns = read_turns(F.col("longest"))
    plain = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(plain, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
