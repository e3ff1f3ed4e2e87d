"""Packed study memberships: text shaped ``|study=externalId|``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _nonempty(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def _split_pair(pair: Column) -> tuple[Column, Column]:
    """Study id (text before the first '=') and external id (between first and second '=')."""
    study = F.substring_index(pair, "=", 1)
    eq = F.instr(pair, "=")
    after = pair.substr(eq + 1, F.length(pair))
    external = F.when(eq > 0, F.substring_index(after, "=", 1))
    return _nonempty(study), _nonempty(external)


def membership_parts(col: Column | str, first_pair: bool = True) -> tuple[Column, Column]:
    """Split a packed membership into ``(study_id, external_id)`` columns.

    Leading and trailing bars are stripped. With ``first_pair`` (the default) only the
    text before the next bar is used, so ``|a=x|b=y|`` gives ``('a', 'x')``. Without it
    the whole stripped text is split, which gives ``('a', 'x|b')`` for the same input.
    ``|a|`` gives ``('a', null)``; empty parts are null; case and spaces are kept.
    """
    col = F.col(col) if isinstance(col, str) else col
    stripped = F.btrim(col, F.lit("|"))
    pair = F.substring_index(stripped, "|", 1) if first_pair else stripped
    return _split_pair(pair)
