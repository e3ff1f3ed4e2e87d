"""Client information text of an upload.

Uploads describe the app and device in one of two shapes: a JSON object
(``{"appVersion": 27, "osName": "iPhone OS", "type": "ClientInfo", ...}``, sometimes
with nested objects) or the older bracket text
(``ClientInfo [appVersion=27, osName=iPhone OS]``). ``client_info_pairs`` lists all keys,
however deeply objects nest; it parses by type, which Spark's JSON functions lose when the
keys are not known, in a small helper over the distinct texts. ``client_info_entries`` reads
top-level keys with built-in functions only, for use inside larger plans.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_MAP = "map<string,string>"
_LEGACY = r"(?s)^ClientInfo \[(.*)\]$"
DROPPED_KEYS = ("type",)


def _entry(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))


def _last_wins(entries: Column) -> Column:
    """Keep the last entry of each key, in first-seen order of the survivors."""
    rev = F.reverse(entries)
    keys = F.transform(rev, lambda e: e["key"])
    return F.reverse(F.filter(rev, lambda e, i: F.array_position(keys, e["key"]) == i + 1))


def client_info_entries(col: Column | str) -> Column:
    """``array<struct<key, value>>`` of a client-info text; null when it is neither shape.

    JSON numbers and booleans become their text, nested objects stay JSON text, the
    ``type`` key is dropped, and a JSON null or the text ``null`` becomes a null value.
    A repeated key keeps its last value.
    """
    col = F.col(col) if isinstance(col, str) else col
    parsed = F.from_json(col, _JSON_MAP)
    json_entries = F.when(F.ltrim(col).startswith("{") & parsed.isNotNull(), F.map_entries(parsed))

    inner = F.regexp_extract(col, _LEGACY, 1)
    parts = F.filter(F.split(inner, ", "), lambda p: F.instr(p, "=") > 0)
    legacy_entries = F.when(
        col.rlike(_LEGACY) & (F.length(inner) > 0),
        F.transform(
            parts,
            lambda p: _entry(F.substring_index(p, "=", 1), p.substr(F.instr(p, "=") + 1, F.length(p))),
        ),
    )

    entries = F.coalesce(json_entries, legacy_entries)
    entries = F.filter(entries, lambda e: ~e["key"].isin(*DROPPED_KEYS))
    entries = F.transform(entries, lambda e: _entry(e["key"], F.nullif(e["value"], F.lit("null"))))
    return _last_wins(entries)


def entry_value(entries: Column, key: str) -> Column:
    """Value of ``key`` in an entries array, null when absent."""
    return F.get(F.filter(entries, lambda e: e["key"] == F.lit(key)), 0)["value"]


class _Number(str):
    """A JSON number as written."""


def _json_text(value) -> str:
    """A value inside an array as JSON without spaces, numbers as written."""
    if isinstance(value, _Number):
        return value
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json_text(k)}:{_json_text(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def _flattened(fields: dict) -> Iterator[tuple[str, str | None]]:
    """The leaves of a parsed object, under dotted keys. An array is a leaf."""
    todo = list(reversed(fields.items()))
    while todo:
        key, value = todo.pop()
        if isinstance(value, dict):
            todo += [(f"{key}.{inner}", v) for inner, v in reversed(value.items())]
        elif value is None or isinstance(value, str):
            yield key, value
        else:
            yield key, _json_text(value)


def parse_client_info(text: str) -> dict[str, str | None]:
    """All keys of one text; none if it is neither form as a whole. A repeated key keeps its last value."""
    legacy = re.fullmatch(_LEGACY, text)
    try:
        parsed = json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_Number)
        found = dict(_flattened(parsed)) if isinstance(parsed, dict) else {}
    except (ValueError, RecursionError):
        parts = legacy.group(1).split(", ") if legacy else []
        found = dict(part.split("=", 1) for part in parts if "=" in part)
    return {key: None if value == "null" else value for key, value in found.items() if key not in DROPPED_KEYS}


def client_info_pairs(texts: DataFrame) -> DataFrame:
    """``(client_info, key, value)`` for every key of the texts in the ``client_info`` column."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(text, *pair) for text in frame["client_info"] for pair in parse_client_info(text).items()]
            if rows:
                yield pd.DataFrame(rows, columns=["client_info", "key", "value"])

    return texts.select("client_info").mapInPandas(run, "client_info string, key string, value string")
