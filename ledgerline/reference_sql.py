"""Reference SQL of the queries, for checking the Spark plans against DuckDB.

Each ``<name>.sql`` file sits beside the module that implements the query. Files
that read the ledger refer to the common table expressions of
``plans/ledger_ctes.sql`` (``ledger``, ``L`` and the build steps); ``statement``
prefixes those so every statement runs on its own over the input tables.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_LEDGER_CTES = _ROOT / "plans" / "ledger_ctes.sql"


def _locate(name: str) -> Path:
    found = sorted(_ROOT.glob(f"*/{name}.sql"))
    if not found:
        raise KeyError(name)
    return found[0]


def available() -> list[str]:
    return sorted(p.stem for p in _ROOT.glob("*/*.sql") if p.stem != "ledger_ctes")


def with_ledger(body: str) -> str:
    """``body`` (which may read the ledger's common table expressions) as one statement."""
    ctes = _LEDGER_CTES.read_text().strip()
    return f"WITH {ctes}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n) AS q"


def statement(name: str) -> str:
    """A self-contained DuckDB statement computing query ``name``."""
    return with_ledger(_locate(name).read_text())
