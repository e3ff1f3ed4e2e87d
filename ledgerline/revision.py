"""Which code is running, to be stored beside what it writes."""

from __future__ import annotations

import hashlib
from functools import lru_cache
from importlib.resources import files


@lru_cache(maxsize=1)
def code_reference() -> str:
    """The library's name and a digest of its source files, the same wherever the same code runs."""
    digest, waiting = hashlib.sha256(), [("", files("ledgerline"))]
    sources = {}
    while waiting:
        path, entry = waiting.pop()
        if entry.is_dir():
            waiting += [(f"{path}/{inner.name}", inner) for inner in entry.iterdir()]
        elif path.endswith(".py"):
            sources[path] = entry.read_bytes()
    for path in sorted(sources):
        digest.update(f"{path}\n{len(sources[path])}\n".encode() + sources[path])
    return f"ledgerline {digest.hexdigest()[:20]}"
