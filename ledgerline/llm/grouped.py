"""Reading a partition that is sorted by group, in pieces that hold whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``keys`` so that no group spans two pieces.

    Each piece gets a column ``group`` that numbers its groups from 0. Memory is bounded by
    one batch plus the largest group.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame[keys].to_numpy()[-1]
        same = (frame[keys].to_numpy() == last).all(axis=1)
        first = int(np.argmax(same))
        if first == 0 and held and (held[-1][keys].to_numpy()[-1] == last).all():
            held.append(frame)
            continue
        done = [*held, frame.iloc[:first]]
        held = [frame.iloc[first:]]
        yield from _numbered(done, keys)
    yield from _numbered(held, keys)


def _numbered(frames: list[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    frame = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()
    if len(frame):
        values = frame[keys].to_numpy()
        changed = (values[1:] != values[:-1]).any(axis=1)
        yield frame.assign(group=np.concatenate([[0], np.cumsum(changed)]))
