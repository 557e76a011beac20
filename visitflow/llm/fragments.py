"""Deal long number columns out to fragments of a hash range, packed, and solve each fragment.

A shuffle row for every n-gram or phrase would cost more than the work itself. Here a task packs
all values that belong to one fragment into a single row of byte strings, and the fragment's task
unpacks them into arrays again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def deal(fragment: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each fragment that occurs: its number, and its values of every column."""
    order = np.argsort(fragment.astype(np.uint16), kind="stable") if len(fragment) else np.zeros(0, int)
    fragment = fragment[order]
    cuts = np.flatnonzero(np.concatenate(([True], fragment[1:] != fragment[:-1]))) if len(fragment) else order
    ends = np.append(cuts[1:], len(fragment))
    arrays = [pa.array(fragment[cuts], pa.int32())]
    for values in columns.values():
        values = np.ascontiguousarray(values[order])
        arrays.append(pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["fragment", *columns])


def gather(table: pa.Table, types: dict[str, type]) -> list[np.ndarray]:
    """The columns of one fragment, each as a single array."""
    return [
        np.concatenate([np.zeros(0, t), *[np.frombuffer(v.as_buffer(), t) for v in table.column(c)]])
        for c, t in types.items()
    ]


def runs(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows with a flag at each group's first: every row's group, and group sizes."""
    group = np.cumsum(first) - 1
    return group, np.bincount(group, minlength=int(first.sum()))


def starts_group(*columns: np.ndarray) -> np.ndarray:
    """True where a sorted row differs from the one before it in any column."""
    out = np.zeros(len(columns[0]), dtype=bool)
    out[:1] = True
    for c in columns:
        out[1:] |= c[1:] != c[:-1]
    return out
