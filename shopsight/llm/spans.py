"""Words of many texts at once, as spans of one byte array."""

from __future__ import annotations

import numpy as np

#: Bytes of ASCII letters and of all characters beyond ASCII.
LETTERS = np.array([i >= 128 or chr(i).isalpha() for i in range(256)])
#: Bytes other than ASCII white space.
VISIBLE = np.array([i not in b" \t\n\r\v\f" for i in range(256)])


def spans(values: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes of a kind, and the text each lies in. No run crosses texts."""
    inside = np.concatenate(([False], kind[values], [False]))
    change = inside[1:] != inside[:-1]
    change[offsets[1:-1]] |= inside[offsets[1:-1]] & inside[offsets[1:-1] + 1]  # two texts that touch
    starts = np.flatnonzero(change & inside[1:])
    ends = np.flatnonzero(change & inside[:-1])
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, from sums of powers; equal spans have equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    weights = np.full(len(values) + 1, 0x9E3779B97F4A7C15, np.uint64)
    weights[0] = 1
    # The hash of a span is the difference of two prefix sums, brought to a common power.
    powers = np.multiply.accumulate(weights)
    sums = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate((values + np.uint64(1)) * powers[:-1])))
    mixed = (sums[ends] - sums[starts]) * powers[len(values) - starts]
    return mixed ^ (mixed >> np.uint64(29))
