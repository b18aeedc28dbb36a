"""Simple-8b: unsigned integers in 64-bit words, as many to a word as its selector says.

The low 4 bits of a word are its selector, the other 60 its values, the first
one lowest.  Selector 15 is an escape: its word holds the position of one
value of more than 60 bits in a list beside the words.
"""

from __future__ import annotations

import numpy as np

#: Values in a word and bits for each, by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
           (2, 30), (1, 60)]
ESCAPE = 15
COUNTS = np.array([count for count, _ in LAYOUTS] + [1, 1])
#: Values that are packed side by side; the lanes are independent of each other.
LANE = 1024
BITS = np.array([bits for _, bits in LAYOUTS] + [60, 60])


def _selectors(lanes: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs most values from there on in its lane."""
    chosen = np.full(lanes.shape, ESCAPE, np.uint8)
    for selector in range(len(LAYOUTS) - 1, -1, -1):
        count, bits = LAYOUTS[selector]
        fits = lanes < (1 << bits)
        length = 1  # of the runs of narrow values that `fits` marks; they grow to `count`
        while length < count:
            step = min(length, count - length)
            fits = fits[:, :-step] & fits[:, step:]
            length += step
        if not fits.any():
            break
        np.copyto(chosen[:, :fits.shape[1]], selector, where=fits)
    return chosen


def _starts(chosen: np.ndarray, n: int) -> np.ndarray:
    """Positions of the values that begin a word: all lanes step on together."""
    steps, begins = COUNTS[chosen].ravel(), np.zeros(chosen.size, bool)
    at = np.arange(0, chosen.size, LANE)
    ends = at + LANE
    while len(at):
        begins[at] = True
        at = at + steps[at]
        open_ = at < ends
        at, ends = at[open_], ends[open_]
    return np.flatnonzero(begins[:n])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``values`` (uint64) into (words, escaped values).  No word crosses a multiple of LANE values."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    if not n:
        return values, values
    kind = np.uint32 if values.max() < (1 << 32) - 1 else np.uint64
    lanes = np.full((-(-n // LANE), LANE), np.iinfo(kind).max, kind)  # the filling fits no shared word
    lanes.ravel()[:n] = values
    chosen = _selectors(lanes)
    start = _starts(chosen, n)
    selector = chosen.ravel()[start]
    escaped = np.flatnonzero(selector == ESCAPE)
    payload = values.copy() if len(escaped) else values
    payload[start[escaped]] = np.arange(len(escaped))
    counts = np.diff(start, append=n)
    shift = (np.arange(n) - np.repeat(start, counts)) * np.repeat(BITS[selector], counts) + 4
    words = np.bitwise_or.reduceat(payload << shift.astype(np.uint64), start) | selector
    return words, values[start[escaped]]


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values that ``encode`` packed."""
    selector = (words & np.uint64(15)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    values = np.empty(ends[-1] if len(ends) else 0, dtype=np.uint64)
    start = ends - COUNTS[selector]
    for s, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(selector == s)
        for k in range(count if len(own) else 0):
            values[start[own] + k] = (words[own] >> np.uint64(4 + k * bits)) & np.uint64((1 << bits) - 1)
    escaped = selector == ESCAPE
    values[start[escaped]] = escapes[(words[escaped] >> np.uint64(4)).astype(np.int64)]
    return values
