"""Words of Arrow text columns as numpy arrays, hashed without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are UTF-8, whose multi-byte characters hold none of these bytes,
so whole characters stay together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once; one longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """The words of some texts: bytes[start[i]:end[i]] is word i; text t has words first[t] to first[t + 1]."""

    bytes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of consecutive texts, about BLOCK_BYTES at a time; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Where the words of the texts data[offsets[t]:offsets[t + 1]] lie."""
    inside = ~SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    breaks = offsets[(offsets > 0) & (offsets < len(data))]
    follows = inside[:-1] & inside[1:]
    follows[breaks - 1] = False
    starts[1:] &= ~follows
    ends[:-1] &= ~follows
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


_cached: dict[str, np.ndarray] = {"up": _powers(_BASE, 0), "down": _powers(_BASE_INVERSE, 0)}


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each values[start:end]: a polynomial in the values, read off running sums, then mixed."""
    n = len(values) + 1
    up, down = _cached["up"], _cached["down"]
    if len(up) < n:
        size = max(n, BLOCK_BYTES + 1)
        up, down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        if size == BLOCK_BYTES + 1:
            _cached.update(up=up, down=down)
    sums = np.zeros(n, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: n - 1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return hash_spans(words.bytes, words.start, words.end)


def hash_runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every k consecutive word hashes: one value for each start that has k words."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64)
    run, width, out, done = hashes, 1, None, 0
    while True:  # runs of 1, 2, 4, ... words are joined as the bits of k ask
        if k & width:
            if out is None:
                out = run
            else:
                n = len(run) - done
                out = out[:n] * np.uint64(pow(_STEP, width, 1 << 64)) + run[done:]
            done += width
        if done == k:
            return mix(out[: len(hashes) - k + 1])
        run = run[:-width] * np.uint64(pow(_STEP, width, 1 << 64)) + run[width:]
        width *= 2
