"""Words of whole Arrow text columns and their hashes, as flat NumPy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  All functions work on a batch of texts at once: the words of
all texts lie one after another, and ``first[d]:first[d + 1]`` are those of text ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BLOCK = 1 << 17
#: Odd multipliers of two independent polynomial hashes modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_STEP = np.uint64(0xA0761D6478BD642F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    data: np.ndarray    # UTF-8 bytes of all texts
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    first: np.ndarray   # index of each text's first word, and the number of words


def small_batches(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Cut a text column into runs of rows of about ``most_bytes``, at least one row each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    total = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        before = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, before + most_bytes, side="right")))
        yield at, end
        at = end


def split(texts: pa.Array) -> Words:
    """Find the words of every text; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    n = len(texts)
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(data, empty, empty, np.zeros(n + 1, np.int64))
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # a word may start here whatever stands before
    edge[bounds] = True
    begins = edge[:-1].copy()
    begins[1:] |= space[:-1]
    begins &= ~space
    closes = edge[1:]
    closes[:-1] |= space[1:]
    closes &= ~space
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        def table(b: int) -> np.ndarray:
            factors = np.full(n, b, dtype=np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)
        _powers[base] = table(base), table(pow(base, -1, 1 << 64))
    return _powers[base]


def hashes(words: Words, base: int = BASES[0]) -> np.ndarray:
    """A 64-bit hash of each word's bytes, found in blocks that fit the processor's cache."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    at = 0
    while at < len(out):
        origin = words.starts[at]
        end = max(at + 1, int(np.searchsorted(words.ends, origin + _BLOCK, side="right")))
        data = words.data[origin:words.ends[end - 1]]
        power, inverse = _power_table(base, max(_BLOCK, len(data)) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
        s, e = words.starts[at:end] - origin, words.ends[at:end] - origin
        out[at:end] = (sums[e] - sums[s]) * inverse[s]
        at = end
    return mix(out)


def windows(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each position on; the last ``k - 1`` positions are left out.

    Windows may run over the end of a text: see ``within``.
    """
    n = len(word_hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    part, size = word_hashes, 1     # hashes of windows of a power of two
    out, done = None, 0
    with np.errstate(over="ignore"):
        while True:
            if k & size:
                if out is None:
                    out, done = part, size
                else:               # the longer part stands before the shorter one
                    rows = len(part) - done
                    out = part[:rows] * np.uint64(pow(int(_STEP), done, 1 << 64)) + out[size:size + rows]
                    done += size
            if size * 2 > k:
                return mix(out[:n])
            part = part[:-size] * np.uint64(pow(int(_STEP), size, 1 << 64)) + part[size:]
            size *= 2


def within(first: np.ndarray, k: int) -> np.ndarray:
    """Which of the ``windows`` lie within one text."""
    n = max(0, int(first[-1]) - k + 1)
    inside = np.ones(n + k, dtype=bool)
    for back in range(1, k):
        at = first[1:-1] - back
        inside[at[at >= 0]] = False
    # a text shorter than the window also spoils starts in the texts before it
    return inside[:n]


def owner(first: np.ndarray) -> np.ndarray:
    """The text of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def slide(values: np.ndarray, w: int, pick=np.minimum) -> np.ndarray:
    """Minimum (or other idempotent ``pick``) of each run of ``w`` values."""
    part, size = values, 1
    while size * 2 <= w:
        part = pick(part[:-size], part[size:])
        size *= 2
    return pick(part[:len(values) - w + 1], part[w - size:w - size + len(values) - w + 1])


def anchors(values: np.ndarray, w: int) -> np.ndarray:
    """Positions holding the smallest value of some run of ``w``, so that every run has one."""
    if len(values) < w:
        return np.zeros(0, dtype=np.int64)
    low = slide(values, w)
    padded = np.concatenate([np.zeros(w - 1, values.dtype), low, np.zeros(w - 1, values.dtype)])
    return np.flatnonzero(slide(padded, w, np.maximum) == values)


class Runs(NamedTuple):
    """Runs of neighbouring windows that share their smallest inner window, the anchor."""
    text: np.ndarray    # the text of each run
    start: np.ndarray   # first window, as a word of the batch
    count: np.ndarray   # windows in the run
    anchor: np.ndarray  # where the anchor starts
    key: np.ndarray     # hash of the anchor


def runs(first: np.ndarray, word_hashes: np.ndarray, k: int, m: int) -> Runs:
    """Group all windows of ``k`` words by their anchor, the smallest window of ``m`` words inside.

    A window's anchor depends on its own words only, so equal windows have equal anchors
    wherever they stand.  There is about one run for every ``(k - m) / 2`` words.
    """
    inner = windows(word_hashes, m)
    usable = np.flatnonzero(within(first, k))
    if not len(usable):
        none = np.zeros(0, dtype=np.int64)
        return Runs(none, none, none, none, none.astype(np.uint64))
    bits = np.uint64(max(1, int(len(inner)).bit_length()))
    place = np.arange(len(inner), dtype=np.uint64)
    ranked = ((inner >> bits) << bits) | place      # ties go to the first
    anchor = (slide(ranked, k - m + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[usable]
    new = np.ones(len(usable), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (usable[1:] != usable[:-1] + 1)
    at = np.flatnonzero(new)
    start = usable[at]
    text = np.searchsorted(first, start, side="right") - 1
    return Runs(text, start, np.diff(np.append(at, len(usable))), anchor[at], inner[anchor[at]])


def stretch_hashes(word_hashes: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = BASES[1]) -> np.ndarray:
    """Hash of the words from each ``start`` to its ``end``, whatever the length."""
    power, inverse = _power_table(base, max(_BLOCK, len(word_hashes)) + 1)
    sums = np.zeros(len(word_hashes) + 1, dtype=np.uint64)
    np.cumsum(word_hashes * power[:len(word_hashes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as Spark's longs."""
    return pa.array(values.view(np.int64))
