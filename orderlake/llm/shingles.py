"""Sets of hashed word n-grams (shingles) of whole texts, made for many texts at once.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with fewer words than
a shingle has gives one shingle of all its words, a text without words none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from orderlake.llm.ragged import offsets_of

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

# Odd multipliers for the place of a letter in its word and of a word in its shingle.
_BASE = 0x9E3779B97F4A7C15
_PLACES = 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of each 64-bit number spread over all of its bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and where each text's words start and end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data and len(texts) else np.empty(0, np.uint8)
    offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = offsets[:-1][offsets[:-1] < len(raw)]
    first[cut] = inside[cut]  # a word never runs on into the next text
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    at = np.flatnonzero(inside)
    letters = _LOWER[raw[at]].astype(np.uint64) + np.uint64(1)
    begin = np.searchsorted(at, starts)
    lengths = np.diff(np.append(begin, len(at)))
    place = np.arange(len(at)) - np.repeat(begin, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    hashes = mixed(np.add.reduceat(letters * powers[place], begin) + lengths.astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, bounds = word_hashes(texts)
    powers = np.cumprod(np.full(width, _PLACES, np.uint64))
    sums = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        sums += words[i: i + len(sums)] * powers[i]
    sums = mixed(sums)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(sums[a: b - width + 1]))
        elif b > a:
            sets.append(mixed((words[a:b] * powers[: b - a]).sum(dtype=np.uint64, keepdims=True)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
