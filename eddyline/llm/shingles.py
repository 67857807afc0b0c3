"""Sets of word shingles as 64-bit hashes, computed over the bytes of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORDS = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
MIX = np.uint64(0xBF58476D1CE4E5B9)

FOLD = np.arange(256, dtype=np.uint64)
FOLD[65:91] += 32  # A-Z count as a-z
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, *range(9, 14)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base)]))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The place of each text's first word (and the end), and the hashes of all words in turn.

    ``texts`` are large strings without nulls. Words are what white space parts.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    word = np.concatenate([~BLANK[data], [False]])
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[bounds[:-1]] = word[bounds[:-1]]
    starts = np.flatnonzero(first)
    gap = ~word
    gap[bounds] = True
    gaps = np.flatnonzero(gap)
    ends = gaps[np.searchsorted(gaps, starts, side="right")]
    run = np.concatenate([np.zeros(1, np.uint64), np.cumsum((FOLD[data] + np.uint64(1)) * _powers(BASE, len(data))[:-1])])
    return np.searchsorted(starts, bounds), mixed((run[ends] - run[starts]) * _powers(INVERSE, len(data))[starts])


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; one for all of its words if they are fewer than five."""
    offsets, words = word_hashes(texts)
    joined = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        joined = joined * BASE + words[k:len(joined) + k]
    joined = mixed(joined)
    sets = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(joined[a:b - WORDS + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for w in words[a:b]:
                    whole = whole * BASE + w
            sets.append(mixed(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
