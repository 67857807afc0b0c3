"""Hashes of words and of word sequences of many texts at once, with the places of the words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from eddyline.llm.shingles import BASE, INVERSE, mixed

SLICE_BYTES = 2 << 20  # of text at a time; a text that is longer is taken whole


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base)]))


USUAL = SLICE_BYTES + 1
POWERS: dict[np.uint64, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the power of 0 to ``n``; those for texts of the usual length are kept."""
    if n > USUAL:
        return _powers(base, n)
    if base not in POWERS:
        POWERS[base] = _powers(base, USUAL)
    return POWERS[base][:n + 1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each range of ``values``, the same wherever an equal sequence stands."""
    run = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values))[:-1], out=run[1:])
    return mixed((run[ends] - run[starts]) * powers(INVERSE, len(values))[starts])


@dataclass
class Words:
    """All words of some texts in turn: ``offsets`` bounds each text's words, ``starts`` and ``ends`` are places in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self, letters: np.ndarray) -> np.ndarray:
        """A hash of each word, of which byte b counts as ``letters[b]``."""
        return range_hashes(letters[self.data] + np.uint64(1), self.starts, self.ends)

    def text(self, of: int) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(of), np.diff(self.offsets))


def find_words(texts: pa.Array, apart: np.ndarray) -> Words:
    """The words of large strings without nulls; ``apart`` says of each byte whether it parts words."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    word = np.zeros(len(data) + 1, bool)
    np.logical_not(apart[data], out=word[:-1])
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    first[bounds] = word[bounds]
    last[:-1] &= ~word[1:]
    closing = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    last[closing] = word[closing]
    starts = np.flatnonzero(first)
    return Words(data, np.searchsorted(starts, bounds), starts, np.flatnonzero(last) + 1)
