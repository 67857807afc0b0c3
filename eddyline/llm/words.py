"""Words of many texts at once, as numbers that index their distinct spellings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of at most ``most_bytes`` of text each, or one text if it is longer; nulls become empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + most_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each text the place of its first word, then all words as numbers, and the distinct words they index.

    Words are parted by ASCII white space. The empty string stands where two
    blanks meet, so its number is to be skipped.
    """
    parts = pc.split_pattern(pc.replace_substring_regex(texts, r"[\t-\r]", " "), " ")
    coded = parts.values.dictionary_encode()
    return parts.offsets.to_numpy(), coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between each two neighbouring ``offsets``."""
    run = np.concatenate([np.zeros(1, flags.dtype if flags.dtype.kind == "f" else np.int64), np.cumsum(flags)])
    return run[offsets[1:]] - run[offsets[:-1]]
