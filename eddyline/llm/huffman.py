"""Canonical Huffman codes of limited length over token ids, encoded and decoded by arrays.

Decoding reads the next 16 bits, looks up the id and the length of its code, and
moves on. Many places are decoded at a time: a bit offset is kept for every
``STRIDE`` ids.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
STRIDE = 128


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, 0 for ids that do not occur; the best code with at most ``max_bits`` (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    merged, leaves = weights, []
    for _ in range(max_bits - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        order = np.argsort(np.concatenate([weights, pairs]), kind="stable")
        leaves.append(order < len(weights))
        merged = np.concatenate([weights, pairs])[order]
    take = 2 * len(used) - 2
    for is_leaf in reversed(leaves):
        own = int(is_leaf[:take].sum())  # leaves are in order of weight, so the lightest are taken
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    lengths[used[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.left_shift(np.uint64(1), (MAX_BITS - lengths[order]).astype(np.uint64))
    places = np.concatenate([np.zeros(1, np.uint64), np.cumsum(steps)[:-1]]) if len(order) else steps
    codes = np.zeros(len(lengths), np.uint32)
    codes[order] = places >> (MAX_BITS - lengths[order]).astype(np.uint64)
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed bits as bytes, and the bit offset of every ``STRIDE``-th id."""
    bits = lengths[ids].astype(np.int64)
    at = np.cumsum(bits) - bits
    total = int(at[-1] + bits[-1]) if len(ids) else 0
    # A code touches at most two 16-bit words; within a word the parts do not overlap, so sums join them.
    value = codes[ids].astype(np.int64) << (32 - bits - (at & 15))
    size = (total >> 4) + 2
    words = np.bincount(at >> 4, weights=value >> 16, minlength=size)
    words += np.bincount((at >> 4) + 1, weights=value & 0xFFFF, minlength=size)[:size]
    return np.frombuffer(words.astype(">u2").tobytes(), np.uint8)[:(total + 7) // 8], at[::STRIDE]


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every 16 bits that can come next: the id and the length of its code."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    repeats = np.left_shift(1, MAX_BITS - lengths[order].astype(np.int64))
    ids, bits = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.int64)
    ids[:repeats.sum()] = np.repeat(order, repeats)
    bits[:repeats.sum()] = np.repeat(lengths[order], repeats)
    return ids, bits


def decode(data: np.ndarray, marks: np.ndarray, counts: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids that follow each bit offset in ``marks``, ``counts`` of them (at most ``STRIDE``), in turn."""
    symbols, bits = table
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    window = padded[:-3] << np.uint32(16) | padded[1:-2] << np.uint32(8) | padded[2:-1]
    at = marks.astype(np.int64)
    out = np.zeros((len(marks), int(counts.max(initial=0))), np.uint32)
    for k in range(out.shape[1]):
        key = (window[np.minimum(at >> 3, len(window) - 1)] >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF
        out[:, k] = symbols[key]
        at += bits[key]
    return out[np.arange(out.shape[1]) < counts[:, None]]
