"""Token ids of whole texts, made by the tokenizers library from a tokenizer's file.

For tokenizers that never join text over white space, a text's ids are those of
its words in turn. Each distinct word is encoded once and reused, also by later
tasks of the same worker process.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eddyline.llm.words import split_words

WORD_TOKENIZER = "word_bpe_49k.json"
MAX_CACHED_WORDS = 1_200_000
MAX_CACHED_BYTES = 32 << 20


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass
class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space."""

    path: str
    words: pa.Array = field(default_factory=lambda: pa.array([], pa.large_string()))
    starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    def __post_init__(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(self.path)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids start (and the end), and all ids in turn. ``texts`` has no nulls."""
        # Stops after a word are tokens of their own; parted from it, they leave fewer distinct words.
        parted = pc.replace_substring_regex(texts, r"(\pL)([.,;:!?]+)[ \n]", r"\1 \2 ")
        offsets, codes, spelled = split_words(parted)
        slots = self._slots(spelled)[codes]
        counts = np.diff(self.starts)[slots]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
        places = np.repeat(self.starts[slots] - ends[:-1], counts) + np.arange(ends[-1])
        return ends[offsets], self.ids[places]

    def _slots(self, spelled: pa.Array) -> np.ndarray:
        if len(self.words) > MAX_CACHED_WORDS or self.words.nbytes > MAX_CACHED_BYTES:
            self.words, self.starts, self.ids = self.words[:0], self.starts[:1], self.ids[:0]
        # The few words at hand are the table to look in, not the many kept ones.
        among = pc.index_in(self.words, spelled)
        kept = pc.is_valid(among).to_numpy(zero_copy_only=False)
        slots = np.full(len(spelled), -1, np.int64)
        slots[pc.drop_null(among).to_numpy()] = np.flatnonzero(kept)
        new = np.flatnonzero(slots < 0)
        if len(new):
            fresh = spelled.take(pa.array(new))
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(fresh.to_pylist(), add_special_tokens=False)]
            slots[new] = len(self.words) + np.arange(len(new))
            self.words = pa.concat_arrays([self.words, fresh])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in encoded])])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32)])
        return slots


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for the tokenizer file at ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def with_end(ends: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return ends + np.arange(len(ends)), np.insert(ids, ends[1:], np.uint32(end_id))
