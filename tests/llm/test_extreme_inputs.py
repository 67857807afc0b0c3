"""Texts and vectors of extreme shape, invented for the tests."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from eddyline.llm.chunked_bpe import END_OF_TEXT, RANKS, ChunkEncoder
from eddyline.llm.neighbours import VantageTree
from eddyline.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def encoders():
    return ChunkEncoder(tokenizer_path(RANKS)), Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("text", [
    " " * 1_500_000, "a" + " " * 6_000 + "b", "a" + "\n" * 6_000 + "b  c", " " * 6_000 + END_OF_TEXT + "　 " * 4_000 + ".",
    "x y " * 3_000 + "\t " * 5_000 + "12 é" + " " * 5_001, "\x1c" * 6_000 + " "])
def test_long_blanks_encode_as_in_the_library(encoders, text):
    own, library = encoders
    assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_vectors_that_are_all_equally_far():
    units = np.concatenate([np.eye(1_100), -np.eye(1_100)])
    ids = np.arange(len(units))
    found, cosines = VantageTree(ids, units).search(ids[:50], units[:50], 5, 1.0)
    for query in range(50):
        expected = sorted((-round(c, 12), i) for i, c in enumerate(units @ units[query]) if i != query)[:5]
        assert [(-c, i) for i, c in zip(found[query], cosines[query])] == expected
