"""Byte-level BPE over content-defined chunks, which repeated passages share.

A rolling hash of the last bytes cuts a text where its content says so, so equal
passages give equal chunks wherever they stand. Each distinct chunk is encoded
once and kept for later texts. Where two chunks join, their ids may be wrong. The
text around the join is encoded anew, from the last place in the left chunk to the
first in the right one where the ids cannot depend on what lies beyond: before a
blank that follows a visible ASCII character. A chunk without such a place joins
the next window whole, so the result always agrees with encoding the text at once.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.tokens import tokenizer_path
from eddyline.llm.words import slices
from eddyline.session import ship_library

RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"  # its string in a text is this token
# How the vocabulary parts a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_RUN = 5_000
LONG_BLANKS = re.compile(f"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_RUN},}}")  # what \s is in the pattern
SAFE = re.compile(rb"[!-~](?=[ \n])")

WINDOW_BITS = 5  # the rolling hash covers 32 bytes
CHUNK_BITS = 9  # a cut every 512 bytes on average, so that short texts share chunks too
MAX_CACHED_BYTES = 24 << 20
FACTOR = np.uint32(0x9E3779B1)


def cuts(data: np.ndarray) -> np.ndarray:
    """Where chunks end: at characters' starts that follow 32 bytes with a marked hash."""
    h = (data.astype(np.uint32) + np.uint32(1)) * FACTOR
    for k in range(WINDOW_BITS):  # a window of 2n bytes from two of n
        step = 1 << k
        h[step:] = h[step:] + h[:-step] * np.uint32(pow(int(FACTOR), step, 1 << 32))
    found = np.flatnonzero(h >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    found = found[(found >= 1 << WINDOW_BITS) & (found < len(data))]
    return found[(data[found] & 0xC0) != 0x80]


@dataclass
class ChunkEncoder:
    """Encodes whole texts with the ranks file at ``path``."""

    path: str
    chunks: dict[bytes, tuple[array, int, int]] = field(default_factory=dict)
    cached: int = 0

    def __post_init__(self) -> None:
        import tiktoken

        with open(self.path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.names = [str(i) for i in range(len(ranks) + 1)]

    def _plain(self, data: bytes) -> list[int]:
        """Ids of a text encoded at once.

        The split pattern looks ahead after every blank of a run and fails on very long ones. By that
        pattern a run is one part, but for its last blank if visible text follows.
        """
        text, ids, at = data.decode(), [], 0
        for run in LONG_BLANKS.finditer(text) if len(data) >= LONG_RUN else ():
            end = run.end() - (run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()))
            ids += self.encoding.encode(text[at:run.start()], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[run.start():end])
            at = end
        return ids + self.encoding.encode(text[at:], allowed_special="all")

    def _chunk(self, data: bytes) -> tuple[array, int, int]:
        """Ids between the first and the last place that is safe from what lies beyond, and these two places."""
        entry = self.chunks.get(data)
        if entry:
            return entry
        safe = SAFE.search(data)
        first = last = safe.end() if safe else len(data)
        blank = data.rfind(b" ", first)
        while blank > first and not 32 < data[blank - 1] < 127:
            blank = data.rfind(b" ", first, blank)
        if blank > first:
            last = blank
        entry = array("I", self._plain(data[first:last])), first, last
        if self.cached > MAX_CACHED_BYTES:
            self.chunks, self.cached = {}, 0
        self.chunks[data] = entry
        self.cached += 3 * len(data)
        return entry

    def encode(self, text: str) -> list[int]:
        data = text.encode()
        ids, open_from, start = [], 0, 0
        for end in [*cuts(np.frombuffer(data, np.uint8)).tolist(), len(data)]:
            inner, first, last = self._chunk(data[start:end])
            if last > first:
                ids += self._plain(data[open_from:start + first])  # the join, from the last agreement to the next
                ids += inner
                open_from = start + last
            start = end
        return ids + self._plain(data[open_from:])

    def decode(self, ids: list[int]) -> str:
        return self.encoding.decode_bytes(ids).decode("utf-8", errors="replace")


_ENCODERS: dict[str, ChunkEncoder] = {}


def chunk_encoder(path: str) -> ChunkEncoder:
    """This process's encoder for the ranks file at ``path``; its chunks serve later tasks too."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]


def _texts(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    for batch in batches:
        yield [t for part in slices(batch) for t in part.to_pylist()]


def encode_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """All columns and ``ids``, the token ids of each text; a null text has none."""
    ship_library(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = chunk_encoder(path)
        for texts in _texts(batches):
            yield pa.array([encoder.encode(t) for t in texts], pa.list_(pa.int32()))

    return docs.withColumn("ids", encoded(F.col(text)))


def round_trip_digests(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Each document in ``row`` with n_tokens and the SHA-256 of its ids and of the text decoded from them.

    Done in one pass, so that the ids of the corpus are never stored.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = chunk_encoder(path)
        names = encoder.names
        for texts in _texts(batches):
            rows = []
            for t in texts:
                ids = encoder.encode(t)
                rows.append((len(ids), hashlib.sha256(",".join([names[i] for i in ids]).encode()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids).encode()).hexdigest()))
            columns = zip(*rows) if rows else ([], [], [])
            kinds = (pa.int64(), pa.string(), pa.string())
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.struct("*").alias("row"), digests(F.col(text)).alias("d")).select("row", "d.*")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return round_trip_digests(docs, tokenizer_path(RANKS)).select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
