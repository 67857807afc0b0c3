"""Best-fit packing of documents into training sequences, planned over the histogram of lengths.

How many pieces have each length is all that best-fit-decreasing needs: the plan
places runs of equal pieces into runs of equally full sequences. It has at most
one histogram entry per length, so the driver makes it for a corpus of any size.
Each piece then takes its planned place by its rank among the pieces of its
length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.llm.tokens import WORD_TOKENIZER, tokenizer_path, with_end, word_encoder
from eddyline.llm.words import slices
from eddyline.session import ship_library

CAPACITY = 4096
SLICE_BYTES = 4 << 20  # of text encoded at a time
END_ID = 1
RANKED_TOGETHER = 200_000

PIECE = "array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:binary>>"


def plan_runs(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, offset), by length and rank.

    Best-fit-decreasing: longer pieces first, each into the fullest sequence with
    room for it. Pieces of one length fill a sequence before the next is taken.
    """
    room: dict[int, deque] = defaultdict(deque)  # free tokens -> runs of (first sequence, number of sequences)
    frees: list[int] = []
    runs, opened = [], 0

    def add(free: int, first: int, count: int) -> None:
        if free and count:
            if not room[free]:
                bisect.insort(frees, free)
            room[free].append((first, count))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect.bisect_left(frees, length)
            if at == len(frees):
                per = capacity // length
                free, first, count = capacity, opened, -(-left // per)
                opened += count
            else:
                free = frees[at]
                per = free // length
                first, count = room[free].popleft()
                if not room[free]:
                    frees.pop(at)
            full = min(count, left // per)
            runs.append((length, rank, per, first, capacity - free))
            placed = full * per
            add(free - per * length, first, full)
            if full < count and placed < left:  # the last sequence takes fewer
                last = left - placed
                add(free - last * length, first + full, 1)
                placed, full = left, full + 1
            add(free, first + full, count - full)
            left, rank = left - placed, rank + placed
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def _cutter(path: str, capacity: int, end_id: int, with_ids: bool):
    @F.arrow_udf(PIECE)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(path)
        for batch in batches:
            parts = [_pieces(encoder, part, capacity, end_id, with_ids) for part in slices(batch, SLICE_BYTES)]
            yield pa.concat_arrays(parts) if parts else _pieces(encoder, pa.array([], pa.large_string()), capacity, end_id, False)

    return cut


def _pieces(encoder, texts: pa.Array, capacity: int, end_id: int, with_ids: bool) -> pa.Array:
    ends, ids = with_end(*encoder.encode(texts), end_id)
    sizes = np.diff(ends)
    counts = -(-sizes // capacity)
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
    piece = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
    start = piece * capacity
    length = np.minimum(np.repeat(sizes, counts) - start, capacity)
    first = (np.repeat(ends[:-1], counts) + start) * 4
    data = ids.astype("<u4").tobytes()
    cuts = [data[a:b] for a, b in zip(first.tolist(), (first + length * 4).tolist())]
    fields = {"piece": pa.array(piece.astype(np.int32)), "start": pa.array(start), "length": pa.array(length),
              "ids_crc32": pa.array([zlib.crc32(c) for c in cuts], pa.int64()),
              "ids": pa.array(cuts if with_ids else [None] * len(cuts), pa.binary())}
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(fields.values(), fields))


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = True) -> DataFrame:
    """The token ids of each text and an end id, cut into pieces of at most ``capacity``.

    Columns: ``row`` (all columns of the document), piece, start, length, ids_crc32
    and ids (little-endian 32-bit; null without ``with_ids``). A null text is empty
    and gives the end id alone.
    """
    ship_library(docs.sparkSession)
    cut = _cutter(path, capacity, end_id, with_ids)
    # Every text has a piece. A plain ``inline`` would first ask for the size of the array, and so encode each text twice.
    return docs.select(F.struct("*").alias("row"), cut(F.col("text")).alias("pieces")).select("row", F.inline_outer("pieces"))


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces that have a ``length`` of 1 to ``capacity``.

    ``pieces`` is read three times, so it should be a table or a checkpoint.
    ``order`` names columns that tell pieces apart, so that a repeated task ranks
    them alike; equal rows may swap places.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = plan_runs(counts, capacity)
    # Ranks in two steps, so that no task sorts all the pieces of a frequent length.
    groups = max(1, sum(counts.values()) // RANKED_TOGETHER)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n")).select(
        "length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1
    ranked = grouped.withColumn("_within", within).join(sizes, ["length", "_group"])
    placed = ranked.withColumn("_place", _placer(runs)("length", F.col("_before") + F.col("_within")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def _placer(runs: np.ndarray):
    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, nth = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        # The runs of a length lie together, by first rank.
        wide = np.int64(1) << 44
        run = runs[np.searchsorted(runs[:, 0] * wide + runs[:, 1], size * wide + nth, side="right") - 1]
        within = nth - run[:, 1]
        fields = [pa.array(run[:, 3] + within // run[:, 2]), pa.array(run[:, 4] + within % run[:, 2] * size)]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, path: str, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents (doc_id, text) with their places in the sequences."""
    pieces = token_pieces(docs.select("doc_id", "text"), path, with_ids=with_ids).select("row.doc_id", "*").drop("row")
    pieces = (pieces if with_ids else pieces.drop("ids")).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = pack(pieces.drop("ids"), ["doc_id", "piece", "ids_crc32"])
    # The ids are many times larger than their places, so they join late and are never sorted by length.
    return (placed.join(pieces.select("_at", "ids"), "_at") if with_ids else placed).drop("_at")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
