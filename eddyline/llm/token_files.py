"""A compact file format for the token ids of a corpus, in order of doc_id.

The ids are Huffman-coded from their counts over the whole corpus. A dataset has
two folders of Parquet files: ``code`` holds the length of each id's code, and
``blocks`` one row per block of consecutive documents. A block can be decoded
alone, from its own bytes and the code lengths, and from the middle, by its bit
offsets.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.llm import huffman
from eddyline.llm.tokens import WORD_TOKENIZER, tokenizer_path, with_end, word_encoder
from eddyline.llm.words import slices
from eddyline.session import checkpoint_root, ship_library

END_ID = 1
BLOCK_IDS = 1 << 19
SLICE_BYTES = 4 << 20  # of text encoded at a time

BLOCKS = "part int, block int, n_ids long, doc_ids binary, counts binary, bits binary, marks binary"
DECODED = "part int, block int, doc_id long, within long, n_tokens long, ids_crc32 long"


def _id_lists(path: str, end_id: int):
    """Ids as 16-bit numbers: first all low bytes, then all high bytes, which compress better apart."""
    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(path)
        for batch in batches:
            rows = []
            for part in slices(batch, SLICE_BYTES):
                ends, ids = with_end(*encoder.encode(part), end_id)
                rows += [_planes(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.array(rows, pa.binary())

    return encoded


def _planes(ids: np.ndarray) -> bytes:
    return ids.astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes()


def _ids(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(2, -1).T).view("<u2").ravel()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for planes in batch.column(0):
            counts += np.bincount(_ids(planes.as_py()), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])


def _coder(lengths: np.ndarray):
    codes = huffman.canonical_codes(lengths)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_ids(x.as_py()) for x in batch.column("ids")]
            coded = [huffman.encode(x, lengths, codes) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int32()),
                 pa.array([b.tobytes() for b, _ in coded], pa.binary()),
                 pa.array([m.astype("<u4").tobytes() for _, m in coded], pa.binary())], ["doc_id", "n_tokens", "bits", "marks"])

    return code


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join documents, which come in order, into blocks of about BLOCK_IDS ids."""
    from pyspark import TaskContext

    part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

    def block() -> pa.RecordBatch:
        ids, counts, bits, marks = zip(*held)
        before = np.cumsum([0, *map(len, bits)])[:-1] * 8
        places = np.concatenate([np.frombuffer(m, "<u4") + b for m, b in zip(marks, before)])
        row = {"part": part, "block": number, "n_ids": size, "doc_ids": np.array(ids, "<i8").tobytes(),
               "counts": np.array(counts, "<i4").tobytes(), "bits": b"".join(bits), "marks": places.astype("<i8").tobytes()}
        kinds = {"part": pa.int32(), "block": pa.int32(), "n_ids": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k, pa.binary())) for k, v in row.items()], list(row))

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            held.append(row)
            size += row[1]
            if size >= BLOCK_IDS:
                yield block()
                number, held, size = number + 1, [], 0
    if held:
        yield block()


def write_token_files(docs: DataFrame, path: str, root: str, end_id: int = END_ID) -> None:
    """Write the ids of every text and an end id below ``root``, a new folder that all executors share.

    ``docs`` has doc_id (without nulls) and text (a null is empty). The tokenizer at
    ``path`` must have at most 65,536 ids.
    """
    spark = docs.sparkSession
    ship_library(spark)
    staged = docs.select("doc_id", _id_lists(path, end_id)("text").alias("ids"))
    staged.write.option("compression", "zstd").parquet(f"{root}/ids")
    staged = spark.read.parquet(f"{root}/ids")
    counts = np.zeros(1 << 16, np.int64)
    for r in staged.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r["id"]] = r["n"]  # one row per id of the vocabulary
    lengths = huffman.code_lengths(counts)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{root}/code")
    # In order first: what comes before is run twice, once only to find the borders of the ranges.
    ordered = staged.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    code = _coder(lengths)
    ordered.mapInArrow(lambda batches: _blocks(code(batches)), BLOCKS).write.option("compression", "uncompressed").parquet(f"{root}/blocks")


def _decoder(lengths: np.ndarray):
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decode_table(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["counts"], "<i4").astype(np.int64)
                strides = -(-counts // huffman.STRIDE)
                left = np.full(strides.sum(), huffman.STRIDE)
                left[np.cumsum(strides) - 1] = counts - (strides - 1) * huffman.STRIDE
                ids = huffman.decode(np.frombuffer(row["bits"], np.uint8), np.frombuffer(row["marks"], "<i8"), left, table)
                ends = np.concatenate([[0], np.cumsum(counts)])
                data = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                same = [pa.array([row[k]] * len(counts), pa.int32()) for k in ("part", "block")]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(ends[:-1]), pa.array(counts),
                     pa.array(crc, pa.int64())], [f.split()[0] for f in DECODED.split(", ")])

    return decoded


def read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of each document, decoded from the files."""
    ship_library(spark)
    lengths = np.frombuffer(spark.read.parquet(f"{root}/code").first()["lengths"], np.uint8)
    blocks = spark.read.parquet(f"{root}/blocks")
    sizes = blocks.select("part", "block", "n_ids")
    # Sums of parts first: one row per written part is ordered, never all blocks.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_part"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("before")).join(parts, "part")
    return blocks.mapInArrow(_decoder(lengths), DECODED).join(starts, ["part", "block"]).select(
        "doc_id", (F.col("before_part") + F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents below the shared checkpoint folder and describe them from the files."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    root = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, tokenizer_path(WORD_TOKENIZER), root)
    return read_token_files(spark, root)
