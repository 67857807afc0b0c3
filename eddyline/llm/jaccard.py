"""Groups of documents whose sets of five-word shingles are similar, found by an exact Jaccard join.

Two sets link when their intersection has at least 75 % of the size of their union.

1. Each task hashes the shingles of its documents, of equal ones only one, and deals
   them by hash, to learn how many documents hold each one. Only shingles of two or more documents
   come back. A document is a candidate if they are three quarters of its set.
2. Sets are ordered by frequency, rarest shingle first. Similar sets must share
   shingles in their first quarter; in a prefix that is longer by m, they share
   m + 1. A rare shared shingle is a signature by itself. If all m + 1 are frequent,
   two of them fall into the same of m classes, so pairs within a class are the
   signatures of frequent shingles. No similar pair is lost, and shared
   boilerplate does not tie unlike documents together.
3. Documents that signatures connect form blocks. Each block is searched from set
   to set, comparing with sets not reached yet, so copies are not compared
   pairwise. Large blocks are cut into chunks and every pair of chunks is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.llm.graph import components
from eddyline.llm.shingles import mixed, shingle_sets
from eddyline.llm.words import slices
from eddyline.session import ship_library

PERCENT = 75
BATCH_SHINGLES = 2_000_000
BATCH_DOCS = 60_000
RARE = 8
CHUNK_SHINGLES = 2_000_000

MESSAGE = "dealt long, batch long, bucket long, shingles binary, counts binary, holders binary"
SETS = "doc_id long, n_shingles long, node long, shingles binary, rare int"


def least_overlap(n: np.ndarray | int):
    """Shingles that a set of ``n`` shares with any similar set, at least."""
    return -(-n * PERCENT // 100)


def _announce(buckets: int):
    """From (doc_id, text): each batch's documents, and for each bucket its shingles and who holds them."""
    def message(batch: int, ids: list, sets: list[np.ndarray]) -> Iterator[dict]:
        sums = [np.stack([np.bitwise_xor.reduce(mixed(s)), s.sum(dtype=np.uint64)]) for s in sets]
        nodes = mixed(np.array(sums, np.uint64).reshape(-1, 2) @ np.array([1, 3], np.uint64))  # equal sets, equal nodes
        yield {"dealt": -1 - batch, "batch": batch, "bucket": -1, "shingles": nodes.tobytes(),
               "counts": np.array([len(s) for s in sets], np.int64).tobytes(), "holders": np.array(ids, np.int64).tobytes()}
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        holders = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets])[order]
        every = every[order]
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, np.int64)
        distinct, counts = every[first], np.diff(np.append(first, len(every))).astype(np.uint16)
        low = distinct.astype(np.uint32)
        of = ((distinct >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        cuts = np.searchsorted(of, np.arange(buckets + 1, dtype=np.uint64))
        places = np.append(first, len(every))
        for k, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            if b > a:
                yield {"dealt": k, "batch": batch, "bucket": k, "shingles": low[a:b].tobytes(),
                       "counts": counts[a:b].tobytes(), "holders": holders[places[a]:places[b]].tobytes()}

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same split gives the same batches again, so a repeated task repeats its messages.
        number, ids, sets, size = TaskContext.get().partitionId() << 32, [], [], 0
        schema = pa.schema([(f.split()[0], pa.binary() if f.endswith("binary") else pa.int64()) for f in MESSAGE.split(", ")])

        def packed():
            return pa.RecordBatch.from_pylist(list(message(number, ids, sets)), schema)

        for batch in batches:
            at = 0
            for part in slices(batch.column("text"), 1 << 20):
                found = shingle_sets(part)
                ids += batch.column("doc_id").slice(at, len(part)).to_pylist()
                at, sets, size = at + len(part), sets + found, size + sum(map(len, found))
                if size >= BATCH_SHINGLES or len(ids) >= BATCH_DOCS - 10_000:
                    yield packed()
                    number, ids, sets, size = number + 1, [], [], 0
        if ids:
            yield packed()

    return announce


def _count(messages: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket: for each batch, its shingles that two or more documents hold, with that number."""
    if messages["bucket"].iloc[0] < 0:
        return messages
    low = [np.frombuffer(x, np.uint32) for x in messages["shingles"]]
    counts = [np.frombuffer(x, np.uint16) for x in messages["counts"]]
    every, back = np.unique(np.concatenate(low), return_inverse=True)
    total = np.bincount(back, weights=np.concatenate(counts), minlength=len(every)).astype(np.uint32)[back]
    rows, at = [], 0
    for row, own, n in zip(messages.itertuples(index=False), low, counts):
        known = total[at:at + len(own)]
        at += len(own)
        shared = known > 1
        holders = np.frombuffer(row.holders, np.uint16)[np.repeat(shared, n)]
        rows.append((row.batch, row.batch, row.bucket, np.repeat(own[shared], n[shared]).tobytes(),
                     np.repeat(known[shared], n[shared]).tobytes(), holders.tobytes()))
    return pd.DataFrame(rows, columns=messages.columns)


def _assemble(messages: pd.DataFrame) -> pd.DataFrame:
    """Of one batch: its documents, each with its shared shingles from rare to frequent if they can be enough."""
    home = messages["bucket"] < 0
    own = messages[home].iloc[0]
    ids, sizes, nodes = (np.frombuffer(own[c], np.int64) for c in ("holders", "counts", "shingles"))
    rest = messages[~home]
    shingles = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(s, np.uint32).astype(np.int64) + (b << 32)
                                                        for b, s in zip(rest["bucket"], rest["shingles"]))])
    counts = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(x, np.uint32) for x in rest["counts"])])
    holders = np.concatenate([np.zeros(0, np.uint16), *(np.frombuffer(x, np.uint16) for x in rest["holders"])])
    order = np.lexsort((shingles, counts, holders))
    shingles, counts, holders = shingles[order], counts[order], holders[order]
    cuts = np.searchsorted(holders, np.arange(len(ids) + 1))
    rare = np.concatenate([[0], np.cumsum(counts <= RARE)])
    enough = (np.diff(cuts) >= least_overlap(sizes)) & (sizes > 1)
    kept = [shingles[a:b].tobytes() if e else None for a, b, e in zip(cuts[:-1].tolist(), cuts[1:].tolist(), enough)]
    return pd.DataFrame({"doc_id": ids, "n_shingles": sizes, "node": nodes, "shingles": kept,
                         "rare": (rare[cuts[1:]] - rare[cuts[:-1]]).astype(np.int32)})


def document_sets(docs: DataFrame) -> DataFrame:
    """Each document of (doc_id, text) with the size and a hash of its set; candidates also with shared shingles."""
    spark = docs.sparkSession
    ship_library(spark)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select("doc_id", "text").mapInArrow(_announce(buckets), MESSAGE)
    counted = dealt.groupBy("dealt").applyInPandas(_count, MESSAGE)
    return counted.groupBy("batch").applyInPandas(_assemble, SETS)


def _signatures(sizes: pd.Series, shingles: pd.Series, rare: pd.Series) -> pd.Series:
    return pd.Series([_signatures_of(int(n), np.frombuffer(s, np.int64), int(r))
                      for n, s, r in zip(sizes, shingles, rare)])


def _signatures_of(n: int, shared: np.ndarray, rare: int) -> np.ndarray:
    """Signatures for each size class in which a similar set can be the larger one."""
    found = []
    for level in {n.bit_length(), (n * 100 // PERCENT).bit_length()}:
        classes = max(1, (1 << level) // 32)
        # Shingles that no other document holds come first in the order.
        prefix = shared[:max(0, n - least_overlap(n) + classes + 1 - (n - len(shared)))]
        found.append(prefix[:rare])
        often = prefix[rare:].astype(np.uint64)
        of = mixed(often) % np.uint64(classes)
        by_class = np.lexsort((often, of))
        often, of = often[by_class], of[by_class]
        for step in range(1, len(often)):  # pairs at a distance within their class, until no class is that large
            same = of[step:] == of[:-step]
            if not same.any():
                break
            pairs = mixed(often[:-step][same] + np.uint64(level)) * np.uint64(3) + mixed(often[step:][same])
            found.append(pairs.view(np.int64))
    return np.unique(np.concatenate(found))


def _search(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that similar sets lead to."""
    sizes = np.array([s[0] for s in sets])
    members = [s[1:] for s in sets]
    every, local = np.unique(np.concatenate(members), return_inverse=True)
    cuts = np.concatenate([[0], np.cumsum([len(m) for m in members])])
    label = np.full(len(sets), -1)
    marked = np.zeros(len(every), dtype=bool)
    waiting = np.arange(len(sets))  # not reached yet; ``flat`` has their shingles, ``at`` where each begins
    flat, at = local, cuts[:-1]
    for start in range(len(sets)):
        if label[start] >= 0:
            continue
        label[start], queue = start, [start]
        while queue:
            x = queue.pop()
            open_ = label[waiting] < 0
            if open_.sum() < 0.7 * len(waiting):
                waiting = waiting[open_]
                flat = np.concatenate([np.zeros(0, local.dtype), *(local[cuts[w]:cuts[w + 1]] for w in waiting)])
                at = np.concatenate([[0], np.cumsum(cuts[waiting + 1] - cuts[waiting])])[:-1]
            if not len(waiting):
                break
            own = local[cuts[x]:cuts[x + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[flat], at, dtype=np.int64)
            marked[own] = False
            alike = 100 * shared >= PERCENT * (sizes[x] + sizes[waiting] - shared)
            new = waiting[alike & (label[waiting] < 0)]
            label[new] = start
            queue += new.tolist()
    return label


def _link(block: pd.DataFrame) -> pd.DataFrame:
    sets = [np.concatenate([[n], np.frombuffer(s, np.int64)]) for n, s in zip(block["n_shingles"], block["shingles"])]
    nodes = block["node"].to_numpy()
    return pd.DataFrame({"a": nodes, "b": nodes[_search(sets)]})


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links lead to) of every document.

    A null or blank text has no shingles and links with nothing. A document without
    a doc_id is left out. Other columns are ignored.
    """
    # One document stands for all with its text. Else copies would make every shingle of theirs look frequent.
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("_text"))
    texts = docs.groupBy("_text").agg(F.first("text").alias("text"))
    sets = document_sets(texts.select(F.col("_text").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_text").checkpoint()
    nodes = sets.where("shingles IS NOT NULL").groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles"), F.first("rare").alias("rare"))
    nodes = nodes.checkpoint()
    signatures = F.pandas_udf(_signatures, "array<long>")
    signed = nodes.select("node", F.explode(signatures("n_shingles", "shingles", "rare")).alias("signature"))
    hubs = signed.groupBy("signature").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    blocks = components(signed.join(hubs, "signature").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    members = nodes.join(blocks, "node").withColumnRenamed("root", "block")
    sizes = members.groupBy("block").agg(
        F.ceil(F.sum(F.length("shingles")) / (8 * CHUNK_SHINGLES)).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("chunks") - 1, F.lit(0))))
    spread = members.join(sizes, "block").withColumn("chunk", chunk).withColumn("other", other)
    spread = spread.where("chunks = 1 OR chunk <> other").select(
        "block", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "node", "n_shingles", "shingles")
    links = spread.groupBy("block", "low", "high").applyInPandas(_link, "a long, b long")
    roots = components(links)
    found = docs.select("doc_id", "_text").join(sets.drop("shingles"), "_text").join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).alias("root"))
    firsts = found.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first"))
    return found.join(firsts, "root", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones: the one with the smallest doc_id.

    Rows that share a doc_id but not their text are documents of their own, so all stay
    that are not similar. Of rows with the same doc_id and text one stays. Rows without
    a doc_id are compared with nothing and all stay.
    """
    named = docs.where("doc_id IS NOT NULL").withColumn("_document", F.xxhash64("doc_id", "text"))
    groups = similar_groups(named.select(F.col("_document").alias("doc_id"), "text"))
    ids = named.select("_document", F.col("doc_id").alias("_id")).distinct()
    kept = groups.select(F.col("doc_id").alias("_document"), "component_id").join(ids, "_document").groupBy("component_id").agg(
        F.min(F.struct("_id", "_document")).alias("first")).select("first._document")
    own = named.dropDuplicates(["_document"]).join(kept, "_document", "left_semi")
    return own.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
