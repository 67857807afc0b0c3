"""Remove passages that stand more than once in a corpus, by compacting a de Bruijn graph of its words.

Every sequence of 35 words is an edge of the graph. Writing one row for each edge
would cost more than the texts, so a document's edges travel in runs: neighbouring
edges whose least 12-word sequence, their anchor, stands at the same place make one
run. Equal edges have equal anchors, so joins on anchors bring together all that can be equal:

* an anchor that occurs once has no repeated edge;
* the runs of an anchor that are all equal are a path without branches, which is
  repeated as a whole and stays compact;
* only where runs of one anchor differ, the path branches. There a run that
  occurs again is still repeated as a whole; the edges of the others are compared
  one by one.

The places of the repeated edges then go back to their documents, where those that
touch are one long passage. Counts are combined before each shuffle, so a passage
that a third of all documents share costs one row for each task. Edges are compared
by 64-bit hashes of their words: the chance that one is wrongly taken for repeated
is the number of compared edges in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.runs import SLICE_BYTES, find_words, range_hashes
from eddyline.llm.shingles import BLANK
from eddyline.llm.words import slices
from eddyline.session import ship_library
from eddyline.sources.tables import read_table

WINDOW = 35
ANCHOR = 12
LETTERS = np.arange(256, dtype=np.uint64)  # case counts

# What is known of a run: all its edges are repeated; each is to be compared; or
# all are repeated, and it shows them to the other runs of its anchor.
REPEATED, COMPARE, SHOW = 0, 1, 2


def _sequences(hashes: np.ndarray, words: int) -> np.ndarray:
    """The hash of every sequence of so many words, over the bounds of texts too."""
    starts = np.arange(max(0, len(hashes) - words + 1))
    return range_hashes(hashes, starts, starts + words)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of each ``width`` neighbouring values, the first one of equals."""
    done, places = 1, np.arange(len(values))
    while done < width:
        step = min(done, width - done)
        later = values[step:] < values[:len(values) - step]
        values = np.where(later, values[step:], values[:len(values) - step])
        places = np.where(later, places[step:], places[:len(places) - step])
        done += step
    return places


def _word_hashes(texts: pa.Array):
    words = find_words(texts, BLANK)
    return words, words.hashes(LETTERS)


def _runs(window: int, anchor: int):
    """Function from batches of documents to their runs."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = batch["doc"].to_numpy(), 0
            for texts in slices(batch["text"], SLICE_BYTES):
                words, hashes = _word_hashes(texts)
                edges, anchors = _sequences(hashes, window), _sequences(hashes, anchor)
                at_anchor = _least(anchors, window - anchor + 1)[:len(edges)]
                text = words.text(len(texts))
                whole = text[:len(edges)] == text[len(text) - len(edges):]  # the edges that lie in one text
                first = whole.copy()
                first[1:] &= ~whole[:-1] | (at_anchor[1:] != at_anchor[:-1])
                starts = np.flatnonzero(first)
                inside = np.concatenate([np.zeros(1, np.int64), np.cumsum(whole)])
                count = np.diff(np.append(inside[starts], inside[-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors[at_anchor[starts]].view(np.int64)),
                    pa.array(range_hashes(edges, starts, starts + count).view(np.int64)),
                    pa.array(keys[at + text[starts]]),
                    pa.array((starts - words.offsets[text[starts]]).astype(np.int32)),
                    pa.array(count.astype(np.int32))], ["anchor", "run", "doc", "start", "edges"])
                at += len(texts)

    return found


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count says."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _open_edges(window: int):
    """Function from documents with runs to compare or show to the edges of these runs."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = batch["doc"].to_numpy(), 0
            for texts in slices(batch["text"], SLICE_BYTES):
                words, hashes = _word_hashes(texts)
                edges = _sequences(hashes, window)
                runs = batch["runs"].slice(at, len(texts))
                owner = np.repeat(np.arange(len(texts)), runs.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
                start, count, state = (runs.flatten().field(k).to_numpy() for k in ("start", "edges", "state"))
                use = state != REPEATED
                owner, start, count, state = owner[use], start[use], count[use], state[use]
                place = _spread(start.astype(np.int64), count.astype(np.int64))
                owner, state = np.repeat(owner, count), np.repeat(state, count)
                yield pa.RecordBatch.from_arrays([
                    pa.array(edges[words.offsets[owner] + place].view(np.int64)), pa.array(keys[at + owner]),
                    pa.array(place.astype(np.int32)), pa.array(np.where(state == SHOW, 2, 1).astype(np.int32))],
                    ["edge", "doc", "start", "times"])
                at += len(texts)

    return found


def _kept(window: int):
    """Function from documents and the places of their repeated edges to what is left of them."""
    def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        opens = np.append(True, starts[1:] > ends[:-1])
        return np.stack([starts[opens], ends[np.append(np.flatnonzero(opens)[1:] - 1, len(ends) - 1)]], 1)

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs, edges in zip(batch["text"], batch["runs"], batch["found"]):
                words = (text.as_py() or "").encode().split()
                pairs = np.zeros((0, 2), np.int64)
                if runs.is_valid:
                    kind = runs.values
                    whole = kind.field("state").to_numpy() != COMPARE
                    start = kind.field("start").to_numpy()[whole].astype(np.int64)
                    pairs = np.stack([start, start + kind.field("edges").to_numpy()[whole] + window - 1], 1)
                if edges.is_valid:
                    start = edges.values.to_numpy().astype(np.int64)
                    pairs = np.concatenate([pairs, np.stack([start, start + window], 1)])
                cut = spans(pairs[:, 0], pairs[:, 1]).tolist() if len(pairs) else []
                kept, at = [], 0
                for start, end in cut:
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                rows.append((len(words), b" ".join(kept).decode(), cut))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()),
                pa.array([[{"start": a, "end": b} for a, b in r[2]] for r in rows],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "n_words", "kept", "removed"])

    return left


def without_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Each document without the words of any ``window``-word sequence that starts more than once in ``docs``.

    One row for each row of ``docs`` (doc_id, text): doc_id, n_words, ``kept`` (the other
    words, joined by blanks) and ``removed``, the bounds of the passages taken out, in words,
    the end excluded. Words are what ASCII white space parts, compared as written. Every
    copy goes, the first one too. Texts that are null or shorter than ``window`` words lose
    nothing; repeated rows and rows without a doc_id count as documents of their own; other
    columns are not looked at. A task holds one text at a time, and about 60 bytes for each of its bytes.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text").repartition("doc")
    runs = texts.mapInArrow(_runs(window, anchor), "anchor long, run long, doc long, start int, edges int")
    nodes = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n"), F.min("run").alias("_low"), F.max("run").alias("_high"))
    nodes = nodes.where("_n > 1").select("anchor", F.expr("_low <> _high").alias("branches"))
    shared = runs.join(nodes, "anchor")
    # One key for anchor and run: grouping by the anchor too would keep the rows of a frequent one in the task that joined them.
    branching = shared.where("branches").select(F.xxhash64("anchor", "run").alias("path"), "doc", "start", "edges")
    paths = branching.groupBy("path").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("doc", "start")).alias("_first"))
    state = F.when(F.col("_n") == 1, COMPARE).when(F.struct("doc", "start") == F.col("_first"), SHOW).otherwise(REPEATED)
    judged = branching.join(paths, "path").select("doc", "start", "edges", state.alias("state"))
    judged = judged.union(shared.where("NOT branches").select("doc", "start", "edges", F.lit(REPEATED)))
    known = judged.groupBy("doc").agg(F.collect_list(F.struct("start", "edges", "state")).alias("runs"))

    unclear = known.where(F.exists("runs", lambda run: run["state"] != REPEATED))
    edges = texts.join(unclear, "doc").mapInArrow(_open_edges(window), "edge long, doc long, start int, times int")
    again = edges.groupBy("edge").agg(F.sum("times").alias("_n")).where("_n > 1").select("edge")
    found = edges.where("times = 1").join(again, "edge").groupBy("doc").agg(F.collect_list("start").alias("found"))
    return texts.join(known, "doc", "left").join(found, "doc", "left").mapInArrow(
        _kept(window), "doc_id long, n_words long, kept string, removed array<struct<start: long, end: long>>")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them repeated passages take, and the SHA-256 of what is left."""
    left = without_repeats(read_table(spark, folder, "documents"))
    taken = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return left.select("doc_id", "n_words", taken.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
