"""Neighbour search against brute force, and archives read back from their files."""

import base64
import hashlib
import random

import numpy as np

from eddyline.llm import neighbours, warc


def test_exact_neighbours_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 16)
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 150)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)).round(3)
    vectors[50:90] = vectors[7]  # a group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [0.0] * 8), (1_000, [float("nan")] * 8), (1_050, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 50 = 0")).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for q in range(0, 400, 50):
        near = np.round(units @ units[q], 12)
        near[q] = -2
        assert found.pop(q) == np.lexsort((np.arange(400), -near))[:5].tolist()
    assert not found


def test_archives_keep_the_last_of_equal_payloads(spark, tmp_path):
    html = ["<p>a</p>", "WARC/1.1\r\n\r\nlike a record\r\n\r\n", None, "", "é" * 50, "<p>a</p>", "<p>a</p>"]
    rows = [(i, f"http://www.site{i % 2}.example/{i}", h) for i, h in enumerate(html)] + [(90, None, "x"), (91, "http://[bad", "y")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = warc.capture_index(spark, str(tmp_path / "w")).orderBy("key_range", "position").collect()
    assert [(r.url_key, r.captured) for r in found] == sorted((r.url_key, r.captured) for r in found)
    last = {h or "": i for i, _, h in rows}
    for r in found:
        payload = (dict((i, h) for i, _, h in rows)[r.page_id] or "")
        kept = last[payload]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if kept == r.page_id else ("revisit", kept))
        assert r.payload_bytes == len(payload.encode())
    assert len(found) == len(rows)


def test_loser_tree_merges_any_number_of_runs():
    rnd = random.Random(4)
    for k in range(9):
        runs = [sorted((rnd.randrange(9), n, j) for j in range(rnd.randrange(6))) for n in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)
