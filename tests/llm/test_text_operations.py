"""Operations on document tables, on small invented rows that include odd ones."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eddyline.llm import boilerplate, chunked_bpe, huffman, jaccard, licences, packing, quality, token_files, toxicity
from eddyline.llm.licence_texts import FULL_TEXTS, NOTICES
from eddyline.llm.tokens import WORD_TOKENIZER, tokenizer_path, word_encoder

PROSE = "the cat sat on the mat and looked at the rain that fell from a grey sky for most of the day "


def _invented(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice("the of and to in is that it was for on with as be by at from rain hill tree stone water road "
                               "house light paper green walk".split()) + rnd.choice(["", "", "", "s", "ed", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls, blanks, repeated rows, copies, a long text, and columns named like results."""
    base = _invented(1, 400)
    rows = [(1, base), (2, base), (3, base + " one more ending here now"), (4, None), (5, ""), (6, " \n\t "), (7, "Two words"),
            (8, "two WORDS"), (9, _invented(2, 6_000)), (9, _invented(2, 6_000)), (10, "don't STOP, it's 12 <|endoftext|> é 中文"),
            (11, _invented(3, 300)), (12, _invented(4, 300)), (None, "a row without an id")]
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 6}", "kept", 7) for i, t in rows],
                                 "doc_id long, text string, source string, row string, length int").repartition(3).checkpoint()


def test_quality_counts_match_plain_python(spark, docs):
    repeated = spark.createDataFrame([(20, "a b c d e f a b c d e f x"), (21, "same line\nsame line\n\n\n#1"), (22, "x " * 40)], "doc_id long, text string")
    for r in quality.quality_signals(docs.select("doc_id", "text").union(repeated)).collect():
        text = r.row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), sum(c in "#*$%&|<>" for c in text))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_quality_keeps_prose_and_rejects_decorated_text(spark):
    rows = [(1, PROSE * 1 + _invented(5, 200)), (2, " ".join(f"{w}*** |" for w in _invented(6, 200).upper().split()))]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.doc_id for r in kept.collect()] == [1] and kept.columns == ["doc_id", "text"]


def _groups(rows):
    sets = {}
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(x), group[i]) for i, x in sets.items()}


def test_similar_groups_equal_brute_force(spark, docs):
    rnd = random.Random(7)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").where("doc_id is not null").distinct().collect()]
    for k in range(60):  # chains of edits, each close to the one before
        words = _invented(100 + k // 12, 120).split()
        for _ in range(k % 12):
            words[rnd.randrange(len(words))] = f"edit{rnd.random()}"
        rows.append((100 + k, " ".join(words)))
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(rows)


def test_large_blocks_are_searched_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CHUNK_SHINGLES", 300)
    words = _invented(8, 150).split()
    rows = [(i, " ".join(words[:5 + i] + [f"own{i}"] + words[6 + i:])) for i in range(30)]
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(rows)


def test_only_similar_documents_are_dropped(spark):
    copied, other, third = _invented(21, 80), _invented(22, 80), _invented(23, 80)
    rows = [(1, other), (3, copied), (2, copied), (2, third), (4, copied + " end"), (5, "same row"), (5, "same row"), (6, None), (6, ""),
            (7, third), (None, copied), (None, "no id"), (None, "no id"), (None, None)]
    kept = jaccard.keep_one(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    expected = [(1, other), (2, copied), (2, third), (5, "same row"), (6, None), (6, ""),
                (None, copied), (None, "no id"), (None, "no id"), (None, None)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_widespread_lines_stay_once(spark):
    line = "Subscribe to our weekly letter"
    rows = [(i, f"own text number {i} of many\n{line}", f"site{i % 6}") for i in range(12)] + [(50, None, None), (51, line, "site0")]
    rows += [(60 + i, "Only on four sites, so it stays", f"site{i % 4}") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.row.doc_id: r.text for r in boilerplate.without_boilerplate(docs).collect()}
    assert texts == {i: t if i in (0, 50) or i >= 60 else (t or "").replace(line, "").strip("\n") for i, t, _ in rows}
    assert {r.doc_id for r in boilerplate.strip_boilerplate(docs).collect()} == {i for i, _, _ in rows} - {51}


def test_word_encoder_equals_the_library():
    encoder = word_encoder(tokenizer_path(WORD_TOKENIZER))
    texts = ["", " ", "a,b. c!?\nd", "don't 'tis 12a", "<|endoftext|>x", "J̌ İx ΣΣ é", _invented(9, 500)]
    ends, ids = encoder.encode(pa.array(texts, pa.large_string()))
    for k, text in enumerate(texts):
        assert ids[ends[k]:ends[k + 1]].tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids


def test_pipeline_returns_the_token_ids(spark):
    texts = {1: "two words", 2: _invented(31, 3_000)}
    packed = corpus_pipeline.packed_documents(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "")
    ids = {doc: b"".join(r.ids for r in sorted(packed.where(F.col("doc_id") == doc).collect(), key=lambda r: r.piece)) for doc in texts}
    encoder = word_encoder(tokenizer_path(WORD_TOKENIZER))
    for doc, text in texts.items():
        assert np.frombuffer(ids[doc], "<u4")[:-1].tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_fills_sequences_without_gaps(spark, docs):
    placed = packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER), with_ids=True).collect()
    by_sequence = {}
    for r in placed:
        assert r.length * 4 == len(r.ids) and r.ids_crc32 == zlib.crc32(r.ids)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    assert len(by_sequence) == -(-sum(r.length for r in placed) // packing.CAPACITY)


def test_plan_places_every_length():
    histogram = {4096: 3, 3000: 5, 1096: 4, 700: 11, 3: 2_000, 1: 7}
    runs = packing.plan_runs(histogram)
    fill = Counter()
    for length, count in histogram.items():
        own = runs[runs[:, 0] == length]
        for rank in range(count):
            _, first, per, sequence, _ = own[np.searchsorted(own[:, 1], rank, side="right") - 1]
            fill[sequence + (rank - first) // per] += length
    assert max(fill.values()) <= 4096 and sum(fill.values()) == sum(k * n for k, n in histogram.items())


def test_huffman_round_trip_with_limited_codes():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.minimum(rng.zipf(1.2, 20_000), 40_000), np.arange(30_000)]).astype(np.uint32)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=1 << 16))
    assert lengths.max() <= 16 and np.sum(2.0 ** -lengths[lengths > 0].astype(float)) <= 1
    data, marks = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
    counts = np.minimum(huffman.STRIDE, len(ids) - np.arange(len(marks)) * huffman.STRIDE)
    assert np.array_equal(huffman.decode(data, marks, counts, huffman.decode_table(lengths)), ids)


def test_token_files_round_trip(spark, docs, tmp_path):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text")
    token_files.write_token_files(rows, tokenizer_path(WORD_TOKENIZER), str(tmp_path / "ids"))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    encoder, start = word_encoder(tokenizer_path(WORD_TOKENIZER)), 0
    texts = {r.doc_id: r.text for r in rows.collect()}
    for r in found:
        ids = encoder._tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(found) == len(texts)


def test_chunked_encoding_equals_the_library(spark, docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    spaceless = spark.createDataFrame([(30, "中文字" * 4_000), (31, "  \n" * 3_000)], "doc_id long, text string")
    for r in chunked_bpe.round_trip_digests(docs.select("doc_id", "text").union(spaceless), tokenizer_path(chunked_bpe.RANKS)).collect():
        ids = whole.encode(r.row.text or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(whole.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_short_texts_share_chunks():
    encoder = chunked_bpe.ChunkEncoder(tokenizer_path(chunked_bpe.RANKS))
    shared = _invented(31, 600)
    for k in range(2):
        encoder.encode(_invented(40 + k, 20) + shared)
    ends = chunked_bpe.cuts(np.frombuffer((_invented(41, 20) + shared).encode(), np.uint8))
    assert len(ends) > 2 and len(encoder.chunks) <= len(ends) + 2  # only the chunks with the openings differ


def test_licences_differ_by_exact_words(spark):
    lines = {"This file is licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
             "Licensed under the GNU General Public License, version 2.": "GPL-2.0", "My driving licence expired in May.": None}
    docs = spark.createDataFrame([(k, f"text\n{x}") for k, x in enumerate(lines)] + [(9, None), (10, "")], "line long, text string")
    found = {r.row.line: r.licence for r in licences.licence_notices(docs).collect()}
    assert found == {k: v for k, v in enumerate(lines.values()) if v}


def test_licences_within_other_text(spark):
    """Prose around a notice, its line breaks and other notices beside it hide none."""
    prose = "this small tool reads the tables of a shop and writes a list of what was sold on each day of the week"
    texts = [
        (f"{prose}. Licensed under the MIT License. {prose}", [(1, "MIT")]),
        (f"{prose}\nand is licensed under the Apache License, Version 2.0, {prose}", [(2, "Apache-2.0")]),
        ("# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and", [(1, "MIT")]),
        ("\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted", [(2, "BSD-3-Clause")]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", [(1, "MPL-2.0")]),
        ("Licensed under the MIT License or the Apache License, Version 2.0.", [(1, "Apache-2.0"), (1, "MIT")]),
        ("Licensed under the GNU General Public License, version 2 or version 3.", [(1, "GPL-2.0"), (1, "GPL-3.0")]),
        ("Licensed under the GNU Lesser General Public License, version 3.", [(1, "LGPL-3.0")]),
        ("Licensed under the MIT License\nand once more\nLicensed under the MIT License", [(1, "MIT"), (3, "MIT")]),
        (f"{f'{prose} ' * 20}licensed under the ISC license {f'{prose} ' * 20}", [(1, "ISC")]),
        (f"licence. {prose} under the licence of the town", []), ("licence", []),
    ]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = sorted((r.row.doc_id, r.line, r.licence) for r in licences.licence_notices(docs).collect())
    assert found == [(k, *notice) for k, (_, notices) in enumerate(texts) for notice in notices]


def test_licences_equal_a_search_for_exact_wordings():
    """Every known wording within made-up prose, whole and over comment lines, beside a second one."""
    finder, rnd = licences.LicenceFinder(), random.Random(8)
    known = NOTICES + FULL_TEXTS
    for licence, wording in known * 3:
        other = rnd.choice(known)
        parts = wording.split()
        wrapped = "\n# ".join(" ".join(parts[i:i + 7]) for i in range(0, len(parts), 7))
        text = "\n".join([_invented(rnd.random(), rnd.choice([0, 5, 90, 700])), rnd.choice([wording, wrapped]),
                          _invented(rnd.random(), rnd.choice([5, 90, 700])), other[1], _invented(rnd.random(), 30)])
        own, expected = licences.words(text), []
        for name, searched in known:
            w = licences.words(searched)
            expected += [(k, -len(w), name) for k in range(len(own)) if own[k:k + len(w)] == w]
        end, names = 0, []
        for start, size, name in sorted(expected):  # shorter wordings within longer ones say nothing new
            if start - size > end:
                names.append(name)
                end = start - size
        assert [f["licence"] for f in finder.find(text)] == names and licence in names
        assert all(f["missing"] == 0 for f in finder.find(text))


def test_licence_tags_and_changed_texts():
    finder = licences.LicenceFinder()
    tags = "// SPDX-License-Identifier: MIT OR (Apache-2.0 AND GPL-2.0-or-later WITH Classpath-exception-2.0) and more\n"
    assert [(f["line"], f["licence"]) for f in finder.find(f"\n{tags}# SPDX-License-Identifier: ISC. */")] == [
        (2, "MIT"), (2, "Apache-2.0"), (2, "GPL-2.0-or-later"), (3, "ISC")]
    two_clauses = dict(FULL_TEXTS)["BSD-2-Clause"].replace("COPYRIGHT HOLDER OR", "made-up company OR")
    found = finder.find(f"Copyright 2020\n{two_clauses}")
    assert [(f["line"], f["licence"], f["missing"], f["changed"]) for f in found] == [(2, "BSD-2-Clause", 2, "made-up company")]


def test_toxicity_learns_words_and_handles_odd_rows(spark):
    # Made-up insults: words that begin with "zorb" mark the toxic texts.
    rows = [(i, _invented(i, 60) + (f" zorb{'abcdefg'[i % 7]} you" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.drop("text"))
    odd = spark.createDataFrame([(1_000, None, 0), (1_001, "", 0)], docs.schema)
    scored = toxicity.score(docs.union(odd), model).select("row.*", "score").where(toxicity.held_out(F.col("doc_id")) | (F.col("doc_id") >= 1_000))
    for r in scored.collect():
        assert 0 <= r.score <= 1 and (r.score >= toxicity.THRESHOLD) == bool(r.toxic)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert jaccard.similar_groups(none).count() == 0
    assert packing.pack_documents(none, tokenizer_path(WORD_TOKENIZER)).count() == 0
    assert quality.keep_good(none).count() == boilerplate.strip_boilerplate(none).count() == licences.licence_notices(none).count() == 0


def test_costly_functions_run_once_per_text(docs):
    """Filters that Spark infers or moves must not repeat the encoding of a text or the comparison of a line."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), tokenizer_path(WORD_TOKENIZER))
    for rows in (pieces, licences.licence_notices(docs.select("doc_id", "text"))):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_copies_do_not_make_shingles_frequent(spark, monkeypatch):
    """Made-up texts: many copies of two similar ones, one unlike them, and some without words."""
    from eddyline.llm import jaccard

    counted, sets_of = [], jaccard.document_sets
    monkeypatch.setattr(jaccard, "document_sets", lambda docs: counted.append(docs.count()) or sets_of(docs))
    words = [f"word{k}" for k in range(60)]
    texts = [" ".join(words), " ".join([*words, "more"]), " ".join(words[::-1])]
    rows = [(k, texts[k % 3]) for k in range(60)] + [(60, None), (61, None), (62, " ")]
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert counted == [5]
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [
        (k, (56, 57, 56)[k % 3], (0, 0, 2)[k % 3]) for k in range(60)] + [(k, 0, k) for k in (60, 61, 62)]
