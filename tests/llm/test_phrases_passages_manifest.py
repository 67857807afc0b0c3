"""Repeated passages, phrases and manifests against plain models, on small invented rows that include odd ones."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddyline.llm import manifest, passages


def _prose(seed: int, n: int, words: int = 60) -> list[str]:
    rnd = random.Random(seed)
    return [f"w{int(words * rnd.random() ** 2)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: shared passages, edited copies, periodic text, nulls, blanks, repeated rows and a row without an id."""
    shared = _prose(1, 90, 5_000)
    edited = [*shared[:45], "edited", *shared[46:]]
    texts = [(1, _prose(2, 50) + shared + _prose(3, 20)), (2, shared), (3, edited + shared[:50]), (4, _prose(4, 400, 9)), (5, ["x"] * 80),
             (6, ["a", "b", "c"] * 30), (7, shared[10:44]), (8, _prose(5, 34)), (9, shared[20:56] + ["end"]), (None, shared[:36]), (11, ["same"] * 3), (11, ["same"] * 3)]
    made = [(i, " ".join(t), ("en", "de")[(i or 0) % 2]) for i, t in texts]
    return [*made, (12, None, "en"), (13, "", None), (14, " \t\n ", "fr"), (15, "Rock  and\troll. Rock and\nroll, É é rock AND roll", "en")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns that are named like results."""
    return spark.createDataFrame([(*r, 7, "kept", r[2]) for r in rows],
                                 "doc_id long, text string, lang string, n_words int, phrase string, hash string").repartition(3).checkpoint()


def test_repeated_passages_equal_brute_force(rows, docs):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, _ in rows]
    starts = Counter(tuple(w[k:k + 35]) for w in words for k in range(len(w) - 34))
    expected = []
    for (doc_id, _, _), w in zip(rows, words):
        gone = {k + j for k in range(len(w) - 34) if starts[tuple(w[k:k + 35])] > 1 for j in range(35)}
        expected.append((doc_id, len(w), " ".join(x for k, x in enumerate(w) if k not in gone), len(gone)))
    found = [(r.doc_id, r.n_words, r.kept, sum(s.end - s.start for s in r.removed)) for r in passages.without_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert passages.without_repeats(docs.limit(0)).count() == 0


def _plain_collocations(rows, least):
    counts, total = {}, Counter()
    for _, text, lang in rows:
        small = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            counts.setdefault(lang or "und", Counter()).update(tuple(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {q[i:i + k] for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= c[q[i:i + k]]}
        for p in frequent.keys() - inner:
            score, cut = min((1000 * c[p] * total[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            yield lang, " ".join(p), c[p], c[p[:cut]], c[p[cut:]], total[lang], score


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str], arity: int) -> str:
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0]


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_manifest_proves_every_row(spark, arity):
    rows = [(None if i == 7 else i % 60, f"text {i % 60}", ("a", "b", "only", None)[0 if i < 40 else 1 if i < 65 else 2 if i < 66 else 3]) for i in range(70)]
    leaves = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5).withColumn("hash", manifest.row_digest("doc_id", "text"))
    found = manifest.manifest(leaves, "lang", "doc_id", arity).withColumn("folded", manifest.folded(F.col("hash"), F.col("path"))) \
        .withColumn("other", manifest.folded(F.sha2(F.lit("other").cast("binary"), 256), F.col("path"))).collect()
    groups = {}
    for doc_id, text, lang in rows:
        framed = ["-" if doc_id is None else f"{len(str(doc_id))}:{doc_id}", f"{len(text)}:{text}"]
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, _digest(*framed)))
    roots = {lang: _root([h for *_, h in sorted(group)], arity) for lang, group in groups.items()}
    top = _root([roots[lang] for lang in (None, "a", "b", "only")], arity)
    assert sorted((r.lang or "", r.hash) for r in found) == sorted((lang or "", h) for lang, g in groups.items() for *_, h in g)
    assert all((r.subroot, r.root, r.folded) == (roots[r.lang], top, top) and r.other != top for r in found)


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "c"), ("-", "c"), ("é", None)], "x string, y string")
    found = [r[0] for r in rows.select(manifest.row_digest("x", "y")).collect()]
    assert found == [_digest(x) for x in ("1:a2:bc", "2:ab1:c", "-1:c", "1:-1:c", "2:é-")]
    capitals = spark.createDataFrame([("AbÉZ",), ("AbZ",), (None,)], "text string")
    assert [r[0] for r in capitals.select(manifest.small_letters("text")).collect()] == ["abÉz", "abz", None]


def test_empty_manifest(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, hash string")
    assert manifest.manifest(empty, "lang", "doc_id").count() == 0
