"""Licence notices and whole licences in documents, found by how well known wordings help to compress a text.

Blocks around words that speak of licences are read over line breaks and comment
marks. Each block is compressed alone and with each known wording as a raw
dictionary. The bytes that saves rank the wordings, whatever else the block says.
Those that save enough are compared with the block word by word, which decides
between licences whose wordings differ in a word or a number. SPDX tags name their
licences outright and are read as they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.filters import where_computed
from eddyline.llm.licence_texts import FULL_TEXTS, NOTICES
from eddyline.session import ship_library

CANDIDATE = r"(?i)licen[cs]|copyright|public\W+domain|permission\W+is\W+(hereby|granted)|redistribution\W+and\W+use|\bCC\W*(BY|0)"
SENTENCE_END = re.compile(r"(?<=[a-z0-9)\"'][.!?])\s+(?=\W*[A-Z])|\n\s*\n")
WORD = re.compile(r"\w+(?:[-.]\w+)*")
SPDX_NAME = r"[A-Za-z0-9](?:[\w.+-]*[\w+])?"
SPDX_TAG = re.compile(rf"SPDX-License-Identifier:[ \t(]*({SPDX_NAME}(?:[ \t()]+(?:AND|OR|WITH)[ \t(]+{SPDX_NAME})*)")
SPDX_LICENCE = re.compile(rf"(?<!WITH )(?!(?:AND|OR|WITH)\b)(?<![\w.+-]){SPDX_NAME}")
MIN_SAVED = 0.25  # of a wording's own compressed size
MAX_MISSING = 0.15
MAX_GAP = 10
MAX_STRAY = 0.05
WORD_BYTES = 8  # what a differing word takes from the bytes saved

FOUND = "array<struct<line:int,licence:string,saved:double,missing:int,changed:string>>"


def words(text: str) -> list[str]:
    """Lower-case words and numbers; hyphens and inner dots belong to a word."""
    return WORD.findall(text.lower())


class Match(NamedTuple):
    """A known wording in a text. ``places`` has where its words begin."""

    saved: int
    share: float
    missing: int
    n_changed: int
    licence: str
    changed: str
    places: tuple[int, ...]
    telling: tuple[int, ...]

    def rank(self) -> tuple:
        """Sorts the wordings that save most first; differing words decide between near ones."""
        return WORD_BYTES * (self.missing + self.n_changed) - self.saved, self.missing, self.licence, self.places


class WordingFinder:
    """Finds some wordings in blocks that reach ``reach`` characters to both sides of a word on licences.

    Blocks should not be much longer than the wordings: the longer the other text, the more of a short
    wording the compressor passes over.
    """

    def __init__(self, wordings: list[tuple[str, str]], reach: int, by_sentence: bool):
        self.reach, self.by_sentence = reach, by_sentence
        self.plain = self._compressor()
        nothing = len(self.plain.compress(b""))
        self.wordings = []
        for licence, wording in wordings:
            known = words(wording)
            joined = " ".join(known).encode()
            self.wordings.append((licence, known, self._compressor(joined), len(self.plain.compress(joined)) - nothing))
        self.matches = lru_cache(1_024)(self._matches)

    @staticmethod
    def _compressor(known: bytes = b""):
        import zstandard

        # The fast strategy with a target length leaves literals as they are. Sizes then differ by what
        # the wording matches, not by how well the rest of a short block happens to code.
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4, window_log=15, hash_log=14, write_content_size=False)
        primed = {"dict_data": zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)} if known else {}
        return zstandard.ZstdCompressor(compression_params=settings, **primed)

    def _matches(self, block: str) -> list[Match]:
        """Every place of every wording that the block has, also of wordings that share words."""
        found = [(m.group().lower(), m.start()) for m in WORD.finditer(block)]
        own, starts = [w for w, _ in found], [at for _, at in found]
        joined = " ".join(own).encode()
        alone = len(self.plain.compress(joined))
        matcher, matches = SequenceMatcher(None, autojunk=False), []
        matcher.set_seq2(own)
        for licence, known, compressor, size in self.wordings:
            saved = alone - len(compressor.compress(joined))
            if saved < MIN_SAVED * size:
                continue
            matcher.set_seq1(known)
            pairs = set(zip(known, known[1:]))
            for kept in occurrences(matcher, known, own):
                changed = sorted(set(range(kept[0], kept[-1])) - set(kept))
                telling = [k for k in kept if k and (own[k - 1], own[k]) in pairs]
                matches.append(Match(saved, saved / size, len(known) - len(kept), len(changed), licence,
                                     " ".join(own[k] for k in changed), tuple(starts[k] for k in kept), tuple(starts[k] for k in telling)))
        return matches

    def find(self, text: str) -> Iterator[Match]:
        for start, block in licence_blocks(text, self.reach, self.by_sentence):
            for m in self.matches(block):
                yield m._replace(places=tuple(start + k for k in m.places), telling=tuple(start + k for k in m.telling))


class LicenceFinder:
    """Finds notices, whole licences and SPDX tags."""

    def __init__(self):
        self.finders = [WordingFinder(FULL_TEXTS, 4_000, by_sentence=False), WordingFinder(NOTICES, 240, by_sentence=True)]

    def find(self, text: str | None) -> list[dict]:
        """One entry for each line and licence whose wording begins there."""
        text = text or ""
        taken, accepted = set(), [
            Match(0, 1.0, 0, 0, name.group(), "", (tag.start(),), ())
            for tag in SPDX_TAG.finditer(text) for name in SPDX_LICENCE.finditer(tag.group(1))]
        for m in sorted((m for finder in self.finders for m in finder.find(text)), key=Match.rank):
            # Otherwise a better match explains these words; a few may stand elsewhere by chance.
            if len(set(m.telling) - taken) > MAX_STRAY * len(m.places):
                taken.update(m.places)
                accepted.append(m)
        found, line, at = {}, 1, 0
        for m in sorted(accepted, key=lambda m: m.places[0]):
            line, at = line + text.count("\n", at, m.places[0]), m.places[0]
            found[line, m.licence] = min(m, found.get((line, m.licence), m), key=Match.rank)
        return [{"line": line, "licence": licence, "saved": m.share, "missing": m.missing, "changed": m.changed}
                for (line, licence), m in found.items()]


def licence_blocks(text: str, reach: int, by_sentence: bool) -> Iterator[tuple[int, str]]:
    """Blocks around words that speak of licences, and where they begin.

    They end with the sentence if ``by_sentence``. Long stretches come in blocks that overlap, so that
    each wording of up to half of ``reach`` is whole in one.
    """
    done = 0
    for m in re.finditer(CANDIDATE, text, re.ASCII):
        if m.start() < done:
            continue
        start, end = max(0, m.start() - reach), min(len(text), m.end() + reach)
        for stop in SENTENCE_END.finditer(text, start, m.start()) if by_sentence else ():
            start = stop.end()
        stop = SENTENCE_END.search(text, m.end(), end) if by_sentence else None
        # A wording near a cut may go on behind it, so candidates there get a block of their own.
        done = stop.start() if stop else end if end == len(text) else end - reach // 2
        yield start, text[start:stop.start() if stop else end]


def occurrences(matcher: SequenceMatcher, notice: list[str], own: list[str]) -> Iterator[list[int]]:
    """Where the wording's words stand in ``own``, once for each time that enough of them follow each other closely."""
    least = len(notice) - int(MAX_MISSING * len(notice))
    open_ = [(0, len(own))]
    while open_:
        low, high = open_.pop()
        if high - low < least:
            continue
        core = matcher.find_longest_match(0, len(notice), low, high)
        if core.size < 2:
            continue
        rest = len(notice) - core.a - core.size
        near = max(low, core.b - core.a - (MAX_GAP if core.a else 0)), min(high, core.b + core.size + rest + (MAX_GAP if rest else 0))
        blocks = SequenceMatcher(None, notice, own[near[0]:near[1]], autojunk=False).get_matching_blocks()
        kept = [near[0] + k for m in blocks for k in range(m.b, m.b + m.size)]
        if len(kept) >= least:
            yield kept
            open_ += [(low, kept[0]), (kept[-1] + 1, high)]
        else:
            open_ += [(low, core.b), (core.b + core.size, high)]


def licence_notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """(row, line, licence, saved, missing, changed) for every known notice, whole licence and SPDX tag.

    ``line`` counts from 1 and is where the wording begins. A licence is named once a line. ``saved`` is
    what the wording saves as a dictionary, as a share of its own compressed size (1 for tags). ``missing``
    counts its words that the text lacks, ``changed`` has the text's words between the others. Null and
    empty texts have none. Repeated rows are judged alike.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LicenceFinder()
        kind = pa.list_(pa.struct([("line", pa.int32()), ("licence", pa.string()), ("saved", pa.float64()),
                                   ("missing", pa.int32()), ("changed", pa.string())]))
        for batch in batches:
            yield pa.array([finder.find(value.as_py()) for value in batch], kind)

    candidates = docs.where(F.col(text).rlike(CANDIDATE)).select(F.struct("*").alias("row"), F.col(text).alias("value"))
    judged = candidates.select("row", found("value").alias("found"))
    return where_computed(judged, F.size("found") > 0).select("row", F.inline("found"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return licence_notices(docs).select("row.doc_id", "line", "licence", "saved", "missing", "changed")
