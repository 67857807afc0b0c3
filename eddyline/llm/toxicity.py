"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are densities of abusive words, how close they stand to words that
address the reader, and the rates of capitals, exclamation and question marks,
symbols and disguised spellings. The abusive words are a short stated list and
those that the labelled texts teach: words and word beginnings that toxic
documents hold far more often than others. One part of the labelled rows
teaches the words, another the trees, a third the calibration.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.filters import where_computed
from eddyline.llm.words import slices, split_words, totals
from eddyline.session import ship_library

INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown fool imbecile "
    "retard bastard bitch asshole shit fuck fucking crap jerk ugly idiota imbécil estúpido basura "
    "dummkopf arschloch scheisse scheiße abschaum connard salaud ordure crétin".split())
ADDRESSED = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre usted tú ti vosotros".split())
# Signs that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
NEAR = 3
BEGINNINGS = (3, 4, 5, 7)

# At most so many labelled rows teach; more change the model little.
TRAINING_ROWS = 24_000
MAX_TERMS = 400
MIN_SUPPORT = 3
MIN_ODDS = 4.0
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Learned words (a trailing ``*`` marks a beginning), the trees and the calibration."""

    terms: tuple[str, ...]
    trees: PipelineModel
    calibration: PipelineModel


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the rows whose labels never teach."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def _disguised(word: str) -> bool:
    """Whether a word with signs in it hides letters: ``1d1ot``, ``f**l``."""
    return word.translate(DISGUISES) in INSULTS or re.fullmatch(r"\w+\*+\w+", word) is not None


def _word_flags(spelled: pa.Array, learned: pa.Array) -> dict[str, np.ndarray]:
    """Of each distinct spelling: what kind of abuse or address it is, its length, capitals, calls and signs."""
    bare = pc.utf8_trim(pc.utf8_lower(spelled), ".,;:!?\"'()[]")
    begins = [pc.and_(pc.is_in(pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(bare, 0, n), pa.scalar("*", bare.type), pa.scalar("", bare.type)), learned),
                      pc.greater(pc.utf8_length(bare), n)) for n in BEGINNINGS]
    hidden = np.zeros(len(spelled), dtype=bool)
    signs = np.flatnonzero(~pc.utf8_is_alpha(bare).to_numpy(zero_copy_only=False))
    hidden[signs] = [_disguised(w) for w in bare.take(pa.array(signs)).to_pylist()]
    upper = np.zeros(len(spelled), dtype=np.int64)
    cased = np.flatnonzero(pc.not_equal(spelled, pc.utf8_lower(spelled)).to_numpy(zero_copy_only=False))
    upper[cased] = pc.count_substring_regex(spelled.take(pa.array(cased)), r"\p{Lu}").to_numpy(zero_copy_only=False)
    found = {
        "insult": pc.is_in(bare, pa.array(sorted(INSULTS), bare.type)), "word": pc.is_in(bare, learned),
        "beginning": reduce(pc.or_, begins), "address": pc.is_in(bare, pa.array(sorted(ADDRESSED), bare.type)),
        "chars": pc.utf8_length(spelled), "calls": pc.count_substring_regex(spelled, "[!?]"),
        "signs": pc.count_substring_regex(spelled, r"[#*$%&|<>@]")}
    return {k: v.to_numpy(zero_copy_only=False) for k, v in found.items()} | {"hidden": hidden, "upper": upper}


def features(terms: tuple[str, ...]):
    """An Arrow function from texts to their dense features; null and empty texts get zeros."""
    @F.arrow_udf("array<double>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [_feature_rows(part, terms) for part in slices(batch)]
            flat = np.concatenate(rows) if rows else np.zeros((0, 1))
            offsets = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel()))

    return measured


def _feature_rows(texts: pa.Array, terms: tuple[str, ...]) -> np.ndarray:
    offsets, codes, spelled = split_words(texts)
    of = {k: v[codes] for k, v in _word_flags(spelled, pa.array(terms, spelled.type)).items()}
    n = np.maximum(totals(of["chars"] > 0, offsets), 1).astype(float)
    chars = np.maximum(totals(of["chars"], offsets), 1).astype(float)
    abusive = of["insult"] | of["word"] | of["beginning"] | of["hidden"]
    # An abusive word counts as aimed if the reader is addressed within a few words of it in the same text.
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    of["aimed"] = np.zeros(len(codes), dtype=bool)
    for k in range(1, NEAR + 1):
        same = text_of[k:] == text_of[:-k]
        of["aimed"][k:] |= abusive[k:] & of["address"][:-k] & same
        of["aimed"][:-k] |= abusive[:-k] & of["address"][k:] & same
    sums = [totals(of[k], offsets).astype(float) for k in ("insult", "word", "beginning", "hidden", "aimed")]
    rates = [totals(of[k], offsets) / chars for k in ("upper", "calls", "signs")]
    return np.column_stack([*(v / n * 100 for v in sums), *(np.minimum(v, 50) for v in sums), *rates, np.log1p(n)])


def learned_terms(labelled: DataFrame) -> tuple[str, ...]:
    """Words and word beginnings that are far more usual in the toxic texts of (text, toxic)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{2,}"), F.lit(0)))

    def beginnings(n: int) -> Column:
        return F.transform(F.filter("words", lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    starts = [beginnings(n) for n in BEGINNINGS]
    terms = labelled.select("toxic", words.alias("words")).select(
        "toxic", F.explode(F.array_distinct(F.concat("words", *starts))).alias("term"))
    sizes = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    bad, good = float(sizes["toxic"] or 0), float((sizes["all"] or 0) - (sizes["toxic"] or 0))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    odds = (F.col("bad") + 0.5) / (bad + 1) / ((F.col("good") + 0.5) / (good + 1))
    # Evidence in nats: how much a document with the term speaks for the label, times how many have it.
    best = counts.where(F.col("bad") >= MIN_SUPPORT).withColumn("odds", odds).where(F.col("odds") >= MIN_ODDS)
    chosen = best.orderBy((F.col("bad") * F.log("odds")).desc(), "term").limit(MAX_TERMS)
    return tuple(r["term"] for r in chosen.select("term").collect())


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out quarter, the same ones in every run.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1; others are left out).
    """
    spark = docs.sparkSession
    ship_library(spark)
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Broadcast: at most ``rows`` ids. The checkpoint keeps the texts for the passes that follow.
    taught = texts.join(F.broadcast(chosen), "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(20)))
    taught = taught.repartition(12, "doc_id").checkpoint()
    terms = learned_terms(taught.where("part < 10"))
    measured = taught.where("part >= 8").select(
        "part", F.col("toxic").cast("double").alias("toxic"), array_to_vector(features(terms)("text")).alias("features"))
    measured = measured.checkpoint()
    both = measured.where("part < 16").select("toxic").distinct().count()
    if both < 2:
        raise ValueError("the labelled documents need toxic and other ones")
    trees = GBTClassifier(labelCol="toxic", featuresCol="features", maxIter=20, maxDepth=3, stepSize=0.2, seed=7,
                          minInstancesPerNode=3).fit(measured.where("part < 16"))
    scored = trees.transform(measured.where("part >= 10")).select("toxic", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(scored)
    return ToxicityModel(terms, trees, calibration)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Every document with all its columns in ``row``, and its score from 0 to 1."""
    ship_library(docs.sparkSession)
    measured = docs.select(F.struct("*").alias("row"), array_to_vector(features(model.terms)(F.col(text))).alias("features"))
    raw = model.trees.transform(measured).select("row", vector_to_array("probability")[1].alias("raw"))
    # The calibration is a step function; a little of the raw score keeps its order within a step.
    steps = model.calibration.transform(raw)
    return steps.select("row", (F.col("score") * 0.98 + F.col("raw") * 0.02).alias("score"))


def keep_civil(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below the threshold, with their own columns only."""
    return where_computed(score(docs, model), F.col("score") < THRESHOLD).select("row.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score and prediction of every document, from the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
