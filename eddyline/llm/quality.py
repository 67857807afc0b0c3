"""Quality rules: repetition and length limits, then distance from how a language is written.

Every document gets two histograms: its characters by class and its common
words. Each is compared with the references of several languages by the
Jensen-Shannon distance, and the nearest language counts, so no language label
is needed. Prose stays close to a reference; lists of rare words, shouting and
text strewn with symbols do not. Histograms of short texts are noise, so each
comparison has a least length below which it does not judge.

Only built-in column functions are used. One scan, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.filters import where_computed

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
WINDOW = 5

# Occurrences per 1,000 words of general prose.
COMMON_WORDS = {
    "en": {"the": 58, "of": 29, "and": 26, "to": 22, "a": 18, "in": 16, "is": 10, "that": 10, "it": 8, "for": 8,
           "was": 8, "on": 7, "with": 6, "as": 6, "be": 5, "by": 5, "this": 5, "are": 5, "at": 4, "from": 4},
    "de": {"der": 45, "die": 38, "und": 27, "in": 19, "den": 13, "von": 11, "zu": 11, "das": 11, "mit": 9, "sich": 8,
           "des": 8, "auf": 7, "für": 6, "ist": 8, "im": 6, "dem": 6, "nicht": 6, "eine": 6, "ein": 6, "als": 5},
    "fr": {"de": 52, "la": 31, "le": 24, "et": 20, "les": 18, "des": 14, "en": 12, "un": 11, "du": 10, "une": 9,
           "que": 8, "pour": 7, "est": 8, "dans": 6, "qui": 6, "par": 5, "au": 5, "sur": 5, "pas": 5, "avec": 4},
    "es": {"de": 58, "la": 35, "que": 26, "el": 25, "en": 23, "y": 22, "los": 14, "se": 11, "las": 9, "del": 10,
           "un": 9, "por": 8, "con": 8, "no": 7, "una": 7, "su": 6, "para": 6, "al": 5, "es": 7, "lo": 4},
}
# Shares of all characters in general prose.
CHARACTERS = {
    "en": {"lower": 0.790, "upper": 0.020, "digit": 0.004, "blank": 0.165, "stop": 0.020, "other": 0.001},
    "de": {"lower": 0.785, "upper": 0.035, "digit": 0.004, "blank": 0.153, "stop": 0.022, "other": 0.001},
    "fr": {"lower": 0.787, "upper": 0.018, "digit": 0.004, "blank": 0.167, "stop": 0.021, "other": 0.003},
    "es": {"lower": 0.795, "upper": 0.018, "digit": 0.004, "blank": 0.162, "stop": 0.020, "other": 0.001},
}

MAX_CHARACTER_DISTANCE = 0.21
MAX_WORD_DISTANCE = 0.29
MIN_CHARACTERS = 400
MIN_WORDS = 100


def _distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) between measured and reference shares."""
    def side(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(F.lit(2.0) * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(shares, F.lit(reference), lambda p, q: side(p, q) + side(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def _with_counts(texts: DataFrame) -> DataFrame:
    """From (row, text): n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, words and text."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    cut = texts.select("row", "text", F.array_remove(F.split("text", BLANKS), "").alias("words"), lines.alias("lines"))
    size = F.size("words")
    windows = F.when(size >= WINDOW, F.transform(F.sequence(F.lit(1), size - (WINDOW - 1)),
                                                 lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    hashed = cut.select(
        "row", "text", "words", size.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    kept = ["row", "text", "words", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    # Most texts repeat no window; only the others are sorted to find where.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.select(*kept, F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    twice = F.filter("ordered", lambda x, k: (F.get("ordered", k - 1)["h"] == x["h"])
                     | (F.get("ordered", k + 1)["h"] == x["h"]))
    starts = ordered.select(*kept, F.sort_array(F.transform(twice, lambda x: x["i"])).alias("starts"))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last")),
        lambda a, p: F.struct((a["total"] + F.least(F.lit(WINDOW), p - a["last"])).alias("total"), p.alias("last")),
        lambda a: a["total"])
    return starts.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def quality_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document with all its columns in ``row``, its counts, distances and verdict.

    ``base_failed``: fewer than 10 words, or over 20% of the words in repeated
    five-word windows. ``kept``: not failed, and near enough to a language. A null
    text counts as empty; an empty text fails. Repeated rows are judged alike.
    """
    counted = _with_counts(docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text")))
    listed = sorted({w for words in COMMON_WORDS.values() for w in words})
    spelled = listed + [w[0].upper() + w[1:] for w in listed]
    common = F.filter("words", lambda w: w.isin(spelled))
    found = F.split(F.lower(F.array_join(common, " ")), " ")
    rest = F.regexp_replace("text", r"[\p{L}\s]+", "")
    measured = counted.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", found.alias("found"),
        F.length("text").alias("chars"), F.length(F.regexp_replace("text", r"\P{Lu}+", "")).alias("upper"),
        rest.alias("rest"))
    digits = F.length(F.regexp_replace("rest", r"\P{N}+", ""))
    stops = F.length(F.regexp_replace("rest", r"[^.,;:!?]+", ""))
    # A stop per word is usual; more than that is decoration.
    counts = F.transform(F.lit(listed), lambda w: F.size("found") - F.size(F.array_remove("found", w)))
    measured = measured.withColumns({"digit": digits, "stop": stops, "counts": counts})
    chars, words = F.greatest("chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    blank = F.col("chars") - F.col("word_chars")
    other = F.length("rest") - F.col("digit") - F.col("stop")
    lower = F.col("chars") - blank - F.col("upper") - F.length("rest")
    classes = [lower, F.col("upper"), F.col("digit"), blank, F.col("stop"), other]  # as in CHARACTERS
    measured = measured.withColumn("classes", F.array(*[F.greatest(n, F.lit(0)) / chars for n in classes]))
    by_characters = F.least(*[_distance(F.col("classes"), list(ref.values())) for ref in CHARACTERS.values()])

    def by_words(reference: dict[str, int]) -> Column:
        own = F.transform(F.lit([listed.index(w) for w in reference]), lambda i: F.get("counts", i) / words)
        usual = [n / 1000 for n in reference.values()]
        all_others = F.lit(1.0) - F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return _distance(F.concat(own, F.array(all_others)), [*usual, 1 - sum(usual)])

    judged = measured.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "chars",
        by_characters.alias("character_distance"),
        F.least(*[by_words(ref) for ref in COMMON_WORDS.values()]).alias("word_distance"),
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"))
    far = ((F.col("chars") >= MIN_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
           | (F.col("n_words") >= MIN_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far).drop("chars")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their own columns only."""
    return where_computed(quality_signals(docs, text), F.col("kept")).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return quality_signals(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")
