"""Removal of lines that recur across many sites.

A line's spread is the number of distinct sites it stands on. HyperLogLog
sketches of the sites, merged per line hash, give it in one aggregation whatever
the number of sites. Where a sketch is too close to the threshold to tell, the
line's distinct sites are counted exactly. A widespread line stays in the
document with the smallest doc_id and goes from all others, so nothing is lost
to the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.filters import where_computed

MIN_SITES = 5
MIN_CHARACTERS = 20
SKETCH_BITS = 12
# Relative error that a sketch of 2**12 registers exceeds once in far over 1,000 lines.
SKETCH_ERROR = 0.06


def line_key(line: Column) -> Column:
    """A hash of the line without outer blanks; null for lines too short to be told apart from plain repetition."""
    bare = F.trim(line)
    return F.when(F.length(bare) >= MIN_CHARACTERS, F.xxhash64(bare))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, keeper) of every line in (line, doc_id, site) that stands on ``min_sites`` sites or more.

    ``lines`` is read twice, so it should be a table or a checkpoint. A null site is a site of its own.
    """
    site = F.coalesce(F.col("site").cast("string"), F.lit(""))
    # Lines of a single site, most of them, need no sketch.
    several = lines.groupBy("line").agg(F.min(site).alias("a"), F.max(site).alias("b"), F.min("doc_id").alias("keeper"))
    several = several.where("a <> b").select("line", "keeper")
    sketched = lines.join(several, "line", "left_semi").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, F.lit(SKETCH_BITS))).alias("sites"))
    margin = max(1.0, SKETCH_ERROR * min_sites)
    near = sketched.where(F.abs(F.col("sites") - min_sites) <= margin).select("line")
    exact = lines.join(near, "line", "left_semi").select("line", site.alias("site")).distinct().groupBy("line").agg(
        F.count("*").alias("sites"))
    clear = sketched.where(F.col("sites") > min_sites + margin).select("line")
    return several.join(clear.union(exact.where(F.col("sites") >= min_sites).select("line")), "line", "left_semi")


def without_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Every document with all its columns in ``row``, its number of lines, how many went, and the text left.

    A null text stays null. Documents without a doc_id keep their text. Rows that
    share a doc_id are one document to the rule.
    """
    keys = F.array_distinct(F.filter(F.transform(F.split("text", "\n"), line_key), lambda k: k.isNotNull()))
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.col(site).alias("site"), F.explode(keys).alias("line"))
    lines = lines.checkpoint()
    removed = lines.join(widespread_lines(lines, min_sites), "line").where("doc_id <> keeper").groupBy("doc_id").agg(
        F.collect_set("line").alias("removed"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.split("text", "\n").alias("lines")).join(removed, "doc_id", "left")
    kept = F.when(F.col("removed").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.coalesce(F.array_contains("removed", line_key(line)), F.lit(False))))
    counted = rows.select("row", "lines", kept.alias("kept"))
    return counted.select(
        "row", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_removed"),
        F.array_join("kept", "\n").alias("text"))


def strip_boilerplate(docs: DataFrame, site: str = "source") -> DataFrame:
    """The documents with the text that is left; those that were boilerplate throughout go.

    Their lines all stay in other documents. ``n_chars``, if present, follows the text.
    """
    some = (F.col("n_removed") == 0) | (F.trim(F.translate("text", "\n", "")) != "")
    left = where_computed(without_boilerplate(docs, site), F.coalesce(some, F.lit(True)))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, removed lines and text left of every document, with its source as the site."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return without_boilerplate(docs).select("row.doc_id", "n_lines", "n_removed", "text")
