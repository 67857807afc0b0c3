"""From raw documents to packed training sequences, one written table after another.

Quality rules, toxicity, line deduplication, near duplicates, packing. Each stage
takes (spark, docs, folder) and returns the documents it keeps; the last returns
the token ids of their pieces and the places of these in the sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eddyline.llm import boilerplate, jaccard, packing, quality, toxicity
from eddyline.llm.tokens import WORD_TOKENIZER, tokenizer_path
from eddyline.session import checkpoint_root


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def civil_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, by a model fitted on the labelled ones among all documents."""
    every = spark.read.parquet(f"{folder}/documents.parquet")
    return toxicity.keep_civil(docs, toxicity.fit(every, spark.read.parquet(f"{folder}/labels.parquet")))


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that recur across sources."""
    return boilerplate.strip_boilerplate(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.keep_one(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: token ids of the pieces of each document, and where they lie."""
    return packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER), with_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", civil_documents),
    ("line dedup", own_lines),
    ("near duplicates", distinct_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is a table below the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = f"{checkpoint_root(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
