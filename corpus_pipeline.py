"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, tables_dir), works on all rows that the stage
before it kept, and returns a DataFrame that is written before the next stage
reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricepulse.llm import byte_pairs, mixing, near_duplicates, quality, substrings
from pricepulse.llm.storage import settled


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave a passage that documents share only in the first of them."""
    return substrings.without_shared_passages(docs).select(*[f"`{c}`" for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw from each source by its weight; a row is a run of words taken from one document."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source and the token ids of each run of text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.encode(docs.select("doc_id", "source", "text"), byte_pairs.read_ranks(ranks)).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("shared passage removal", drop_shared_passages),
    ("source mixing", mix),
    ("byte-level tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder, writing what each returns."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, tables_dir), "corpus")
    return docs
