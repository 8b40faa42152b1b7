"""The operators over a folder of tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricepulse.llm import (byte_pairs, language, mixing, near_duplicates, neighbours, packing, page_text, phrases,
                            quality, substrings)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources weigh 3, 1 and 2 in turn and share 150% of all words; no source
    gives more than twice its size.
    """
    return mixing.taken_words(mixing.mix_sources(_table(spark, tables_dir, "documents")))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``tokenizer_dir`` (default: the environment's ``TOKENIZER_DIR``) holds the
    rank file.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.token_digests(_table(spark, tables_dir, "documents"), byte_pairs.read_ranks(ranks))


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier document has as well."""
    return substrings.without_shared_passages(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, named by its smallest id."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector, searched among all."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.page_texts(_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    return quality.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document as its text shows it."""
    return language.document_languages(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The tokens of all documents in as few sequences of at most 1,024 as can be.

    ``tokenizer_dir`` (default: the environment's ``TOKENIZER_DIR``) holds the
    rank file.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packed_pieces(_table(spark, tables_dir, "documents"), byte_pairs.read_ranks(ranks))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))
