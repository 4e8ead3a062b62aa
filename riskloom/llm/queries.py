"""Corpus jobs over the given tables: each takes (spark, root), where ``root`` holds ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import language, masked_lm
from riskloom.llm.close_vectors import near_duplicate_vectors
from riskloom.llm.credentials import find_credentials
from riskloom.llm.decontamination import contaminated
from riskloom.llm.mixing import mix_sources
from riskloom.llm.nearest import nearest_vectors
from riskloom.llm.ngram_join import jaccard_components
from riskloom.llm.passages import repeated_passages
from riskloom.llm.token_files import tokenized


def vocabulary(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are nearly the same text: shingle counts, links and classes."""
    return jaccard_components(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold items of the benchmark that a model will be tested with."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors for every 50th embedding."""
    return nearest_vectors(table(spark, root, "embeddings"), every=50, k=5)


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that several documents share, such as licences and quoted text."""
    return repeated_passages(table(spark, root, "documents"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How well a model of the corpus itself predicts each document."""
    return masked_lm.score_documents(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from the labelled ones that are not held out."""
    docs = table(spark, root, "documents").withColumn("held_out", language.held_out())
    found = language.identify_languages(docs, vocabulary("piece_bpe_32k.model"), ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, before a corpus is published or trained on."""
    return find_credentials(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often to take each document so that no source dominates and none repeats more than twice."""
    return mix_sources(table(spark, root, "documents"), ["doc_id", "source"])


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into token files and describe each from what the files hold."""
    return tokenized(table(spark, root, "documents"), vocabulary("word_bpe_49k.json"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings are nearly the same, so that one of each class stays."""
    return near_duplicate_vectors(table(spark, root, "embeddings"))
