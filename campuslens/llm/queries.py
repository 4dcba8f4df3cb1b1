"""The package's operators as jobs over the tables of a folder.

Each job takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm import (
    jaccard, language, mixing, neighbours, packing, pages, personal, scoring, secrets, topk,
    toxicity)
from campuslens.llm.text import fold_of


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "repeats")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = fold_of("doc_id", 4) == 2
    profiles = language.language_profiles(docs.where(~held_out))
    return language.identify_languages(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return topk.exact_top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other random strings in every document."""
    docs = _table(spark, folder, "documents")
    model = secrets.train_markov(secrets.labelled_strings(docs))
    return secrets.find_secrets(docs, model).select(
        "doc_id", *secrets.span_digest("secrets"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return personal.find_personal(docs, personal.train_spans(docs)).select(
        "doc_id", *personal.span_digest())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return pages.extract_text(_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labels of three quarters."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 4) == 2
    labels = _table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    examples = toxicity.fit_examples(docs, labels.where(~held_out))
    return toxicity.score_documents(docs, examples).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return jaccard.similar_documents(_table(spark, folder, "documents"), size=3, percent=90)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label whose cosine is 0.98 or more, and their groups."""
    return neighbours.near_duplicates(
        _table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 10) == 0
    return scoring.score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
