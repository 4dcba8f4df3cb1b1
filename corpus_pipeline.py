"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and the
folder of the tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm import jaccard, language, mixing, packing, queries, secrets
from campuslens.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language: null, empty or without a letter.

    Without a single labelled document nothing can be told apart and all stay.
    """
    profiles = language.language_profiles(docs)
    if not profiles:
        return docs
    unknown = language.identify_languages(docs, profiles).where(
        F.col("lang_pred") == language.UNKNOWN)
    return docs.join(unknown.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id in each group of near copies.

    Rows that repeat a doc_id stay or go together; rows without one stay.
    """
    copies = jaccard.similar_documents(docs).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by ``[secret]``; every document stays."""
    model = secrets.train_markov(secrets.labelled_strings(docs))
    found = secrets.find_secrets(docs.select(F.struct("*").alias("row"), "text"), model)
    text = F.when(F.size("secrets") > 0, secrets.masked(F.col("text"), F.col("secrets"))
                  ).otherwise(F.col("text"))
    changed = {"text": text, "n_chars": F.when(F.size("secrets") > 0, F.length(text)).otherwise(
        F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)}
    return found.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name)
                          for name in docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop or repeat documents so that every source gives its share of words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("source_mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over ``documents``; each result is written and read again."""
    out = work_dir(spark, "corpus_pipeline", fresh=True)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}_{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
