"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams (one to three
letters, with word edges), most frequent first.  A document gets the language
whose profile is nearest: the sum, over the document's own most frequent
n-grams, of how far each is out of its place in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.text import text_slices

PROFILE_SIZE = 400
TRAINING_DOCS = 2000
UNKNOWN = "und"
EDGE = 1
LETTER_BITS = 21


def letter_codes() -> np.ndarray:
    """For each code point: 2 + its lower-case letter, or ``EDGE`` for other characters."""
    codes = np.full(0x110000, EDGE, np.int64)
    for point in range(0x110000):
        character = chr(point)
        if character.isalpha():
            lower = character.lower()
            codes[point] = 2 + (ord(lower) if len(lower) == 1 else point)
    return codes


def ngrams(text: str, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a whole text and their counts, most frequent first.

    Equally frequent n-grams follow in the order of their codes.
    """
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    letters = codes[points]
    letters = letters[np.concatenate([[True], (letters[1:] != EDGE) | (letters[:-1] != EDGE)])]
    inner = letters != EDGE
    pairs = letters[:-1] << LETTER_BITS | letters[1:]
    triples = (pairs[:-1] << LETTER_BITS | letters[2:])[inner[1:-1]]
    grams, counts = np.unique(np.concatenate([letters[inner], pairs, triples]),
                              return_counts=True)
    if not inner.any():
        return grams[:0], counts[:0]
    order = np.argsort(-counts, kind="stable")
    return grams[order], counts[order]


def language_profiles(labelled: DataFrame, training_docs: int = TRAINING_DOCS,
                      size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, learned from rows of text and lang.

    The classifier is fitted on about ``training_docs`` different texts of each
    language, drawn by their hash; a language with fewer gives all.  Copies of a
    text count once.  Rows without a text or a language are not used.
    """
    labelled = labelled.where("text is not null and lang is not null").select(
        "text", "lang", F.xxhash64("text").alias("key"))
    counts = labelled.select("lang", "key").distinct().groupBy("lang").count()
    share = F.lit(float(training_docs)) / F.col("count")
    drawn = (labelled.join(F.broadcast(counts), "lang")  # one row for each language
             .where(F.pmod("key", F.lit(1 << 30)) < share * (1 << 30))
             .dropDuplicates(["lang", "key"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = letter_codes()
        for rows, texts in text_slices(batches):
            langs = rows.column("lang")
            for lang in pc.unique(langs).to_pylist():
                own = texts.filter(pc.equal(langs, lang))
                grams, number = ngrams("\n".join(own.to_pylist()), codes)
                yield pa.record_batch([pa.array([lang] * len(grams), pa.string()),
                                       pa.array(grams), pa.array(number)],
                                      names=["lang", "gram", "number"])

    grams = drawn.select("lang", "text").mapInArrow(
        count, "lang string, gram long, number long").groupBy("lang", "gram").agg(
            F.sum("number").alias("number"))
    place = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("number"), F.asc("gram")))
    top = grams.withColumn("place", place).where(F.col("place") <= size).toPandas()
    return {lang: rows.sort_values("place")["gram"].to_numpy()
            for lang, rows in top.sort_values("lang").groupby("lang")}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray],
                       size: int = PROFILE_SIZE) -> DataFrame:
    """Each document's doc_id with lang_pred and score.

    ``score`` is 1 for a document whose n-grams stand in the order of the
    profile and 0 for one that shares none with it.  A null or empty text, or
    one without a letter, is ``und`` with score 0, as is every text when there
    are no profiles.  Ties go to the first language by name.
    """
    names = [*profiles, UNKNOWN]
    known = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int64)]))
    places = np.full((len(profiles), len(known) + 1), -1, np.int64)
    for row, profile in enumerate(profiles.values()):
        places[row, np.searchsorted(known, profile)] = np.arange(len(profile))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = letter_codes()
        for rows, texts in text_slices(batches):
            best, score = [], []
            for text in texts:
                grams = ngrams(text.as_py(), codes)[0][:size]
                if not len(grams) or not len(places):
                    best.append(UNKNOWN)
                    score.append(0.0)
                    continue
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                place = places[:, np.where(known[at] == grams, at, len(known))]
                moved = np.where(place < 0, size, np.abs(place - np.arange(len(grams))))
                distance = moved.sum(1)
                nearest = int(distance.argmin())
                best.append(names[nearest])
                score.append(1 - float(distance[nearest]) / (size * len(grams)))
            yield pa.record_batch([rows.column("doc_id"), pa.array(best, pa.string()),
                                   pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double")
