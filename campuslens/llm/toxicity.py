"""Score toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over all words and word beginnings of the examples; a
term weighs more, the more its share differs between the two labels.  The cosines
with all examples come from an inverted index for most terms and from one matrix
product for the few that many examples hold, so the nearest examples are exact.
They vote by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.text import Words, text_slices

EXAMPLES_PER_LABEL = 2000
PREFIXES = (4, 5, 6)
NEIGHBOURS = 15
# Terms in more than this share of the examples are columns of the matrix.
COMMON_SHARE = 1 / 16
# Weights are multiples of 1 / STEPS, so that doubles add up their products exactly.
STEPS = 1 << 24
PRIOR_WEIGHT = 0.1
# Added to how far a term tells the labels apart, so that every term counts.
LEAST_WORTH = 0.1


def text_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct terms of each text and how often each occurs."""
    words = Words(texts, cut_marks=True)
    words.lower()
    hashes = words.hashes(*PREFIXES)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        yield np.unique(hashes[:, a:b], return_counts=True)


@dataclass
class Examples:
    """Labelled examples as an inverted index and a matrix of common terms.

    The postings of term ``t`` are ``[starts[t], starts[t + 1])``; a common term
    has none but a column of ``matrix``, which is -1 for all others.
    """

    terms: np.ndarray
    worth: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    base_rate: float
    starts: np.ndarray
    postings: np.ndarray
    weights: np.ndarray
    columns: np.ndarray
    matrix: np.ndarray

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of a text and their weights, of length one."""
        return _unit_vector(self.terms, self.worth, terms, counts)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]],
                k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each vector the ``k`` examples of highest cosine above 0, ties in index order."""
        common = np.zeros((len(vectors), self.matrix.shape[1]))
        for row, (terms, weights) in zip(common, vectors, strict=True):
            columns = self.columns[terms]
            row[columns[columns >= 0]] = weights[columns >= 0]
        for cosines, (terms, weights) in zip(common @ self.matrix.T.astype(float), vectors,
                                             strict=True):
            first = self.starts[terms]
            sizes = self.starts[terms + 1] - first
            at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            cosines += np.bincount(self.postings[at], np.repeat(weights, sizes) * self.weights[at],
                                   len(self.ids))
            least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0
            found = np.flatnonzero((cosines >= least) & (cosines > 0))
            best = found[np.lexsort((found, -cosines[found]))[:k]]
            yield best, cosines[best]

    def score(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """The share of label 1 among the votes, drawn to the base rate by few votes."""
        votes = cosines * self.votes[found]
        return float((votes @ self.labels[found] + PRIOR_WEIGHT * self.base_rate)
                     / (votes.sum() + PRIOR_WEIGHT))


def _unit_vector(known: np.ndarray, worth: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(known, terms)
    own = np.append(known, np.uint64(0))[at] == terms
    own &= at < len(known)
    weights = (1 + np.log(counts[own])) * worth[at[own]]
    return at[own], np.round(STEPS * weights / max(np.linalg.norm(weights), 1e-12)) / STEPS


def index_examples(ids: np.ndarray, labels: np.ndarray, votes: np.ndarray, base_rate: float,
                   texts: list[tuple[np.ndarray, np.ndarray]]) -> Examples:
    """Weigh every term of the examples and index them by all terms."""
    example = np.repeat(np.arange(len(texts)), [len(terms) for terms, _ in texts])
    terms, term, seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *(
        own for own, _ in texts)]), return_inverse=True, return_counts=True)
    toxic = np.bincount(term, labels[example] == 1, len(terms))
    odds = (toxic + 0.5) / ((labels == 1).sum() + 1) / (
        (seen - toxic + 0.5) / ((labels != 1).sum() + 1))
    worth = np.log(1 + len(ids) / seen) * (LEAST_WORTH + np.abs(np.log(odds)))
    weight = np.concatenate([np.zeros(0), *(
        _unit_vector(terms, worth, *text)[1] for text in texts)]).astype(np.float32)
    common = seen > COMMON_SHARE * len(ids)
    columns = np.where(common, np.cumsum(common) - 1, -1)
    matrix = np.zeros((len(ids), int(common.sum())), np.float32)
    held = common[term]
    matrix[example[held], columns[term[held]]] = weight[held]
    order = np.flatnonzero(~held)[np.argsort(term[~held], kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.where(common, 0, seen))])
    return Examples(terms, worth, ids, labels, votes, base_rate, starts,
                    example[order].astype(np.int32), weight[order], columns, matrix)


def fit_examples(docs: DataFrame, labels: DataFrame,
                 per_label: int = EXAMPLES_PER_LABEL) -> Examples:
    """Index whole labelled documents, about ``per_label`` for each label.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label (0 or 1; other
    labels are not used).  Labels are drawn by a hash of their doc_id before any
    text is read.  An example votes for as many labelled documents as it stands
    for, so that scores stay calibrated.
    """
    labels = labels.where("label in (0, 1)").select("doc_id", "label")
    totals = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    share = {label: min(1.0, per_label / totals.get(label, 1)) for label in (0, 1)}
    cut = F.when(F.col("label") == 1, share[1]).otherwise(share[0]) * (1 << 30)
    few = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < cut)
    drawn = docs.join(F.broadcast(few), "doc_id")  # about 2 * per_label ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            terms, counts = zip(*text_terms(texts), strict=True)
            yield pa.record_batch(
                [rows.column("doc_id"), rows.column("label"),
                 pa.array([x.tobytes() for x in terms]), pa.array([x.tobytes() for x in counts])],
                names=["doc_id", "label", "terms", "counts"])

    rows = drawn.select(F.col("doc_id").cast("long"), "text", F.col("label").cast("int")).mapInArrow(
        read, "doc_id long, label int, terms binary, counts binary").toPandas().sort_values("doc_id")
    labels = rows["label"].to_numpy(np.int64)
    texts = [(np.frombuffer(terms, np.uint64), np.frombuffer(counts, np.int64))
             for terms, counts in zip(rows["terms"], rows["counts"], strict=True)]
    votes = np.where(labels == 1, 1 / share[1], 1 / share[0]) * min(share.values())
    return index_examples(rows["doc_id"].to_numpy(np.int64), labels, votes,
                          totals.get(1, 0) / max(1, sum(totals.values())), texts)


def score_documents(docs: DataFrame, examples: Examples) -> DataFrame:
    """Each document's doc_id, score from 0 to 1 and the examples it rests on.

    ``evidence`` lists the nearest examples' ids, nearest first.  A text without
    any term of the examples, as a null or empty one, has no evidence and scores below
    the base rate.  Repeated rows score alike; without examples every score is 0.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            scores, evidence = [], []
            vectors = [examples.vector(*found) for found in text_terms(texts)]
            for nearest, cosines in examples.nearest(vectors):
                if len(nearest):
                    scores.append(examples.score(nearest, cosines))
                    evidence.append(examples.ids[nearest].tolist())
                else:
                    scores.append(examples.base_rate / 2)
                    evidence.append([])
            yield pa.record_batch([rows.column("doc_id"), pa.array(scores),
                                   pa.array(evidence, pa.list_(pa.int64()))],
                                  names=["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, evidence array<long>")
