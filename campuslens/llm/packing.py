"""Pack tokenized documents into as few fixed-size training sequences as possible.

The plan looks only at how many pieces there are of each length, at most
``capacity`` numbers.  It lists patterns of a few lengths that fill a sequence,
finds how often to repeat each by non-negative least squares against those
numbers, rounds down, and places the pieces left over into the fullest sequence
that still takes them.  Every piece then finds its place from its rank among the
pieces of its length, so no task ever sees more than its own rows.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.ranks import rank_in_groups
from campuslens.llm.text import Words, text_slices
from campuslens.session import checkpointed

CAPACITY = 2048
END_ID = 0
KEPT_WORDS = 400_000
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")


class TokenIds:
    """Ids of texts under a vocabulary that drops white space.

    Such a vocabulary never joins characters across white space, nor a letter
    with a sentence mark after it, so each distinct word is tokenized once and
    its ids are kept for later texts.  Beyond ``KEPT_WORDS`` words, those that came
    in one slice of texts only are forgotten, and all if the others are still too many.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int32)
        self.again = np.zeros(0, bool)
        self.ids = np.array([END_ID], np.uint32)

    def _forget_rare(self) -> None:
        again = self.again
        if 2 * np.count_nonzero(again) > KEPT_WORDS:
            self._forget()
            return
        starts, sizes = self.starts[again], self.sizes[again]
        stops = 1 + np.cumsum(sizes, dtype=np.int32)
        at = np.arange(1, 1 + sizes.sum()) + np.repeat(starts - (stops - sizes), sizes)
        self.ids = np.concatenate([self.ids[:1], self.ids[at]])
        self.hashes, self.starts, self.sizes = self.hashes[again], stops - sizes, sizes
        self.again = np.zeros(len(sizes), bool)

    def _learn(self, words: Words, hashes: np.ndarray) -> None:
        distinct, sample = np.unique(hashes, return_index=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[at] != distinct
        new |= at == len(self.hashes)
        self.again[at[~new]] = True
        sample = sample[new]
        coded, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(sample), 2_000):
            part = words.strings(sample[k:k + 2_000])
            # One call for all, so that no word needs a result object of its own.
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            coded.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
        sizes = np.concatenate(sizes)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.hashes = np.insert(self.hashes, at[new], distinct[new])
        self.starts = np.insert(self.starts, at[new], starts)
        self.sizes = np.insert(self.sizes, at[new], sizes)
        self.again = np.insert(self.again, at[new], False)
        self.ids = np.concatenate([self.ids, *coded])

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by the end id, and their offsets."""
        if len(self.hashes) > KEPT_WORDS:
            self._forget_rare()
        words = Words(texts, cut_marks=True)
        if b"<|" not in words.data.tobytes():  # special tokens are told apart by case
            words.lower()
        hashes = words.hashes()
        self._learn(words, hashes)
        known = np.searchsorted(self.hashes, hashes)
        starts = np.insert(self.starts[known], words.first[1:], 0)
        sizes = np.insert(self.sizes[known], words.first[1:], 1)
        stops = np.cumsum(sizes, dtype=np.int64)
        at = np.arange(stops[-1]) + np.repeat(starts - (stops - sizes), sizes)
        text_ends = words.first[1:] + np.arange(len(texts))
        return self.ids[at], np.concatenate([[0], stops[text_ends]])


@lru_cache(maxsize=1)
def kept_token_ids(vocabulary: str) -> TokenIds:
    """The ids that this worker process keeps from task to task."""
    return TokenIds(vocabulary)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str,
                     capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids into pieces of at most ``capacity``.

    Null and empty texts hold only the end id.  ``ids_crc32`` is the checksum of
    a piece's ids as little-endian unsigned 32-bit numbers.  The executors get
    the vocabulary from the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = kept_token_ids(vocabulary.value)
        for rows, texts in text_slices(batches):
            ids, offsets = tokens.of(texts)
            pieces = -(-np.diff(offsets) // capacity)
            doc = np.repeat(np.arange(len(rows)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(np.diff(offsets)[doc] - start, capacity)
            first = offsets[doc] + start
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes())
                    for a, b in zip(first.tolist(), (first + length).tolist(), strict=True)]
            yield pa.record_batch([
                rows.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of up to three present lengths that fill a sequence best; 0 pads."""
    def best_fit(room: np.ndarray) -> np.ndarray:
        at = np.searchsorted(present, room, "right") - 1
        return np.where(at >= 0, present[np.maximum(at, 0)], 0)

    middle = np.unique(present[np.linspace(0, len(present) - 1, 48).astype(int)])
    long, second = (x.ravel() for x in np.meshgrid(present, middle))
    fits = long + second <= capacity
    long, second = long[fits], second[fits]
    triples = np.stack([long, second, best_fit(capacity - long - second)], 1)
    pairs = np.stack([present, best_fit(capacity - present), np.zeros_like(present)], 1)
    return np.unique(np.sort(np.concatenate([pairs, triples]), 1), axis=0)


def _repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: repeats whose lengths add up to the histogram.

    Projected gradient with momentum on the sparse pattern matrix.
    """
    weight = patterns > 0

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (weight * x[:, None]).ravel(), len(histogram))

    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = (used(probe)[patterns] * weight).sum(1)
        largest = np.linalg.norm(probe)
        probe /= largest
    x = previous = np.zeros(len(patterns))
    for step in range(steps):
        ahead = x + step / (step + 3) * (x - previous)
        slope = ((used(ahead) - histogram)[patterns] * weight).sum(1)
        previous, x = x, np.maximum(0, ahead - slope / (1.05 * largest))
    return x


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents of the sequences, as lengths and the number of such sequences.

    ``histogram[n]`` is the number of pieces of length ``n``.
    """
    left = histogram.copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    present = np.flatnonzero(left)
    if len(present):
        patterns = _patterns(present, capacity)
        repeats = np.floor(_repeats(patterns, histogram.astype(float))).astype(np.int64)
        fullest_first = np.argsort(-patterns.sum(1), kind="stable")
        for pattern, count in zip(patterns[fullest_first], repeats[fullest_first], strict=True):
            lengths, times = np.unique(pattern[pattern > 0], return_counts=True)
            count = min(int(count), int((left[lengths] // times).min()))
            if count > 0:
                left[lengths] -= times * count
                plan.append((tuple(pattern[pattern > 0].tolist()), count))
    # The rest: longest first, into the open sequences with the least room that fits.
    opened: dict[int, list[list]] = defaultdict(list)
    for lengths, count in plan:
        opened[capacity - sum(lengths)].append([lengths, count])
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            room = min((r for r in opened if r >= length and opened[r]), default=None)
            if room is None:
                each = capacity // length
                full, rest = divmod(count, each)
                if full:
                    opened[capacity - each * length].append([(length,) * each, full])
                if rest:
                    opened[capacity - rest * length].append([(length,) * rest, 1])
                break
            lengths, number = opened[room].pop()
            used = min(number, count)
            if number > used:
                opened[room].append([lengths, number - used])
            opened[room - length].append([(*lengths, length), used])
            count -= used
    return [(lengths, count) for group in opened.values() for lengths, count in group]


def pack_documents(docs: DataFrame, tokenizer_file: str,
                   capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    ``docs`` has doc_id and text.  Returns the pieces with sequence_id and
    offset; a sequence is filled from offset 0 without gaps.  Only documents
    longer than ``capacity`` are cut.  Null and empty texts are pieces of one
    id; repeated rows are packed as documents of their own; an empty table
    gives an empty result.
    """
    pieces = checkpointed(tokenized_pieces(docs, tokenizer_file, capacity))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        histogram[row["length"]] = row["count"]
    runs = []
    filled: dict[int, int] = defaultdict(int)
    sequences = 0
    for lengths, count in plan_sequences(histogram, capacity):
        offset = 0
        for length in lengths:
            runs.append((length, filled[length], sequences, offset))
            filled[length] += count
            offset += length
        sequences += count
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    first_run = np.searchsorted(runs[:, 0], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            run = np.zeros(len(batch), np.int64)
            for value in np.unique(length):
                a, b = first_run[value], first_run[value + 1]
                own = length == value
                run[own] = a + np.searchsorted(runs[a:b, 1], rank[own], "right") - 1
            yield pa.record_batch(
                [*batch.columns[:5], pa.array(runs[run, 2] + rank - runs[run, 1]),
                 pa.array(runs[run, 3])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = rank_in_groups(pieces, ["length"], ["doc_id", "piece"], "_rank")
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "_rank").mapInArrow(
        place, PIECES + ", sequence_id long, offset long")
