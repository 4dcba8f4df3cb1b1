"""Fast steps on the texts of an Arrow batch: words, their hashes, grouping of rows.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  The helpers run inside Spark's Python tasks and
work on the raw bytes of a whole slice of rows at once, so no Python object is
made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = (9, 10, 11, 12, 13, 32)
SLICE_BYTES = 2 << 20
MULTIPLIER = 0x9E3779B97F4A7C15


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def word_count(text: str) -> Column:
    """Number of words of a text column; null counts as empty."""
    pieces = F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+")
    blank_edges = F.when(F.element_at(pieces, 1) == "", 1).otherwise(0) + F.when(
        (F.size(pieces) > 1) & (F.element_at(pieces, -1) == ""), 1).otherwise(0)
    return (F.size(pieces) - blank_edges).cast("long")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Row slices whose texts hold about ``max_bytes``; a longer text comes alone.

    Yields each slice with its texts as large strings, null texts as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            used = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, used + max_bytes, "right")))
            yield batch.slice(first, last - first), texts.slice(first, last - first)
            first = last


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset at which each one starts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a slice of texts as positions in its bytes.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte positions, ends exclusive.  With ``cut_marks`` a word also
    ends between an ASCII letter and a sentence mark after it.
    """

    def __init__(self, texts: pa.Array, cut_marks: bool = False):
        self.data, offsets = raw_bytes(texts)
        is_blank = np.zeros(256, bool)
        is_blank[list(BLANKS)] = True
        solid = ~is_blank[self.data]
        begins, stops = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        stops[:-1] &= ~solid[1:]
        inner = offsets[(offsets > 0) & (offsets < len(solid))]
        begins[inner] = solid[inner]
        stops[inner - 1] = solid[inner - 1]
        if cut_marks:
            is_letter, is_mark = np.zeros(256, bool), np.zeros(256, bool)
            is_letter[[*range(65, 91), *range(97, 123)]] = True
            is_mark[list(b".,;:!?#$%&*")] = True
            cuts = np.flatnonzero(is_letter[self.data[:-1]] & is_mark[self.data[1:]])
            stops[cuts], begins[cuts + 1] = True, True
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def lower(self) -> None:
        """Lower-case the letters A to Z."""
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        self.data = table[self.data]

    def hashes(self, *prefixes: int) -> np.ndarray:
        """A 64-bit hash of each word, the same in every batch and task.

        With ``prefixes`` there is one more row for each, with the hashes of the
        first so many bytes of every word; a word is its own longer prefix.
        """
        values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
        size = len(self.data)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[self.data] * powers(MULTIPLIER, size), out=sums[1:])
        back = powers(pow(MULTIPLIER, -1, 1 << 64), size)
        ends = self.ends
        if prefixes:
            ends = np.stack([ends, *(np.minimum(ends, self.starts + size) for size in prefixes)])
        return mixed((sums[ends] - sums[self.starts]) * np.append(back, back[:1])[self.starts])

    def strings(self, which: np.ndarray) -> list[str]:
        """The given words as strings."""
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace")
                for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist(),
                                strict=True)]


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of a number from 1 on, modulo 2**64."""
    width = 2048
    short = np.cumprod(np.full(width, base, np.uint64))
    steps = np.full(count // width + 1, pow(base, width, 1 << 64), np.uint64)
    steps[0] = 1
    return np.multiply.outer(np.cumprod(steps), short).ravel()[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of each ``size`` neighbouring words, sorted.

    Fewer words form one shingle of the whole sequence; no words form none.
    """
    if not len(word_hashes):
        return np.zeros(0, np.uint64)
    width = min(size, len(word_hashes))
    count = len(word_hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = mixed(total * np.uint64(MULTIPLIER) + word_hashes[k:k + count])
    return np.unique(total)
