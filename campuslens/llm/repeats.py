"""Find stretches of a text that repeat a short passage over and over.

A run is a stretch of words with a smallest period ``q``: words ``q`` apart are
identical, and no neighbouring word carries the pattern on.  Long enough runs are
found by internal pattern matching.  Every block of ``2**k`` words that starts at a
multiple of ``2**k`` asks for its nearest other occurrences within ``2**k`` words.
Occurrences that near form an arithmetic progression whose step is the period, so the
distance to the nearest one is a candidate.  A run of at least four periods holds a block
no shorter than its period whole, together with a neighbouring occurrence, so none is
missed.  Occurrences come from range-successor queries on a wavelet tree over the
suffix array.

All texts of a slice of rows share one suffix array; a separator that occurs only once
follows each text, so no run crosses it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.llm.text import Words, text_slices

LEAST_WORDS = 6
LEAST_REPEATS = 4
SLICE_BYTES = 1 << 20


class SuffixArray:
    """Suffixes of a sequence of numbers in order, and the ranks of all their prefixes.

    ``ranks[k][i]`` is the place in ``order`` of the first suffix that starts with the
    same ``2**k`` numbers as suffix ``i``; ``counts[k][i]`` is how many do.  Doubling
    stops once every suffix differs from all others.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        self.ranks, self.counts = [], []
        keys = symbols[self.order]
        while True:
            firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:size])
            lengths = np.diff(np.append(firsts, size))
            rank, count = np.empty(size, np.int64), np.empty(size, np.int64)
            rank[self.order] = np.repeat(firsts, lengths)
            count[self.order] = np.repeat(lengths, lengths)
            self.ranks.append(rank.astype(np.int32))
            self.counts.append(count.astype(np.int32))
            if len(firsts) == size:
                return
            width = 1 << (len(self.ranks) - 1)
            following = np.zeros(size, np.int64)
            following[:-width] = rank[width:] + 1
            pairs = rank * (size + 1) + following
            # Only suffixes that still share their prefix need sorting again.
            tied = np.flatnonzero(count[self.order] > 1)
            among = self.order[tied]
            self.order[tied] = among[np.argsort(pairs[among], kind="stable")]
            keys = pairs[self.order]

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many numbers agree from ``a`` and ``b`` on, or before them with ``back``."""
        size, length = len(self.order), np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            width = 1 << k
            left, right = (a - length - width, b - length - width) if back else (
                a + length, b + length)
            inside = (np.minimum(left, right) >= 0) & (np.maximum(left, right) < size)
            same = inside.copy()
            same[inside] = self.ranks[k][left[inside]] == self.ranks[k][right[inside]]
            length += width * same
        return length


class WaveletTree:
    """Counts and order statistics of any range of a permutation of ``0..n-1``."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values) - 1).bit_length())
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            is_zero = (values >> bit) & 1 == 0
            self.zeros.append(np.append(0, np.cumsum(is_zero)).astype(np.int32))
            values = np.concatenate([values[is_zero], values[~is_zero]])

    def _down(self, level: int, ones: np.ndarray, at: np.ndarray) -> np.ndarray:
        zeros = self.zeros[level]
        return np.where(ones, zeros[-1] + at - zeros[at], zeros[at])

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each range are smaller than its bound (at most ``2**bits``)."""
        whole = bound >> self.bits > 0
        total = np.where(whole, high - low, 0)
        for level in range(self.bits):
            ones = (bound >> (self.bits - 1 - level)) & 1 == 1
            zeros = self.zeros[level]
            total += np.where(ones & ~whole, zeros[high] - zeros[low], 0)
            low, high = self._down(level, ones, low), self._down(level, ones, high)
        return total

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value of rank ``n`` from 0 in each range."""
        value = np.zeros(len(low), np.int64)
        for level in range(self.bits):
            zeros = self.zeros[level]
            inside = zeros[high] - zeros[low]
            ones = n >= inside
            n = np.where(ones, n - inside, n)
            value = value * 2 + ones
            low, high = self._down(level, ones, low), self._down(level, ones, high)
        return value


def find_runs(symbols: np.ndarray, least_words: int = LEAST_WORDS,
              least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Start, length and period of every run of a sequence, by start and then period.

    ``least_repeats`` must be four or more.
    """
    found = [np.zeros((0, 3), np.int64)]
    if len(symbols) < least_words:
        return found[0]
    suffixes = SuffixArray(symbols)
    tree = WaveletTree(suffixes.order)
    for k in range(1, len(suffixes.ranks)):
        width = 1 << k
        block = np.arange(0, len(symbols) - width + 1, width)
        block = block[suffixes.counts[k][block] > 1]
        low = suffixes.ranks[k][block].astype(np.int64)
        high = low + suffixes.counts[k][block]
        before = tree.below(low, high, block)
        for has, rank in ((before > 0, before - 1), (before + 1 < high - low, before + 1)):
            near = tree.nth(low[has], high[has], rank[has])
            first, second = np.minimum(near, block[has]), np.maximum(near, block[has])
            close = second - first <= width
            first, second = first[close], second[close]
            start = first - suffixes.common(first, second, back=True)
            length = second + suffixes.common(first, second) - start
            found.append(np.stack([start, length, second - first], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_repeats * runs[:, 2])]
    runs = np.unique(runs, axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words as numbers, a number of its own after each text, and where texts start."""
    texts = len(words.first) - 1
    numbers = np.unique(words.hashes(), return_inverse=True)[1].reshape(-1)
    ends = np.arange(texts) + len(numbers)
    return np.insert(numbers, words.first[1:], ends), words.first + np.arange(texts + 1)


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches, max_bytes=SLICE_BYTES):
        words = Words(texts)
        symbols, starts = _symbols(words)
        runs = find_runs(symbols)
        owner = np.searchsorted(starts, runs[:, 0], "right") - 1
        runs[:, 0] -= starts[owner]
        offsets = np.searchsorted(owner, np.arange(len(rows) + 1)).astype(np.int32)
        # Words inside a run but after its first period are what a reader may skip.
        depth = np.zeros(len(words.starts) + 1, np.int64)
        begin = words.first[owner] + runs[:, 0]
        np.add.at(depth, begin + runs[:, 2], 1)
        np.add.at(depth, begin + runs[:, 1], -1)
        kept = np.cumsum(depth)[:-1] == 0
        raw = words.data.tobytes()
        collapsed = []
        for i, text in enumerate(texts):
            if offsets[i] == offsets[i + 1]:
                one = slice(words.first[i], words.first[i + 1])
                if _is_plain(words, one):
                    collapsed.append(text.as_py().strip(" \t\n\v\f\r"))
                    continue
            which = np.flatnonzero(kept[words.first[i]:words.first[i + 1]]) + words.first[i]
            collapsed.append(b" ".join(
                [raw[a:b] for a, b in zip(words.starts[which].tolist(),
                                          words.ends[which].tolist(), strict=True)]).decode())
        spans = pa.StructArray.from_arrays(
            [pa.array(runs[:, column]) for column in range(3)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), pa.ListArray.from_arrays(pa.array(offsets), spans),
             pa.array(collapsed, pa.string())], ["id", "runs", "collapsed"])


def _is_plain(words: Words, which: slice) -> bool:
    """Whether single blanks part the words, so that the text needs no joining."""
    starts, ends = words.starts[which], words.ends[which]
    return bool(len(starts)) and bool(
        np.all(starts[1:] == ends[:-1] + 1) and np.all(words.data[ends[:-1]] == 32))


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The runs of every text, and the text with each run cut to its first period.

    Returns doc_id, runs (array of start, length and period in words, by start and then
    period) and collapsed (the words left, joined by single blanks).  A run has at least
    six words and four periods.  Null and blank texts have no runs and collapse to
    empty text; repeated rows give equal rows, and other columns of ``docs`` are not read.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.selectExpr(f"`{doc_id}` AS id", "text").mapInArrow(
        _text_runs, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, "
        "collapsed string").withColumnRenamed("id", doc_id)


def run_digest(runs: str = "runs", collapsed: str = "collapsed") -> list[Column]:
    """The number of runs, the longest one, and checksums of all runs and of the text left.

    Of runs equal in length the first, then the one of smaller period, is named.
    Without a run its four columns are null.
    """
    longest = F.array_max(F.transform(runs, lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"),
        (-run["period"]).alias("period"))))
    lines = F.transform(runs, lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return [F.size(runs).cast("long").alias("n_runs"), (-longest["start"]).alias("start"),
            longest["length"].alias("length"), (-longest["period"]).alias("period"),
            F.floor(1000 * longest["length"] / -longest["period"]).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2(F.col(collapsed), 256).alias("collapsed_sha256")]
