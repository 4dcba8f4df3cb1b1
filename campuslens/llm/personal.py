"""Find personal data in texts: mail addresses, IP addresses, card and phone numbers.

Data written in the usual way is found by pattern.  Other ways of writing it, such as a
phone number without its country code, are found by a semi-Markov conditional random
field.  It scores whole spans: how many digits they hold and in what groups, whether a
checksum fits, what stands beside them.  Dynamic programming over all ways to cut a
passage into spans of bounded length then picks boundaries and kinds together.  The
field learns from the patterns' own finds, as they stand and rewritten in other ways.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In the order in which spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone")
MOST_TOKENS = 16
MOST_LOOKBACK = 64
LEAST_DIGITS, MOST_DIGITS = 7, 19
TRAINING_DOCS = 20_000
TRAINING_STEPS = 80
LEAST_LOG_ODDS = 1.0

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER_CHAIN = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s|.", re.DOTALL)
MARK = re.compile(r"[0-9@][^\s]*")
NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[int, int, int]  # start, kind, end (exclusive)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum that card numbers carry."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _mails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        host = MAIL_HOST.match(text, at + 1)
        if host and start < at:
            free = host.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers joined by dots; a longer chain gives one for each four."""
    for chain in NUMBER_CHAIN.finditer(text):
        parts, at = chain.group().split("."), chain.start()
        for first in range(0, len(parts) - 3, 4):
            four = parts[first:first + 4]
            size = sum(map(len, four)) + 3
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in four):
                yield at, at + size
            at += size + 1


def known_spans(text: str) -> list[Span]:
    """Personal data written in the usual way, by start and then kind."""
    found = [(start, 0, end) for start, end in _mails(text)]
    found += [(start, 1, end) for start, end in _addresses(text)]
    for match in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", match.group())
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Neighbouring words with a digit or an at sign; only they can be personal data."""
    start = end = -1
    for match in MARK.finditer(text):
        low = max(match.start() - MOST_LOOKBACK, max(end, 0))
        before = text[low:match.start()]
        first = match.start() - len(re.split(r"\s", before)[-1])
        if end >= 0 and first <= end + 1:
            end = match.end()
            continue
        if end >= 0:
            yield start, end
        start, end = first, match.end()
    if end >= 0:
        yield start, end


def _side(character: str) -> str:
    if character.isalpha():
        return "a"
    return "9" if character.isdigit() else character if character in "+(@.-" else "_"


def span_features(text: str, start: int, end: int, digits: int) -> list[str]:
    """What tells a span of personal data from other text; nothing for a broken address."""
    part = text[start:end]
    mail = "@" in part
    features = ["any", f"left {_side(text[start - 1:start])}", f"right {_side(text[end:end + 1])}",
                f"first {_side(part[0])}", f"last {_side(part[-1])}"]
    if mail:
        name, _, host = part.partition("@")
        whole = name and "@" not in host and "." in host.strip(".") and not re.search(r"\s", part)
        return [*features, "mail"] if whole else []
    groups = re.sub("[0-9]+", lambda match: str(len(match.group())), part)
    features += [f"groups {groups}", f"digits {digits}"]
    if 12 <= digits <= 19:
        features.append(f"checksum {passes_luhn(NOT_DIGIT.sub('', part))}")
    if part.count(".") == 3 and next(iter(_addresses(part)), None) == (0, len(part)):
        features.append("address")
    return features


def candidates(text: str, start: int, end: int) -> tuple[int, list[tuple[int, int, list[str]]],
                                                          list[int]]:
    """Tokens of a passage, the spans in it that may be personal data, and token borders.

    Spans are given by their first token and the token after their last.  They have at
    most ``MOST_TOKENS`` tokens and hold an at sign, or enough digits and no letter.
    """
    borders, counts, mails, letters = [start], [0], [0], [0]
    for token in TOKEN.finditer(text, start, end):
        borders.append(token.end())
        counts.append(counts[-1] + (len(token.group()) if token.group()[0] in "0123456789" else 0))
        mails.append(mails[-1] + (token.group() == "@"))
        letters.append(letters[-1] + token.group()[0].isalpha())
    spans = []
    for first in range(len(borders) - 1):
        if text[borders[first]].isspace():
            continue
        for last in range(first + 1, min(first + MOST_TOKENS, len(borders) - 1) + 1):
            digits = counts[last] - counts[first]
            if mails[last] == mails[first] and (
                    letters[last] > letters[first] or not LEAST_DIGITS <= digits <= MOST_DIGITS):
                continue
            features = span_features(text, borders[first], borders[last], digits)
            if features and not text[borders[last] - 1].isspace():
                spans.append((first, last, features))
    return len(borders) - 1, spans, borders


def rewritten(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """Other ways to write a text's phone and card numbers, each in a text of its own.

    A phone number loses its country code, a card number gets dots between its groups.
    Bare digits could be anything, so they are taught as no phone number.
    """
    for start, kind, end in spans:
        digits = NOT_DIGIT.sub("", text[start:end])
        if kind == KINDS.index("phone"):
            local = text[start:end].partition(" ")[2]
            if len(NOT_DIGIT.sub("", local)) >= LEAST_DIGITS:
                yield f"{text[:start]}{local}{text[end:]}", [(start, kind, start + len(local))]
                yield f"{text[:start]}{NOT_DIGIT.sub('', local)}{text[end:]}", []
        if kind == KINDS.index("card"):
            dotted = ".".join(re.findall("[0-9]{1,4}", digits))
            yield f"{text[:start]}{dotted}{text[end:]}", [(start, kind, start + len(dotted))]


def _lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages as the field sees them: candidate spans, their features and true kinds."""
    for batch in batches:
        lessons = []
        for text in batch.column("text").to_pylist():
            for start, end in passages(text or ""):
                # One character on each side is all that the features look at.
                part = text[max(0, start - 1):end + 1]
                inner = (min(start, 1), min(start, 1) + end - start)
                for other, true in [(part, known_spans(part)), *rewritten(part, known_spans(part))]:
                    longer = len(other) - len(part)
                    size, spans, borders = candidates(other, inner[0], inner[1] + longer)
                    at = {border: place for place, border in enumerate(borders)}
                    kinds = {(at.get(a), at.get(b)): kind for a, kind, b in true}
                    if spans:
                        lessons.append(json.dumps([size, [
                            [a, b, kinds.get((a, b), -1), names] for a, b, names in spans]]))
        yield pa.RecordBatch.from_pydict({"lesson": pa.array(lessons, pa.string())})


class SpanField:
    """A semi-Markov field: a weight for each kind and feature; other text scores zero."""

    def __init__(self, weights: dict[str, list[float]]):
        self.weights = weights

    def scores(self, features: list[str]) -> list[float]:
        totals = [0.0] * len(KINDS)
        for name in features:
            for kind, weight in enumerate(self.weights.get(name, ())):
                totals[kind] += weight
        return totals

    def best_spans(self, text: str, start: int, end: int) -> list[Span]:
        """The likeliest cut of a passage, without spans that are no clear gain."""
        size, spans, borders = candidates(text, start, end)
        ending = defaultdict(list)
        for first, last, features in spans:
            totals = self.scores(features)
            kind = int(np.argmax(totals))
            if totals[kind] >= LEAST_LOG_ODDS:
                ending[last].append((totals[kind], first, kind))
        best, back = [0.0] * (size + 1), [None] * (size + 1)
        for last in range(1, size + 1):
            best[last] = best[last - 1]
            for score, first, kind in ending[last]:
                if best[first] + score > best[last]:
                    best[last], back[last] = best[first] + score, (first, kind)
        found, at = [], size
        while at:
            if back[at] is None:
                at -= 1
                continue
            first, kind = back[at]
            found.append((borders[first], kind, borders[at]))
            at = first
        return found[::-1]


def expected_counts(size: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """How likely each span of a passage has each kind, over all ways to cut it."""
    ending, starting = defaultdict(list), defaultdict(list)
    for number, (first, last) in enumerate(spans):
        ending[last].append(number)
        starting[first].append(number)
    both = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.zeros(size + 1), np.zeros(size + 1)
    for at in range(1, size + 1):
        ahead[at] = np.logaddexp.reduce([ahead[at - 1], *(
            ahead[spans[number][0]] + both[number] for number in ending[at])])
    for at in range(size - 1, -1, -1):
        behind[at] = np.logaddexp.reduce([behind[at + 1], *(
            behind[spans[number][1]] + both[number] for number in starting[at])])
    edges = np.array(spans)
    return np.exp(ahead[edges[:, 0]] + behind[edges[:, 1]] - ahead[size] + scores.T).T


def train_spans(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> SpanField:
    """Fit the field to about ``training_docs`` whole documents, drawn by a hash of doc_id.

    Equal passages are counted by Spark; the driver gets each different one once.
    Without any personal data to learn from the field finds nothing.
    """
    share = min(1.0, training_docs / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = drawn.select("text").mapInArrow(_lessons, "lesson string").groupBy(
        "lesson").count().orderBy("lesson").collect()
    lessons = [(json.loads(row["lesson"]), row["count"]) for row in rows]
    names = sorted({name for (_, spans), _ in lessons for span in spans for name in span[3]})
    if not any(span[2] >= 0 for (_, spans), _ in lessons for span in spans):
        return SpanField({})
    places = {name: place for place, name in enumerate(names)}
    prepared = []
    for (size, spans), count in lessons:
        uses = np.zeros((len(spans), len(names)), np.float32)
        for number, span in enumerate(spans):
            uses[number, [places[name] for name in span[3]]] = 1
        true = np.array([[span[2] == kind for kind in range(len(KINDS))] for span in spans], float)
        prepared.append((size, [tuple(span[:2]) for span in spans], uses, true, np.log1p(count)))
    weights, seen = np.zeros((len(names), len(KINDS))), np.full((len(names), len(KINDS)), 1e-3)
    for _ in range(TRAINING_STEPS):
        slope = -0.02 * weights
        for size, spans, uses, true, times in prepared:
            slope += times * uses.T @ (true - expected_counts(size, spans, uses @ weights))
        seen += slope ** 2
        weights += 0.5 * slope / np.sqrt(seen)
    return SpanField({name: weights[place].round(4).tolist() for name, place in places.items()})


def find_personal(docs: DataFrame, field: SpanField) -> DataFrame:
    """Personal data in every text: doc_id and spans, by start and then kind.

    A span has start, kind (a place in ``KINDS``), end (exclusive), both in characters, and
    known, true when a pattern found it.  The field's spans are added where they touch
    no known one.  Null and empty texts have no spans, and repeated rows give equal rows.
    """
    weights = field.weights
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SpanField(weights)
        for batch in batches:
            texts = batch.column("text")
            marked = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)
            found = [[]] * len(batch)
            for row in np.flatnonzero(marked.to_numpy(zero_copy_only=False)).tolist():
                found[row] = _all_spans(texts[row].as_py(), own)
            spans = pa.array(found, pa.list_(pa.struct([
                ("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                ("known", pa.bool_())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, spans array<struct<start:int,kind:int,end:int,known:boolean>>")


def _all_spans(text: str, field: SpanField) -> list[dict]:
    known = known_spans(text)
    spans, at = [(*span, True) for span in known], 0
    for low, high in passages(text):
        for start, kind, end in field.best_spans(text, low, high):
            while at < len(known) and known[at][2] <= start:
                at += 1
            near = takewhile(lambda other, end=end: other[0] < end, islice(known, at, None))
            if all(other[2] <= start for other in near):
                spans.append((start, kind, end, False))
    return [dict(zip(("start", "kind", "end", "known"), span, strict=True))
            for span in sorted(spans)]


def span_digest(spans: str = "spans") -> list[Column]:
    """Counts of the known kinds, their checksum, and all spans as text."""
    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda span: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1),
            span["start"], span["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(known, lambda span: span["kind"] == kind)).cast("long")

    known = F.filter(spans, lambda span: span["known"])
    return [*(count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)),
            F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col(spans)).alias("spans")]
