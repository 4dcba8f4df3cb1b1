"""Personal data in texts: the patterns against plain searches, the field against all cuts."""

import itertools
import random
import re

import numpy as np
import pytest

from campuslens.llm import personal

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+){3}",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def is_kept(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return [True, all(int(part) <= 255 for part in text.split(".") if kind == 1),
            12 <= len(digits) <= 19 and personal.passes_luhn(digits), 9 <= len(digits) <= 15][kind]


def test_known_forms_match_plain_patterns():
    draw = random.Random(2)
    pieces = ["a", "b.c", "@", "host.org", "-", ".", " ", "+", "1", "25", "255", "256", "4111",
              "1111", "(", ")", "é", "\n", "x@y.z", "10.0.0.1"]
    for _ in range(4000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randint(0, 14)))
        expected = sorted((match.start(), kind, match.end()) for kind, pattern in enumerate(PATTERNS)
                          for match in re.finditer(pattern, text) if is_kept(kind, match.group()))
        assert personal.known_spans(text) == expected, text


def test_span_chances_match_all_cuts():
    """The chances of each span equal their share over every way to cut the passage."""
    size, spans = 5, [(0, 2), (1, 3), (2, 5), (0, 5), (3, 4)]
    scores = np.random.default_rng(1).normal(size=(len(spans), len(personal.KINDS)))
    total, chances = 0.0, np.zeros_like(scores)
    for picks in itertools.product([None, *range(len(personal.KINDS))], repeat=len(spans)):
        chosen = [(*spans[k], k, kind) for k, kind in enumerate(picks) if kind is not None]
        if any(a < d and c < b for (a, b, *_), (c, d, *_) in itertools.combinations(chosen, 2)):
            continue
        weight = np.exp(sum(scores[k, kind] for *_, k, kind in chosen))
        total += weight
        for *_, k, kind in chosen:
            chances[k, kind] += weight
    assert np.allclose(personal.expected_counts(size, spans, scores), chances / total)


# Invented people: no number or address here belongs to anyone.
def invented(k):
    digits = f"{4000_0000_0000_000 + k * 7919:015d}"
    card = next(digits + str(check) for check in range(10)
                if personal.passes_luhn(digits + str(check)))
    return (f"Call +1 ({200 + k}) 555-{1000 + k} or write to user{k}@mail.example.com now. "
            f"Card {card}, seen from 10.{k}.3.{k + 1} in part {k}.{k} of it.")


@pytest.fixture(scope="module")
def field(spark):
    rows = [(k, invented(k)) for k in range(120)]
    return personal.train_spans(spark.createDataFrame(rows, "doc_id long, text string"))


def test_field_adds_other_ways_of_writing(spark, field):
    texts = ["Call (321) 555-0199 now", "write to josé@mail.example.com today",
             "nothing in 2024 or part 3.4 of it", None, "", "5" * 50_000, "a@" * 20_000,
             invented(500)]
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)],
                                 "doc_id long, text string, spans int")
    got = {row["doc_id"]: [(personal.KINDS[span["kind"]], texts[row["doc_id"]][
        span["start"]:span["end"]], span["known"]) for span in row["spans"]]
        for row in personal.find_personal(docs, field).collect()}
    assert got[0] == [("phone", "(321) 555-0199", False)]
    assert got[1] == [("email", "josé@mail.example.com", False)]
    assert [got[k] for k in (2, 3, 4, 5, 6)] == [[]] * 5
    assert [span[0] for span in got[7]] == ["phone", "email", "card", "ip"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "no data"), (2, None)], "doc_id long, text string")
    for table in (docs, docs.limit(0)):
        field = personal.train_spans(table)
        rows = personal.find_personal(table, field).select("doc_id", *personal.span_digest())
        assert [row["spans"] for row in rows.collect()] == [""] * table.count()
