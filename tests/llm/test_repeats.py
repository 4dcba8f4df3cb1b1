"""Runs of repeated passages against a search that tries every period."""

import random

import numpy as np
import pytest

from campuslens.llm import repeats


def every_run(symbols):
    found, size = [], len(symbols)
    for period in range(1, size // 4 + 1):
        start = 0
        while start + period < size:
            end = start
            while end + period < size and symbols[end] == symbols[end + period]:
                end += 1
            length = end + period - start
            part = symbols[start:end + period]
            smaller = any(part[p:] == part[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_exhaustive_search():
    draw = random.Random(3)
    for _ in range(1500):
        size, kinds = draw.randint(0, 70), draw.choice([1, 2, 3, 5])
        symbols = [draw.randrange(kinds) for _ in range(size)]
        if size > 8 and draw.random() < 0.6:
            at = draw.randrange(size)
            period = draw.randint(1, max(1, (size - at) // 4))
            symbols[at:] = [symbols[at + k % period] for k in range(size - at)]
        got = [tuple(run) for run in repeats.find_runs(np.array(symbols, np.int64)).tolist()]
        assert got == every_run(symbols)


# Invented texts, some of them stuttering.
TEXTS = ["so " * 9 + "it goes", "a b c " * 5, "x\ty\n x y x y  x y end", "plain words only", None,
         "", " \n ", "long " * 40_000, "dé já " * 6 + "vu", "plain words only"]


def test_texts_keep_one_period_of_each_run(spark):
    rows = [(k, text, "clash") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    got = {row["doc_id"]: row for row in repeats.periodic_runs(docs).collect()}
    assert len(got) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        words = (text or "").split()
        runs = every_run(words) if k != 7 else [(0, 40_000, 1)]
        assert [tuple(run) for run in got[k]["runs"]] == runs
        skipped = {i for start, length, period in runs for i in range(start + period,
                                                                      start + length)}
        assert got[k]["collapsed"] == " ".join(
            word for i, word in enumerate(words) if i not in skipped)


def test_digest_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b c"), (2, "none")],
                                 "doc_id long, text string")
    rows = repeats.periodic_runs(docs).select("doc_id", *repeats.run_digest()).orderBy(
        "doc_id").collect()
    assert tuple(rows[0])[1:6] == (2, 6, 10, 2, 5000)
    assert tuple(rows[1])[1:6] == (0, None, None, None, None)


@pytest.mark.parametrize("column", ["doc_id", "runs_sha256"])
def test_empty_table_gives_no_rows(spark, column):
    docs = spark.createDataFrame([], "doc_id long, text string")
    rows = repeats.periodic_runs(docs).select("doc_id", *repeats.run_digest())
    assert column in rows.columns and rows.count() == 0
