"""The similarity join on families of near copies and on passages that many texts share."""

import random

import numpy as np
import pyarrow as pa
import pytest

from campuslens.llm import jaccard


def shingle_set(text: str, size: int) -> set[tuple[str, ...]]:
    own = text.split()
    return {tuple(own[k:k + size]) for k in range(len(own) - size + 1)}


def smallest_reachable(sets: list[set], percent: int) -> list[int]:
    groups = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, two in enumerate(sets[:a]):
            if groups[a] != groups[b] and 100 * len(one & two) >= percent * len(one | two):
                low, high = sorted((groups[a], groups[b]))
                groups = [low if group == high else group for group in groups]
    return groups


@pytest.mark.parametrize("block", [8, 512])
def test_families_and_shared_passages_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    # Made-up words.  Near copies differ in a few words, so some pairs of a family link
    # and others do not; a passage that all texts hold is half of the short ones.
    draw = random.Random(8)
    passage = [f"shared{k}" for k in range(20)]
    texts = []
    for family in range(3):
        base = [f"w{draw.randrange(10_000)}" for _ in range(80)]
        for _ in range(50):
            own = list(base)
            for _ in range(draw.randrange(5)):
                own[draw.randrange(80)] = f"new{draw.randrange(10_000)}"
            texts.append(" ".join(passage + own))
    texts += [" ".join(passage + [f"x{draw.randrange(40)}" for _ in range(draw.randrange(1, 20))])
              for _ in range(80)]
    draw.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = smallest_reachable([shingle_set(text, 3) for text in texts], 85)
    assert 20 < len(set(expected)) < 200
    got = {r["doc_id"]: r["component_id"] for r in jaccard.similar_documents(docs, 3, 85).collect()}
    assert got == dict(enumerate(expected))


def test_repeated_rows_stay_together(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(1, text)] * 30 + [(2, text + " more")] * 30 + [(None, text), (3, "other words")]
    got = jaccard.similar_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(1, 1), (2, 1), (None, 1), (3, 3)}


def test_connecting_pairs_do_not_grow_with_the_square_of_a_group():
    size = 300
    nodes, one_block = np.arange(size), np.zeros(size, np.int64)
    everyone = jaccard.connecting_pairs(
        np.full(size, 50), nodes, one_block, 80, lambda k, others: np.ones(len(others), bool))
    assert len(everyone) == size - 1
    parity = jaccard.connecting_pairs(
        np.full(size, 50), nodes, one_block, 80, lambda k, others: (others - k) % 2 == 0)
    assert len(parity) == size - 2
    assert all((a - b) % 2 == 0 for a, b in parity)


def test_possible_pairs_of_an_entry_connect_its_members_once(spark):
    bins = bytes([1] * jaccard.BINS)
    nodes = spark.createDataFrame([(k, bins) for k in range(60)], "node long, bins binary")
    places = spark.range(60).selectExpr("7L as entry", "id as node", "256L as n")
    labels = spark.createDataFrame([], "node long, component long")
    pairs = jaccard._possible_between(places, labels, nodes, 80).collect()
    assert len(pairs) == 59


def test_long_unlike_texts_are_told_apart_by_their_bins():
    draw = np.random.default_rng(4)
    base = draw.integers(0, 1 << 64, 9000, np.uint64)
    unlike = draw.integers(0, 1 << 64, 8000, np.uint64)
    near = np.append(base[:8200], unlike[:300])
    bins = pa.array([jaccard.bin_counts(x) for x in (base, unlike, near, base[:7300])])
    width = min(map(len, bins.to_pylist()))
    one, *others = jaccard.bin_matrix(bins, width)
    assert jaccard.can_be_similar(one[None], np.array(others), 80).tolist() == [False, True, True]


@pytest.mark.parametrize("tokens", [500, 1 << 19])
def test_groups_in_several_blocks_match_brute_force(spark, monkeypatch, tokens):
    monkeypatch.setattr(jaccard, "BLOCK_TOKENS", tokens)
    # Made-up words.  Each text changes a few words of the one before, so links form chains.
    draw = random.Random(5)
    own, texts = [f"w{k}" for k in range(60)], []
    for _ in range(120):
        for _ in range(draw.randrange(1, 5)):
            own[draw.randrange(60)] = f"new{draw.randrange(10_000)}"
        texts.append(" ".join(own))
    draw.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = smallest_reachable([shingle_set(text, 2) for text in texts], 85)
    assert 5 < len(set(expected)) < 100
    got = {r["doc_id"]: r["component_id"] for r in jaccard.similar_documents(docs, 2, 85).collect()}
    assert got == dict(enumerate(expected))
