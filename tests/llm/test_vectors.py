"""The pivot index against all cosines, with lists of several blocks."""

import numpy as np
import pytest

from campuslens.llm import neighbours


@pytest.fixture(scope="module")
def matrix():
    random = np.random.default_rng(11)
    base = random.normal(size=(1500, 32))
    near = base[:500] + random.normal(scale=0.12, size=(500, 32))
    family = base[0] + random.normal(scale=0.05, size=(300, 32))
    return np.concatenate([base, near, family])


def test_links_match_all_cosines(spark, monkeypatch, matrix):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    rows = [(k, row.tolist(), 1) for k, row in enumerate(matrix)]
    found = neighbours.near_duplicates(spark.createDataFrame(
        rows, "id long, v array<double>, c int").repartition(3)).collect()
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.98).sum(1) - 1
    got = np.array([r["n_links"] for r in sorted(found, key=lambda r: r["vec_id"])])
    assert (got <= expected).all()
    assert got.sum() >= 0.98 * expected.sum()
    assert (got > 0).sum() >= 0.98 * (expected > 0).sum()


def test_few_pairs_are_candidates(matrix):
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    pivots = neighbours.apart(unit[::10])
    near = neighbours.nearest_pivots(unit, pivots)
    pairs = set()
    for pivot in range(len(pivots)):
        listed = np.flatnonzero((near[:, :neighbours.LISTED] == pivot).any(1))
        one, two = neighbours.candidates(near[listed], near[listed], pivot)
        new = {(a, b) for a, b in zip(listed[one], listed[two], strict=True) if a < b}
        assert not pairs & new
        pairs |= new
    links = np.triu(unit @ unit.T >= 0.98, 1)
    assert len(pairs) - links.sum() < len(unit) ** 2 / 2 / 20
