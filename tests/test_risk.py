"""Dropout risk: the scored rows, honest out-of-fold accuracy, and reproducibility."""

import pytest

from campuslens.plans import risk
from tests.oracle import assert_same


def _auc(rows):
    labelled = [(r.risk, r.label) for r in rows if r.label is not None]
    pos = [s for s, y in labelled if y == 1]
    neg = [s for s, y in labelled if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_rows_labels_and_accuracy(spark, request, which):
    root = request.getfixturevalue(which)
    scores = risk.dropout_risk_scores(spark, root)
    assert_same(scores.select("enrollment_id", "label"), root, risk.DROPOUT_RISK_ROWS_SQL)
    rows = scores.collect()
    assert all(0.0 <= r.risk <= 1.0 for r in rows)
    assert _auc(rows) >= 0.58


def test_same_seed_same_scores(spark, sf_small):
    first = sorted(tuple(r) for r in risk.dropout_risk_scores(spark, sf_small).collect())
    again = sorted(tuple(r) for r in risk.dropout_risk_scores(spark, sf_small).collect())
    assert first == again
