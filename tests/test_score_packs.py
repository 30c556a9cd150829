"""Tests for exact AUC computed from packed scores."""

import math

import numpy as np
import pytest

from tests.helpers import frame
from wakeline import limits
from wakeline.operators import metrics

# Listed in Spark's sort order; -0.0 and 0.0 compare equal.
SCORES = [
    None,
    -math.inf,
    -0.5,
    -0.0,
    0.0,
    5e-324,
    0.5,
    math.nextafter(0.5, 1),
    math.inf,
    math.nan,
]
RANKS = np.array([0, 1, 2, 3, 3, 4, 5, 6, 7, 8])


def test_auc_over_many_rounds_does_not_materialize_one_row_per_score(
    spark, monkeypatch
):
    scores = spark.range(0, 40_000, 1, 2).selectExpr(
        "id div 2000 AS boost_round",
        "int(id % 2) AS label",
        "double(id) AS p0",
        "double(id) AS p1",
    )
    materialized = []
    materialize = metrics.materialize

    def spy_materialize(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(metrics, "materialize", spy_materialize)
    actual = sorted(map(tuple, metrics.exact_auc(scores, ["boost_round"], 2).collect()))
    assert actual == [
        (n, c, 1000, 1000, (0.4995, 0.5005)[c]) for n in range(20) for c in range(2)
    ]
    assert sum(df.count() for df in materialized) == 40


@pytest.mark.parametrize(("group_rows", "key"), [(1000, "array(model)"), (8, "model")])
def test_edge_case_scores_rank_consistently_in_small_and_large_groups(
    spark, set_limit, group_rows, key
):
    rng = np.random.default_rng(0)
    models = np.repeat([0, 1, 2], [400, 60, 3])
    score_indices = rng.integers(0, len(SCORES), len(models))
    labels = np.where(models == 2, -1, rng.integers(-1, 3, len(models)))
    score_strings = [
        None if SCORES[i] is None else str(SCORES[i]) for i in score_indices
    ]
    rows = list(zip(models.tolist(), labels.tolist(), score_strings))
    scores = frame(spark, rows, "model INT, label INT, p0 STRING").selectExpr(
        f"{key} AS model", "nullif(label, -1) AS label", "double(p0) AS p0"
    )
    set_limit(limits.MAX_GROUP_ROWS, group_rows)
    *labelled, unlabelled = sorted(metrics.exact_auc(scores, ["model"], 1).collect())
    assert len(labelled) == 2 and unlabelled[1:] == (0, 0, 0, None)
    for model, row in enumerate(labelled):
        ranks = RANKS[score_indices[models == model]]
        model_labels = labels[models == model]
        rank_diffs = ranks[model_labels == 0, None] - ranks[model_labels > 0]
        assert row[2:] == (*rank_diffs.shape, np.mean((np.sign(rank_diffs) + 1) / 2))
