"""Tests for metrics, ensembles and prediction files."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from tests.helpers import (
    assert_tables_equal,
    collect_by_key,
    read_csv_rows,
    frame,
    write_table,
)
from wakeline.learning.evaluator import MacroF1Evaluator
from wakeline.operators import ensembles, metrics
from wakeline.plans import evaluate, submit
from wakeline.sources.tables import read_table


def test_macro_f1_weights_classes_equally(spark):
    pairs = zip([0, 0, 0, 0, 1, 2], [0, 0, 0, 1, 1, 1])
    predictions_df = frame(spark, pairs, "label INT, pred_class INT")
    row = metrics.f1_scores(predictions_df, n_classes=4).first()
    assert (row.f1_2, row.f1_3, row.macro_f1) == (0, None, pytest.approx(0.452381))


def test_evaluator_works_with_mllib_cross_validator(spark):
    vessels_df = spark.range(60).select(
        array_to_vector(F.array(F.col("id") % 3)).alias("features"),
        F.expr("double(id % 3) AS gear"),
        F.expr("int(id % 2) AS fold"),
    )
    tree = DecisionTreeClassifier(labelCol="gear")
    cross_validator = CrossValidator(
        estimator=tree,
        estimatorParamMaps=[{tree.maxDepth: 0}, {tree.maxDepth: 2}],
        evaluator=MacroF1Evaluator(label="gear"),
        numFolds=2,
        foldCol="fold",
    )
    assert cross_validator.fit(vessels_df).avgMetrics == pytest.approx([1 / 6, 1])


def test_tied_vote_resolves_to_lowest_class(spark):
    votes_df = frame(
        spark, [(1, vote) for vote in (2, 2, 1, 1, 0)], "ship BIGINT, choice INT"
    )
    row = ensembles.count_votes(votes_df, ["ship"], F.col("choice")).first()
    assert (row.votes0, row.votes1, row.votes2, row.pred_class) == (1, 2, 2, 1)


def test_exact_auc_matches_pairwise_comparison(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 300)
    scores = rng.integers(0, 12, (300, 3)) / 11
    rows = [(int(label), *row) for label, row in zip(labels, scores)]
    scores_df = frame(spark, rows, "label INT, p0 DOUBLE, p1 DOUBLE, p2 DOUBLE")
    actual = collect_by_key(metrics.exact_auc(scores_df), "class_id")
    for c in (0, 1):
        score_diffs = scores[labels == c, c][:, None] - scores[labels != c, c]
        assert actual[c].auc == pytest.approx(
            np.mean((np.sign(score_diffs) + 1) / 2), abs=1e-12
        )
    assert tuple(actual[2]) == (2, 0, 300, None)


def test_approximate_auc_is_within_tolerance_on_tightly_clustered_scores(spark):
    scores_df = spark.range(0, 120_000, 1, 8).selectExpr(
        "int(least(id % 7, 2)) AS label",
        "pow(pmod(xxhash64(id, 0), 1000003) / 1000003 + 0.05 * int(label = 0), 60) * 1e-9 AS p0",
        "1 - pmod(xxhash64(id, 1), 1000003) / (1 + int(label = 1)) * 1e-16 AS p1",
        "(pmod(xxhash64(id, 2), 3) + int(label = 2)) / 3 AS p2",
    )
    assert_tables_equal(
        metrics.approximate_auc(scores_df),
        metrics.exact_auc(scores_df),
        tolerance=0.002,
    )


def test_approximate_auc_is_within_tolerance_on_edge_case_scores(spark, awkward_dir):
    exact_df = evaluate.class_auc(spark, awkward_dir)
    assert_tables_equal(
        evaluate.approx_class_auc(spark, awkward_dir), exact_df, tolerance=0.002
    )


@pytest.mark.parametrize(
    "job", [submit.average_fold_submission, submit.majority_vote_submission]
)
def test_prediction_files_are_partitioned_by_model(spark, awkward_dir, tmp_path, job):
    rows = job(spark, awkward_dir, str(tmp_path)).collect()
    (predictions_dir,) = tmp_path.glob("predictions_*")
    for model in {row.model for row in rows}:
        expected = [[str(row.ship), row.pred] for row in rows if row.model == model]
        assert sorted(read_csv_rows(predictions_dir / f"model={model}")) == sorted(
            expected
        )
    class_shares = read_csv_rows(tmp_path / "reports" / "class_shares.csv")[1:]
    assert sum(
        float(row[-1]) for row in class_shares if row[0] == "0"
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    "job", [submit.cascade_submission, submit.blend_vote_submission]
)
def test_every_vessel_is_predicted_or_listed_as_excluded(
    spark, awkward_dir, tmp_path, job
):
    rows = job(spark, awkward_dir, str(tmp_path)).collect()
    (predictions_dir,) = tmp_path.glob("predictions_*")
    assert sorted(read_csv_rows(predictions_dir)) == sorted(
        [str(row.ship), row.pred] for row in rows
    )
    (excluded_path,) = tmp_path.glob("left_out_*")
    excluded_ships = [
        int(ship) for (ship,) in read_csv_rows(excluded_path) if ship != "ship"
    ]
    ships = {
        row.ship for row in read_table(spark, awkward_dir, "test_scores").collect()
    }
    assert excluded_ships and sorted(
        excluded_ships + [row.ship for row in rows]
    ) == sorted(ships)


def test_tuning_yields_no_results_without_labelled_vessels(spark, tmp_path):
    write_table(tmp_path, "scored_vessels", [(1, 0, None)])
    write_table(
        tmp_path, "oof_scores", [(1, model, [0.2, 0.3, 0.5]) for model in range(3)]
    )
    write_table(
        tmp_path, "test_scores", [(2, model, 0, [0.2, 0.3, 0.5]) for model in range(3)]
    )
    assert tuple(evaluate.blend_fold_report(spark, str(tmp_path)).first()) == (
        0,
        *[None] * 7,
    )
    for job in (
        submit.cascade_submission,
        submit.blend_vote_submission,
        evaluate.class_auc,
    ):
        assert job(spark, str(tmp_path)).count() == 0
