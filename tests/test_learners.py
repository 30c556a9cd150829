"""Tests for base learners and saved models, using holdout metrics and reference implementations."""

import numpy as np
import pytest

from tests.helpers import (
    assert_probabilities,
    assert_tables_equal,
    read_csv_rows,
    frame,
    macro_f1,
)
from wakeline.functions.arrays import softmax
from wakeline.functions.gear import GEAR_CLASSES
from wakeline.learning.logistic import logistic_fold_scores
from wakeline.plans import evaluate, learners, submit
from wakeline.sources.tables import read_table

LEARNING_SCHEMA = (
    "source STRING, ship BIGINT, label INT, fold INT, features ARRAY<DOUBLE>"
)

MIN_F1 = {
    learners.fit_decision_tree: 0.5,
    learners.fit_random_forest: 0.6,
    learners.bagged_trees: 0.6,
    learners.fit_logistic: 0.6,
    learners.fit_gradient_boosting: 0.6,
    learners.bagged_neighbours: 0.5,
    learners.fit_class_weighted_boosting: 0.55,
}


def test_logistic_regression_matches_gradient_descent_optimum(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(90, 3))
    features[:, 2], features[1] = features[:, 0], [9.0, -9.0, 9.0]
    labels = (features[:, 0] + rng.normal(size=90) > 0) * (1 + (features[:, 1] > 0))
    rows = [("train", n, int(labels[n]), n % 2, features[n]) for n in range(90)]
    scores_pdf = (
        logistic_fold_scores(frame(spark, rows, LEARNING_SCHEMA))
        .where("fold = 0")
        .toPandas()
    )

    design = np.column_stack([features, np.ones(90)])
    weights = np.zeros((4, 3))
    for _ in range(20_000):
        errors = softmax(design[1::2] @ weights) - np.eye(3)[labels[1::2]]
        weights -= 0.005 * (design[1::2].T @ errors + weights * [[1], [1], [1], [0]])
    actual = scores_pdf.sort_values("ship")[["p0", "p1", "p2"]]
    np.testing.assert_allclose(actual, softmax(design[::2] @ weights), atol=1e-6)


def test_meta_forest_agrees_with_base_models(spark, small_dir, tmp_path):
    predictions_df = learners.stacked_meta_forest(spark, small_dir, str(tmp_path))
    model_name = "meta_forest"
    rescored_df = learners.stacked_meta_forest(
        spark.newSession(), small_dir, model_dir=tmp_path / model_name
    )
    assert_tables_equal(rescored_df, predictions_df, tolerance=0)
    pdf = predictions_df.toPandas()
    assert_probabilities(pdf)
    train_pdf = pdf[pdf.source == "train"]
    test_pdf = pdf[pdf.source == "test"]
    assert macro_f1(train_pdf.label, train_pdf.pred) >= 0.8
    stacked_pdf = evaluate.stack_scores(spark, small_dir).toPandas()
    stacked_pdf = stacked_pdf[stacked_pdf.complete & (stacked_pdf.source == "test")]
    assert (
        len(stacked_pdf)
        == len(test_pdf)
        == len(read_csv_rows(*tmp_path.glob("predictions_*")))
    )
    joined_pdf = test_pdf.merge(stacked_pdf, on="ship")
    summed_scores = (
        joined_pdf.filter(regex="^m._p.$").to_numpy().reshape(-1, 3, 3).sum(axis=1)
    )
    assert (
        np.mean(np.take(GEAR_CLASSES, summed_scores.argmax(axis=1)) == joined_pdf.pred)
        >= 0.8
    )


def test_evaluation_and_submission_run_on_stored_scores(spark, small_dir, tmp_path):
    scores_pdf = learners.store_fold_scores(spark, small_dir, str(tmp_path)).toPandas()
    rows_per_vessel = scores_pdf.groupby(["source", "ship"]).size()
    assert set(rows_per_vessel["train"]) == {3} and set(rows_per_vessel["test"]) == {15}
    overall_metrics = (
        evaluate.macro_f1_report(spark, str(tmp_path)).where("scope = 'all'").collect()
    )
    assert [row.n_vessels for row in overall_metrics] == [
        len(rows_per_vessel["train"])
    ] * 3
    assert all(0.55 <= row.macro_f1 < 0.95 for row in overall_metrics)
    assert submit.blend_vote_submission(spark, str(tmp_path)).count() == len(
        rows_per_vessel["test"]
    )
    assert evaluate.margin_decisions(spark, str(tmp_path)).count() == len(
        rows_per_vessel["train"]
    )
    assert evaluate.rank_importances(spark, str(tmp_path)).count() == 3 * 80


@pytest.mark.parametrize(
    "job", [learners.score_with_saved_model, learners.classify_with_saved_forest]
)
def test_saved_model_matches_fitted_model_on_raw_points(
    spark, small_dir, tmp_path, job
):
    predictions_df = job(spark, small_dir, str(tmp_path))
    pdf = predictions_df.toPandas()
    assert_probabilities(pdf)
    holdout_pdf = pdf[pdf.held_out.eq(True)]
    assert (
        pdf.same_as_fitted.all()
        and macro_f1(holdout_pdf.label, holdout_pdf.pred) >= 0.45
    )

    rescored_df = learners.apply_saved_model(
        spark.newSession(), small_dir, model_dir=tmp_path / "model"
    )
    assert_tables_equal(
        rescored_df, predictions_df.where("source = 'test'").select(rescored_df.columns)
    )


def test_missing_model_raises_clear_error(spark, tiny_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved classifier"):
        learners.apply_saved_model(spark, tiny_dir, model_dir=tmp_path)
