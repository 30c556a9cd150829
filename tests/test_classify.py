"""Test the classification jobs end to end: held-out accuracy, decision rules and output files."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pandas.testing import assert_frame_equal
from pyspark.sql import functions as F

from tests.helpers import (
    assert_probabilities,
    assert_tables_equal,
    read_csv_rows,
    macro_f1,
    run_sql,
    read_output_table,
)
from wakeline.functions.gear import GEAR_CLASSES
from wakeline.learning import presets
from wakeline.learning.boosting import training
from wakeline.plans import classify, ingest_sql
from wakeline.plans.features_sql import VESSEL_LABELS
from wakeline.sources import outputs
from wakeline.sources.tables import select_table_columns, read_table
from wakeline.storage import COMMIT_MARKER

ALL_VESSELS_SQL = f"""SELECT 'train' AS source, ship FROM ({VESSEL_LABELS}) WHERE label IS NOT NULL
    UNION SELECT 'test', ship FROM test_points"""


def names(class_ids):
    return np.take(GEAR_CLASSES, class_ids).tolist()


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a function that runs a job and validates the outputs common to all jobs."""

    def run_and_validate(job, reports, data_dir=small_dir):
        result = job(spark, data_dir, str(tmp_path)).toPandas()
        expected = run_sql(data_dir, ALL_VESSELS_SQL).to_pandas()
        assert sorted(zip(result.source, result.ship)) == sorted(
            zip(expected.source, expected.ship)
        )
        test = result[result.source == "test"]
        (csv_path,) = tmp_path.glob("predictions*")
        assert sorted(read_csv_rows(csv_path)) == sorted(
            map(list, zip(test.ship.astype(str), test.pred))
        )
        assert test.label.isna().all()
        for report in ["class_shares", *reports]:
            assert len(read_csv_rows(tmp_path / "reports" / f"{report}.csv")) > 1
        return result

    return run_and_validate


def assert_cross_validated(result, n_folds):
    train = result[result.source == "train"]
    for _, class_rows in train.groupby("label"):
        fold_sizes = np.bincount(class_rows.fold.astype(int))
        assert len(fold_sizes) == n_folds and np.ptp(fold_sizes) <= 1
    assert 0.55 <= macro_f1(train.label, train.pred) < 0.95


def assert_tuned(result, mask, alphas, rule):
    """Assert that all predictions use the first alpha maximising macro-F1 on the ``mask`` rows."""
    f1 = np.array(
        [macro_f1(result.label[mask], names(rule(alpha)[mask])) for alpha in alphas]
    )
    best_alpha = alphas[np.argmax(f1 >= f1.max() - 1e-12)]
    np.testing.assert_allclose(result.alpha, best_alpha)
    assert result.pred.tolist() == names(rule(best_alpha))


def margin_rule(scores):
    second, top = scores.argsort(axis=1, kind="stable")[:, -2:].T
    margin = np.diff(np.sort(scores, axis=1))[:, -1]
    return lambda alpha: np.where(margin < alpha, np.minimum(top, second), top)


def assert_votes(result):
    votes = result[["votes0", "votes1", "votes2"]].to_numpy()
    assert (
        votes.sum(axis=1).tolist() == np.where(result.source == "train", 1, 20).tolist()
    )
    assert result.pred.tolist() == names(votes.argmax(axis=1))


@pytest.mark.parametrize(
    ("job", "n_folds"),
    [(classify.classify_basic_cv, 5), (classify.classify_selected_cv, 10)],
)
def test_fold_averaging_returns_valid_probabilities(run, job, n_folds):
    result = run(job, ["macro_f1", "feature_importance"])
    assert_probabilities(result)
    assert_cross_validated(result, n_folds)


def test_best_round_is_reported_per_fold(run):
    result = run(classify.classify_basic_logloss_cv, ["macro_f1"])
    assert_cross_validated(result, 5)
    assert result.groupby("fold").best_round.nunique().eq(1).all()
    assert result.best_round.isna().tolist() == (result.source == "test").tolist()


def test_classifies_all_edge_case_tracks(run, awkward_dir):
    assert_probabilities(run(classify.classify_basic_cv, ["macro_f1"], awkward_dir))


def test_raises_when_no_features_are_selected(spark, tiny_dir):
    with pytest.raises(ValueError, match="no spectral feature"):
        classify.classify_selected_cv(spark, tiny_dir, threshold=1e12)


@pytest.mark.parametrize(
    ("job", "n_folds"),
    [(classify.classify_velocity_cv, 5), (classify.classify_cached_cv, 20)],
)
def test_margin_threshold_is_tuned_out_of_fold(run, job, n_folds):
    result = run(job, ["macro_f1", "alpha_search", "feature_importance"])
    assert_cross_validated(result, n_folds)
    rule = margin_rule(result[["p0", "p1", "p2"]].to_numpy())
    assert_tuned(result, result.source == "train", np.arange(1, 11) / 100_000, rule)


@pytest.mark.parametrize(
    ("job", "fraction", "lowest_alpha"),
    [
        (classify.classify_spectral_holdout, 0.2, 0.0003),
        (classify.classify_entropy_holdout, 0.2, 0.0003),
        (classify.classify_quantile_holdout, 0.3, 0.0001),
    ],
)
def test_margin_threshold_is_tuned_on_holdout(run, job, fraction, lowest_alpha):
    result = run(job, ["alpha_search", "class_auc", "feature_importance"])
    held_out = result.held_out.eq(True)
    assert held_out.sum() / result.label.count() == pytest.approx(fraction, abs=0.07)
    assert macro_f1(result.label[held_out], result.pred[held_out]) >= 0.45
    alphas = np.linspace(lowest_alpha, lowest_alpha + 0.0002, 10)
    assert_tuned(
        result, held_out, alphas, margin_rule(result[["s0", "s1", "s2"]].to_numpy())
    )


def test_holdout_preset_disables_early_stopping():
    assert (presets.HOLDOUT.rounds, presets.HOLDOUT.patience) == (1000, None)


def test_classifies_from_train_and_test_csv_files(spark, small_dir, tmp_path):
    for source in ("train", "test"):
        points = (
            run_sql(small_dir, f"FROM {source}_points").to_pandas().set_index("seq")
        )
        points.to_csv(tmp_path / f"{source}.csv", index_label="")
    result = classify.classify_from_csv(spark, str(tmp_path), str(tmp_path)).toArrow()
    union_prefix = "SELECT 'train' AS source, ship FROM train_points UNION ALL "
    counts_sql = f"""SELECT source, ship, count(*) AS n_points FROM ({ALL_VESSELS_SQL})
        JOIN ({union_prefix} SELECT 'test', ship FROM test_points) USING (source, ship) GROUP BY 1, 2"""
    assert_tables_equal(
        result.select(["source", "ship", "n_points"]), run_sql(small_dir, counts_sql)
    )
    assert_probabilities(result.to_pandas())
    assert_cross_validated(result.to_pandas(), 5)
    assert (
        len(read_csv_rows(*tmp_path.glob("predictions_*")))
        == result["label"].null_count
    )


def test_second_fit_selects_features_from_first_fit_ranking(run, tmp_path):
    result = run(classify.classify_from_ranking_file, ["alpha_search"])
    header, *ranking = read_csv_rows(
        tmp_path / "all_features" / "reports" / "feature_importance.csv"
    )
    scores = {name: float(score) for name, score in ranking}
    assert header == ["name", "score"] and sum(scores.values()) == pytest.approx(100)
    selected = {name: score for name, score in scores.items() if score > 1}
    assert 0 < len(selected) < len(scores) == 80
    assert list(zip(result.kept[0], result.kept_scores[0])) == list(selected.items())
    second_ranking = read_csv_rows(tmp_path / "reports" / "feature_importance.csv")
    assert {row[0] for row in second_ranking} == {"name", *selected}

    held_out = result[result.held_out.eq(True)]
    _, _, f1_row = read_csv_rows(tmp_path / "reports" / "macro_f1.csv")
    assert (
        0.45
        <= macro_f1(held_out.label, held_out.pred)
        == pytest.approx(float(f1_row[-1]))
    )


def test_spark_writes_class_reports_exceeding_row_limit(
    spark, tiny_dir, tmp_path, monkeypatch
):
    points = read_table(spark, tiny_dir, "train_points").withColumn(
        "type", F.col("ship") % 20
    )
    select_table_columns(points, "train_points").write.parquet(
        str(tmp_path / "train_points.parquet")
    )
    points.write.parquet(str(tmp_path / "test_points.parquet"))
    monkeypatch.setattr(outputs, "MAX_REPORT_ROWS", 6)
    monkeypatch.setattr(
        presets, "STOPPED_ON_F1", replace(presets.DEEP, rounds=5, rate=1)
    )
    result = classify.classify_with_label_dictionary(
        spark, str(tmp_path), str(tmp_path)
    ).toPandas()

    def read_report(name):
        return spark.read.csv(
            str(tmp_path / "reports" / name / "v000001"), header=True
        ).toPandas()

    shares = read_report("class_shares")
    test = result[result.source == "test"]
    expected = test.pred.value_counts(normalize=True).to_dict()
    assert dict(zip(shares.pred, shares.share.astype(float))) == pytest.approx(expected)
    overall = read_report("class_f1").query("scope == 'all'")
    *_, f1_row = read_csv_rows(tmp_path / "reports" / "macro_f1.csv")
    assert len(shares) > 6 and len(overall) == len(result.probs[0]) > 16
    assert float(f1_row[-1]) == pytest.approx(overall.f1.astype(float).mean())


def test_tuning_scores_with_best_params_and_rerun_skips_training(
    spark, small_dir, run, tmp_path, monkeypatch
):
    job = partial(classify.classify_with_tuned_settings, n_trials=3)
    result = run(job, ["macro_f1", "winning_settings"])
    assert_probabilities(result)
    trials = (
        read_output_table(spark, tmp_path / "trials").toPandas().sort_values("trial")
    )
    best = trials.iloc[trials.accuracy.argmax()]
    assert set(result.iloc[:, -6:].itertuples(index=False)) == {
        (*best.iloc[:5], best.accuracy)
    }
    train = result[result.source == "train"]
    correct = train.pred == names(train.label.astype(int))
    assert (
        0.72
        <= correct.groupby(train.fold).mean().mean()
        == pytest.approx(best.accuracy)
    )

    monkeypatch.setattr(
        training, "grow_block", lambda *_: pytest.fail("a block was grown again")
    )
    rerun = job(spark, small_dir, str(tmp_path)).toPandas()
    assert_frame_equal(
        *(pdf.set_index(["source", "ship"]).sort_index() for pdf in (rerun, result))
    )


def test_track_file_pipeline_is_accurate(spark, large_dir):
    assert_cross_validated(
        classify.classify_from_track_files(spark, large_dir).toPandas(), 5
    )


def test_stacked_cascade_tunes_confidence_threshold(run):
    result = run(classify.classify_stacked_cascade, ["alpha_search"])
    assert_cross_validated(result, 5)
    stacked = np.stack(result.stacked).reshape(-1, 3, 3)
    np.testing.assert_allclose(stacked.sum(axis=2), 1)
    primary = stacked[:, 0]
    ensemble = stacked.sum(axis=1)

    def predict_cascade(alpha):
        return np.where(
            primary.max(axis=1) > alpha, primary.argmax(axis=1), ensemble.argmax(axis=1)
        )

    assert_tuned(
        result, result.source == "train", np.arange(50, 81) / 100, predict_cascade
    )


def test_fold_vote_predicts_class_with_most_votes(run):
    result = run(classify.classify_fold_vote, ["macro_f1"])
    assert_cross_validated(result, 20)
    assert_votes(result)


def test_weighted_blend_selects_best_weights_per_fold(run):
    result = run(classify.classify_weighted_blend, ["blend"])
    assert_cross_validated(result, 20)
    assert_votes(result)
    assert (
        result[result.source == "test"][["w0", "w1", "w2", "stacked"]]
        .isna()
        .all(axis=None)
    )
    weight_grid = [(a, b, 10 - a - b) for a in range(11) for b in range(11 - a)]
    for _, fold in result.groupby("fold"):
        stacked = np.stack(fold.stacked).reshape(-1, 3, 3)
        predictions = np.einsum("wm,vmc->wvc", weight_grid, stacked).argmax(axis=2)
        f1 = np.array([macro_f1(fold.label, names(y_pred)) for y_pred in predictions])
        best_idx = np.argmax(f1 >= f1.max() - 1e-12)
        assert set(zip(fold.w0, fold.w1, fold.w2)) == {weight_grid[best_idx]}
        assert fold.pred.tolist() == names(predictions[best_idx])


def test_track_file_pipeline_uses_latest_tracks_and_resumes(
    spark, awkward_dir, tmp_path
):
    result = classify.classify_from_track_files(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    assert_probabilities(result.to_pandas())
    counts_sql = f"""
        SELECT source, ship, count(*) AS n_points FROM ({ingest_sql.LATEST_TRACKS}) GROUP BY 1, 2
        HAVING source = 'test' OR arg_min_null(type, seq) IN {GEAR_CLASSES}"""
    assert_tables_equal(
        result.select(["source", "ship", "n_points"]), run_sql(awkward_dir, counts_sql)
    )

    (tmp_path / "models" / "v000001" / COMMIT_MARKER).unlink()
    assert_tables_equal(
        classify.classify_from_track_files(spark, awkward_dir, str(tmp_path)), result
    )
    assert [version_dir.parent.name for version_dir in tmp_path.rglob("v000002")] == [
        "models"
    ]
    assert (
        read_output_table(spark, tmp_path / "loaded")
        .where("table = 'quarantine'")
        .count()
        > 0
    )
