"""Test gradient-boosted trees: split finding, hyperparameters and distributed training."""

from dataclasses import replace
from itertools import product
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.exhaustive_trees import assert_matches_exhaustive_search
from tests.helpers import collect_by_key, frame
from wakeline import limits
from wakeline.functions.scores import argmax, class_columns, class_column_names
from wakeline.learning import presets
from wakeline.learning.boosting import forests, growing, shard_sums, shards, training
from wakeline.learning.boosting.binning import (
    BIN_SLOTS,
    Binning,
    assign_bins,
    find_thresholds,
)
from wakeline.learning.boosting.fitted import truncate_to_round, list_nodes
from wakeline.learning.boosting.gradients import compute_gradient_stats
from wakeline.learning.boosting.histograms import best_split
from wakeline.learning.boosting.outlines import Outline
from wakeline.learning.boosting.scoring import Scorer, score_boosted
from wakeline.learning.boosting.settings import BoostingParams, FitSpec, build_fit_specs
from wakeline.learning.boosting.training import fit_boosted
from wakeline.learning.draws import bootstrap_counts, uniform
from wakeline.learning.validation import refit_on_all
from wakeline.ledger import Ledger
from wakeline.operators.metrics import f1_scores, compute_losses
from wakeline.storage import Location
from wakeline.workspace import get_shared_dir

SCHEMA = "ship BIGINT, label INT, fold INT, features ARRAY<DOUBLE>"
NAMES = list("abcde")

VARIED_LEARNERS = [
    presets.DEEP,
    presets.DEEP_PER_CLASS,
    replace(presets.WEIGHTED_LEAFWISE, leaves=6, min_leaf_rows=5, min_gain=0.01),
    BoostingParams(
        leaves=5,
        row_sample=0.8,
        resample_every=3,
        feature_sample=0.8,
        per_class=True,
        l1=1,
    ),
]


def make_vessels_df(spark, features, labels):
    rows = [
        (ship - 50, int(label), ship % 4, [None if np.isnan(v) else v for v in row])
        for ship, (row, label) in enumerate(zip(features, labels))
    ]
    return frame(spark, rows, SCHEMA)


def fleet(spark, n):
    """Generate ``n`` labelled vessels with five synthetic features.

    Feature 0 is noise, 1 and 2 interact, 3 has informative missingness, and 4 is always null.
    """
    rng = np.random.default_rng(0)
    features = rng.normal(size=(n, 5))
    labels = (features[:, 1] > 0) * (1 + (features[:, 2] > 0.4))
    labels = np.where(rng.random(n) < 0.1, rng.integers(0, 3, n), labels)
    features[(labels == 2) & (rng.random(n) < 0.5), 3] = np.nan
    features[:, 4] = np.nan
    return make_vessels_df(spark, features, labels)


@pytest.fixture(scope="module")
def vessels(spark):
    return fleet(spark, 600)


def fit_all(vessels, *learners, **options):
    specs = [FitSpec(model_id, 0, params) for model_id, params in enumerate(learners)]
    return sorted(
        fit_boosted(vessels, specs, **options).collect(), key=lambda row: row.model
    )


def leaves_per_tree(fit):
    return (np.diff([*fit.forest.roots, len(fit.forest.left)]) + 1) // 2


@pytest.mark.parametrize(
    ("l1", "l2", "weights"), [(0, 1, (1, 1, 1)), (2.5, 20, (3, 5, 2.5))]
)
def test_root_split_and_leaf_scores_match_exhaustive_search(spark, l1, l2, weights):
    rng = np.random.default_rng(3)
    features = rng.integers(0, 6, (200, 4)).astype(float)
    labels = (features[:, 2] + rng.integers(0, 3, 200)).astype(int) // 3
    stump = BoostingParams(
        rounds=1, depth=1, rate=1.0, bins=255, l1=l1, l2=l2, class_weights=weights
    )
    vessels = make_vessels_df(spark, features, labels)
    (fit,) = fit_all(vessels, stump)

    is_training = np.arange(200) % 4 != 0
    sample_weights = np.take(weights, labels) * is_training
    gradients = (1 / 3 - np.eye(3)[labels]) * sample_weights[:, None]

    def fit_leaf(mask):
        grad_sum = gradients[mask].sum(axis=0)
        grad_sum = np.sign(grad_sum) * np.maximum(abs(grad_sum) - l1, 0)
        hessian = sample_weights[mask].sum() * 2 / 3 + l2
        return grad_sum @ grad_sum / hessian, -grad_sum / hessian

    def score_split(split):
        left = features[:, split[0]] <= split[1]
        return fit_leaf(left)[0] + fit_leaf(~left)[0]

    feature, threshold = max(product(range(4), range(5)), key=score_split)
    left = features[:, feature] <= threshold
    assert (
        fit.forest.feature[0] == feature
        and 0 < fit.forest.threshold[0] - threshold - 0.5 < 1e-7
    )
    np.testing.assert_allclose(
        fit.forest.scores[3:], [*fit_leaf(left)[1], *fit_leaf(~left)[1]], atol=1e-9
    )


def test_first_64_rounds_match_exhaustive_search(spark):
    # There are no more training rows than bins, so every gap between values is a candidate split.
    vessels = fleet(spark, 320)
    learners = [replace(p, rounds=64) for p in VARIED_LEARNERS]
    nodes = list_nodes(
        fit_boosted(vessels, build_fit_specs(learners, [0])), NAMES
    ).toPandas()
    train = vessels.where("fold != 0").toPandas()
    features = pd.DataFrame(train.features.tolist(), train.ship, NAMES, float)
    for model_id, params in enumerate(learners):
        model_nodes = nodes[nodes.model == model_id]
        assert set(model_nodes.boost_round) == set(range(1, 65))
        assert_matches_exhaustive_search(
            model_nodes, features, train.label.to_numpy(), params
        )


@pytest.mark.parametrize(("shard_rows", "rounds", "depth"), [(300, 10, 3), (90, 1, 6)])
def test_fits_are_independent_of_shard_count(
    vessels, set_limit, monkeypatch, shard_rows, rounds, depth
):
    learners = [replace(p, rounds=rounds, depth=depth) for p in VARIED_LEARNERS]
    learners += [
        replace(learners[0], node_classes=2, rate=2.0, metric="log_loss", patience=1)
    ]
    expected = fit_all(vessels, *learners)
    set_limit(limits.MAX_SHARD_ROWS, shard_rows)
    monkeypatch.setattr(growing, "FAN_IN", 3)
    monkeypatch.setattr(shards, "ROW_BYTES", 1000)
    assert fit_all(vessels, *learners) == expected


def test_shards_build_only_smaller_sibling_histogram_and_skip_leaf_pass(
    spark, vessels, set_limit, monkeypatch
):
    rows_scanned = spark.sparkContext.accumulator(0)
    passes = []
    original_histogram_row = growing._histogram_row
    original_map = shards.ShardTable.map

    def spy_histogram_row(node, histogram):
        rows_scanned.add(int(histogram.sums[-1].sum()) // 5)
        return original_histogram_row(node, histogram)

    def spy_map(table, *args):
        passes.append(args)
        return original_map(table, *args)

    set_limit(limits.MAX_SHARD_ROWS, 200)
    monkeypatch.setattr(growing, "_histogram_row", spy_histogram_row)
    monkeypatch.setattr(shards.ShardTable, "map", spy_map)
    (fit,) = fit_all(vessels, BoostingParams(rounds=1, depth=2))
    sizes = dict(zip(fit.forest.node, fit.forest.n_vessels))
    assert len(passes) == 2 and rows_scanned.value == sizes[1] + min(sizes[2], sizes[3])
    assert Location(spark, get_shared_dir(spark)).names("histograms-*") == []


@pytest.mark.parametrize("n_vessels", [300, 10_000])
@pytest.mark.parametrize("n_classes", [2, 3])
def test_histograms_are_exact_with_two_sums_per_addition(
    monkeypatch, n_vessels, n_classes
):
    rng = np.random.default_rng(6)
    params = BoostingParams()
    update_counts = []
    bins = rng.integers(0, BIN_SLOTS, (n_vessels, 40), np.uint8)
    labels = rng.integers(0, n_classes, n_vessels)
    scores = rng.normal(size=(n_vessels, n_classes))
    ships = np.arange(n_vessels)
    held_out = np.zeros(n_vessels, bool)
    shard = shard_sums.Shard(params, n_vessels, ships, labels, held_out, bins, scores)

    def spy_add_at(totals, indices, values):
        update_counts.append(len(indices))
        np.add.at(totals, indices, values)

    patched_numpy = vars(np) | {"add": SimpleNamespace(at=spy_add_at)}
    monkeypatch.setattr(shard_sums, "np", SimpleNamespace(**patched_numpy))
    actual = shard_sums.RoundSums(shard, 0).histogram(
        (0, 1), Outline(params, n_classes, 0, True)
    )
    cells = (bins + np.arange(40) * BIN_SLOTS).ravel()
    [gradient_stats] = compute_gradient_stats(scores, labels, params, n_vessels)
    expected = np.array(
        [np.bincount(cells, stat.repeat(40)) for stat in gradient_stats]
    )
    np.testing.assert_array_equal(actual.cells, np.unique(cells))
    np.testing.assert_array_equal(actual.sums, expected[:, actual.cells])
    assert sum(update_counts) <= 3 * bins.size


def test_fits_are_independent_of_block_size_and_histogram_cache(vessels, monkeypatch):
    learners = [
        replace(p, rounds=12, metric="macro_f1", patience=4) for p in VARIED_LEARNERS
    ]
    expected = fit_all(vessels, *learners)
    monkeypatch.setattr(training, "BLOCK_ROUNDS", 5)
    monkeypatch.setattr(shard_sums, "_KEPT_BYTES", 0)
    assert fit_all(vessels, *learners) == expected


def test_resumed_fit_skips_completed_blocks(spark, vessels, monkeypatch, tmp_path):
    params = BoostingParams(rounds=12)
    ledger = Ledger(Location(spark, str(tmp_path)))
    starts = []
    expected = fit_all(vessels, params)

    def interrupt_third_block(table, rounds):
        starts.append(rounds[0].start)
        if len(starts) == 3:
            raise InterruptedError
        return growing.grow_block(table, rounds)

    monkeypatch.setattr(training, "BLOCK_ROUNDS", 4)
    monkeypatch.setattr(training, "grow_block", interrupt_third_block)
    with pytest.raises(InterruptedError):
        fit_all(vessels, params, ledger=ledger)
    assert fit_all(vessels, params, ledger=ledger) == expected and starts == [
        0,
        4,
        8,
        8,
    ]


def test_thresholds_give_equal_frequency_bins_and_ignore_rounding_error(spark):
    rng = np.random.default_rng(5)
    features = np.c_[
        rng.exponential(size=4000), rng.choice([0.3, 0.1 + 0.2, 1.0, np.nan], 4000)
    ]
    full = Binning(9, 10, 4000)
    sampled = Binning(9, 10, 1000)
    thresholds = find_thresholds(
        make_vessels_df(spark, features, [0] * 4000), [full, sampled], 4000
    )
    bin_counts = {
        b: np.bincount(assign_bins(features, thresholds[b])[:, 0]) for b in thresholds
    }
    assert (
        bin_counts[full].tolist() == [400] * 10
        and 0 < np.ptp(bin_counts[sampled]) < 200
    )
    assert thresholds[full][1, :3] == pytest.approx([-np.inf, 0.65, np.inf])


def test_staged_scores_match_truncated_model(vessels):
    learners = [
        BoostingParams(rounds=5, depth=3, per_class=per_class)
        for per_class in (False, True)
    ]
    fitted = fit_boosted(vessels, build_fit_specs(learners, [0]))
    staged = Scorer(fitted).score_every_round(vessels)
    two_round = fit_boosted(
        vessels, build_fit_specs([replace(p, rounds=2) for p in learners], [0])
    )
    cols = ["best_round", "gains", "covers", "n_splits", "forest"]
    assert (
        truncate_to_round(fitted, F.lit(2))
        .select(cols)
        .exceptAll(two_round.select(cols))
        .isEmpty()
    )
    expected = sorted(score_boosted(vessels, two_round).collect())
    assert (
        sorted(staged.where("boost_round = 2").collect()) == expected
        and len(expected) == 300
    )


def test_metrics_and_list_scoring_support_1000_classes(spark):
    features = np.random.default_rng(1).random((2400, 2))
    labels = np.where(
        features[:, 0] < 0.5, features[:, 1] * 4, 4 + features[:, 1] * 996
    ).astype(int)
    vessels = make_vessels_df(spark, features, labels)
    fitted = fit_boosted(
        vessels,
        [FitSpec(0, 0, BoostingParams(rounds=6, rate=1, node_classes=16))],
        1000,
    )
    fit = fitted.drop("forest").first()
    scores = Scorer(fitted, 1000).score_as_lists(vessels).toArrow()
    y_true = scores["label"].to_numpy()
    probs = np.stack(scores["probs"].to_numpy())
    y_pred = probs.argmax(axis=1)
    f1 = [
        2
        * np.sum((y_true == c) & (y_pred == c))
        / (np.sum(y_true == c) + np.sum(y_pred == c))
        for c in {*y_true, *y_pred}
    ]
    assert probs.shape == (600, 1000) and np.mean((y_pred == y_true)[y_true < 4]) > 0.95
    assert fitted.selectExpr("size(forest.scores) / size(forest.left)").first()[0] == 16
    assert fit.macro_f1[-1] == pytest.approx(np.mean(f1))
    assert fit.log_loss[-1] == pytest.approx(
        -np.log(probs[np.arange(600), y_true]).mean()
    )


def test_trees_are_independent_of_partitioning_and_concurrent_fits(
    vessels, monkeypatch
):
    learners = [
        BoostingParams(
            rounds=20, depth=4, leaves=7, rate=0.5, l1=0.1, class_weights=(3, 5, 2.5)
        ),
        BoostingParams(
            rounds=5,
            depth=2,
            bins=9,
            row_sample=0.7,
            feature_sample=0.6,
            metric="macro_f1",
        ),
        BoostingParams(min_gain=1e6, metric="error_rate", patience=1),
    ]
    expected = fit_all(vessels, *learners)
    monkeypatch.setattr(training, "FITS_IN_STEP", 1)
    assert fit_all(vessels.repartition(5), *learners) == expected


@pytest.mark.parametrize(("shard_rows", "most_seen"), [(150, 200), (50, 75)])
def test_each_task_receives_at_most_one_shard(
    vessels, monkeypatch, set_limit, shard_rows, most_seen
):
    df_class, passes = type(vessels), []
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        if "features" in df.columns:
            # Binning is exempt because it streams the existing partitions batch by batch.
            return original_map_in_arrow(df, func, schema)

        def run_with_size_check(batches):
            batches = list(batches)
            n_vessels = sum(
                len(ids) // 8 for batch in batches for ids in batch["ships"].to_pylist()
            )
            if n_vessels > most_seen:
                raise AssertionError(f"a task was given {n_vessels} vessels")
            return func(iter(batches))

        passes.append(schema)
        return original_map_in_arrow(df, run_with_size_check, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    set_limit(limits.MAX_SHARD_ROWS, shard_rows)
    fit = fit_boosted(
        vessels, [FitSpec(0, 0, BoostingParams(rounds=2, depth=2))]
    ).first()
    # Two rounds of two levels take four passes; the leaves need no extra pass.
    assert (
        len(passes) == 4
        and fit.n_train + fit.n_valid == 600
        and fit.error_rate[-1] < 0.15
    )


def test_models_over_broadcast_limit_give_same_scores(vessels, set_limit):
    fitted = fit_boosted(
        vessels, [FitSpec(0, fold, BoostingParams(rounds=3)) for fold in range(3)]
    )
    expected = sorted(score_boosted(vessels, fitted).collect())
    set_limit(limits.MAX_BROADCAST_BYTES, 1)
    assert sorted(Scorer(fitted).score(vessels).collect()) == expected


def test_refit_trains_and_evaluates_on_all_vessels(vessels):
    params = BoostingParams(rounds=16, rate=0.9, metric="log_loss")
    fitted = refit_on_all(vessels.selectExpr("*", "fold = 0 AS held_out"), params)
    fit = fitted.first()
    scores = score_boosted(vessels.drop("fold"), fitted)
    assert (fit.n_train, fit.best_round) == (
        600,
        fit_all(vessels, params)[0].best_round,
    )
    f1 = (
        f1_scores(scores.withColumn("pred_class", argmax(class_columns())))
        .first()
        .macro_f1
    )
    final_metrics = (
        fit.train_log_loss[-1],
        fit.train_error_rate[-1],
        fit.train_macro_f1[-1],
    )
    assert final_metrics == pytest.approx(
        (*compute_losses(scores).first()[1:], f1), abs=1e-6
    )


def test_scoring_raw_features_reproduces_validation_metrics(vessels):
    params = BoostingParams(rounds=200, rate=0.3, metric="log_loss", patience=7)
    fitted = fit_boosted(vessels, [FitSpec(0, fold, params) for fold in range(4)])
    metrics = collect_by_key(
        compute_losses(score_boosted(vessels, fitted), ["fit_fold"]), "fit_fold"
    )
    for fit in fitted.collect():
        assert fit.best_round == np.argmin(fit.log_loss) + 1 == len(fit.forest.roots)
        assert len(fit.log_loss) == fit.best_round + 7
        assert (fit.n_train, fit.n_valid, metrics[fit.fold].n_vessels) == (
            450,
            150,
            150,
        )
        assert metrics[fit.fold].log_loss == pytest.approx(min(fit.log_loss), abs=1e-6)
        assert metrics[fit.fold].error_rate == pytest.approx(
            fit.error_rate[fit.best_round - 1]
        )
        assert metrics[fit.fold].error_rate < 0.15
        assert fit.gains[1] > fit.gains[0] and fit.gains[3] > 0 and fit.gains[4] == 0


def test_validation_rows_do_not_leak_into_training(vessels):
    exprs = (
        "if(fold = 0, 1, label) label",
        "if(fold = 0, reverse(features), features) features",
    )
    perturbed = vessels.selectExpr("ship", "fold", *exprs)
    params = BoostingParams(rounds=5)
    assert fit_all(perturbed, params)[0].forest == fit_all(vessels, params)[0].forest


def test_hyperparameters_constrain_tree_size(spark):
    vessels = fleet(spark, 2400)
    base = BoostingParams(rounds=5, depth=8, min_leaf_weight=0.0, l2=0.0)
    overrides = [
        {"depth": 2},
        {"leaves": 6},
        {"min_leaf_rows": 400},
        {"min_gain": 1e6},
        {"bins": 2},
    ]
    overrides += [{"leaves": 12}]
    fits = fit_all(
        vessels, base, *(replace(base, **override) for override in overrides)
    )
    baseline, shallow, six_leaves, large_leaves, unsplit, two_bins, twelve_leaves = fits
    assert leaves_per_tree(baseline).min() > 10 and max(baseline.forest.depths) == 8
    assert max(shallow.forest.depths) == 2
    assert set(leaves_per_tree(six_leaves)) == {6}
    assert leaves_per_tree(large_leaves).max() <= 4
    assert set(leaves_per_tree(unsplit)) == {1} and sum(unsplit.gains) == 0
    # Three features have two bins and a fourth also has a missing-value bin: 2**3 * 3 = 24.
    assert leaves_per_tree(two_bins).max() <= 24 and max(two_bins.forest.depths) <= 5
    # Best-first growth makes these trees deeper than a balanced tree with the same leaf count.
    assert min(twelve_leaves.forest.depths) > 4


def test_upweighted_class_is_predicted_more_often(vessels):
    params = BoostingParams(rounds=10, depth=2)
    specs = build_fit_specs([params, replace(params, class_weights=(1, 200, 1))], [0])
    scores = score_boosted(vessels, fit_boosted(vessels, specs))
    pred_counts = dict(
        scores.where(argmax(class_columns()) == 1).groupBy("model").count().collect()
    )
    assert pred_counts[1] > pred_counts[0]


@pytest.mark.parametrize("n_classes", [2, 6])
def test_supports_any_number_of_classes(spark, n_classes):
    features = np.random.default_rng(1).random((400, 2))
    vessels = make_vessels_df(spark, features, (features[:, 1] * n_classes).astype(int))
    fitted = fit_boosted(
        vessels, [FitSpec(0, 0, BoostingParams(rounds=20, bins=128))], n_classes
    )
    scores = score_boosted(vessels, fitted, n_classes).toPandas()
    probs = scores[class_column_names("p", n_classes)].to_numpy()
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert np.mean(probs.argmax(axis=1) == scores.label) > 0.9


@pytest.mark.parametrize("n_shards", [1, 3])
def test_fit_handles_empty_training_or_validation_set(spark, set_limit, n_shards):
    set_limit(limits.MAX_SHARD_ROWS, 1)
    vessels = make_vessels_df(spark, np.ones((n_shards, 2)), [2] * 3).withColumn(
        "fold", F.lit(0)
    )
    params = BoostingParams(rounds=4, metric="log_loss", patience=2)
    fits = collect_by_key(
        fit_boosted(vessels, [FitSpec(0, 0, params), FitSpec(0, 1, params)]), "fold"
    )
    assert (fits[0].n_train, fits[0].best_round) == (0, 1)
    assert fits[0].log_loss == pytest.approx([np.log(3)] * 3)
    assert (fits[1].n_valid, fits[1].best_round) == (0, 4)


def test_fit_rejects_empty_input(vessels):
    with pytest.raises(ValueError, match="no labelled vessels"):
        fit_all(vessels.limit(0), BoostingParams())


@pytest.mark.parametrize(
    "change",
    [
        {"rounds": 0},
        {"bins": 256},
        {"depth": 31},
        {"row_sample": 0},
        {"metric": "auc"},
        {"patience": 3},
        {"node_classes": 4, "per_class": True},
    ],
)
def test_rejects_invalid_hyperparameters(change):
    with pytest.raises(ValueError):
        BoostingParams(**change)


def test_random_draws_are_uniform_independent_and_deterministic_per_id():
    ids = np.arange(-20_000, 20_000)
    first = uniform(ids, 0, 1)
    second = uniform(ids, 0, 2)
    assert np.ptp(np.histogram(first, 10, (0, 1))[0]) < 400
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02
    np.testing.assert_array_equal(uniform(ids[::-1], 0, 1), first[::-1])
    counts = bootstrap_counts(ids, 5)
    assert (counts.mean(), np.mean(counts == 0)) == pytest.approx(
        (1, np.exp(-1)), abs=0.02
    )


def random_shard(params, n_vessels, n_features, n_classes=3, score_std=1.0):
    """Build a shard with random scores. Each feature is duplicated to force tied splits."""
    rng = np.random.default_rng(7)
    bins = rng.integers(0, BIN_SLOTS, (n_vessels, n_features // 2), np.uint8).repeat(
        2, axis=1
    )
    labels = (
        bins[:, 0] // 100 + (rng.random(n_vessels) < 0.2) * bins[:, 2]
    ) % n_classes
    scores = score_std * rng.normal(size=(n_vessels, n_classes))
    held_out = np.zeros(n_vessels, bool)
    arrays = np.arange(n_vessels), labels, held_out, bins, scores
    return shard_sums.Shard(params, n_vessels, *arrays)


@pytest.mark.parametrize(
    ("n_classes", "spread"), [(2, 1), (3, 0), (3, 1), (3, 30), (7, 1)]
)
@pytest.mark.parametrize(
    "learner",
    [
        *VARIED_LEARNERS,
        BoostingParams(l2=0.0, min_leaf_weight=0.0),
        BoostingParams(l1=5.0, l2=20.0, node_classes=2),
    ],
)
def test_pruned_split_search_matches_full_search(learner, n_classes, spread):
    weights = learner.class_weights and (learner.class_weights * 3)[:n_classes]
    params = replace(learner, depth=5, leaves=None, class_weights=weights)
    sums = shard_sums.RoundSums(random_shard(params, 1500, 8, n_classes, spread), 0)
    outline = Outline(params, n_classes, 0, True)
    actual = dict(sums.splits(outline))
    while outline.wanted:
        expected = {
            n: best_split(sums.histogram(n, outline), params) for n in outline.wanted
        }
        expected = {node: split for node, split in expected.items() if split}
        for node, split in expected.items():
            cut, sides = actual.pop(node)
            assert cut == split.cut and sides.tolist() == split.sides.tolist()
        outline.record({node: split.cut for node, split in expected.items()})
    assert not actual


def test_deep_wide_tree_scans_only_smaller_siblings_and_evaluates_few_splits(
    monkeypatch,
):
    scanned_nodes, candidate_counts = [], []
    original_count = shard_sums.RoundSums._count
    original_best_among = shard_sums.best_among

    def spy_count(sums, node, *args):
        scanned_nodes.append(node[1])
        return original_count(sums, node, *args)

    def spy_best_among(cells, *args):
        candidate_counts.append(len(cells))
        return original_best_among(cells, *args)

    monkeypatch.setattr(shard_sums.RoundSums, "_count", spy_count)
    monkeypatch.setattr(shard_sums, "best_among", spy_best_among)
    totals = growing._SingleShardTotals(0, random_shard(presets.DEEP, 4000, 290))
    [nodes] = growing._grow_trees(totals, {0: range(1)}, [presets.DEEP], 3)
    sizes = dict(zip(nodes["node"].to_pylist(), nodes["n_vessels"].to_pylist()))
    assert len(sizes) > 200 and len({node // 2 for node in scanned_nodes}) == len(
        scanned_nodes
    )
    assert all(sizes[node] <= sizes[node ^ 1] for node in scanned_nodes[1:])
    assert np.median(candidate_counts) < 20


def test_round_metrics_aggregate_without_sorting_for_few_classes(monkeypatch):
    shard = replace(random_shard(BoostingParams(), 500, 4), held_out=np.arange(500) < 3)
    monkeypatch.setattr(
        shard_sums, "np", SimpleNamespace(**vars(np) | {"unique": None})
    )
    keys = ["held_out", "label", "pred_class"]
    actual = pd.DataFrame(shard.tallies())[[*keys, "n", "loss"]]
    pdf = pd.DataFrame(
        dict(zip(keys, (shard.held_out, shard.labels, shard.scores.argmax(1))))
    )
    pdf["loss"] = (
        np.log(np.exp(shard.scores).sum(1)) - shard.scores[np.arange(500), shard.labels]
    )
    expected = pdf.groupby(keys).loss.agg(["size", "sum"]).reset_index()
    np.testing.assert_allclose(
        actual.to_numpy(float), expected.to_numpy(float), atol=1e-9
    )


def test_leaf_assignment_is_independent_of_chunk_size(monkeypatch):
    params = BoostingParams(depth=4)
    shard = random_shard(params, 500, 4)
    [nodes] = growing._grow_trees(
        growing._SingleShardTotals(0, shard), {0: range(3)}, [params], 3
    )
    trees = forests.from_node_rows(pa.table(nodes))
    expected = forests.find_leaves(trees, shard.bins)
    monkeypatch.setattr(forests, "_CHUNK_BYTES", 150)
    np.testing.assert_array_equal(forests.find_leaves(trees, shard.bins), expected)
    leaf_sizes = np.where(trees["gain"] > 0, 0, trees["n_vessels"])
    np.testing.assert_array_equal(np.bincount(expected.ravel()), leaf_sizes)


@pytest.mark.parametrize(
    ("shard_rows", "n_fits", "n_shards"),
    [(600, 1, 1), (300, 1, 8), (300, 4, 2), (300, 5, 3)],
)
def test_multi_shard_training_uses_all_cores(
    vessels, set_limit, monkeypatch, shard_rows, n_fits, n_shards
):
    def raise_with_shard_count(table, _):
        raise InterruptedError(table.rows.select("fit", "shard").distinct().count())

    set_limit(limits.MAX_SHARD_ROWS, shard_rows)
    monkeypatch.setattr(training, "grow_block", raise_with_shard_count)
    with pytest.raises(InterruptedError, match=f"^{n_fits * n_shards}$"):
        fit_all(vessels, *[BoostingParams()] * n_fits)


@pytest.mark.parametrize(("shard_rows", "n_passes"), [(500, 4), (150, 16)])
def test_small_subtrees_are_built_in_one_pass(
    vessels, set_limit, monkeypatch, shard_rows, n_passes
):
    learners = [replace(p, rounds=2) for p in (*VARIED_LEARNERS, presets.LEAFWISE)]
    expected, passes = fit_all(vessels, *learners), []
    original_map = shards.ShardTable.map
    original_subtree = growing._subtree

    def spy_map(table, func, active, schema):
        passes.append(schema)
        return original_map(table, func, active, schema)

    def build_subtree_with_size_check(fit, chunks, outline):
        n_features = len(chunks["drawn"][0].as_py()) // 8
        if sum(map(len, chunks["bins"].to_pylist())) > shard_rows * n_features:
            raise AssertionError("a task was given more vessels than a shard may have")
        return original_subtree(fit, chunks, outline)

    set_limit(limits.MAX_SHARD_ROWS, shard_rows)
    monkeypatch.setattr(shards.ShardTable, "map", spy_map)
    monkeypatch.setattr(growing, "_subtree", build_subtree_with_size_check)
    monkeypatch.setattr(growing, "ROW_BYTES", 1000)
    assert (
        fit_all(vessels, *learners) == expected and min(expected[0].forest.depths) == 10
    )
    # One pass per tree level would take 20 passes.
    assert len(passes) == n_passes and passes.count(growing._VESSELS_SCHEMA) == 2


def test_wide_row_histograms_are_exact_and_use_small_column_strides():
    params = BoostingParams()
    shard = random_shard(params, 2000, 290)
    actual = shard_sums.RoundSums(shard, 0).histogram(
        (0, 1), Outline(params, 3, 0, True)
    )
    cells = (shard.bins + np.arange(290) * BIN_SLOTS).ravel()
    [gradient_stats] = compute_gradient_stats(shard.scores, shard.labels, params, 2000)
    expected = np.array(
        [np.bincount(cells, stat.repeat(290)) for stat in gradient_stats]
    )
    np.testing.assert_array_equal(actual.cells, np.unique(cells))
    np.testing.assert_array_equal(actual.sums, expected[:, actual.cells])
    assert max(column.strides[0] for column in shard_sums._columns(shard.bins)) <= 64
