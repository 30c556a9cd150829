"""Tests for sampling, labels, splits, scaling and projection."""

from collections import Counter
from math import inf, isfinite, sqrt

import numpy as np
import pytest

from tests.helpers import (
    SEINE,
    TRAWL,
    assert_tables_equal,
    collect_by_key,
    frame,
    make_points_df,
    make_track,
    write_table,
)
from wakeline import limits
from wakeline.functions.gear import GEAR_CLASSES
from wakeline.operators import inspection, scaling, selection, splits
from wakeline.plans import explore
from wakeline.sources.tables import read_table


@pytest.fixture
def fleet(spark):
    ids = spark.range(3003, numPartitions=4)
    return ids.selectExpr("id * 10 AS ship", "int(least(id % 5, 2)) AS label")


def test_sampled_tracks_are_complete_and_in_file_order(spark, awkward_dir):
    reports = sorted(
        read_table(spark, awkward_dir, "train_points").collect(), key=lambda r: r.seq
    )
    samples = collect_by_key(
        explore.sample_class_tracks(spark, awkward_dir), "type", "draw"
    )
    assert set(samples) == {(name, draw) for name in GEAR_CLASSES for draw in range(10)}
    for sample in samples.values():
        track = [report for report in reports if report.ship == sample.ship]
        assert sample.type in {
            report.type for report in track
        } and sample.n_points == len(track)
        assert sample.xs == [
            r.x if r.x is not None and isfinite(r.x) else None for r in track
        ]
    path_counts = (
        explore.sample_class_paths(spark, awkward_dir).groupBy("type", "draw").count()
    )
    assert {
        key: row["count"]
        for key, row in collect_by_key(path_counts, "type", "draw").items()
    } == {key: sample.n_points for key, sample in samples.items()}


def test_sampling_is_deterministic_and_ignores_track_length(spark):
    points = make_points_df(
        spark,
        make_track(1, x=[0.0] * 50),
        make_track(2, x=[0.0]),
        make_track(3, type=[SEINE]),
    )

    def collect_samples(df, seed):
        paths = inspection.sample_paths(df, n_draws=400, seed=seed)
        return set(
            map(tuple, paths.select("type", "draw", "ship").distinct().collect())
        )

    samples = collect_samples(points, 1)
    counts = Counter((name, ship) for name, _, ship in samples)
    assert counts[SEINE, 3] == 400 and 160 < counts[TRAWL, 1] < 240
    assert (
        collect_samples(points.repartition(3), 1)
        == samples
        != collect_samples(points, 2)
    )


def test_holdout_is_uniform_and_depends_on_seed(fleet):
    split = splits.with_holdout(fleet).toPandas()
    for subset in [
        split,
        split[split.ship < 15_000],
        *(split[split.label == c] for c in range(3)),
    ]:
        assert abs(subset.held_out.sum() - 0.2 * len(subset)) <= 1.6 * sqrt(len(subset))
    assert not split.equals(splits.with_holdout(fleet, seed=1).toPandas())


def test_stratified_folds_are_balanced_shuffled_and_deterministic(fleet, set_limit):
    folds = splits.with_stratified_folds(fleet)
    folds_pdf = folds.toPandas().sort_values("ship")
    for _, class_rows in folds_pdf.groupby("label"):
        assert np.ptp(np.bincount(class_rows.fold, minlength=5)) <= 1
        assert np.mean(np.diff(class_rows.fold) % 5 == 1) < 0.3
    reseeded_pdf = (
        splits.with_stratified_folds(fleet, seed=1).toPandas().sort_values("ship")
    )
    assert np.mean(reseeded_pdf.fold.to_numpy() == folds_pdf.fold.to_numpy()) < 0.3
    set_limit(limits.MAX_GROUP_ROWS, 700)
    assert_tables_equal(splits.with_stratified_folds(fleet.repartition(3)), folds)


def test_ordered_folds_put_larger_folds_first(spark):
    vessels = spark.range(15).selectExpr("id AS ship", "int(id >= 12) AS label")
    folds = [
        row.fold for row in splits.with_ordered_folds(vessels).orderBy("ship").collect()
    ]
    assert folds == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4, 0, 1, 2]


def test_scalers_fit_on_training_vessels_only(spark):
    rows = [
        ("train", 1, 1.0, 0.1, None),
        ("train", 2, 3.0, 0.1, None),
        ("test", 1, 7.0, 9.0, inf),
    ]
    vessels = frame(
        spark, rows, "source STRING, ship BIGINT, a DOUBLE, b DOUBLE, c DOUBLE"
    )
    standardized = scaling.standardize(vessels, ["a", "b", "c"]).collect()
    assert [row[2:] for row in standardized] == [(-1, 0, 0), (1, 0, 0), (5, 0, 0)]
    minmax_scaled = scaling.minmax_scale(vessels, ["a", "b", "c"]).collect()
    assert [row[2:] for row in minmax_scaled] == [
        (0, 0, None),
        (1, 0, None),
        (3, 0, None),
    ]


def test_components_of_single_training_vessel_are_zero(spark):
    rows = [("train", 1, 0.0, 0.0), ("test", 1, 0.0, 0.0)]
    vessels = frame(spark, rows, "source STRING, ship BIGINT, a DOUBLE, b DOUBLE")
    projected = selection.project_on_components(vessels, ["a", "b"]).collect()
    assert [(row.score, row.variance_share) for row in projected] == [(0, 0)] * 4
