"""End-to-end classification jobs, from position reports to a prediction file.

Each job returns one row per labelled vessel (``source`` is ``train``) and per unlabelled vessel
(``test``), with the predicted gear name in ``pred``. In the cross-validated jobs, labelled vessels
get out-of-fold predictions, so those rows can be used to evaluate prediction quality.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import scores as rules
from wakeline.functions.formulas import as_columns
from wakeline.functions.gear import gear_label, gear_name
from wakeline.functions.scores import class_columns, class_column_names
from wakeline.functions.statistics import first_values
from wakeline.learning import presets
from wakeline.learning.boosting.scoring import Scorer, score_boosted
from wakeline.learning.boosting.settings import BoostingParams
from wakeline.learning.tuning import sampled_search
from wakeline.learning.validation import (
    METADATA_COLUMNS,
    cross_validate,
    aggregate_predictions,
    fit_folds,
    fit_holdout,
    filter_labelled,
    build_learning_table,
)
from wakeline.operators import ensembles, feature_sets, labels, metrics
from wakeline.operators.feature_sets import BASIC, CACHE, SPECTRAL, FeatureSet
from wakeline.operators.features import compute_track_features, compute_vessel_features
from wakeline.operators.metrics import exact_auc, f1_scores, explode_scopes
from wakeline.operators.reports import VESSEL_KEY
from wakeline.operators.scaling import standardize
from wakeline.operators.splits import (
    with_holdout,
    with_ordered_folds,
    with_stratified_folds,
)
from wakeline.plans import reporting
from wakeline.plans.features import cached_features
from wakeline.plans.ingest import point_tables_from_deliveries
from wakeline.plans.inputs import (
    build_all_features,
    open_job_ledger,
    build_standardized_folds,
)
from wakeline.plans.prepare import MIN_IMPORTANCE, stored_importances
from wakeline.plans.tuning import SEARCH_SPACE
from wakeline.sources.csv_files import load_points_csv
from wakeline.sources.outputs import (
    resolve_output_folder,
    report_file,
    timestamped_path,
    write_large_report,
    write_predictions,
    write_report,
)
from wakeline.sources.tables import (
    POINT_TABLES,
    union_sources,
    fingerprint_tables,
    read_points,
)
from wakeline.storage import Location
from wakeline.workspace import ensure_min_partitions, materialize, run_concurrently

_TWENTY_FOLDS = partial(with_stratified_folds, n_folds=20, seed=2020)

_HOLDOUT_SCHEMA = (
    "source STRING, ship LONG, label INT, held_out BOOLEAN, s0 DOUBLE, s1 DOUBLE, s2 DOUBLE, "
    "alpha DOUBLE, pred STRING"
)


def classify_basic_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify on basic features with 5-fold boosted trees, early-stopped on held-out macro-F1."""
    output = resolve_output_folder(spark, output_dir)
    features_df = build_all_features(spark, data_dir)
    predictions = _cross_validate_and_average(
        output, features_df, BASIC, presets.STOPPED_ON_F1, n_folds=5
    )
    return _publish_results(output, predictions.drop("best_round"))


def classify_basic_logloss_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify on basic features with 5-fold boosted trees, early-stopped on held-out log loss."""
    output = resolve_output_folder(spark, output_dir)
    features_df = build_all_features(spark, data_dir)
    predictions = _cross_validate_and_average(
        output, features_df, BASIC, presets.EARLY_STOP_ON_LOSS, n_folds=5
    )
    return _publish_results(output, predictions)


def classify_selected_cv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = MIN_IMPORTANCE,
    ranking: str | None = None,
) -> DataFrame:
    """Select spectral features by stored importance and classify with 10-fold boosted trees.

    Importances come from ``fold_importances``, or from a ``ranking`` file written by another job.
    """
    output = resolve_output_folder(spark, output_dir)
    features = SPECTRAL.narrowed(
        stored_importances(output, data_dir, threshold, ranking)
    )
    if not features.columns:
        raise ValueError(
            f"no spectral feature has a stored importance above {threshold}"
        )
    features_df = build_all_features(spark, data_dir, features)
    predictions = _cross_validate_and_average(
        output, features_df, features, presets.SUBSAMPLED, n_folds=10
    )
    return _publish_results(output, predictions.drop("best_round"))


def classify_velocity_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify on velocity features with 5-fold boosted trees and a margin tuned out of fold."""
    output = resolve_output_folder(spark, output_dir)
    features = feature_sets.VELOCITY
    features_df = build_all_features(spark, data_dir, features)
    predictions = _cross_validate_and_average(
        output, features_df, features, presets.SUBSAMPLED_WIDE, n_folds=5
    )
    return _publish_results(output, _predict_from_probabilities(output, predictions))


def classify_cached_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify on cached features with 20-fold deep trees and a margin tuned out of fold."""
    output = resolve_output_folder(spark, output_dir)
    features_df = cached_features(output, data_dir)
    predictions = _cross_validate_and_average(
        output, features_df, CACHE, presets.DEEP_EARLY_STOP, n_folds=20
    )
    return _publish_results(output, _predict_from_probabilities(output, predictions))


def classify_spectral_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify on spectral features with one boosted model (80/20 split) and a tuned margin."""
    features_df = build_all_features(spark, data_dir, SPECTRAL)
    return _fit_with_holdout(
        resolve_output_folder(spark, output_dir), features_df, SPECTRAL
    )


def classify_entropy_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify on entropy features with one boosted model (80/20 split) and a tuned margin."""
    features_df = build_all_features(spark, data_dir, feature_sets.ENTROPY)
    return _fit_with_holdout(
        resolve_output_folder(spark, output_dir), features_df, feature_sets.ENTROPY
    )


def classify_quantile_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify on quantile features with one regularized model (70/30 split) and a tuned margin."""
    return _fit_with_holdout(
        resolve_output_folder(spark, output_dir),
        build_all_features(spark, data_dir, feature_sets.QUANTILE),
        feature_sets.QUANTILE,
        learner=presets.HOLDOUT_PENALISED,
        fraction=0.3,
        alphas=presets.PENALISED_MARGINS,
    )


def classify_stacked_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stack three learners on cached features and predict with a tuned confidence cascade."""
    output = resolve_output_folder(spark, output_dir)
    vessels = build_learning_table(
        _load_standardized_features(output, data_dir), CACHE.columns, with_ordered_folds
    )
    scores = cross_validate(vessels, presets.STACKED_LEARNERS).scores
    stacked = materialize(ensembles.stack_model_scores(scores, METADATA_COLUMNS))
    model_columns = ensembles.stacked_columns_by_model()

    trials = ensembles.search_cascade(
        filter_labelled(stacked), model_columns, presets.CASCADE_CONFIDENCES
    )
    alpha = F.lit(reporting.report_alphas(output, trials))
    predictions = stacked.select(
        *METADATA_COLUMNS,
        F.array(*ensembles.stacked_column_names()).alias("stacked"),
        alpha.alias("alpha"),
        gear_name(rules.cascade(model_columns, alpha)).alias("pred"),
    )
    return _publish_results(output, predictions)


def classify_fold_vote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 20 fold models on cached features and classify unlabelled vessels by majority vote."""
    output = resolve_output_folder(spark, output_dir)
    vessels = build_learning_table(
        _load_standardized_features(output, data_dir), CACHE.columns, _TWENTY_FOLDS
    )
    scores = cross_validate(vessels, [presets.DEEP]).scores
    vote_counts = ensembles.count_votes(
        scores, METADATA_COLUMNS, rules.argmax(class_columns())
    )
    return _publish_results(
        output, materialize(ensembles.decode_predictions(vote_counts))
    )


def classify_weighted_blend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend three learners with tuned weights in each of 20 folds, then take a majority vote.

    Each fold's weights are tuned on its own held-out vessels, so metrics on the labelled rows are
    slightly optimistic.
    """
    output = resolve_output_folder(spark, output_dir)
    vessels = build_learning_table(
        _load_standardized_features(output, data_dir), CACHE.columns, _TWENTY_FOLDS
    )
    scores = cross_validate(vessels, presets.BLENDED_LEARNERS).scores
    stacked = materialize(
        ensembles.stack_model_scores(scores, [*METADATA_COLUMNS, "fit_fold"])
    )
    model_columns = ensembles.stacked_columns_by_model()

    trials = materialize(
        ensembles.search_blend(filter_labelled(stacked), model_columns)
    )
    write_report(output, "blend", ensembles.summarize_blend(trials))
    oof_columns = {
        name: F.col(name) for name in class_column_names("w", len(model_columns))
    }
    oof_columns["stacked"] = F.array(*ensembles.stacked_column_names())
    fold_votes = (
        ensembles.with_best_weights(stacked, trials, "fit_fold")
        .withColumn("vote", ensembles.predict_blended_class(model_columns))
        .withColumns(
            {
                name: F.when(F.col("label").isNotNull(), oof_columns[name])
                for name in oof_columns
            }
        )
    )
    vote_counts = ensembles.count_votes(
        fold_votes, [*METADATA_COLUMNS, *oof_columns], F.col("vote")
    )
    predictions = ensembles.decode_predictions(vote_counts)
    predictions = predictions.select(
        *METADATA_COLUMNS, *class_column_names("votes"), *oof_columns, "pred"
    )
    return _publish_results(output, materialize(predictions))


def classify_from_track_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from delivered CSV files to predictions, using each vessel's latest file.

    Points, features and models are checkpointed in turn. A rerun with the same ``output_dir`` and
    deliveries resumes after the last completed stage.
    """
    output = resolve_output_folder(spark, output_dir)
    points = point_tables_from_deliveries(spark, data_dir, output.uri)
    fingerprint = fingerprint_tables(spark, output.uri, *POINT_TABLES.values())
    features_df = (output / "vessel_features").resume_table(
        fingerprint,
        lambda: compute_vessel_features(points, BASIC, extras={"n_points": "count(*)"}),
    )
    vessels = build_learning_table(features_df, BASIC.columns, with_stratified_folds)
    fitted = (output / "models").resume_table(
        fingerprint, lambda: fit_folds(vessels, [presets.STOPPED_ON_F1])
    )
    scores = score_boosted(ensure_min_partitions(vessels), fitted)
    predictions = materialize(
        aggregate_predictions(scores, [*VESSEL_KEY, "n_points", "label", "fold"])
    )
    return _publish_results(output, predictions)


def classify_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_csv: str | None = None,
    test_csv: str | None = None,
) -> DataFrame:
    """Classify vessels from two consolidated CSV files with basic features and 5-fold boosted trees.

    The files default to ``train.csv`` and ``test.csv`` in the data folder, and use the schema
    written by ``consolidated_points_csv``. Each is read in parallel splits, and malformed
    records are quarantined under ``train_records`` or ``test_records``.
    """
    output = resolve_output_folder(spark, output_dir)
    data_folder = Location(spark, str(data_dir))
    paths = {"train": train_csv, "test": test_csv}

    def load_source(source: str) -> DataFrame:
        path = paths[source] or (data_folder / f"{source}.csv").uri
        return load_points_csv(
            output / f"{source}_records", path, labelled=source == "train"
        )

    points_by_source = dict(zip(paths, run_concurrently(spark, load_source, paths)))
    features_df = compute_vessel_features(
        union_sources(points_by_source), BASIC, extras={"n_points": "count(*)"}
    )
    vessels = build_learning_table(
        materialize(features_df), BASIC.columns, with_stratified_folds
    )
    fitted, scores = cross_validate(vessels, [presets.STOPPED_ON_F1])
    reporting.report_importances(output, fitted, BASIC.columns)
    return _publish_results(
        output,
        materialize(
            aggregate_predictions(scores, [*VESSEL_KEY, "n_points", "label", "fold"])
        ),
    )


def classify_from_ranking_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 1.0,
    ranking: str | None = None,
) -> DataFrame:
    """Run the spectral holdout job on the features scoring above ``threshold`` in a ranking file.

    If ``ranking`` is omitted, an initial run on all features writes one, in percent, to the
    ``all_features`` subfolder. Every row lists the selected features in ``kept``. The result is
    empty if no feature is selected.
    """
    output = resolve_output_folder(spark, output_dir)
    runs = {}
    features_df = build_all_features(spark, data_dir, SPECTRAL)
    if ranking is None:
        runs["all_features"] = _fit_with_holdout(
            output / "all_features", features_df, SPECTRAL
        )
        ranking = report_file(output / "all_features", reporting.IMPORTANCE_REPORT).uri
    importances = stored_importances(output, data_dir, threshold, ranking)
    selected_features = sorted(importances, key=lambda name: (-importances[name], name))

    predictions = spark.createDataFrame([], _HOLDOUT_SCHEMA)
    if selected_features:
        selected_df = features_df.select(*VESSEL_KEY, "label", *selected_features)
        predictions = runs["kept_features"] = _fit_with_holdout(
            output, selected_df, SPECTRAL.narrowed(selected_features)
        )
    if runs:
        holdout_by_run = {
            run: df.filter("held_out").drop("source") for run, df in runs.items()
        }
        holdout_predictions = union_sources(holdout_by_run).withColumn(
            "pred_class", gear_label(F.col("pred"))
        )
        f1_df = f1_scores(
            holdout_predictions.withColumnRenamed("source", "run"), ["run"]
        )
        write_report(output, "macro_f1", f1_df.orderBy("run"))
    return predictions.select(
        "*",
        F.lit(selected_features).cast("array<string>").alias("kept"),
        F.lit([importances[name] for name in selected_features])
        .cast("array<double>")
        .alias("kept_scores"),
    )


def classify_with_label_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    node_classes: int = 16,
) -> DataFrame:
    """Classify on basic features with 5-fold boosted trees, inferring gear classes from the data.

    Gear names are indexed in the ``label_dictionary`` table, and ``probs`` follows its order. Each
    tree node handles at most ``node_classes`` classes. Spark writes each class's F1 and share of
    predictions to ``reports/class_f1`` and ``reports/class_shares``.
    """
    output = resolve_output_folder(spark, output_dir)
    points = read_points(spark, data_dir)
    features_df = materialize(
        compute_track_features(points, BASIC, VESSEL_KEY, first_values(["type"]))
    )
    dictionary = (output / "label_dictionary").write_table(
        labels.label_dictionary(features_df)
    )
    n_classes = dictionary.count()
    encoded = labels.encode(features_df, dictionary).drop("type")
    vessels = build_learning_table(encoded, BASIC.columns, with_stratified_folds)

    learner = replace(presets.STOPPED_ON_F1, node_classes=node_classes)
    scorer = Scorer(fit_folds(vessels, [learner], n_classes), n_classes)
    mean_probs = ensembles.average_probability_arrays(
        scorer.score_as_lists(ensure_min_partitions(vessels)), METADATA_COLUMNS
    )
    argmax_expr = "int(array_position(probs, array_max(probs)) - 1) AS label"
    decoded = labels.decode(
        mean_probs.selectExpr("struct(*) AS vessel", argmax_expr), dictionary
    )
    predictions = materialize(
        decoded.selectExpr("vessel.*", "label AS pred_label", "type AS pred")
    )

    scoped_predictions = explode_scopes(
        filter_labelled(predictions).withColumnRenamed("pred_label", "pred_class")
    )
    class_metrics = materialize(
        metrics.class_scores(
            metrics.compute_confusion_counts(scoped_predictions, ["scope"]), ["scope"]
        )
    )
    f1_df = class_metrics.groupBy("scope").agg(
        *as_columns(metrics.CLASS_SUMMARY_AGGREGATES)
    )
    write_report(output, "macro_f1", f1_df.orderBy("scope"))
    write_large_report(output, "class_f1", class_metrics)
    test_predictions = predictions.filter("source = 'test'")
    write_large_report(
        output, "class_shares", metrics.class_name_distribution(test_predictions)
    )
    write_predictions(test_predictions, timestamped_path(output, "predictions"))
    return predictions


def classify_with_tuned_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trials: int = 100,
) -> DataFrame:
    """Tune boosted-tree hyperparameters for accuracy and score all vessels with the best ones.

    Runs the same trials as ``sampled_parameter_search`` and adds the best trial to every row.
    Completed trials and blocks of boosting rounds are checkpointed in ``ledger``. A rerun with the
    same ``output_dir`` and points skips them and gives the same result as an uninterrupted run.
    """
    output = resolve_output_folder(spark, output_dir)
    ledger = open_job_ledger(output, data_dir, "tuned_settings", *POINT_TABLES.values())
    vessels = ledger.table(
        "vessels", lambda: build_standardized_folds(build_all_features(spark, data_dir))
    )
    trials = sampled_search(
        vessels, presets.SHALLOW, SEARCH_SPACE, n_trials, ledger=ledger
    )
    best_trial_df = (output / "trials").write_table(trials).filter("is_best")
    summary_df = best_trial_df.selectExpr(
        "trial AS best_trial", *SEARCH_SPACE, "accuracy AS cv_accuracy"
    )
    [best_trial] = write_report(output, "winning_settings", summary_df)

    learner = replace(
        presets.SHALLOW, **{name: best_trial[name] for name in SEARCH_SPACE}
    )
    predictions = aggregate_predictions(
        cross_validate(vessels, [learner], ledger).scores
    )
    trial_columns = {name: F.lit(value) for name, value in best_trial.asDict().items()}
    return _publish_results(output, materialize(predictions.withColumns(trial_columns)))


def _load_standardized_features(output: Location, data_dir: str) -> DataFrame:
    return standardize(cached_features(output, data_dir), CACHE.columns)


def _cross_validate_and_average(
    output: Location,
    features_df: DataFrame,
    features: FeatureSet,
    learner: BoostingParams,
    n_folds: int,
) -> DataFrame:
    """Cross-validate one learner, report feature importances, and average the fold predictions."""
    assign_folds = partial(with_stratified_folds, n_folds=n_folds)
    vessels = build_learning_table(features_df, features.columns, assign_folds)
    fitted, scores = cross_validate(vessels, [learner])
    reporting.report_importances(output, fitted, features.columns)
    scores = scores.withColumn(
        "best_round", F.expr("if(fold IS NULL, NULL, best_round)")
    )
    predictions = aggregate_predictions(scores, [*METADATA_COLUMNS, "best_round"])
    return materialize(
        predictions.select(
            *METADATA_COLUMNS, *class_column_names(), "best_round", "pred"
        )
    )


def _predict_from_probabilities(output: Location, predictions: DataFrame) -> DataFrame:
    mean_probs = predictions.drop("best_round", "pred")
    return _tune_margin_and_predict(
        output, mean_probs, "p", "label IS NOT NULL", presets.PROBABILITY_MARGINS
    )


def _tune_margin_and_predict(
    output: Location,
    scores: DataFrame,
    prefix: str,
    tuning_filter: str,
    alphas: Sequence[float],
) -> DataFrame:
    """Tune the margin threshold on rows matching ``tuning_filter``, then apply it to all rows."""
    ranked = ensembles.with_top_two(scores, class_columns(prefix))
    best_alpha = reporting.report_alphas(
        output, ensembles.search_margin(ranked.filter(tuning_filter), alphas)
    )
    alpha = F.lit(alphas[0] if best_alpha is None else best_alpha)
    predictions = ensembles.decode_predictions(
        ensembles.apply_margin_rule(ranked, alpha)
    )
    return predictions.select(*scores.columns, alpha.alias("alpha"), "pred")


def _fit_with_holdout(
    output: Location,
    features_df: DataFrame,
    features: FeatureSet,
    learner: BoostingParams = presets.HOLDOUT,
    fraction: float = 0.2,
    alphas: Sequence[float] = presets.SQUASHED_MARGINS,
) -> DataFrame:
    """Fit one model and score all vessels. Margin tuning and metrics use only the holdout set."""
    vessels = build_learning_table(
        features_df, features.columns, partial(with_holdout, fraction=fraction)
    )
    fitted = fit_holdout(vessels, learner)
    reporting.report_importances(output, fitted, features.columns)

    scores = materialize(score_boosted(ensure_min_partitions(vessels), fitted))
    write_report(
        output, "class_auc", exact_auc(scores.filter("held_out")).orderBy("class_id")
    )
    sigmoid_columns = [
        rules.sigmoid(raw_score).alias(name)
        for raw_score, name in zip(class_columns("z"), class_column_names("s"))
    ]
    scores = scores.select(*VESSEL_KEY, "label", "held_out", *sigmoid_columns)
    predictions = _tune_margin_and_predict(output, scores, "s", "held_out", alphas)
    reporting.publish_test_predictions(output, predictions)
    return predictions


def _publish_results(output: Location, predictions: DataFrame) -> DataFrame:
    reporting.report_f1(output, predictions)
    reporting.publish_test_predictions(output, predictions)
    return predictions
