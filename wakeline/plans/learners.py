"""Jobs that evaluate individual learners, and jobs that save and apply models.

The ``fit_*`` and ``bagged_*`` jobs share the standardized basic features and five folds in ID
order, so their probabilities can be stacked. Labelled vessels are scored out of fold, and
unlabelled vessels by averaging the fold models' predictions.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.gear import gear_name
from wakeline.functions.scores import (
    TIE_TOLERANCE,
    argmax,
    class_columns,
    class_column_names,
)
from wakeline.learning import base_learners, neighbour_votes, presets
from wakeline.learning.base_learners import FittedLearner, Learner
from wakeline.learning.classifier import GearClassifier
from wakeline.learning.logistic import logistic_fold_scores
from wakeline.learning.naive_bayes import naive_bayes_fold_scores
from wakeline.learning.validation import (
    METADATA_COLUMNS,
    assemble_features,
    cross_validate,
    aggregate_predictions,
    fit_holdout,
    filter_labelled,
    build_learning_table,
    split_counts,
    split_vessels,
)
from wakeline.operators import ensembles
from wakeline.operators.cell_index import LEAF_ROWS
from wakeline.operators.feature_sets import BASIC, CACHE, get_feature_set
from wakeline.operators.features import compute_track_features
from wakeline.operators.neighbours import EXACT_LEAF_ROWS, NeighbourIndex
from wakeline.operators.recall import calibrate_probes
from wakeline.operators.reports import VESSEL_KEY
from wakeline.operators.scaling import fit_scaler_on_train
from wakeline.operators.splits import (
    with_holdout,
    with_ordered_folds,
    with_stratified_folds,
)
from wakeline.plans import reporting
from wakeline.plans.evaluate import stack_scores
from wakeline.plans.features import cached_features
from wakeline.plans.inputs import (
    build_all_features,
    load_or_fit_classifier,
    build_standardized_folds,
)
from wakeline.sources.outputs import resolve_output_folder, write_report
from wakeline.sources.tables import select_table_columns, read_points, read_table
from wakeline.storage import Location
from wakeline.workspace import ensure_min_partitions, materialize

# Fraction of the true nearest neighbours that the approximate search should find.
TARGET_RECALL = 0.95

# Naive Bayes probabilities within this tolerance are treated as tied.
POSTERIOR_TIE_TOLERANCE = 1e-6


def _predict_out_of_fold(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    return aggregate_predictions(
        base_learners.fold_scores(
            learner, build_standardized_folds(build_all_features(spark, data_dir))
        )
    )


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vessels with a single decision tree per fold."""
    return _predict_out_of_fold(spark, data_dir, base_learners.decision_tree())


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vessels with a random forest per fold."""
    return _predict_out_of_fold(spark, data_dir, base_learners.random_forest())


def bagged_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vessels with ten decision trees per fold, each fitted on a bootstrap sample."""
    return _predict_out_of_fold(spark, data_dir, base_learners.bagged_trees())


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vessels with L2-regularized multinomial logistic regression per fold."""
    return aggregate_predictions(
        logistic_fold_scores(
            build_standardized_folds(build_all_features(spark, data_dir))
        )
    )


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vessels with one-vs-rest MLlib gradient-boosted trees per fold."""
    return _predict_out_of_fold(
        spark, data_dir, base_learners.one_against_rest_boosting()
    )


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vessels with Gaussian naive Bayes per fold."""
    scores = naive_bayes_fold_scores(
        build_standardized_folds(build_all_features(spark, data_dir))
    )
    return aggregate_predictions(scores, tolerance=POSTERIOR_TIE_TOLERANCE)


def bagged_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vessels with ten k-NN classifiers (k=5) per fold, each on a bootstrap sample."""
    vessels = build_standardized_folds(build_all_features(spark, data_dir))
    return aggregate_predictions(
        neighbour_votes.bagged_neighbour_fold_scores(vessels), decimals=12
    )


def fit_class_weighted_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vessels with boosted trees whose loss upweights the minority gillnet class."""
    vessels = build_standardized_folds(build_all_features(spark, data_dir))
    predictions = aggregate_predictions(
        cross_validate(vessels, [presets.WEIGHTED_LEAFWISE]).scores
    )
    weight = F.get(F.lit(list(presets.CLASS_WEIGHTS)), F.col("label")).alias("weight")
    return predictions.select(*METADATA_COLUMNS, weight, *class_column_names(), "pred")


def _build_index_and_queries(
    spark: SparkSession, data_dir: str, leaf_rows: int
) -> tuple[NeighbourIndex, DataFrame]:
    """Standardize features, then return an index of labelled vessels and the unlabelled queries."""
    feature_table = build_all_features(spark, data_dir)
    scaled = fit_scaler_on_train(feature_table, BASIC.columns).transform_list(
        F.col("features"), BASIC.columns
    )
    vessels = assemble_features(feature_table, BASIC.columns).withColumn(
        "features", scaled
    )
    unlabelled = vessels.filter("source = 'test'").select("ship", "features")
    return neighbour_votes.build_labelled_index(vessels, leaf_rows), unlabelled


def nearest_neighbour_vote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each unlabelled vessel by an exact k-NN vote (k=5) over the labelled vessels.

    The ``neighbour_search`` report gives the fractions of all vessel pairs for which the search
    computed a lower bound and a distance, respectively.
    """
    index, queries = _build_index_and_queries(spark, data_dir, EXACT_LEAF_ROWS)
    votes = materialize(neighbour_votes.neighbour_vote(index.exact(queries)))
    n_pairs = F.count("*") * float(index.n_candidates)
    search_stats = votes.agg(
        F.count("*").alias("n_queries"),
        F.lit(index.n_candidates).alias("n_candidates"),
        F.try_divide(F.lit(index.n_bounds.value), n_pairs).alias("bound_share"),
        F.try_divide(F.lit(index.n_distances.value), n_pairs).alias("distance_share"),
    )
    write_report(
        resolve_output_folder(spark, output_dir), "neighbour_search", search_stats
    )
    return ensembles.decode_predictions(votes)


def neighbour_recall_curve(
    spark: SparkSession, data_dir: str, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return the recall of the approximate search by number of leaves probed.

    ``is_chosen`` marks the smallest probe count that reliably reaches ``recall`` on this dataset.
    """
    return calibrate_probes(
        *_build_index_and_queries(spark, data_dir, LEAF_ROWS), recall
    )


def approx_nearest_vessels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find five approximate nearest labelled neighbours for each unlabelled vessel.

    Only the most promising cells are probed, with the probe count calibrated to reach ``recall``
    on this dataset. The ``neighbour_recall_curve`` used is reported as ``neighbour_recall``.
    """
    index, queries = _build_index_and_queries(spark, data_dir, LEAF_ROWS)
    curve = calibrate_probes(index, queries, recall).orderBy("probes")
    trials = write_report(
        resolve_output_folder(spark, output_dir), "neighbour_recall", curve
    )
    neighbours = index.approximate(
        queries, next((row.probes for row in trials if row.is_chosen), 1)
    )
    return neighbours.select("ship", "rank", "neighbour", "label", "distance")


def store_fold_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_set: str = "spectral",
) -> DataFrame:
    """Cross-validate three boosted learners and write the input tables for evaluation.

    The evaluation and submission jobs can use ``output_dir`` as their ``data_dir`` to try decision
    rules and blends without refitting. Importances are split counts, and raw scores come from
    model 0. Returns the scores from all models and folds.
    """
    output = resolve_output_folder(spark, output_dir)
    features = get_feature_set(feature_set)
    feature_table = build_all_features(spark, data_dir, features)
    vessels = build_learning_table(
        feature_table, features.columns, with_stratified_folds
    )
    fitted, scores = cross_validate(vessels, presets.STACKED_LEARNERS)
    array_columns = {
        "probs": F.array(*class_column_names("p")),
        "scores": F.array(*class_column_names("z")),
    }
    scores = materialize(
        scores.withColumns({**array_columns, "fold": F.col("fit_fold")})
    )
    tables = {
        "scored_vessels": filter_labelled(vessels),
        "oof_scores": filter_labelled(scores),
        "raw_scores": filter_labelled(scores).filter("model = 0"),
        "test_scores": scores.filter("source = 'test'"),
        "fold_importances": split_counts(fitted, features.columns),
    }
    for name, df in tables.items():
        (output / name).write_table(select_table_columns(df, name))
    return scores.select(*VESSEL_KEY, "label", "model", "fold", *class_column_names())


def stacked_meta_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit a random forest meta-learner on three models' stored probabilities and write predictions.

    Labelled rows are scored in-sample, so they do not measure model quality. The forest is saved
    as ``meta_forest``; pass that folder as ``model_dir`` to skip fitting.
    """
    feature_names = ensembles.stacked_column_names()
    stacked = assemble_features(
        stack_scores(spark, data_dir).filter("complete").drop("complete"), feature_names
    )
    labels = read_table(spark, data_dir, "scored_vessels").select("ship", "label")
    train = ensembles.join_ground_truth(stacked.filter("source = 'train'"), labels)
    vessels = train.unionByName(
        stacked.filter("source = 'test'"), allowMissingColumns=True
    )
    vessels = materialize(vessels.select(*VESSEL_KEY, "label", "features"))

    output = resolve_output_folder(spark, output_dir)
    if model_dir is None:
        forest = base_learners.fit_learner(
            base_learners.random_forest(), filter_labelled(vessels)
        )
        forest.save(output / "meta_forest")
    else:
        forest = FittedLearner.load(Location(spark, str(model_dir)))
    pred = gear_name(argmax(class_columns()))
    predictions = materialize(forest.score(vessels).withColumn("pred", pred))
    reporting.publish_test_predictions(output, predictions)
    return predictions


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a classifier on an 80/20 split, save it as ``model``, and score with the reloaded copy.

    The reloaded model recomputes features from the raw points using the saved feature list.
    ``same_as_fitted`` flags whether each vessel's probabilities match the original model's.
    """
    output = resolve_output_folder(spark, output_dir)
    vessels = build_learning_table(
        build_all_features(spark, data_dir), BASIC.columns, with_holdout
    )
    classifier = GearClassifier(fit_holdout(vessels, presets.HOLDOUT_EARLY_STOP), BASIC)
    return _save_reload_and_score(output, data_dir, classifier, vessels)


def classify_with_saved_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``score_with_saved_model``, but for a random forest saved with its feature scaler."""
    output = resolve_output_folder(spark, output_dir)
    feature_table = build_all_features(spark, data_dir)
    preprocessor = GearClassifier(
        None, BASIC, scaler=fit_scaler_on_train(feature_table, BASIC.columns)
    )
    vessels = split_vessels(preprocessor.prepare(feature_table), with_holdout)
    forest = base_learners.fit_learner(
        base_learners.random_forest(), vessels.filter("NOT held_out")
    )
    return _save_reload_and_score(
        output, data_dir, replace(preprocessor, final=forest), vessels
    )


def classify_with_saved_stack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a stacking ensemble, save it as ``model``, and score with the reloaded copy.

    Three boosted base learners are fitted on five folds of the standardized cached features. A
    random forest meta-learner is fitted on their out-of-fold probabilities (``stacked``), so
    labelled rows are scored in-sample and do not measure model quality. The reloaded ensemble
    scores from the raw points; ``same_as_fitted`` flags whether its output matches the original's.
    """
    output = resolve_output_folder(spark, output_dir)
    feature_table = cached_features(output, data_dir)
    preprocessor = GearClassifier(
        None, CACHE, scaler=fit_scaler_on_train(feature_table, CACHE.columns)
    )
    vessels = split_vessels(preprocessor.prepare(feature_table), with_ordered_folds)
    stack = preprocessor.with_stack(
        vessels, presets.STACKED_LEARNERS, base_learners.random_forest()
    )
    return _save_reload_and_score(output, data_dir, stack, vessels)


def _save_reload_and_score(
    output: Location, data_dir: str, classifier: GearClassifier, vessels: DataFrame
) -> DataFrame:
    """Save and reload a classifier, then rescore ``vessels`` from their raw points."""
    classifier.save(output / "model")
    reloaded = GearClassifier.load(output / "model")
    metadata = vessels.drop("features")
    feature_table = compute_track_features(
        read_points(output.spark, data_dir), reloaded.features, VESSEL_KEY
    )
    reloaded_scores = reloaded.score(
        ensure_min_partitions(
            materialize(
                metadata.join(reloaded.prepare(feature_table), list(VESSEL_KEY))
            )
        )
    )

    stacked_columns = ["stacked"] if "stacked" in reloaded_scores.columns else []
    probabilities = F.concat(F.array(*class_column_names()), *stacked_columns)
    original_scores = classifier.score(ensure_min_partitions(vessels)).select(
        *VESSEL_KEY, probabilities.alias("before")
    )
    max_abs_diff = F.array_max(
        F.zip_with(
            probabilities, "before", lambda actual, expected: F.abs(actual - expected)
        )
    )
    compared = reloaded_scores.join(original_scores, list(VESSEL_KEY)).withColumn(
        "same_as_fitted", max_abs_diff <= TIE_TOLERANCE
    )
    predictions = materialize(compared.drop("before"))
    reporting.publish_test_predictions(output, predictions)
    return predictions


def apply_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify the tracks in ``test_points`` using only the model saved in ``model_dir``.

    The model may be boosted trees, a forest or a stacking ensemble, and is not refitted. It
    defaults to ``model`` in the output folder, which the first run fits on ``train_points``.
    """
    output = resolve_output_folder(spark, output_dir)
    if model_dir is None:
        classifier = load_or_fit_classifier(output / "model", data_dir)
    else:
        classifier = GearClassifier.load(Location(spark, str(model_dir)))
    predictions = materialize(
        classifier.classify(read_table(spark, data_dir, "test_points"))
    )
    reporting.publish(output, predictions)
    return predictions
