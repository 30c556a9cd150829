"""Jobs that evaluate stored model scores and importances, and tune decision rules on them.

Score rows are deduplicated, and those without one finite value per class are dropped. Metrics
cover only vessels with a ground-truth label.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.gear import gear_name
from wakeline.functions.scores import argmax, class_columns, class_column_names, sigmoid
from wakeline.learning import presets
from wakeline.operators import ensembles, importances, metrics
from wakeline.plans.inputs import read_valid_scores
from wakeline.sources.csv_files import read_rankings, write_rankings
from wakeline.sources.outputs import resolve_output_folder
from wakeline.sources.tables import union_sources, read_table


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ground_truth = read_table(spark, data_dir, "scored_vessels")
    return ensembles.join_ground_truth(
        read_valid_scores(spark, data_dir, "oof_scores"), ground_truth
    )


def _load_labelled_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    stacked = ensembles.stack_model_scores(
        read_valid_scores(spark, data_dir, "oof_scores"), ["ship"]
    )
    ground_truth = read_table(spark, data_dir, "scored_vessels")
    return ensembles.join_ground_truth(stacked.filter("complete"), ground_truth)


def macro_f1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class F1 and macro-F1, per fold and overall."""
    predictions = _load_labelled_scores(spark, data_dir).withColumn(
        "pred_class", argmax(class_columns())
    )
    return metrics.f1_scores(metrics.explode_scopes(predictions), ["model", "scope"])


def loss_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss and error rate, per fold and overall."""
    scores = _load_labelled_scores(spark, data_dir)
    return metrics.compute_losses(metrics.explode_scopes(scores), ["model", "scope"])


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each model and class."""
    return metrics.exact_auc(_load_labelled_scores(spark, data_dir), ["model"])


def approx_class_auc(
    spark: SparkSession, data_dir: str, max_error: float = 0.002
) -> DataFrame:
    """Approximate the one-vs-rest ROC AUC to within ``max_error`` in one pass over the scores."""
    return metrics.approximate_auc(
        _load_labelled_scores(spark, data_dir), ["model"], max_error
    )


def margin_decisions(
    spark: SparkSession, data_dir: str, alpha: float = 0.0003
) -> DataFrame:
    """Apply a sigmoid to raw class scores and predict with the margin rule.

    If the top two scores differ by less than ``alpha``, the lower class index is predicted.
    """
    raw_scores = ensembles.expand_valid_scores(
        read_table(spark, data_dir, "raw_scores"), "scores", "z"
    )
    sigmoid_scores = raw_scores.withColumns(
        dict(zip(class_column_names("s"), map(sigmoid, class_columns("z"))))
    )
    ranked = ensembles.with_top_two(
        sigmoid_scores, class_columns("s"), ranked_by=class_columns("z")
    )
    predictions = ensembles.apply_margin_rule(ranked, F.lit(alpha))
    return predictions.withColumn("pred", gear_name(F.col("pred_class"))).drop(
        *class_column_names("z")
    )


def tune_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's macro-F1 at ten margin thresholds and flag the best."""
    ranked = ensembles.with_top_two(
        _load_labelled_scores(spark, data_dir), class_columns()
    )
    return ensembles.search_margin(ranked, presets.PROBABILITY_MARGINS, ["model"])


def stack_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot three models' out-of-fold or fold-averaged probabilities into one row per vessel."""
    table_names = {"train": "oof_scores", "test": "test_scores"}
    stacked_by_source = {
        source: ensembles.stack_model_scores(
            read_valid_scores(spark, data_dir, name), ["ship"]
        )
        for source, name in table_names.items()
    }
    return union_sources(stacked_by_source)


def tune_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro-F1 for each confidence threshold (50% to 80%) above which only model 0 is used."""
    stacked = _load_labelled_stack(spark, data_dir)
    model_columns = ensembles.stacked_columns_by_model()
    trials = ensembles.search_cascade(
        stacked, model_columns, presets.CASCADE_CONFIDENCES
    )
    percent_expr = "int(round(alpha * 100)) AS alpha_percent"
    return trials.selectExpr(percent_expr, "n_trusted", "macro_f1", "is_best")


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold macro-F1 for all 66 three-model weightings (step 0.1) and flag the best."""
    return ensembles.search_blend(
        _load_labelled_stack(spark, data_dir), ensembles.stacked_columns_by_model()
    )


def blend_fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best blend with each individual model by mean F1 across folds."""
    return ensembles.summarize_blend(blend_weight_search(spark, data_dir))


def rank_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each model's features by mean importance, write the rankings to CSV and read them back."""
    ranked = importances.rank_features(read_table(spark, data_dir, "fold_importances"))
    with (
        resolve_output_folder(spark, output_dir) / "rankings"
    ).new_version() as version:
        write_rankings(ranked, version.uri)
    return read_rankings(spark, version.uri)


def compare_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot three models' feature importances into one column each, normalized to sum to 1."""
    return importances.importance_shares(
        read_table(spark, data_dir, "fold_importances")
    )
