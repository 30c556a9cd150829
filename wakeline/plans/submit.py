"""Jobs that write prediction files from the fold models' stored scores for unlabelled vessels.

Each result is materialized before it is written, so the file contains exactly the returned rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import scores as rules
from wakeline.functions.gear import gear_name
from wakeline.functions.scores import TIE_TOLERANCE, class_columns
from wakeline.operators import ensembles
from wakeline.plans.evaluate import blend_weight_search, tune_cascade
from wakeline.plans.inputs import read_valid_scores
from wakeline.plans.reporting import publish
from wakeline.sources.csv_files import write_csv
from wakeline.sources.outputs import resolve_output_folder, timestamped_path
from wakeline.sources.tables import read_table
from wakeline.storage import Location
from wakeline.workspace import materialize


def average_fold_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each model, predict the class with the highest mean probability across folds."""
    scores = read_valid_scores(spark, data_dir, "test_scores")
    mean_scores = ensembles.average_scores(scores, ["model", "ship"])
    predictions = materialize(
        mean_scores.withColumn(
            "pred", gear_name(rules.argmax(class_columns(), TIE_TOLERANCE))
        )
    )
    publish(resolve_output_folder(spark, output_dir), predictions, per="model")
    return predictions


def majority_vote_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each model, predict the class by majority vote across folds."""
    scores = read_valid_scores(spark, data_dir, "test_scores")
    votes = ensembles.count_votes(
        scores, ["model", "ship"], rules.argmax(class_columns())
    )
    predictions = materialize(ensembles.decode_predictions(votes))
    publish(resolve_output_folder(spark, output_dir), predictions, per="model")
    return predictions


def cascade_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the confidence cascade on out-of-fold scores and apply it to the unlabelled vessels.

    Vessels missing scores from any of the three models are listed in ``left_out_<time>``.
    """
    best_trial = tune_cascade(spark, data_dir).filter("is_best").first()
    alpha_percent = F.lit(best_trial and best_trial.alpha_percent).cast("int")
    stacked = ensembles.stack_model_scores(
        read_valid_scores(spark, data_dir, "test_scores"), ["ship"]
    )
    model_columns = ensembles.stacked_columns_by_model()
    predictions = stacked.filter(F.col("complete") & alpha_percent.isNotNull()).select(
        "ship",
        alpha_percent.alias("alpha_percent"),
        rules.is_confident(model_columns[0], alpha_percent / 100, TIE_TOLERANCE).alias(
            "trusted"
        ),
        gear_name(
            rules.cascade(model_columns, alpha_percent / 100, TIE_TOLERANCE)
        ).alias("pred"),
    )
    return _publish_and_report_missing(
        resolve_output_folder(spark, output_dir), data_dir, predictions
    )


def blend_vote_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend each fold's three models using that fold's best weights, then vote across folds.

    Vessels with no prediction from any fold are listed in ``left_out_<time>``.
    """
    stacked = ensembles.stack_model_scores(
        read_valid_scores(spark, data_dir, "test_scores"), ["ship", "fold"]
    )
    trials = blend_weight_search(spark, data_dir)
    scores_with_weights = ensembles.with_best_weights(
        stacked.filter("complete"), trials
    )
    blended_class = ensembles.predict_blended_class(
        ensembles.stacked_columns_by_model()
    )
    votes = ensembles.count_votes(scores_with_weights, ["ship"], blended_class)
    output = resolve_output_folder(spark, output_dir)
    return _publish_and_report_missing(
        output, data_dir, ensembles.decode_predictions(votes)
    )


def _publish_and_report_missing(
    output: Location, data_dir: str, predictions: DataFrame
) -> DataFrame:
    predictions = materialize(predictions)
    publish(output, predictions)
    ships = read_table(output.spark, data_dir, "test_scores").select("ship").distinct()
    write_csv(
        ships.join(predictions, "ship", "left_anti"),
        timestamped_path(output, "left_out"),
    )
    return predictions
