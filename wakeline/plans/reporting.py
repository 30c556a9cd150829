"""Reports and output files written by classification jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.gear import gear_label
from wakeline.learning.validation import feature_importances, filter_labelled
from wakeline.operators.importances import rank_features
from wakeline.operators.metrics import (
    f1_scores,
    predicted_class_distribution,
    explode_scopes,
)
from wakeline.sources.outputs import timestamped_path, write_predictions, write_report
from wakeline.storage import Location

IMPORTANCE_REPORT = "feature_importance"


def publish(output: Location, predictions: DataFrame, per: str | None = None) -> None:
    """Write materialized ``predictions`` to a file and report their class distribution."""
    group_columns = [per] if per else []
    write_predictions(predictions, timestamped_path(output, "predictions"), per)
    write_report(
        output,
        "class_shares",
        predicted_class_distribution(predictions, group_columns).orderBy(
            *group_columns, "pred"
        ),
    )


def publish_test_predictions(output: Location, predictions: DataFrame) -> None:
    """Publish the predictions whose ``source`` is ``test``."""
    publish(output, predictions.filter("source = 'test'"))


def report_f1(output: Location, predictions: DataFrame) -> None:
    """Report the labelled vessels' F1 scores, per fold and overall."""
    labelled = filter_labelled(predictions).withColumn(
        "pred_class", gear_label(F.col("pred"))
    )
    write_report(
        output,
        "macro_f1",
        f1_scores(explode_scopes(labelled), ["scope"]).orderBy("scope"),
    )


def report_importances(
    output: Location, fitted: DataFrame, feature_names: Sequence[str]
) -> None:
    """Report percentage feature importances averaged across fits, in descending order."""
    ranking = rank_features(feature_importances(fitted, feature_names)).orderBy("rank")
    write_report(
        output, IMPORTANCE_REPORT, ranking.selectExpr("name", "100 * score AS score")
    )


def report_alphas(output: Location, trials: DataFrame) -> float | None:
    """Report the ``alpha`` search and return the best value, or ``None`` if it had no vessels."""
    rows = write_report(output, "alpha_search", trials.orderBy("step"))
    return next((row.alpha for row in rows if row.is_best), None)
