"""Model explainability jobs for fitted trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.formulas import string_array_literal
from wakeline.learning import presets
from wakeline.learning.boosting.fitted import list_nodes
from wakeline.learning.validation import assemble_features, fit_on_all
from wakeline.operators.feature_sets import BASIC
from wakeline.operators.scaling import fill_missing
from wakeline.plans.inputs import build_train_features
from wakeline.sources.outputs import resolve_output_folder, write_report


def explain_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a tree per round and gear class on all labelled vessels, and list every split and leaf.

    Node n routes a vessel to node 2n if its ``feature`` (0 if missing) is at most ``threshold``,
    and to 2n + 1 otherwise. A leaf adds its ``value`` to the class's raw score. With class
    probability p and class indicator y, ``cover`` is the sum of p(1 - p) over a node's vessels and
    ``residual`` is the sum of y - p. A split's ``gain`` is twice its loss reduction.
    ``total_cover`` sums the cover of all splits on the same feature, and is used to rank features
    in ``reports/feature_cover.csv``.
    """
    features_df = fill_missing(build_train_features(spark, data_dir), BASIC.columns)
    fitted = fit_on_all(
        assemble_features(features_df, BASIC.columns), presets.DEEP_PER_CLASS
    )
    feature_cover_pairs = F.arrays_zip(string_array_literal(BASIC.columns), "covers")
    feature_covers = fitted.select(F.inline(feature_cover_pairs)).toDF(
        "feature", "total_cover"
    )
    ranking = feature_covers.orderBy(F.desc("total_cover"), "feature").toDF(
        "name", "score"
    )
    write_report(resolve_output_folder(spark, output_dir), "feature_cover", ranking)

    # Safe to broadcast: one row per feature, regardless of the number of vessels.
    nodes = list_nodes(fitted, BASIC.columns).join(
        F.broadcast(feature_covers), "feature", "left"
    )
    return nodes.selectExpr(
        "boost_round",
        "tree AS class_id",
        "node",
        "feature",
        "threshold",
        "2 * gain AS gain",
        "scores[0] AS value",
        "n_vessels",
        "residual",
        "cover",
        "total_cover",
    )
