"""Dimensionality reduction by chi-squared feature selection or PCA."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.formulas import as_columns, as_vector
from wakeline.operators.features import unpivot_features

# Below this explained variance ratio, a component's direction is floating-point noise.
NEGLIGIBLE_SHARE = 1e-9


def top_chi2_features(
    labelled: DataFrame, features: Sequence[str], top_k: int = 20
) -> DataFrame:
    """Return the ``top_k`` features ranked by chi-squared statistic against ``label``.

    Values are treated as non-negative quantities, not categories, and nulls count as 0.
    """
    class_aggs = {"observed": "ifnull(sum(value), 0D)", "vessels": "count(*)"}
    sums = (
        unpivot_features(labelled, features)
        .groupBy("name", "label")
        .agg(*as_columns(class_aggs))
    )
    # Sum the classes in label order so that identical features get identical scores.
    feature_aggs = {
        "classes": "sort_array(collect_list(struct(label, observed, vessels)))",
        "fleet": "sum(vessels)",
    }
    total = "aggregate(classes, 0D, (sum, c) -> sum + c.observed)"
    expected = "(total * (c.vessels / fleet))"
    term = f"if({expected} = 0, 0D, pow(c.observed - {expected}, 2) / {expected})"
    scored = (
        sums.groupBy("name")
        .agg(*as_columns(feature_aggs))
        .withColumn("total", F.expr(total))
        .selectExpr("name", f"aggregate(classes, 0D, (sum, c) -> sum + {term}) AS chi2")
    )
    ranked = scored.withColumn(
        "rank", F.expr("row_number() OVER (ORDER BY chi2 DESC, name)")
    )
    return ranked.filter(F.col("rank") <= top_k)


def project_on_components(vessels: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the PCA ``score`` and ``variance_share`` for each vessel and ``component``.

    PCA is fitted on the ``train`` vessels only, and the features must already be centred on them.
    Components are numbered from 1 in descending order of variance, and signed so that the loading
    with the largest magnitude is positive.
    """
    passthrough_cols = [column for column in vessels.columns if column not in features]
    df = vessels.select(*passthrough_cols, as_vector(features).alias("values"))
    df = df.withColumn("features", array_to_vector("values"))
    train = df.filter("source = 'train'")
    variance_ratios = signs = np.zeros(len(features))
    if not train.filter("exists(values, value -> value != 0)").isEmpty():
        model = PCA(k=len(features), inputCol="features", outputCol="projected").fit(
            train
        )
        loadings = model.pc.toArray()
        variance_ratios = model.explainedVariance.toArray()
        largest_loadings = loadings[
            np.abs(loadings).argmax(axis=0), np.arange(len(features))
        ]
        signs = np.sign(largest_loadings) * (variance_ratios >= NEGLIGIBLE_SHARE)
        df = model.transform(df).withColumn("values", vector_to_array("projected"))

    index = F.col("place")
    return df.select(
        *passthrough_cols, F.posexplode("values").alias("place", "value")
    ).select(
        *passthrough_cols,
        (index + 1).alias("component"),
        (F.col("value") * F.lit(signs)[index] + 0.0).alias("score"),
        F.lit(variance_ratios)[index].alias("variance_share"),
    )
