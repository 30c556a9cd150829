"""The table of fitted models, with one row per fit, and helpers to truncate and inspect trees."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.formulas import string_array_literal
from wakeline.learning.boosting.forests import (
    FOREST_TYPE,
    NODE_FIELDS,
    NODE_LIST_FIELDS,
    Forest,
    take_trees,
    from_stored,
    to_node_rows,
)
from wakeline.learning.boosting.progress import CURVES

FITTED_SCHEMA = pa.schema(
    {
        "model": pa.int32(),
        "fold": pa.int32(),
        "n_train": pa.int64(),
        "n_valid": pa.int64(),
        "best_round": pa.int32(),
        **dict.fromkeys((*CURVES, "gains", "covers"), pa.list_(pa.float64())),
        "n_splits": pa.list_(pa.int64()),
        "forest": FOREST_TYPE,
    }
)


def build_fitted_row(metadata: dict, forest: Forest, n_features: int) -> pa.RecordBatch:
    """Build a ``FITTED_SCHEMA`` row. ``metadata`` holds the columns not derived from the forest."""
    is_split = forest["gain"] > 0
    split_features = forest["feature"][is_split]
    row = metadata | {
        "gains": np.bincount(
            split_features, forest["gain"][is_split], n_features
        ).astype(float),
        "covers": np.bincount(
            split_features, forest["cover"][is_split], n_features
        ).astype(float),
        "n_splits": np.bincount(split_features, minlength=n_features),
        "forest": forest | {name: forest[name].ravel() for name in NODE_LIST_FIELDS},
    }
    return pa.RecordBatch.from_pylist([row], FITTED_SCHEMA)


def truncate_to_round(fitted_df: DataFrame, last_round: Column) -> DataFrame:
    """Drop each fit's trees after ``last_round`` and set ``best_round`` to that round.

    A fit is unchanged if it has at most ``last_round`` rounds or if ``last_round`` is null.
    """

    def truncate_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fit, stored_forest in zip(
                batch.drop_columns("forest").to_pylist(), batch["forest"]
            ):
                forest = from_stored(stored_forest)
                truncated = take_trees(
                    forest, len(forest["roots"]) // fit["best_round"] * fit["last"]
                )
                yield build_fitted_row(
                    fit | {"best_round": fit["last"]}, truncated, len(fit["gains"])
                )

    capped_round = F.least(last_round, F.col("best_round"))
    return fitted_df.withColumn("last", capped_round).mapInArrow(
        truncate_forests, fitted_df.schema
    )


def list_nodes(fitted_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return one row per ``model``, ``fold``, ``boost_round``, ``tree`` in that round and ``node``.

    Node n routes vessels whose ``feature`` is missing or at most ``threshold`` to node 2n and the
    rest to 2n + 1, reducing the loss by ``gain``. These three columns are null for leaves, which
    instead hold the ``scores`` added to their tree's classes, or to their listed ``classes``.
    Over the ``n_vessels`` training vessels that reach a node, ``cover`` sums the Hessian and
    ``residual`` sums the one-hot label minus the probability (the maximum if there are several
    classes).
    """

    def explode_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fit, stored_forest in zip(batch["fit"], batch["forest"]):
                nodes = to_node_rows(0, from_stored(stored_forest))
                yield nodes.set_column(0, "fit", pa.repeat(fit, len(nodes)))

    trees_per_round_expr = "size(forest.roots) div best_round AS per_round"
    forests_df = fitted_df.selectExpr(
        f"struct(model, fold, {trees_per_round_expr}) AS fit", "forest"
    )
    node_exprs = [f"forest.{name}[0] AS {name}" for name in NODE_FIELDS]
    node_exprs += [f"forest.{name}" for name in NODE_LIST_FIELDS]
    nodes_df = forests_df.mapInArrow(
        explode_nodes, forests_df.selectExpr("fit", *node_exprs).schema
    )
    split_columns = {"feature": string_array_literal(feature_names)[F.col("feature")]}
    split_columns |= {name: F.col(name) for name in ("threshold", "gain")}
    return nodes_df.select(
        "fit.model",
        "fit.fold",
        F.expr("int(tree div fit.per_round + 1) AS boost_round"),
        F.expr("int(tree % fit.per_round) AS tree"),
        "node",
        *(
            F.when(F.col("gain") > 0, value).alias(name)
            for name, value in split_columns.items()
        ),
        *(F.expr(f"if(gain > 0, NULL, {name}) AS {name}") for name in NODE_LIST_FIELDS),
        "n_vessels",
        "residual",
        "cover",
    )
