"""Missing-value handling and scaling for feature tables.

A scaler is fitted with a single aggregation that yields a few statistics per feature. These are
inlined as literals in a projection, so applying the scaler needs no join.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.formulas import (
    as_columns,
    as_mapping,
    double_literal,
    finite_or_null,
    quoted,
    string_array_literal,
)
from wakeline.operators.features import unpivot_features


def fill_missing(
    df: DataFrame, features: Sequence[str], value: float = 0.0
) -> DataFrame:
    """Cast the features to double, replacing null and non-finite values with ``value``."""
    finite = {name: finite_or_null(f"double({quoted(name)})") for name in features}
    filled = {
        name: f"ifnull({expr}, {double_literal(value)})"
        for name, expr in finite.items()
    }
    return df.withColumns(as_mapping(filled))


def drop_incomplete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the features."""
    return df.dropna(subset=list(features))


def count_missing(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the vessel count and missing-value count for each feature ``name``."""
    aggregates = {"n_vessels": "count(*)", "n_missing": "count_if(value IS NULL)"}
    unpivoted = unpivot_features(df.selectExpr(*map(quoted, features)), features)
    counts = unpivoted.groupBy("name").agg(*as_columns(aggregates))
    all_features = df.sparkSession.range(1).select(
        F.explode(string_array_literal(features)).alias("name")
    )
    report = all_features.join(counts, "name", "left").fillna(0)
    return report.withColumn("has_missing", F.col("n_missing") > 0)


@dataclass(frozen=True)
class Scaler:
    """Fitted ``(offset, scale)`` pairs by feature; both are ``None`` if a feature had no values."""

    terms: Mapping[str, tuple[float | None, float | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with (value - offset) / scale, or with 0 if its scale is 0."""
        scaled = {
            name: _scale_expr(quoted(name), *params)
            for name, params in self.terms.items()
        }
        return df.withColumns(as_mapping(scaled))

    def transform_list(self, values: Column, features: Sequence[str]) -> Column:
        """Apply the equivalent of ``fill_missing`` and ``transform`` to an array of features."""
        params_json = F.lit(json.dumps([self.terms[name] for name in features]))

        def scale_value(value: Column, params: Column) -> Column:
            filled = F.when(F.abs(value) < float("inf"), value).otherwise(0.0)
            return F.when(params[1] == 0, 0.0).otherwise(
                (filled - params[0]) / params[1]
            )

        return F.zip_with(
            values, F.from_json(params_json, "array<array<double>>"), scale_value
        )


def _scale_expr(value: str, offset: float | None, scale: float | None) -> str:
    if scale is None:
        return "double(NULL)"
    if scale == 0:
        return f"if({value} IS NULL, NULL, 0D)"
    return f"({value} - {double_literal(offset)}) / {double_literal(scale)}"


def fit_standard_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler that gives the features of ``df`` zero mean and unit population variance."""
    return _fit(
        df, features, "avg(value)", "if(min(value) = max(value), 0D, stddev_pop(value))"
    )


def fit_minmax_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler that maps the features of ``df`` to the range [0, 1]."""
    return _fit(df, features, "min(value)", "max(value) - min(value)")


def _fit(
    df: DataFrame, features: Sequence[str], offset_expr: str, scale_expr: str
) -> Scaler:
    aggregates = as_columns({"offset": offset_expr, "scale": scale_expr})
    stats = unpivot_features(df, features).groupBy("name").agg(*aggregates).collect()
    params = {name: (offset, scale) for name, offset, scale in stats}
    return Scaler({name: params.get(name, (None, None)) for name in features})


def fit_scaler_on_train(vessels: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a standard scaler on the ``train`` vessels, treating missing values as 0."""
    return fit_standard_scaler(
        fill_missing(vessels.filter("source = 'train'"), features), features
    )


def standardize(vessels: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill missing values with 0 and standardise all vessels using ``train`` statistics."""
    return fit_scaler_on_train(vessels, features).transform(
        fill_missing(vessels, features)
    )


def minmax_scale(vessels: DataFrame, features: Sequence[str]) -> DataFrame:
    """Min-max scale all vessels using the ``train`` range; values outside it are not clipped."""
    return fit_minmax_scaler(vessels.filter("source = 'train'"), features).transform(
        vessels
    )
