"""Aggregate each track into one row of features.

Features are computed in blocks: the main aggregate, motion aggregates, quantiles, spectra and
entropies. A block is computed only if the feature set includes one of its columns, and reads only
the columns it needs. The blocks are co-partitioned by key, so joining them shuffles no reports.
Aggregates shuffle only partial results, and quantiles and spectra share one shuffle of the reports.

The basic set needs only the main aggregate, so it also supports streaming. The motion aggregates
run separately because Spark disables codegen for an aggregate with over 100 buffer fields.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import geometry
from wakeline.functions.formulas import (
    Formulas,
    as_columns,
    as_vector,
    string_array_literal,
)
from wakeline.functions.gear import gear_label
from wakeline.functions.motion import speed_by_regime
from wakeline.functions.statistics import first_values, moments, regime_moments
from wakeline.functions.times import DEFAULT_YEAR, time_profile
from wakeline.operators import entropy
from wakeline.operators.feature_sets import COMPONENTS, FeatureSet, statistic_names
from wakeline.operators.quantiles import exact_quantiles, quantile_column_names
from wakeline.operators.reports import (
    SHIP_KEY,
    SIGNAL_COLUMNS,
    VESSEL_KEY,
    clean_signals,
    with_calendar,
    with_velocity,
)
from wakeline.operators.skew import split_by_size
from wakeline.operators.spectrum import summarize_spectra, summary_formulas

# Inputs to the bounding box and midpoint formulas; Spark prunes any that a feature set doesn't use.
_GEOMETRY_INPUTS = statistic_names(SIGNAL_COLUMNS, ("min", "max", "mean"))


def compute_track_features(
    points_df: DataFrame,
    feature_set: FeatureSet,
    keys: Sequence[str] = SHIP_KEY,
    extras: Mapping[str, str] | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Return one row per track with its ``keys``, any ``extras`` aggregates and its features.

    Non-finite numbers and invalid times are treated as missing, and undefined features are null.
    """
    keys, extras = list(keys), dict(extras or {})
    reports_df = clean_signals(points_df)
    if feature_set.by_components:
        reports_df = with_velocity(reports_df).withColumn("d", F.col("d_rad"))

    derived_formulas = _geometry_formulas()
    required_columns = set(feature_set.columns)
    if required_columns.intersection(derived_formulas):
        required_columns.update(_GEOMETRY_INPUTS)
    main_aggs = extras | _select_formulas(required_columns, _main_formulas())
    aggregates = main_aggs, _select_formulas(
        required_columns, _motion_formulas(feature_set)
    )
    tracks = with_calendar(reports_df, year).groupBy(*keys)
    blocks = [tracks.agg(*as_columns(formulas)) for formulas in aggregates if formulas]
    blocks += _distribution_blocks(reports_df, feature_set, keys)
    features_df = reduce(lambda acc, block: acc.join(block, keys, "left"), blocks)

    derived_formulas |= entropy.position_information_formulas()
    feature_exprs = [
        f"{derived_formulas.get(name, name)} AS {name}" for name in feature_set.columns
    ]
    return features_df.selectExpr(*keys, *extras, *feature_exprs)


def compute_vessel_features(
    points_df: DataFrame,
    feature_set: FeatureSet,
    keys: Sequence[str] = VESSEL_KEY,
    extras: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``compute_track_features``, adding each vessel's first report's gear as ``label``."""
    labelled_df = points_df.withColumn("label", gear_label(F.col("type")))
    return compute_track_features(
        labelled_df, feature_set, keys, {**(extras or {}), **first_values(["label"])}
    )


def unpivot_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Unpivot the ``feature_names`` columns into ``name`` and ``value`` rows, keeping nulls."""
    id_columns = [column for column in df.columns if column not in feature_names]
    long_df = df.select(
        *id_columns, F.posexplode(as_vector(feature_names)).alias("place", "value")
    )
    return long_df.select(
        *id_columns,
        string_array_literal(feature_names)[F.col("place")].alias("name"),
        "value",
    )


def _select_formulas(names: Collection[str], formulas: Formulas) -> Formulas:
    return {name: formula for name, formula in formulas.items() if name in names}


def _signal_formulas(signals: Sequence[str]) -> Formulas:
    formulas = first_values(signals)
    for signal in signals:
        formulas |= moments(signal, f"{signal}_{{}}")
    return formulas


def _main_formulas() -> Formulas:
    time_formulas = first_values(["hour", "weekday"]) | time_profile(
        "ts", "report_date", "hour"
    )
    return _signal_formulas(SIGNAL_COLUMNS) | time_formulas


def _motion_formulas(feature_set: FeatureSet) -> Formulas:
    if not feature_set.by_components:
        return regime_moments("v")
    return (
        _signal_formulas(COMPONENTS)
        | regime_moments("v_sin")
        | regime_moments("v_cos", "_cos")
    )


def _quantile_series(feature_set: FeatureSet) -> Formulas:
    series = {signal: signal for signal in SIGNAL_COLUMNS}
    for suffix in ("_sin", "_cos") if feature_set.by_components else ("",):
        for regime, formula in speed_by_regime(f"v{suffix}").items():
            series[f"v_{regime}{suffix}"] = formula
    return series


def _distribution_blocks(
    reports_df: DataFrame, feature_set: FeatureSet, keys: Sequence[str]
) -> list[DataFrame]:
    filter_requested = set(feature_set.columns).intersection
    series = _quantile_series(feature_set)
    series = {
        name: formula
        for name, formula in series.items()
        if filter_requested(quantile_column_names([name]))
    }
    signals = [
        signal
        for signal in SIGNAL_COLUMNS
        if filter_requested(summary_formulas(signal))
    ]
    variables = entropy.signal_variables(SIGNAL_COLUMNS)
    variables = {
        name: variable
        for name, variable in variables.items()
        if filter_requested([name])
    }
    if filter_requested(entropy.position_information_formulas()):
        variables |= entropy.POSITION_VARIABLES

    blocks = (
        [entropy.compute_entropies(reports_df, keys, variables)] if variables else []
    )
    if series or signals:
        tracks = split_by_size(reports_df, keys)
        collected = tracks.collected("seq", series | dict(zip(signals, signals)))
        if series:
            blocks.append(exact_quantiles(tracks, series, collected=collected))
        if signals:
            blocks.append(summarize_spectra(tracks, signals, collected))
    return blocks


def _geometry_formulas() -> Formulas:
    formulas = (
        geometry.corner_terms() | geometry.box_shape() | geometry.corner_interactions()
    )
    for signal in SIGNAL_COLUMNS:
        formulas |= geometry.quarter_points(signal) | geometry.eighth_points(signal)
    return formulas
