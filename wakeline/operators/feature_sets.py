"""Named feature sets: ordered lists of the columns that describe a track."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from wakeline.functions.geometry import (
    box_shape,
    corner_interactions,
    corner_terms,
    eighth_points,
    quarter_points,
)
from wakeline.functions.statistics import MOMENTS, regime_moments
from wakeline.operators.entropy import position_information_formulas, signal_variables
from wakeline.operators.quantiles import quantile_column_names
from wakeline.operators.reports import SIGNAL_COLUMNS

COMPONENTS = ("v_sin", "v_cos", "d_tan")
SPECTRA = tuple(f"{signal}_preq" for signal in SIGNAL_COLUMNS)


@dataclass(frozen=True)
class FeatureSet:
    """Feature columns in a fixed order.

    With ``by_components``, headings are in radians, and the working and idle regimes split the
    signed east and north velocities instead of the speed.
    """

    name: str
    columns: tuple[str, ...]
    by_components: bool = False

    def narrowed(self, names: Iterable[str]) -> "FeatureSet":
        """Return a copy restricted to the columns in ``names``."""
        selected = set(names)
        return replace(
            self, columns=tuple(name for name in self.columns if name in selected)
        )


def build_feature_set(
    name: str, *column_groups: Iterable[str], by_components: bool = False
) -> FeatureSet:
    """Build a feature set from groups of column names, deduplicating them in order."""
    return FeatureSet(name, tuple(dict.fromkeys(chain(*column_groups))), by_components)


def statistic_names(
    signals: Sequence[str], statistics: Sequence[str] = MOMENTS
) -> list[str]:
    """Return the column name ``{signal}_{statistic}`` for every combination."""
    return [f"{signal}_{statistic}" for signal in signals for statistic in statistics]


_MAIN_MOMENTS = ("max", "min", "mean", "std", "skew", "sum")

HOUR_AND_DAY_FEATURES = (
    "mode_hour",
    "hour_max",
    "hour_min",
    "hour_nunique",
    "date_nunique",
)
TIME_SPAN_FEATURES = ("diff_day", "diff_second")
TIME_SPAN_FRACTION_FEATURES = ("diff_second_025", "diff_second_05", "diff_second_075")
BOUNDING_BOX_FEATURES = (*corner_terms(), *box_shape())

BASIC = build_feature_set(
    "basic",
    (*SIGNAL_COLUMNS, "hour", "weekday"),
    (*statistic_names(SIGNAL_COLUMNS, _MAIN_MOMENTS), "x_count"),
    ("x_max_x_min", "y_max_y_min", "y_max_x_min", "x_max_y_min", "slope", "area"),
    HOUR_AND_DAY_FEATURES,
    TIME_SPAN_FEATURES,
)

_SPECTRUM_FEATURES = (*SPECTRA, *statistic_names(SPECTRA, (*_MAIN_MOMENTS, "argmax")))

SPECTRAL = build_feature_set(
    "spectral", BASIC.columns, _SPECTRUM_FEATURES, *map(quarter_points, "xy")
)

ENTROPY = build_feature_set(
    "entropy",
    SPECTRAL.columns,
    signal_variables(SIGNAL_COLUMNS),
    position_information_formulas(),
    BOUNDING_BOX_FEATURES,
    *map(quarter_points, "vd"),
    *map(eighth_points, "xy"),
)

_DISTRIBUTION_FEATURES = (
    *BASIC.columns,
    *_SPECTRUM_FEATURES,
    *statistic_names((*SIGNAL_COLUMNS, *SPECTRA), ["var"]),
    *regime_moments("v"),
    *quantile_column_names(["x", "y", "d"]),
    *TIME_SPAN_FRACTION_FEATURES,
    *BOUNDING_BOX_FEATURES,
)

QUANTILE = build_feature_set(
    "quantile",
    _DISTRIBUTION_FEATURES,
    quantile_column_names(["v_work", "v_notwork"]),
    corner_interactions(),
)

CACHE = build_feature_set(
    "cache",
    _DISTRIBUTION_FEATURES,
    COMPONENTS,
    statistic_names((*SIGNAL_COLUMNS, *COMPONENTS, *SPECTRA)),
    regime_moments("v_cos", "_cos"),
    quantile_column_names(
        ["v_work_sin", "v_notwork_sin", "v_work_cos", "v_notwork_cos"]
    ),
    by_components=True,
)

VELOCITY = build_feature_set(
    "velocity", CACHE.columns, corner_interactions(), by_components=True
)

FEATURE_SETS = (BASIC, SPECTRAL, ENTROPY, QUANTILE, VELOCITY, CACHE)


def get_feature_set(name: str) -> FeatureSet:
    """Look up a feature set in ``FEATURE_SETS`` by name."""
    sets_by_name = {feature_set.name: feature_set for feature_set in FEATURE_SETS}
    if name not in sets_by_name:
        raise ValueError(
            f"unknown feature set {name!r}; choose from {', '.join(sets_by_name)}"
        )
    return sets_by_name[name]
