"""Summary statistics for each signal, treated as a series in file order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.formulas import Formulas, as_columns
from wakeline.functions.motion import speed_by_regime
from wakeline.functions.statistics import moments
from wakeline.operators.entropy import compute_entropies, signal_variables
from wakeline.operators.quantiles import exact_quantiles
from wakeline.operators.reports import SHIP_KEY, SIGNAL_COLUMNS
from wakeline.operators.skew import (
    POSITION,
    Groups,
    Scan,
    group_max,
    group_min,
    group_sum,
    last_before,
    scan_groups,
    split_by_size,
)

# Margin for counting a value as above the mean, so rounding errors cause no spurious crossings.
MEAN_TOLERANCE = 1e-6

SUMMARY_PERCENTS = {"p5": 5, "p25": 25, "median": 50, "p75": 75, "p95": 95}


def with_mean_speeds(points: DataFrame, keys: Sequence[str] = SHIP_KEY) -> DataFrame:
    """Return each report's index, speed and heading, and its track's mean and mean working speed."""
    scans = {
        "pos": POSITION,
        **_mean_scans("v", "v"),
        **_mean_scans("work", speed_by_regime("v")["work"]),
    }
    tracks = split_by_size(points.select(*keys, "seq", "v", "d"), keys)
    windowed = scan_groups(tracks, ["seq"], scans)
    means = {"v_mean": _mean_expr("v"), "v_work_mean": _mean_expr("work")}
    return windowed.select(*keys, "seq", "pos", "v", "d", *as_columns(means))


def count_crossings(
    points: DataFrame,
    keys: Sequence[str] = SHIP_KEY,
    signals: Sequence[str] = SIGNAL_COLUMNS,
) -> DataFrame:
    """Count zero crossings and mean crossings for each track and signal.

    Nulls are skipped, so the values on either side of a gap are treated as adjacent.
    """
    tracks = split_by_size(points.select(*keys, "seq", *signals), keys)
    structs = _signal_structs(
        {s: {"n_values": f"count({s})", **_crossing_formulas(s)} for s in signals}
    )
    counts = (
        _with_window_columns(tracks, signals)
        .groupBy(*keys)
        .agg(structs.alias("records"))
    )
    return counts.select(*keys, F.inline("records"))


def summarize_series(
    points: DataFrame,
    keys: Sequence[str] = SHIP_KEY,
    signals: Sequence[str] = SIGNAL_COLUMNS,
) -> DataFrame:
    """Compute entropy (nats), crossings, percentiles, spread and extrema per track and signal.

    ``var`` and ``std`` are population statistics. ``max_pos`` and ``min_pos`` are the indices of
    the first maximum and minimum among all of the track's reports.
    """
    keys = list(keys)
    tracks = split_by_size(points.select(*keys, "seq", *signals), keys)
    aggregates = {
        f"{signal}_{name}": formula
        for signal in signals
        for name, formula in (_crossing_formulas(signal) | _spread(signal)).items()
    }
    series = {signal: signal for signal in signals}
    wide = (
        _with_window_columns(tracks, signals)
        .groupBy(*keys)
        .agg(*as_columns(aggregates))
        .join(exact_quantiles(tracks, series, list(SUMMARY_PERCENTS.values())), keys)
        .join(compute_entropies(points, keys, signal_variables(signals)), keys)
    )

    def build_summary(signal: str) -> Formulas:
        return {
            "entropy": f"{signal}_ent * ln(2)",
            **{name: f"{signal}_{name}" for name in _crossing_formulas(signal)},
            **{
                name: f"{signal}_{percent}"
                for name, percent in SUMMARY_PERCENTS.items()
            },
            **{name: f"{signal}_{name}" for name in _spread(signal)},
        }

    return wide.select(
        *keys, F.inline(_signal_structs({s: build_summary(s) for s in signals}))
    )


def _mean_scans(name: str, value: str) -> dict[str, Scan]:
    non_null_flag = f"if({value} IS NULL, 0, 1)"
    return {
        f"{name}_total": group_sum(value),
        f"{name}_present": group_sum(non_null_flag),
    }


def _mean_expr(name: str) -> str:
    return f"try_divide({name}_total, {name}_present)"


def _with_window_columns(tracks: Groups, signals: Sequence[str]) -> DataFrame:
    """Add the row index, previous values and track aggregates; Spark prunes unused columns."""
    scans = {"pos": POSITION}
    for signal in signals:
        scans |= {
            f"{signal}_before": last_before(signal),
            **_mean_scans(signal, signal),
        }
        scans |= {
            f"{signal}_low": group_min(signal),
            f"{signal}_high": group_max(signal),
        }
    return scan_groups(tracks, ["seq"], scans)


def _crossing_formulas(signal: str) -> Formulas:
    above_mean = f"- {_mean_expr(signal)} > {MEAN_TOLERANCE}D"
    return {
        "zero_crossings": f"count_if(({signal} > 0) != ({signal}_before > 0))",
        "mean_crossings": f"count_if(({signal} {above_mean}) != ({signal}_before {above_mean}))",
    }


def _spread(signal: str) -> Formulas:
    variance = f"if(min({signal}) = max({signal}), 0D, var_pop({signal}))"
    return {
        **moments(signal, "{}", ["mean"]),
        "std": f"sqrt({variance})",
        "var": variance,
        "mean_abs": f"avg(abs({signal}))",
        "max_pos": f"min(if({signal} = {signal}_high, pos, NULL))",
        "min_pos": f"min(if({signal} = {signal}_low, pos, NULL))",
        "max_value": f"max({signal})",
        "min_value": f"min({signal})",
    }


def _signal_structs(formulas_by_signal: Mapping[str, Formulas]) -> Column:
    """Build an array with one struct per signal, holding its name and formula results."""
    structs = []
    for signal, formulas in formulas_by_signal.items():
        fields = ", ".join(f"{formula} AS {name}" for name, formula in formulas.items())
        structs.append(f"struct('{signal}' AS signal, {fields})")
    return F.expr(f"array({', '.join(structs)})")
