"""Aggregate formulas with fixed-size buffers, which Spark partially aggregates before a shuffle."""

from collections.abc import Sequence

from wakeline.functions.formulas import Formulas
from wakeline.functions.motion import speed_by_regime

MOMENTS = ("max", "min", "mean", "var", "std", "skew", "sum", "count")
REGIME_MOMENTS = ("num", "mean", "var", "std", "skew", "sum")


def moments(
    value: str, name_template: str, statistics: Sequence[str] = MOMENTS
) -> Formulas:
    """Return aggregates of ``value``, each named ``name_template.format(statistic)``.

    Nulls are ignored. Variance is the sample variance (null for fewer than two values) and skewness
    is bias-corrected (null for fewer than three). Both are exactly 0 for constant input. The sum
    of empty input is 0.
    """
    n = f"count({value})"
    is_constant = f"min({value}) = max({value})"
    variance = f"CASE WHEN {n} < 2 THEN NULL WHEN {is_constant} THEN 0D ELSE var_samp({value}) END"
    corrected_skew = f"skewness({value}) * sqrt({n} * ({n} - 1D)) / ({n} - 2D)"
    formulas = {
        "max": f"max({value})",
        "min": f"min({value})",
        "mean": f"if({is_constant}, min({value}), try_divide(sum({value}), {n}))",
        "var": variance,
        "std": f"sqrt({variance})",
        "skew": f"CASE WHEN {n} < 3 THEN NULL WHEN {is_constant} THEN 0D ELSE {corrected_skew} END",
        "sum": f"coalesce(sum({value}), 0D)",
        "count": n,
        "num": n,
    }
    return {
        name_template.format(statistic): formulas[statistic] for statistic in statistics
    }


def regime_moments(speed: str, suffix: str = "") -> Formulas:
    """Return the count and moments of ``speed`` while working and idle, such as ``v_work_mean``."""
    formulas: Formulas = {}
    for regime, value in speed_by_regime(speed).items():
        formulas |= moments(value, f"v_{regime}_{{}}{suffix}", REGIME_MOMENTS)
    return formulas


def first_values(columns: Sequence[str], order_by: str = "seq") -> Formulas:
    """Return each column's first value, even if null, ordered by the unique ``order_by`` column."""
    return {column: f"min_by({column}, {order_by})" for column in columns}
