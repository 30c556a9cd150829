"""Quantiles per track: exact for tracks of any length, or approximate in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.formulas import Formulas, as_columns, double_literal
from wakeline.operators.skew import (
    Groups,
    group_sum,
    lookup_join,
    scan_groups,
    split_by_size,
    sum_before,
)
from wakeline.workspace import limit_partitions, materialize

PERCENTS = tuple(range(5, 100, 5))

# The sketch that narrows the exact search has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 5_000


def quantile_column_names(
    series: Sequence[str], percents: Sequence[int] = PERCENTS
) -> list[str]:
    """Return the column names that ``exact_quantiles`` produces for ``series``."""
    return [f"{name}_{percent}" for name in series for percent in percents]


def exact_quantiles(
    groups: Groups,
    series: Mapping[str, str],
    percents: Sequence[int] = PERCENTS,
    collected: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group, with a ``{name}_{percent}`` column per series and integer percent.

    ``series`` maps names to SQL expressions; nulls are ignored. For n sorted values, a quantile is
    linearly interpolated at position (n - 1) * percent / 100. Operators that are passed the same
    ``Groups.collected`` series share a single shuffle.
    """
    if collected is None:
        array_exprs = {
            name: f"collect_list(double({expr}))" for name, expr in series.items()
        }
        arrays = groups.ordinary.groupBy(*groups.keys).agg(*as_columns(array_exprs))
    else:
        array_exprs = {name: f"array_compact(track.{name})" for name in series}
        arrays = collected.select(*groups.keys, *as_columns(array_exprs))
    quantiles = _quantiles_by_sorting(arrays, groups.keys, series, percents)
    if groups.hot is not None:
        quantiles = quantiles.unionByName(
            _quantiles_by_ranking(groups.hot, groups.keys, series, percents)
        )
    element_exprs = [f"{name}[{i}]" for name in series for i in range(len(percents))]
    columns = dict(zip(quantile_column_names(series, percents), element_exprs))
    return quantiles.select(*groups.keys, *as_columns(columns))


def _floor_rank(n: str, percent: str) -> str:
    return f"(({n} - 1L) * {percent} div 100)"


def _ceil_rank(n: str, percent: str) -> str:
    return f"((({n} - 1L) * {percent} + 99) div 100)"


def _interpolate(lower: str, upper: str, n: str, percent: str) -> str:
    return f"{lower} + ({upper} - {lower}) * (({n} - 1L) * {percent} % 100 / 100D)"


def _array_sql(percents: Sequence[int]) -> str:
    return f"array({', '.join(map(str, percents))})"


def _quantiles_by_sorting(
    arrays: DataFrame,
    keys: Sequence[str],
    series: Mapping[str, str],
    percents: Sequence[int],
) -> DataFrame:
    """Compute quantiles for groups of bounded size by sorting each group's array of values."""
    quantile_exprs: Formulas = {}
    for name in series:
        n = f"size({name})"
        lower = f"{name}[{_floor_rank(n, 'p')}]"
        upper = f"{name}[{_ceil_rank(n, 'p')}]"
        quantiles = f"transform({_array_sql(percents)}, p -> {_interpolate(lower, upper, n, 'p')})"
        quantile_exprs[name] = f"CASE WHEN {n} > 0 THEN {quantiles} END"
    sort_exprs = {name: f"sort_array({name})" for name in series}
    return arrays.select(*keys, *as_columns(sort_exprs)).select(
        *keys, *as_columns(quantile_exprs)
    )


def _quantiles_by_ranking(
    df: DataFrame,
    keys: Sequence[str],
    series: Mapping[str, str],
    percents: Sequence[int],
) -> DataFrame:
    """Compute quantiles for groups of any size by ranking their distinct values."""
    values = ", ".join(f"double({expr})" for expr in series.values())
    unpivoted = df.selectExpr(*keys, f"posexplode(array({values})) AS (series, value)")
    unpivoted = _merge_unneeded_values(unpivoted, [*keys, "series"], percents)
    # Keep nulls with a count of 0 so that an all-null group still produces a row.
    count_aggs = {
        "copies": "count(value)",
        "raised": "count_if(original < value)",
        "lowered": "count_if(original > value)",
    }
    counts = unpivoted.groupBy(*keys, "series", "value").agg(*as_columns(count_aggs))
    ranked = scan_groups(
        split_by_size(materialize(counts), [*keys, "series"]),
        ["value"],
        {"rank": sum_before("copies"), "n": group_sum("copies")},
    )
    covers_rank = (
        f"rank <= {_ceil_rank('n', 'p')} AND {_floor_rank('n', 'p')} < rank + copies"
    )
    covered_percents = f"filter({_array_sql(percents)}, p -> n = 0 OR ({covers_rank}))"
    lower, upper = (
        _value_at_rank(rank_fn("n", "percent")) for rank_fn in (_floor_rank, _ceil_rank)
    )
    quantile_expr = _interpolate(lower, upper, "max(n)", "percent")
    quantiles = (
        ranked.selectExpr("*", f"explode({covered_percents}) AS percent")
        .groupBy(*keys, "series", "percent")
        .agg(F.expr(f"{quantile_expr} AS quantile"))
    )
    entry = f"struct(array_position({_array_sql(percents)}, percent), quantile)"
    array_aggs = {
        name: f"sort_array(collect_list({entry}) FILTER (WHERE series = {i})).quantile"
        for i, name in enumerate(series)
    }
    return quantiles.groupBy(*keys).agg(*as_columns(array_aggs))


def _value_at_rank(rank: str) -> str:
    """Build the aggregate for the value at ``rank``; it raises if the sketch's bracket missed it."""
    return f"""max(CASE
        WHEN {rank} BETWEEN rank + raised AND rank + copies - lowered - 1 THEN value
        WHEN {rank} BETWEEN rank AND rank + copies - 1 THEN raise_error('quantile outside bracket')
    END)"""


def _merge_unneeded_values(
    df: DataFrame, keys: list[str], percents: Sequence[int]
) -> DataFrame:
    """Reduce the cardinality of the values to rank without changing the requested quantiles.

    A sketch gives a narrow bracket that is guaranteed to contain each quantile. Values outside the
    brackets are clamped up to the start of the next bracket, or down to the end of the last one.
    This preserves the count and order of the values, and leaves those inside a bracket unchanged.
    """
    # Given enough values, the margin covers the sketch error and both interpolation neighbours.
    # Shorter series, such as a rare regime of a long track, get no brackets.
    margin = 5 / _SKETCH_ACCURACY
    has_enough_values = F.count("value") > _SKETCH_ACCURACY
    bounds = [
        percent / 100 + sign * margin
        for percent in sorted(percents)
        for sign in (-1, 1)
    ]
    probs = ", ".join(double_literal(min(max(bound, 0), 1)) for bound in bounds)
    sketch = F.expr(f"percentile_approx(value, array({probs}), {_SKETCH_ACCURACY})")
    brackets = (
        limit_partitions(df)
        .groupBy(*keys)
        .agg(F.when(has_enough_values, sketch).alias("ends"))
    )
    bracketed = lookup_join(df, brackets, keys).withColumn("start", F.lit(0))
    # Binary search for the first bracket that ends at or above the value.
    for level in range(len(percents).bit_length(), 0, -1):
        next_start = f"start + {2**level}"
        step = F.expr(f"if(value > get(ends, {next_start} - 1), {next_start}, start)")
        bracketed = bracketed.withColumn("start", step)
    clamped = "least(greatest(value, get(ends, start)), element_at(ends, -1))"
    value_exprs = {"value": f"if(value IS NULL, NULL, {clamped})", "original": "value"}
    return bracketed.select(*keys, *as_columns(value_exprs))


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    signals: Sequence[str],
    percents: Sequence[int] = PERCENTS,
    rank_error: float = 0.002,
) -> DataFrame:
    """Return the exact ``n_values`` and approximate ``quantiles`` array per group and ``signal``.

    Each quantile is within ``rank_error * n_values`` ranks of the exact one. Sketches are merged
    map-side before the shuffle, so long tracks need no skew handling.
    """
    probs = f"array({', '.join(double_literal(percent / 100) for percent in percents)})"
    accuracy = round(1 / rank_error)
    sketch_aggs = {
        signal: f"struct('{signal}' AS signal, count({signal}) AS n_values, "
        f"percentile_approx({signal}, {probs}, {accuracy}) AS quantiles)"
        for signal in signals
    }
    sketches = df.groupBy(*keys).agg(*as_columns(sketch_aggs))
    return sketches.select(*keys, F.inline(F.array(*signals)))
