"""Shannon entropy over exact values, and mutual information between coordinates."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wakeline.functions.formulas import Formulas, as_columns
from wakeline.operators.skew import split_by_size

# Target number of values counted per task. A task's hash table has one row per distinct value.
TASK_VALUES = 2**20


class Variable(NamedTuple):
    """One or two columns, observed in rows where they and ``alongside`` are all non-null."""

    columns: tuple[str, ...]
    alongside: tuple[str, ...] = ()


# Marginal and joint position variables, over the reports that have both coordinates.
POSITION_VARIABLES = {
    "h_x": Variable(("x",), alongside=("y",)),
    "h_y": Variable(("y",), alongside=("x",)),
    "h_xy": Variable(("x", "y")),
}


def signal_variables(signals: Sequence[str]) -> dict[str, Variable]:
    """Return one variable per signal, named ``{signal}_ent``."""
    return {f"{signal}_ent": Variable((signal,)) for signal in signals}


def compute_entropies(
    rows: DataFrame, keys: Sequence[str], variables: Mapping[str, Variable]
) -> DataFrame:
    """Return one row per group with each variable's entropy in bits, or null if never observed.

    Rows are repartitioned into tasks of bounded size before their values are counted. A non-skewed
    group is aggregated within one task. A hot group is spread over many tasks, and its partial
    counts are summed by value. Variables over the same columns share those counts.

    ``rows`` is counted up front, so it should be a scan or a materialized table.
    """
    column_sets = list(
        dict.fromkeys(variable.columns for variable in variables.values())
    )
    value_structs = [
        f"struct({index} AS kind, double({columns[0]}) AS a, double({(*columns, 0)[1]}) AS b)"
        for index, columns in enumerate(column_sets)
    ]
    count_formulas: Formulas = {}
    entropy_formulas: Formulas = {}
    for name, variable in variables.items():
        count_name = "_".join(["copies", *variable.alongside])
        is_observed = " AND ".join(
            f"{column} IS NOT NULL" for column in ("a", "b", *variable.alongside)
        )
        count_formulas[count_name] = f"count_if({is_observed})"
        freq = f"if(kind = {column_sets.index(variable.columns)} AND {count_name} > 0, {count_name}, NULL)"
        entropy_formulas[name] = (
            f"if(count({freq}) = 1, 0D, log2(sum({freq})) - sum({freq} * log2({freq})) / sum({freq}))"
        )

    def aggregate_entropies(
        df: DataFrame, n_rows: int, *partition_keys: str
    ) -> DataFrame:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            parallelism, math.ceil(n_rows * len(column_sets) / TASK_VALUES)
        )
        return (
            df.repartition(n_partitions, *partition_keys)
            .selectExpr("*", f"inline(array({', '.join(value_structs)}))")
            .groupBy(*keys, "kind", "a", "b")
            .agg(*as_columns(count_formulas))
            .groupBy(*keys)
            .agg(*as_columns(entropy_formulas))
        )

    groups = split_by_size(rows, keys)
    n_rows = rows.count()
    if groups.hot is None:
        return aggregate_entropies(rows, n_rows, *keys)
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    ordinary_entropies_df = aggregate_entropies(
        groups.ordinary.filter(keys_not_null), n_rows - groups.hot_rows, *keys
    )
    # Partitioning by ``seq`` too avoids skew even when a transponder is stuck on one value.
    salt_columns = [
        name for name in rows.columns if name in {"seq"}.union(*column_sets)
    ]
    hot_df = groups.hot.unionByName(rows.filter(f"NOT ({keys_not_null})"))
    return ordinary_entropies_df.unionByName(
        aggregate_entropies(hot_df, groups.hot_rows, *keys, *salt_columns)
    )


def position_information_formulas() -> Formulas:
    """Return conditional entropy and mutual information formulas over ``POSITION_VARIABLES``.

    ``x_y_condition_ent`` is the entropy of y given x. Mutual information is symmetric and appears
    under both names. Values are clamped at 0 so that rounding error cannot make them negative.
    """
    differences = {
        "x_y_condition_ent": "h_xy - h_x",
        "y_x_condition_ent": "h_xy - h_y",
        "x_y_grap_ent": "h_x + h_y - h_xy",
        "y_x_grap_ent": "h_x + h_y - h_xy",
    }
    return {name: f"if({expr} < 0, 0D, {expr})" for name, expr in differences.items()}
