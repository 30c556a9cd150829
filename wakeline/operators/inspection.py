"""Exploratory data analysis: table profiles, class balance and sample paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.formulas import as_columns
from wakeline.functions.gear import GEAR_CLASSES, gear_label, gear_name
from wakeline.operators.skew import lookup_join
from wakeline.workspace import materialize


def table_shapes(tables: DataFrame, name_col: str) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for each table, as identified by ``name_col``."""
    shape_aggs = {"n_rows": "count(*)", "n_columns": str(len(tables.columns) - 1)}
    return tables.groupBy(name_col).agg(*as_columns(shape_aggs))


def preview(df: DataFrame, order_by: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows ordered by ``order_by``, without a full sort."""
    return df.orderBy(*order_by).limit(n_rows)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the table shape, null count and exact non-null distinct count for each column.

    Counts are grouped by column and value in a single pass, so the shuffle is distributed by value.
    """
    dtypes = sorted({dtype for _, dtype in df.dtypes})
    value_cols = [f"value{i}" for i in range(len(dtypes))]
    structs = [
        F.struct(
            F.lit(col_index).alias("place"),
            *(
                (df[name] if dtype == col_dtype else F.lit(None).cast(dtype)).alias(
                    value_col
                )
                for value_col, dtype in zip(value_cols, dtypes)
            ),
        )
        for col_index, (name, col_dtype) in enumerate(df.dtypes)
    ]
    counts = (
        df.select(F.inline(F.array(*structs))).groupBy("place", *value_cols).count()
    )
    is_missing = " AND ".join(f"{value_col} IS NULL" for value_col in value_cols)
    counts = counts.selectExpr("place", f"{is_missing} AS missing", "count")
    # Add a zero count per column so that an empty table's columns still appear in the profile.
    col_indices = df.sparkSession.range(len(structs), numPartitions=1)
    zero_counts = col_indices.selectExpr(
        "int(id) AS place", "true AS missing", "0L AS count"
    )
    profile_aggs = {
        "n_rows": "sum(count)",
        "n_columns": str(len(structs)),
        "n_missing": "sum(if(missing, count, 0))",
        "n_distinct": "count_if(NOT missing)",
    }
    name = F.lit(df.columns)[F.col("place")].alias("column_name")
    return counts.union(zero_counts).groupBy(name).agg(*as_columns(profile_aggs))


def compute_gear_distribution(points: DataFrame) -> DataFrame:
    """Return vessel and report counts and shares by the gear ``type`` of a vessel's first report."""
    vessels = points.groupBy("ship", "type").agg(
        F.min("seq").alias("seq"), F.count("*").alias("n")
    )
    vessels = vessels.groupBy("ship").agg(
        *as_columns({"type": "min_by(type, seq)", "n": "sum(n)"})
    )
    count_aggs = as_columns({"n_vessels": "count(*)", "n_reports": "sum(n)"})
    by_type = materialize(
        vessels.filter("type IS NOT NULL").groupBy("type").agg(*count_aggs)
    )
    shares = {"vessel_share": "n_vessels", "report_share": "n_reports"}
    return by_type.withColumns(
        {
            share: F.col(count) / by_type.agg(F.sum(count)).scalar()
            for share, count in shares.items()
        }
    )


def find_vessels_by_gear(
    points: DataFrame, classes: Sequence[str] = GEAR_CLASSES
) -> DataFrame:
    """Return the distinct (``type``, ``ship``) pairs of reports whose gear is in ``classes``."""
    labelled = points.select(gear_label(F.col("type"), classes).alias("label"), "ship")
    vessels = labelled.filter("label IS NOT NULL").distinct()
    return vessels.select(gear_name(F.col("label"), classes).alias("type"), "ship")


def filter_tracks_by_vessel(points: DataFrame, vessels: DataFrame) -> DataFrame:
    """Return all reports whose ``ship`` appears in ``vessels``."""
    return lookup_join(points, vessels.select("ship").distinct(), ["ship"], "left_semi")


def sample_paths(points: DataFrame, n_draws: int = 10, seed: int = 0) -> DataFrame:
    """Sample the paths of ``n_draws`` vessels per gear class, uniformly with replacement.

    Returns one row per ``type``, ``draw`` and report. Each draw selects the vessel with the lowest
    hash.
    """
    candidates = find_vessels_by_gear(points).withColumn(
        "draw", F.explode(F.lit(list(range(n_draws))))
    )
    min_hash_ship = F.min_by("ship", F.xxhash64(F.lit(seed), "type", "draw", "ship"))
    # Safe to broadcast: at most ``n_draws`` rows per class, regardless of fleet size.
    sampled = candidates.groupBy("type", "draw").agg(min_hash_ship.alias("ship"))
    paths = points.select("ship", "seq", "x", "y").join(F.broadcast(sampled), "ship")
    return paths.select("type", "draw", "ship", "seq", "x", "y")


def as_polylines(paths: DataFrame) -> DataFrame:
    """Aggregate ``sample_paths`` output into one row per draw, with coordinate arrays for plotting.

    Each row holds an entire track; use the ``sample_paths`` rows for tracks too long to plot.
    """
    path = F.sort_array(F.collect_list(F.struct("seq", "x", "y")))
    polylines = paths.groupBy("type", "draw", "ship").agg(path.alias("path"))
    path_exprs = {"n_points": "bigint(size(path))", "xs": "path.x", "ys": "path.y"}
    return polylines.select("type", "draw", "ship", *as_columns(path_exprs))
