"""Exploratory analysis jobs for the fleet data."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.gear import GEAR_CLASSES
from wakeline.operators import inspection
from wakeline.operators.reports import clean_signals
from wakeline.operators.series import with_mean_speeds
from wakeline.sources.tables import POINT_TABLES, union_sources, read_table


def preview_points(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` reports of each point table, sorted by ship and file order."""
    previews = {
        source: inspection.preview(
            read_table(spark, data_dir, name), ["ship", "seq"], n_rows
        )
        for source, name in POINT_TABLES.items()
    }
    return clean_signals(union_sources(previews))


def gear_class_tracks(
    spark: SparkSession, data_dir: str, gear: str = GEAR_CLASSES[2]
) -> DataFrame:
    """Return the full tracks of vessels that report ``gear`` at least once (trawlers by default)."""
    points = clean_signals(read_table(spark, data_dir, "train_points"))
    return inspection.filter_tracks_by_vessel(
        points, points.filter(points["type"] == gear)
    )


def sample_class_paths(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample ten vessels per gear class and return their positions, one row per report."""
    points = clean_signals(read_table(spark, data_dir, "train_points"))
    return inspection.sample_paths(points, seed=seed)


def sample_class_tracks(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample ten vessels per gear class and collect each path into arrays for plotting."""
    return inspection.as_polylines(sample_class_paths(spark, data_dir, seed))


def speed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled vessel's speed and heading series, mean speed and mean working speed."""
    return with_mean_speeds(clean_signals(read_table(spark, data_dir, "train_points")))


def profile_point_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both point tables: their size, and missing and distinct value counts per column."""
    profiles = {
        source: inspection.profile_columns(
            clean_signals(read_table(spark, data_dir, name))
        )
        for source, name in POINT_TABLES.items()
    }
    return union_sources(profiles)


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the labelled data by vessel count and report count."""
    return inspection.compute_gear_distribution(
        read_table(spark, data_dir, "train_points")
    )
