"""Row-level preprocessing of position reports.

A point table has one row per report: ``ship``, ``seq`` (its position in the vessel's file, unique
per ship), planar coordinates ``x`` and ``y``, speed ``v``, heading ``d``, the string ``time`` and,
if labelled, the gear ``type``. A track is a ship's rows ordered by ``seq``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.formulas import as_columns, as_mapping, finite_or_null
from wakeline.functions.gear import gear_label
from wakeline.functions.motion import velocity
from wakeline.functions.statistics import first_values
from wakeline.functions.times import DEFAULT_YEAR, calendar_parts, parse_time

SIGNAL_COLUMNS = ("x", "y", "v", "d")
SHIP_KEY = ("ship",)

# The same ship id in the labelled and unlabelled tables refers to two different vessels.
VESSEL_KEY = ("source", "ship")


def clean_signals(points: DataFrame) -> DataFrame:
    """Replace NaN and infinite signal values with nulls, which all statistics ignore."""
    return points.withColumns(
        as_mapping({signal: finite_or_null(signal) for signal in SIGNAL_COLUMNS})
    )


def with_calendar(points: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Add the timestamp ``ts`` and its calendar parts, all null where ``time`` is invalid."""
    timestamped = points.withColumn("ts", parse_time(F.col("time"), year))
    return timestamped.withColumns(as_mapping(calendar_parts("ts")))


def with_velocity(points: DataFrame) -> DataFrame:
    """Add ``d_rad``, ``v_sin``, ``v_cos`` and ``d_tan`` to reports with cleaned signals."""
    return points.withColumns(as_mapping(velocity("v", "d")))


def get_first_reports(points: DataFrame, keys: Sequence[str] = SHIP_KEY) -> DataFrame:
    """Return each track's first report in file order, preserving nulls."""
    value_cols = [column for column in points.columns if column not in keys]
    return points.groupBy(*keys).agg(*as_columns(first_values(value_cols)))


def vessel_labels(points: DataFrame) -> DataFrame:
    """Return ``ship`` and ``label`` for vessels whose first report has a known gear class."""
    labelled = points.select("ship", "seq", gear_label(F.col("type")).alias("label"))
    return (
        get_first_reports(labelled).filter("label IS NOT NULL").select("ship", "label")
    )
