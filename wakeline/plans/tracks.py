"""Per-report and per-track feature jobs over the labelled reports.

All jobs treat non-finite numbers and invalid times as null. Reports are not deduplicated.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.formulas import as_columns
from wakeline.functions.geometry import corner_interactions
from wakeline.functions.motion import speed_by_regime
from wakeline.functions.statistics import regime_moments
from wakeline.functions.times import DEFAULT_YEAR, calendar_parts
from wakeline.operators import entropy, feature_sets, series
from wakeline.operators.features import compute_track_features
from wakeline.operators.quantiles import approximate_quantiles, exact_quantiles
from wakeline.operators.reports import (
    SHIP_KEY,
    SIGNAL_COLUMNS,
    clean_signals,
    get_first_reports,
    with_calendar,
    with_velocity,
)
from wakeline.operators.skew import Groups, split_by_size
from wakeline.operators.spectrum import compute_spectra, summarize_spectra
from wakeline.sources.tables import read_table

QUANTILE_SIGNALS = ("x", "y", "d")


def _read_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_signals(read_table(spark, data_dir, "train_points"))


def _read_track_groups(spark: SparkSession, data_dir: str) -> Groups:
    return split_by_size(_read_clean_reports(spark, data_dir), SHIP_KEY)


def _features(spark: SparkSession, data_dir: str, *blocks: Iterable[str]) -> DataFrame:
    feature_set = feature_sets.build_feature_set("chosen", *blocks)
    return compute_track_features(
        read_table(spark, data_dir, "train_points"), feature_set
    )


def parse_report_times(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Parse each report's time string into a timestamp, calendar fields and a validity flag."""
    calendar_df = with_calendar(_read_clean_reports(spark, data_dir), year)
    is_valid = "ts IS NOT NULL AS is_valid"
    return calendar_df.selectExpr("ship", "seq", is_valid, "ts", *calendar_parts("ts"))


def velocity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's heading in radians, east and north velocity, and heading tangent.

    The tangent is guarded against division by zero.
    """
    velocity_df = with_velocity(_read_clean_reports(spark, data_dir))
    return velocity_df.select("ship", "seq", "d_rad", *feature_sets.COMPONENTS)


def first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's first report in file order, which gives its label and initial state."""
    return get_first_reports(_read_clean_reports(spark, data_dir))


def track_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, sum, mean, variance and skewness of each signal per vessel."""
    return _features(spark, data_dir, feature_sets.statistic_names(SIGNAL_COLUMNS))


def track_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's modal hour, hour range, distinct hour and day counts, and time span."""
    blocks = (
        feature_sets.HOUR_AND_DAY_FEATURES,
        feature_sets.TIME_SPAN_FEATURES,
        feature_sets.TIME_SPAN_FRACTION_FEATURES,
    )
    return _features(spark, data_dir, *blocks)


def track_box_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's bounding box size, shape, corner features and interaction terms."""
    return _features(
        spark, data_dir, feature_sets.BOUNDING_BOX_FEATURES, corner_interactions()
    )


def speed_regime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report counts and speed statistics per vessel for the working and idle regimes."""
    return _features(spark, data_dir, regime_moments("v"))


def track_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5%, 10%, ..., 95% quantiles of x, y and heading per vessel."""
    return exact_quantiles(
        _read_track_groups(spark, data_dir), {name: name for name in QUANTILE_SIGNALS}
    )


def approx_track_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``track_quantiles`` per vessel and signal with a single-pass sketch.

    The rank error is at most 1%.
    """
    return approximate_quantiles(
        _read_clean_reports(spark, data_dir), SHIP_KEY, QUANTILE_SIGNALS
    )


def speed_regime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5%, 10%, ..., 95% quantiles of working and idle speeds per vessel."""
    speeds = {f"v_{regime}": speed for regime, speed in speed_by_regime("v").items()}
    return exact_quantiles(_read_track_groups(spark, data_dir), speeds)


def track_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Shannon entropy of each signal's unbinned values per vessel, in bits."""
    return entropy.compute_entropies(
        _read_clean_reports(spark, data_dir),
        SHIP_KEY,
        entropy.signal_variables(SIGNAL_COLUMNS),
    )


def position_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conditional entropies and mutual information of x and y per vessel, in bits."""
    entropy_df = entropy.compute_entropies(
        _read_clean_reports(spark, data_dir), SHIP_KEY, entropy.POSITION_VARIABLES
    )
    return entropy_df.select(
        "ship", *as_columns(entropy.position_information_formulas())
    )


def track_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's Fourier magnitude per vessel and bin, for tracks of any length."""
    return compute_spectra(_read_track_groups(spark, data_dir))


def spectrum_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's spectral statistics and dominant frequency bin per vessel."""
    return summarize_spectra(_read_track_groups(spark, data_dir)).drop(
        *feature_sets.SPECTRA
    )


def signal_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero crossings and mean crossings per vessel and signal.

    These indicate stop-and-go or back-and-forth movement.
    """
    return series.count_crossings(_read_clean_reports(spark, data_dir))


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entropy, crossings, percentiles, spread, argmin and argmax per vessel and signal."""
    return series.summarize_series(_read_clean_reports(spark, data_dir))
