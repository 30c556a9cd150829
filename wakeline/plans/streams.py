"""Streaming jobs that process all available input and return the stored result.

A rerun with the same ``output_dir`` processes only files added to the table's folder since the
last run. If ``interval`` is set, the job keeps polling for new files instead of terminating.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.inputs import load_or_fit_classifier
from wakeline.sources.outputs import resolve_output_folder
from wakeline.sources.tables import read_table, stream_table
from wakeline.streaming import deliveries, reports


def stream_ingest_track_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load every delivered track file into the point tables, exactly once."""
    files = stream_table(spark, data_dir, "track_files")
    return deliveries.ingest_deliveries(
        files, resolve_output_folder(spark, output_dir), interval
    ).drained()


def stream_upsert_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert new, corrected, late and duplicate reports into the unlabelled point table."""
    feed = stream_table(spark, data_dir, "report_feed")
    output = resolve_output_folder(spark, output_dir)
    points = read_table(spark, data_dir, "test_points")
    return reports.upsert_reports(feed, points, output, interval).drained()


def stream_track_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each labelled vessel's 44 basic features as its reports arrive."""
    points = stream_table(spark, data_dir, "train_points")
    return reports.maintain_features(
        points, resolve_output_folder(spark, output_dir), interval
    ).drained()


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each vessel's daily working and idle counts as reports and corrections arrive."""
    feed = stream_table(spark, data_dir, "report_feed")
    output = resolve_output_folder(spark, output_dir)
    return reports.maintain_daily_activity(feed, output, interval).drained()


def stream_classify_track_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Classify each vessel as its track file arrives, keeping the prediction for its latest file.

    The first run fits a classifier on all of ``train_points`` and saves it; later runs reuse it.
    """
    output = resolve_output_folder(spark, output_dir)
    classifier = load_or_fit_classifier(output / "model", data_dir)
    files = stream_table(spark, data_dir, "track_files")
    return deliveries.classify_deliveries(files, classifier, output, interval).drained()
