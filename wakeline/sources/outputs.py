"""Helpers for writing reports and predictions to a job's output folder."""

import csv
import io
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from wakeline.sources.csv_files import write_csv
from wakeline.storage import Location
from wakeline.workspace import new_shared_path

MAX_REPORT_ROWS = 10_000

logger = logging.getLogger("wakeline")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Resolve ``output_dir``, defaulting to a new folder in the cluster's shared storage."""
    folder = Location(
        spark,
        new_shared_path(spark, "output") if output_dir is None else str(output_dir),
    )
    logger.info("writing to %s", folder.uri)
    return folder


def report_file(output: Location, name: str) -> Location:
    """Return the location where ``write_report`` saves the named report."""
    return output / "reports" / f"{name}.csv"


def write_report(output: Location, name: str, summary: DataFrame) -> list[Row]:
    """Collect a summary, write it to ``reports/<name>.csv``, log it and return its rows.

    The row count must be bounded by the job's settings; otherwise use ``write_large_report``.
    """
    rows = summary.limit(MAX_REPORT_ROWS + 1).collect()
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(
            f"report {name} has over {MAX_REPORT_ROWS} rows; write it as a table"
        )
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([summary.columns, *rows])
    report_file(output, name).write_text(buffer.getvalue())
    logger.info("%s\n%s", name, buffer.getvalue())
    return rows


def write_large_report(output: Location, name: str, rows: DataFrame) -> None:
    """Write a report whose size depends on the data as CSV part files in ``reports/<name>``."""
    with (output / "reports" / name).new_version() as version:
        write_csv(rows, version.uri)
    logger.info("%s is in %s", name, version.uri)


def timestamped_path(output: Location, name: str) -> str:
    """Return a timestamped path under ``output``, so that earlier runs are not overwritten."""
    return (output / f"{name}_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}").uri


def write_predictions(
    predictions: DataFrame, path: str, per: str | None = None, single_file: bool = False
) -> None:
    """Write headerless UTF-8 ``ship,class`` lines to a new folder.

    ``per`` is an optional partition column. ``single_file`` writes through a single task and is
    intended for small fleets.
    """
    df = predictions.select("ship", "pred", *([per] if per else []))
    write_csv(df.repartition(1) if single_file else df, path, header=False, per=per)
    logger.info("predictions are in %s", path)
