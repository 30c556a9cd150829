"""Tests that results stay correct when tasks fail partway through and are retried."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.helpers import assert_tables_equal, run_sql
from wakeline import limits
from wakeline.operators import track_lines
from wakeline.operators.reports import SHIP_KEY, clean_signals
from wakeline.operators.skew import split_by_size
from wakeline.operators.spectrum import compute_spectra
from wakeline.plans import ingest_sql, tracks_sql
from wakeline.sources import track_files
from wakeline.sources.tables import read_table
from wakeline.storage import Location


@pytest.fixture
def unreliable(spark, awkward_dir, tmp_path_factory):
    """Yield a table reader that fails each task's first attempt after it emits its rows."""
    marker_dir = str(tmp_path_factory.mktemp("deaths"))

    def fail_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.attemptNumber() == 0:
            Path(marker_dir, str(context.taskAttemptId())).touch()
            raise RuntimeError("task lost on purpose")

    def read_with_failures(name):
        df = read_table(spark, awkward_dir, name)
        return df.mapInArrow(fail_first_attempt, df.schema)

    yield read_with_failures
    assert any(Path(marker_dir).iterdir())


def test_staging_writes_each_file_once_despite_retries(
    spark, awkward_dir, unreliable, tmp_path
):
    staging_dir = Location(spark, str(tmp_path))
    manifest = track_files.stage_deliveries(unreliable("track_files"), staging_dir)
    assert manifest.count() == len(list(tmp_path.glob("*labelled/*.csv")))
    points = track_lines.parse_valid_points(
        track_files.read_track_folders(spark, str(tmp_path))
    )
    assert_tables_equal(points, run_sql(awkward_dir, ingest_sql.ACCEPTED_LINES))


def test_split_track_spectrum_is_correct_despite_retries(
    awkward_dir, unreliable, set_limit
):
    set_limit(limits.MAX_GROUP_ROWS, 100)
    tracks = split_by_size(clean_signals(unreliable("train_points")), SHIP_KEY)
    assert_tables_equal(
        compute_spectra(tracks),
        run_sql(awkward_dir, tracks_sql.TRACK_SPECTRUM),
        tolerance=1e-7,
    )
