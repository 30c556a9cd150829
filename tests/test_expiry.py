"""Tests for version retention: repeatedly refreshed outputs stay readable and bounded in size."""

from pathlib import Path

import pytest

from tests.helpers import frame
from wakeline import limits
from wakeline.sources.bucketed_tables import BucketedTable
from wakeline.sources.stored_tables import UpsertTable
from wakeline.storage import COMMIT_MARKER, Location

SCHEMA = "key INT, value INT"


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


def list_subdirectories(path):
    return sorted(child.name for child in path.iterdir() if child.is_dir())


def write_version(location, text):
    with location.new_version() as version:
        (version / "content").write_text(text)


def test_repeated_refreshes_retain_only_recent_snapshots(folder, tmp_path):
    for version_number in range(1, 51):
        write_version(folder, str(version_number))
        retained = [
            int((version / "content").read_text()) for version in folder.snapshots()
        ]
        assert retained == list(range(version_number, 0, -1))[:3] and len(
            list_subdirectories(tmp_path)
        ) == len(retained)


def test_versions_from_other_runs_are_listed_but_not_deleted(
    folder, tmp_path, set_limit
):
    (tmp_path / "v000001").mkdir()
    (tmp_path / "v000001" / COMMIT_MARKER).touch()
    (tmp_path / "notes").mkdir()
    set_limit(limits.RETAINED_VERSIONS, 0)
    for text in "abc":
        write_version(folder, text)
    assert list_subdirectories(tmp_path) == ["notes", "v000001", "v000004"]
    assert [version.name for version in folder.superseded()] == ["v000001"]


def test_failed_refreshes_do_not_expire_current_version(folder, tmp_path, set_limit):
    set_limit(limits.RETAINED_VERSIONS, 1)
    write_version(folder, "whole")
    for _ in range(3):
        with pytest.raises(InterruptedError), folder.new_version() as version:
            (version / "content").write_text("half")
            raise InterruptedError
    assert (folder.current() / "content").read_text() == "whole"
    write_version(folder, "next")
    assert list_subdirectories(tmp_path) == ["v000005"]


def test_bucket_is_retained_while_referenced_by_an_index(spark, folder, tmp_path):
    expected = {key: 0 for key in range(12)}
    table = BucketedTable(folder, frame(spark, [], SCHEMA).schema, ["key"], n_buckets=3)
    table.replace(range(3), frame(spark, expected.items(), SCHEMA))
    [hot_bucket] = table.buckets_of(frame(spark, [(0, 0)], SCHEMA))
    keys = [row.key for row in table.read([hot_bucket]).collect()]
    for value in range(1, 9):
        previous_df = table.read()
        previous_expected = dict(expected)
        expected |= dict.fromkeys(keys, value)
        table.replace(
            [hot_bucket], frame(spark, [(key, value) for key in keys], SCHEMA)
        )
        assert (
            dict(previous_df.collect()) == previous_expected
            and dict(table.read().collect()) == expected
        )
    assert list_subdirectories(tmp_path) == ["v000001", "v000007", "v000008", "v000009"]
    assert list_subdirectories(tmp_path / "v000001") == [
        f"bucket={n}" for n in range(3) if n != hot_bucket
    ]
    assert table.unreachable() == []


def test_compacted_batches_expire_when_no_recent_snapshot_references_them(
    spark, folder, tmp_path
):
    table = UpsertTable(folder, frame(spark, [], SCHEMA).schema, ["key"], merge_every=8)
    files_by_snapshot = []
    for value in range(50):
        table.upsert(frame(spark, [(value % 4, value)], SCHEMA))
        files_by_snapshot.append(table.read().inputFiles())
        referenced_files = {
            file.removeprefix("file://")
            for files in files_by_snapshot[-3:]
            for file in files
        }
        assert all(Path(file).exists() for file in referenced_files)
        assert len(list_subdirectories(tmp_path / "changes")) <= 10
    assert len(list_subdirectories(tmp_path / "merged")) == 3
    assert dict(table.read().collect()) == {0: 48, 1: 49, 2: 46, 3: 47}
