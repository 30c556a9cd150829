"""Tests for track folder ingestion, CSV import and export, stored tables and the feature store."""

import csv
import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.helpers import (
    SEINE,
    TRAWL,
    assert_tables_equal,
    collect_by_key,
    read_csv_rows,
    frame,
    make_points_df,
    read_output_table,
    make_track,
    write_table,
)
from wakeline import limits, workspace
from wakeline.plans import ingest
from wakeline.sources import csv_files, outputs
from wakeline.sources.stored_tables import UpsertTable
from wakeline.sources.track_files import read_track_folder
from wakeline.storage import COMMIT_MARKER, Location


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


def list_files_recursively(path):
    return {file for file in path.rglob("*") if file.is_file()}


def test_track_ingest_maps_columns_by_position_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # Synthetic input files, including deliberately malformed lines.
    files = {
        "labelled/7.csv": f"y,x\n7,1.5,2,3,90,1110 11:58:19,{TRAWL}\n\n7,oops\n7,0,,NaN,0,,\n",
        "labelled/boat one.csv": f"h\r\n8,1,1,1,1,t,{SEINE}",
        "unlabelled/7.csv": "h\n7,9,9,9,9,t\nx,9,9,9,9,t\n7,9,9,1e3,9,t",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content.encode())
    out_dir = tmp_path / "out"
    for _ in range(2):
        loaded_df = ingest.ingest_track_folders(
            spark, str(tmp_path / "in"), str(out_dir)
        )
    points = collect_by_key(loaded_df, "labelled", "ship", "seq")

    assert set(points) == {(True, 7, 0), (True, 7, 2), (True, 8, 0), (False, 7, 0)}
    assert points[True, 7, 0][4:] == (1.5, 2, 3, 90, "1110 11:58:19", TRAWL)
    assert points[True, 7, 2][4:] == (0, None, None, 0, None, None)
    quarantine_df = read_output_table(spark, out_dir / "loaded").filter(
        "table = 'quarantine'"
    )
    rejected = quarantine_df.select(
        "file_id", "seq", "labelled", "fault", "text"
    ).collect()
    assert set(map(tuple, rejected)) == {
        (7, 1, True, "bad_width", "7,oops"),
        (7, 1, False, "bad_ship", "x,9,9,9,9,t"),
        (7, 2, False, "bad_number", "7,9,9,1e3,9,t"),
    }
    assert ["labelled_points", "3", "10"] in read_csv_rows(
        out_dir / "reports" / "loaded_shapes.csv"
    )
    assert len(read_csv_rows(out_dir / "reports" / "loaded_first_rows.csv")) == 1 + 4


def test_split_read_preserves_line_order(spark, tmp_path, set_limit):
    lines = [f"line {n}" + "\n  " * (n % 9 == 0) for n in range(3000)]
    (tmp_path / "1.csv").write_bytes("\r\n".join(["", "header", *lines]).encode())
    (tmp_path / "2.csv").write_text("header\nline 0")
    set_limit(limits.MAX_WHOLE_FILE_BYTES, 100)
    set_limit(limits.MAX_GROUP_ROWS, 500)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        actual = collect_by_key(
            read_track_folder(spark, str(tmp_path), True), "file_id", "seq"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(actual) == 3001 and all(
        row.text == f"line {row.seq}" for row in actual.values()
    )


def test_bom_handling_matches_for_whole_file_and_split_reads(
    spark, tmp_path, set_limit
):
    input_dir = tmp_path / "odd name 100%"
    input_dir.mkdir()
    for file_id, prefix in enumerate(
        ["\ufeff\n", "\ufeff \r\nh\n", "\ufeffh\n", "\nh\n", " \n"]
    ):
        (input_dir / f"{file_id}.csv").write_bytes(f"{prefix}a\nb\n".encode())
    whole_file_rows = sorted(read_track_folder(spark, str(input_dir), False).collect())
    assert (
        "".join(row.text for row in whole_file_rows) == "ab" + "hab" + "ab" + "ab" + "b"
    )
    set_limit(limits.MAX_WHOLE_FILE_BYTES, 0)
    assert (
        sorted(read_track_folder(spark, str(input_dir), False).collect())
        == whole_file_rows
    )


@pytest.mark.parametrize(
    "odd_text", ['a "net", 5 m', 'line\r\n\n"' + "end\n" * 1500], ids=len
)
def test_large_csv_is_read_in_multiple_splits(spark, tmp_path, set_limit, odd_text):
    track = make_track(
        1, type=[odd_text if n % 500 == 7 else TRAWL for n in range(1500)]
    )
    with open(tmp_path / "train.csv", "w", encoding="utf-8-sig", newline="") as file:
        rows = [(seq, ship, *fields) for ship, seq, *fields in track]
        csv.writer(file).writerows([["", "ship", *"xyvd", "time", "type"], *rows])
    set_limit(limits.MAX_GROUP_ROWS, 500)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        points_df = csv_files.read_points_csv(
            spark, str(tmp_path / "train.csv"), labelled=True
        )
        assert sorted(points_df.collect()) == track
        assert "\n" in odd_text or points_df.rdd.getNumPartitions() > 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_deliveries_are_written_to_path_with_special_characters(
    spark, tiny_dir, tmp_path
):
    out_dir = tmp_path / "渔船 100% #1"
    assert ingest.ingest_track_files(spark, tiny_dir, str(out_dir)).count() > 0
    assert len(list(out_dir.glob("deliveries-*/*labelled/*.csv"))) == 11


@given(st.lists(st.text(' \t\r\n",\\#\0\ufeff渔a'), min_size=40))
@example(
    [
        '"\0',
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\r\n",
        "a\n",
        " ",
        "null",
        "\\N",
        "x" * 100_000,
    ]
)
def test_points_csv_round_trips_arbitrary_text(spark, folder, texts):
    points_df = make_points_df(spark, make_track(1, time=texts, type=texts[::-1]))
    with folder.new_version() as version:
        csv_files.write_points_csv(points_df, version.uri)
    reloaded_df = csv_files.read_points_csv(spark, version.uri, labelled=True)
    assert_tables_equal(reloaded_df, points_df.replace("", None))


def test_points_csv_has_unnamed_index_and_preserves_precision(spark, tmp_path):
    points_df = make_points_df(
        spark, make_track(2**63 - 1, x=[0.1 + 0.2, 5e-324, 1.7e308])
    ).coalesce(1)
    path = str(tmp_path / "points")
    csv_files.write_points_csv(points_df, path)
    assert read_csv_rows(tmp_path / "points")[0] == [
        "",
        "ship",
        "x",
        "y",
        "v",
        "d",
        "time",
        "type",
    ]
    assert (
        csv_files.read_points_csv(spark, path, labelled=True).collect()
        == points_df.collect()
    )


def test_predictions_are_written_without_header_to_unique_paths(
    spark, folder, tmp_path
):
    predictions_df = frame(spark, [(1, TRAWL), (2, SEINE)], "ship BIGINT, pred STRING")
    for _ in range(2):
        path = outputs.timestamped_path(folder, "predictions")
        outputs.write_predictions(predictions_df, path, single_file=True)
    prediction_dirs = list(tmp_path.glob("predictions_*"))
    assert (
        len(prediction_dirs) == 2 and len(list(prediction_dirs[0].glob("part-*"))) == 1
    )
    assert sorted(read_csv_rows(prediction_dirs[0])) == [["1", TRAWL], ["2", SEINE]]


def test_oversized_report_raises_instead_of_truncating(spark, folder):
    with pytest.raises(ValueError, match="write it as a table"):
        outputs.write_report(folder, "huge", spark.range(outputs.MAX_REPORT_ROWS + 1))


def test_interrupted_overwrite_preserves_previous_table_and_other_files(
    spark, folder, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    folder.write_table(spark.range(3))
    with pytest.raises(KeyboardInterrupt), folder.new_version() as version:
        spark.range(5).write.parquet(version.uri)
        raise KeyboardInterrupt
    assert folder.read_table().count() == 3
    folder.write_table(spark.range(7))
    assert folder.read_table().count() == 7 and (tmp_path / "notes.txt").exists()


class TestStoredTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *rows: frame(spark, rows, "key INT, at INT, value STRING")

    @pytest.fixture
    def table(self, folder, rows):
        table = UpsertTable(folder, rows().schema, ["key"], ["at"], merge_every=3)
        table.seed(rows((1, 99, "seed"), (2, 99, "seed")))
        return table

    @staticmethod
    def values(table):
        return {
            key: row.value for key, row in collect_by_key(table.read(), "key").items()
        }

    def test_keeps_latest_row_per_key_across_compactions(self, table, rows):
        for row in [
            (1, 5, "a"),
            (1, 3, "late"),
            (3, 1, "b"),
            (1, 4, "late"),
            (3, 1, None),
        ]:
            table.upsert(rows(row))
        assert self.values(table) == {1: "a", 2: "seed", 3: None}
        assert not any("/changes/0/" in file for file in table.read().inputFiles())

    def test_uncommitted_upsert_is_invisible_and_can_be_retried(
        self, table, rows, tmp_path
    ):
        table.upsert(rows((1, 1, "half")), batch=0)
        (tmp_path / "changes" / "0" / "v000001" / COMMIT_MARKER).unlink()
        assert self.values(table) == {1: "seed", 2: "seed"}
        table.upsert(rows((2, 1, "whole")), batch=0)
        assert self.values(table) == {1: "seed", 2: "whole"}

    def test_gap_in_batch_ids_raises(self, table, rows):
        with pytest.raises(FileNotFoundError, match="lacks batch 0"):
            table.upsert(rows((1, 1, "orphan")), batch=4)

    def test_replay_writes_no_new_files(self, table, rows, tmp_path):
        table.upsert(rows((1, 1, "once")), batch=0)
        files_before = list_files_recursively(tmp_path)
        table.seed(rows((9, 9, "again")))
        table.upsert(rows((1, 1, "once")), batch=0)
        assert list_files_recursively(tmp_path) == files_before


def test_merge_across_runs_is_independent_of_arrival_order(spark, tmp_path):
    deliveries = [
        (2, "1.csv", True, datetime(2022, 10, 2), f"h\n1,20,0,0,0,t,{SEINE}"),
        (
            1,
            "1.csv",
            True,
            datetime(2022, 10, 1),
            "h\n1,10,0,0,0,t,\n1,11,0,0,0,t,\n3,30,0,0,0,t,",
        ),
    ]
    for run, delivery in enumerate([*deliveries, deliveries[0]]):
        data_dir = tmp_path / f"run{run}"
        write_table(
            data_dir,
            "train_points",
            make_track(1, x=[0.0] * 5) + make_track(2, x=[2.0]),
        )
        write_table(data_dir, "track_files", [delivery])
        merged_df = ingest.merge_redelivered_tracks(
            spark, str(data_dir), str(tmp_path / "out")
        )
    rows = merged_df.select("ship", "seq", "x", "file_id").collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 20, 2), (2, 0, 2, None), (3, 2, 30, 1)]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    shared_dir = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    assert workspace.new_shared_path(spark, "x").startswith(shared_dir)
    assert workspace.materialize(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
