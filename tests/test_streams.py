"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_tables_equal,
    macro_f1,
    run_sql,
    read_output_table,
    write_table,
)
from wakeline.operators.track_lines import parse_valid_points, split_lines
from wakeline.plans import features_sql, ingest, ingest_sql, streams, streams_sql
from wakeline.sources.tables import read_table, stream_table
from wakeline.storage import Location
from wakeline.streaming.reports import maintain_daily_activity


def run_with_restarts(spark, job, table, source_dir, tmp_path):
    """Feed the table's files to the job in reverse order, simulating a crash between files."""
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    shutil.copytree(
        source_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    (data_dir / f"{table}.parquet").mkdir()
    part_files = sorted(Path(source_dir, f"{table}.parquet").iterdir(), reverse=True)
    for batch_id, part_file in enumerate(part_files):
        # Leave the previous micro-batch written but uncommitted, so Spark replays it.
        for commit_file in output_dir.glob(f"progress/*/commits/*{batch_id - 1}*"):
            commit_file.unlink()
        shutil.copy(part_file, data_dir / f"{table}.parquet")
        result = job(spark, str(data_dir), str(output_dir))
    return result


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (streams.stream_ingest_track_files, "track_files", ingest_sql.ACCEPTED_LINES),
        (streams.stream_upsert_reports, "report_feed", streams_sql.UPSERTED_REPORTS),
        (streams.stream_track_features, "train_points", features_sql.FEATURES_BASIC),
        (streams.stream_daily_activity, "report_feed", streams_sql.DAILY_ACTIVITY),
    ],
    ids=["ingest", "upsert", "features", "daily"],
)
def test_restarts_do_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job, table, sql
):
    result = run_with_restarts(spark, job, table, awkward_dir, tmp_path)
    assert_tables_equal(result, run_sql(awkward_dir, sql), tolerance=1e-7)


def test_streaming_and_batch_ingestion_quarantine_same_lines(
    spark, awkward_dir, tmp_path
):
    streams.stream_ingest_track_files(spark, awkward_dir, str(tmp_path))
    ingest.ingest_track_files(spark, awkward_dir, str(tmp_path))
    streamed = spark.read.parquet(str(tmp_path / "streamed")).filter(
        "fault IS NOT NULL"
    )
    assert_tables_equal(
        streamed,
        read_output_table(spark, tmp_path / "loaded").filter("fault IS NOT NULL"),
    )
    audit = ingest.audit_track_files(spark, awkward_dir)
    assert (
        streamed.count() == audit.selectExpr("sum(n_lines - accepted)").first()[0] > 0
    )


def test_single_vessel_batch_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    def process_batch(batch_id, ships, speed):
        message_time = datetime(2022, 10, 1, batch_id)
        report_time = "1001 10:00:00"
        messages = [
            (ship, message_time, ship, 0, 0.0, 0.0, speed, 0.0, report_time)
            for ship in ships
        ]
        write_table(tmp_path, "report_feed", messages, str(batch_id))
        return streams.stream_daily_activity(spark, str(tmp_path), str(output_dir))

    output_dir = tmp_path / "out"
    process_batch(0, range(50), speed=0.0)
    other_buckets = {
        file: file.read_bytes()
        for file in output_dir.glob("*/v000001/bucket=*/*.parquet")
        if 7 not in pq.ParquetFile(file).read()["ship"].to_pylist()
    }
    # The other buckets are corrupted on purpose, so that reading any of them would fail.
    for file, content in other_buckets.items():
        file.write_bytes(bytes(len(content)))
    activity = process_batch(1, [7], speed=3.0)
    for file, content in other_buckets.items():
        file.write_bytes(content)

    assert (
        len(other_buckets) > 20
        and len(list(output_dir.glob("*/v000002/bucket=*"))) == 2
    )
    assert not list(output_dir.glob("progress/*/state"))
    assert {row.ship: row.n_work for row in activity.collect()} == {
        n: n == 7 for n in range(50)
    }


def test_correction_retracts_daily_aggregate_in_running_stream(spark, tmp_path):
    def process_message(msg_id, hour, speed, report_time):
        message = (
            msg_id,
            datetime(2022, 10, 1, hour),
            1,
            0,
            0.0,
            0.0,
            speed,
            0.0,
            report_time,
        )
        write_table(tmp_path / "staged", "report_feed", [message], str(msg_id))
        staged_file = (
            tmp_path / "staged" / "report_feed.parquet" / f"part-{msg_id}.parquet"
        )
        staged_file.rename(tmp_path / "report_feed.parquet" / staged_file.name)
        stream.query.processAllAvailable()
        return [tuple(row) for row in stream.read().collect()]

    (tmp_path / "report_feed.parquet").mkdir()
    feed = stream_table(spark, str(tmp_path), "report_feed")
    output_dir = str(tmp_path / "out")
    stream = maintain_daily_activity(
        feed, Location(spark, output_dir), interval="0 seconds"
    )
    try:
        assert process_message(1, 5, 4.0, "1001 10:00:00") == [
            (1, date(1900, 10, 1), 1, 1, 0, 4.0)
        ]
        corrected = [(1, date(1900, 9, 30), 1, 0, 1, None)]
        assert process_message(2, 7, 0.5, "0930 10:00:00") == corrected
        assert process_message(3, 6, 9.0, "1002 10:00:00") == corrected
        assert process_message(4, 8, 9.0, "") == []
    finally:
        stream.query.stop()
