"""Test bucketed tables against a reference dict and check that write amplification stays low."""

import math
import random
from datetime import datetime

import pyarrow.parquet as pq

from tests.helpers import assert_tables_equal, frame, run_sql, write_table
from wakeline import limits
from wakeline.plans import streams, streams_sql
from wakeline.sources.bucketed_tables import (
    RUNS_PER_COMPACTION,
    BucketedTable,
    Run,
    count_retained_runs,
)
from wakeline.storage import Location

SCHEMA = "key INT, value INT"


def make_bucketed_table(spark, path, **options):
    schema = frame(spark, [], SCHEMA).schema
    return BucketedTable(Location(spark, str(path)), schema, ["key"], **options)


def test_compaction_keeps_run_count_and_write_amplification_logarithmic():
    runs, bytes_rewritten, n_batches = [], 0, 10_000
    for _ in range(n_batches):
        runs.append(Run("", 1, False))
        if (n_retained := count_retained_runs(runs)) < len(runs):
            runs[n_retained:] = [
                Run("", sum(run.n_bytes for run in runs[n_retained:]), False)
            ]
            bytes_rewritten += runs[-1].n_bytes
        assert len(runs) <= math.log2(n_batches) + RUNS_PER_COMPACTION
    assert bytes_rewritten <= n_batches * math.log2(n_batches)


def test_upserts_and_deletes_survive_compaction_and_bucket_splits(
    spark, tmp_path, set_limit
):
    set_limit(limits.MAX_BUCKET_BYTES, 20_000)
    rng, expected = random.Random(0), {}
    table = make_bucketed_table(spark, tmp_path, n_buckets=3, is_deletion="value < 0")
    for batch_size in (0, 4000, 60, 60, 60, 60, 60, 20_000, 60):
        keys = rng.sample(range(max(batch_size, 4000)), batch_size)
        updates = {
            key: rng.choice([-1, None, *rng.sample(range(2**30), 3)]) for key in keys
        }
        table.upsert(frame(spark, updates.items(), SCHEMA))
        expected = {
            key: value for key, value in (expected | updates).items() if value != -1
        }
        assert sorted(table.read().collect(), key=lambda row: row.key) == sorted(
            expected.items()
        )

    index = make_bucketed_table(spark, tmp_path, n_buckets=7).index()
    assert index.n_buckets == 3 and len(index.runs) >= 12
    assert (
        max(sum(run.n_bytes for run in runs) for runs in index.runs.values()) <= 20_000
    )
    matched_df = table.beside(frame(spark, [(key, 0) for key in range(9)], SCHEMA))
    assert dict(matched_df.collect()) == {
        key: expected[key] for key in range(9) if key in expected
    }


def test_upsert_does_not_rewrite_unsplittable_bucket(spark, tmp_path, set_limit):
    set_limit(limits.MAX_BUCKET_BYTES, 10_000)
    table = make_bucketed_table(spark, tmp_path, n_buckets=1, keys=["key", "value"])
    table.upsert(frame(spark, [(7, value) for value in range(10_000)], SCHEMA))
    [[initial_run]] = table.index().runs.values()
    table.upsert(frame(spark, [(7, -1)], SCHEMA))
    [[retained_run, new_run]] = table.index().runs.values()
    assert (
        retained_run == initial_run
        and new_run.n_bytes < 2000
        and table.read().count() == 10_001
    )


def test_incremental_batch_writes_only_affected_messages_and_days(spark, tmp_path):
    def ingest_batch(hour, message_keys, get_day):
        timestamp = datetime(2022, 11, 1, hour)
        messages = [
            (
                n,
                timestamp,
                ship,
                seq,
                0.0,
                0.0,
                rng.random(),
                0.0,
                f"10{get_day(seq):02d} 10:00:00",
            )
            for n, (ship, seq) in enumerate(message_keys, hour * 10**6)
        ]
        write_table(tmp_path, "report_feed", messages, str(hour))
        return streams.stream_daily_activity(spark, str(tmp_path), str(out_dir))

    def count_rows(pattern):
        return sum(
            pq.read_metadata(file).num_rows
            for file in out_dir.glob(f"{pattern}/*/*.parquet")
        )

    rng, out_dir = random.Random(0), tmp_path / "out"
    ingest_batch(
        0,
        [(ship, seq) for ship in range(3000) for seq in range(20)],
        lambda seq: seq + 1,
    )
    daily_activity = ingest_batch(
        1, [(ship, 3) for ship in range(1000)], lambda seq: 25
    )
    assert count_rows("messages/v000001") == count_rows("days/v000001") == 60_000
    assert (count_rows("messages/v00000[2-9]"), count_rows("days/v00000[2-9]")) == (
        1000,
        2000,
    )
    assert_tables_equal(
        daily_activity, run_sql(str(tmp_path), streams_sql.DAILY_ACTIVITY)
    )
