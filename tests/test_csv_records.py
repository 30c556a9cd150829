"""Tests for reading CSV records from parallel splits, using synthetic valid and malformed data."""

import csv
import gzip
import io
import random
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.helpers import (
    TRAWL,
    read_csv_rows,
    physical_plan,
    run_sql,
    read_output_table,
)
from wakeline.plans import classify, ingest
from wakeline.sources.csv_files import read_points_csv
from wakeline.sources.csv_records import parse_fields, read_records
from wakeline.sources.tables import read_table

HEADER = ",ship,x,y,v,d,time,type\n"


@contextmanager
def cut_into(spark, split_bytes, batch_rows=10_000):
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 8,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def parse_records(records_df):
    return [
        row[0] for row in records_df.select(parse_fields(F.col("record"))).collect()
    ]


def random_csv(seed, n_records):
    """Generate valid CSV text whose fields contain many quotes, commas and line breaks."""
    rng, lines = random.Random(seed), []
    for record_id in range(n_records):
        texts = [
            "".join(rng.choices('""",,\n\n\r a渔', k=rng.randrange(7)))
            for _ in range(3)
        ]
        quoted = ('"' + text.replace('"', '""') + '"' for text in texts)
        fields = [rng.choice([field, field, field, '5" a"', ""]) for field in quoted]
        fields.insert(rng.randrange(4), str(record_id))
        lines.append(",".join(fields) + rng.choice(["\n", "\r\n", "\n\n"]))
    return "\n" * seed * 9 + "".join(lines).rstrip("\r\n" * (seed % 2))


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [(7, 2), (61, 3), (10**6, 1), (10**6, 999)]
)
def test_matches_sequential_read_for_any_split_size(
    spark, tmp_path, split_bytes, batch_rows
):
    expected = []
    for seed in range(3):
        content = random_csv(seed, 60)
        (tmp_path / f"{seed}.csv").write_bytes(content.encode())
        expected += [
            row for row in csv.reader(io.StringIO(content, newline="")) if row
        ][1:]
    (tmp_path / "empty.csv").touch()
    with cut_into(spark, split_bytes, batch_rows):
        assert sorted(parse_records(read_records(spark, str(tmp_path)))) == sorted(
            expected
        )


def test_splits_are_unaffected_by_later_config_changes(spark, tmp_path):
    (tmp_path / "a.csv").write_text("h\n" + '1,"a\nb\nc"\n' * 40)
    # The builder can set a config on a running session that cannot otherwise be set at runtime.
    SparkSession.builder.config("spark.task.cpus", "1").getOrCreate()
    with cut_into(spark, 23):
        records_df = read_records(spark, str(tmp_path))
    assert (
        records_df.sparkSession is spark
        and parse_records(records_df) == [["1", "a\nb\nc"]] * 40
    )


def test_text_is_not_shuffled(spark, tmp_path):
    with gzip.open(tmp_path / "a.csv.gz", "wt") as file:
        file.write("h\n" + '1,"a\nb"\n' * 40)
    records_df = read_records(spark, str(tmp_path))
    assert "Exchange" not in physical_plan(records_df).replace("BroadcastExchange", "")
    assert parse_records(records_df) == [["1", "a\nb"]] * 40


@pytest.mark.parametrize(("split_bytes", "limit"), [(40, 10**6), (40, 50), (10**6, 50)])
def test_unclosed_quote_corrupts_only_its_own_record(
    spark, tmp_path, split_bytes, limit
):
    records = [f"{record_id},plain" for record_id in range(90)]
    records[5], records[40], records[60] = (
        '5,"stray',
        '40,"two\nlines"',
        '60,"never closed',
    )
    (tmp_path / "a.csv").write_text("\n".join(["h", *records]))
    with cut_into(spark, split_bytes, batch_rows=4):
        result_df = read_records(spark, str(tmp_path), limit)
        assert sorted(row.record for row in result_df.collect()) == sorted(records)
        assert parse_records(result_df).count(None) == 2


@pytest.mark.parametrize("split_bytes", [16, 10**6])
def test_multiline_records_are_reassembled_only_within_size_limit(
    spark, tmp_path, split_bytes
):
    at_limit, over_limit = ('"' + "abc\n" * 24 + suffix + '"' for suffix in ("d", "de"))
    (tmp_path / "a.csv").write_text("\n".join(["h", at_limit, over_limit, "x" * 500]))
    with cut_into(spark, split_bytes, batch_rows=5):
        actual = [
            row.record for row in read_records(spark, str(tmp_path), 100).collect()
        ]
    assert sorted(actual) == sorted([at_limit, *over_limit.split("\n"), "x" * 500])


def test_import_quarantines_malformed_records_with_raw_text(spark, tmp_path):
    valid = [f"0,7,inf,-inf,nan,1e3,,{TRAWL}", '1,7,1,,3,4, t ,"a,""b""\nc"']
    valid += ['2,7,1,2,3,4,t,5" net']
    malformed = {
        "3,7,1,2,3,4,t,net,extra": "bad_width",
        '4,7,"two\nlines"': "bad_width",
        "5,,1,2,3,4,t,net": "bad_key",
        "6,7,far,2,3,4,t,net": "bad_number",
        '7,7,1,2,3,4,t,"net': "open_quote",
    }
    csv_path = tmp_path / "points.csv"
    out_dir = tmp_path / "out"
    csv_path.write_text(HEADER + "\n".join([*malformed, *valid]), encoding="utf-8-sig")
    points_df = ingest.point_table_from_csv(spark, str(csv_path), str(out_dir))

    assert sorted(map(tuple, points_df.collect())) == [
        (7, 0, None, None, None, 1000, None, TRAWL),
        (7, 1, 1, None, 3, 4, " t ", 'a,"b"\nc'),
        (7, 2, 1, 2, 3, 4, "t", '5" net'),
    ]
    assert read_table(spark, str(out_dir), "train_points").count() == 3
    quarantine_df = read_output_table(spark, out_dir / "train_records").where(
        "table = 'quarantine'"
    )
    assert dict(quarantine_df.select("text", "fault").collect()) == malformed
    assert ["bad_width", "2"] in read_csv_rows(
        out_dir / "reports" / "train_records.csv"
    )
    with pytest.raises(PySparkException, match="in CSV record"):
        read_points_csv(spark, str(csv_path), labelled=True).select("x").collect()


@pytest.mark.parametrize(
    ("records", "n_points"), [("", 0), ("0,7,1,2,3,4,t\n1,7,,,,,,net", 1)]
)
def test_unlabelled_import_has_no_gear_column(spark, tmp_path, records, n_points):
    (tmp_path / "in.csv").write_text(HEADER + records)
    out_dir = str(tmp_path / "out")
    points_df = ingest.point_table_from_csv(
        spark, str(tmp_path / "in.csv"), out_dir, source="test"
    )
    assert "type" not in points_df.columns
    assert read_table(spark, out_dir, "test_points").count() == n_points


def test_pandas_csv_to_predictions_end_to_end(spark, tiny_dir, tmp_path):
    counts = {}
    for source in ("train", "test"):
        points_pdf = run_sql(tiny_dir, f"FROM {source}_points").to_pandas()
        points_pdf.loc[::50, ["x", "y", "time"]] = (
            np.inf,
            -np.inf,
            'noon, "about"\r\nor later',
        )
        text = points_pdf.set_index("seq").to_csv(index_label="")
        (tmp_path / f"{source}.csv").write_bytes(
            text.replace("\n", '\n0,1,"stray\n', 1).encode()
        )
        counts[source] = points_pdf.ship.value_counts()
    rows = classify.classify_from_csv(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    assert all(row.n_points == counts[row.source][row.ship] for row in rows)
    assert len(read_csv_rows(*(tmp_path / "out").glob("predictions_*"))) == len(
        counts["test"]
    )
