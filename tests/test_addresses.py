"""Test the storage URIs the driver passes to Python tasks. All hosts and buckets are fictitious."""

import pytest

from wakeline.storage import Location, arrow_uri, resolve_in_task


@pytest.mark.parametrize(
    ("address", "expected"),
    [
        ("s3a://bucket/fleet/v000001", "s3://bucket/fleet/v000001"),
        ("s3n://bucket/s3a://fleet", "s3://bucket/s3a://fleet"),
        ("gs://bucket/a b", "gs://bucket/a%20b"),
        ("hdfs://name.example:8020/a?b#c", "hdfs://name.example:8020/a%3Fb%23c"),
        ("abfss://box@account.example/fleet", "abfss://box@account.example/fleet"),
        ("file:/100%/渔", "file:/100%25/%E6%B8%94"),
    ],
)
def test_converts_hadoop_uri_to_arrow_uri(address, expected):
    assert arrow_uri(address) == expected


@pytest.mark.parametrize("name", ["plain", "with blank", "50%25 #1?", "渔船"])
def test_arrow_and_hadoop_resolve_same_directory(spark, tmp_path, name):
    directory = Location(spark, str(tmp_path)) / name
    filesystem, path = resolve_in_task(directory.make_folder())
    with filesystem.open_output_stream(f"{path}/note") as stream:
        stream.write(b"seen")
    assert (
        (directory / "note").read_text()
        == (tmp_path / name / "note").read_text()
        == "seen"
    )
