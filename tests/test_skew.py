"""Tests that skew-aware plans match the standard plans and distribute hot-key rows."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_tables_equal, physical_plan
from wakeline import limits
from wakeline.operators import skew

SCANS = {
    "pos": skew.POSITION,
    "n": skew.GROUP_SIZE,
    "running": skew.sum_before("value"),
    "previous": skew.last_before("value"),
    "total": skew.group_sum("value"),
    "lowest": skew.group_min("value"),
}


@pytest.fixture
def rows(spark):
    """Skewed data: key 0 has half the rows, widely spaced sort keys and a long run of nulls."""
    return spark.range(0, 2000, 1, 4).selectExpr(
        "id * id * id AS seq",
        "if(id % 2 = 0, 0, id % 41) AS key",
        "if(id BETWEEN 300 AND 1100 OR id % 7 = 0, NULL, id * 31 % 17) AS value",
    )


def test_skew_aware_scans_match_window_functions(rows, set_limit):
    expected = skew.scan_groups(skew.split_by_size(rows, ["key"]), ["seq"], SCANS)
    set_limit(limits.MAX_GROUP_ROWS, 100)
    groups = skew.split_by_size(rows, ["key"])
    assert [row.key for row in groups.hot.select("key").distinct().collect()] == [0]
    assert_tables_equal(skew.scan_groups(groups, ["seq"], SCANS), expected)


def test_hot_group_is_distributed_across_partitions(spark, rows, set_limit):
    set_limit(limits.MAX_GROUP_ROWS, 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = skew.with_position(rows, ["key"], ["seq"])
        numbered = numbered.withColumn("task", F.spark_partition_id())
        partition_sizes = (
            numbered.filter("key = 0 AND pos >= 0").groupBy("task").count().collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len(partition_sizes) > 4 and max(row["count"] for row in partition_sizes) < 400
    )


def test_input_is_unchanged_without_hot_groups(rows):
    groups = skew.split_by_size(rows, ["key"])
    assert groups.hot is None and groups.ordinary is rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes, is_salted", [(10, True), (100, False)])
def test_lookup_join_above_broadcast_limit_matches_standard_join(
    spark, rows, set_limit, how, broadcast_bytes, is_salted
):
    rows = rows.withColumn("key", F.expr("if(seq % 5 = 0, NULL, key)"))
    lookup = spark.range(0, 30, 2).selectExpr("id AS key", "concat('n', id) AS name")
    set_limit(limits.MAX_GROUP_ROWS, 100)
    set_limit(limits.MAX_BROADCAST_BYTES, broadcast_bytes)
    joined = skew.lookup_join(rows, lookup, ["key"], how)
    assert "SortMergeJoin" in physical_plan(joined)
    assert ("_origin" in physical_plan(joined)) == is_salted
    assert_tables_equal(joined, rows.join(lookup, "key", how))


def test_large_lookup_without_hot_keys_uses_single_shuffle_join(spark, rows, set_limit):
    set_limit(limits.MAX_BROADCAST_BYTES, 10)
    lookup = spark.range(0, 30, 2).selectExpr("id AS key", "concat('n', id) AS name")
    joined = skew.lookup_join(rows, lookup, ["key"])
    assert physical_plan(joined).count(
        "Join"
    ) == 1 and "Broadcast" not in physical_plan(joined)
    assert_tables_equal(joined, rows.join(lookup, "key", "left"))


def test_string_length_counts_towards_broadcast_limit(spark, rows, set_limit):
    set_limit(limits.MAX_BROADCAST_BYTES, 1000)
    for length, join_strategy in ((10, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        lookup = spark.range(2).selectExpr(
            "id AS key", f"repeat('x', {length}) AS name"
        )
        assert join_strategy in physical_plan(skew.lookup_join(rows, lookup, ["key"]))
