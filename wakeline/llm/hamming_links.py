"""Connect 64-bit fingerprints within Hamming distance 3, without enumerating all such pairs.

Fingerprints are bucketed by their Golay keys, and candidate pairs in each bucket are verified by
exact Hamming distance. A bucket emits only a spanning forest, so it has fewer edges than members.

A large cluster of near duplicates skews some buckets. Fingerprints in those buckets are rebucketed
using the pigeonhole principle: if the varying bits are divided into four groups, two linked
fingerprints agree on at least one. This repeats until every bucket is small, and loses no edges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import Batches
from wakeline.llm.golay import MAX_ERRORS, GolayHash
from wakeline.llm.scratch import ScratchDirectory
from wakeline.operators.skew import lookup_join

# Maximum rows per bucket. A fingerprint appears in many more Golay buckets than split buckets.
KEY_BUCKET_ROWS, SPLIT_BUCKET_ROWS = 512, 2_048

# Fingerprints per key generation task. Each expands to dozens of rows, which Spark cannot estimate.
ROWS_PER_TASK = 50_000


def find_spanning_edges(
    fingerprints: DataFrame, scratch: ScratchDirectory, max_distance: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values.
    """
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    repartitioned = fingerprints.repartition(
        max(parallelism, fingerprints.count() // ROWS_PER_TASK), "fingerprint"
    )
    members = repartitioned.mapInArrow(
        _add_bucket_keys, "bucket LONG, fingerprint LONG"
    )
    large_buckets = scratch.store(
        members.groupBy("bucket").count().filter(f"count > {KEY_BUCKET_ROWS}")
    )
    if large_buckets.isEmpty():
        return _verify_candidates(members, max_distance)

    with_counts = lookup_join(members, large_buckets, ["bucket"])
    edges = _verify_candidates(with_counts.filter("count IS NULL"), max_distance)
    members = (
        with_counts.filter("count IS NOT NULL")
        .selectExpr("0L AS bucket", "fingerprint")
        .distinct()
    )
    return edges.union(
        _verify_candidates(_split_large_buckets(members, scratch), max_distance)
    )


def _add_bucket_keys(batches: Batches) -> Batches:
    golay = GolayHash()
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = golay.keys(fingerprints)
        yield pa.record_batch(
            {"bucket": keys, "fingerprint": fingerprints[row_indices]}
        )


def _split_large_buckets(members: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Recursively split oversized buckets so that each near-duplicate pair still shares one."""
    members = scratch.store(members)
    n_groups = MAX_ERRORS + 1
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    buckets = members.groupBy("bucket").agg(varying_bits, F.count("*").alias("size"))
    in_group_sql = f"bit_count(shiftrightunsigned(varying, bit)) % {n_groups} = part"
    set_bit_sql = f"(mask, bit) -> mask | if({in_group_sql}, shiftleft(1L, bit), 0)"
    mask_sql = f"part -> varying & aggregate(sequence(0, 63), 0L, {set_bit_sql})"
    masks_sql = f"transform(sequence(0, {n_groups - 1}), {mask_sql}) AS masks"
    # Above 2 ** MAX_ERRORS members, every group has a varying bit, so each split makes progress.
    large_buckets = buckets.filter(f"size > {max(SPLIT_BUCKET_ROWS, 2**MAX_ERRORS)}")
    large_buckets = scratch.store(large_buckets.selectExpr("bucket", masks_sql))
    if large_buckets.isEmpty():
        return members

    with_masks = lookup_join(members, large_buckets, ["bucket"])
    rebucketed = with_masks.withColumn("mask", F.explode("masks"))
    rebucketed = rebucketed.selectExpr(
        "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
    )
    return (
        with_masks.filter("masks IS NULL")
        .drop("masks")
        .union(_split_large_buckets(rebucketed, scratch))
    )


def _verify_candidates(members: DataFrame, max_distance: int) -> DataFrame:
    """Partition by bucket and return spanning edges, verified by exact Hamming distance."""

    def generate_edges(batches: Batches) -> Batches:
        carryover = np.empty((2, 0), np.int64)
        for batch in filter(len, batches):
            rows = np.hstack(
                [carryover, [column.to_numpy() for column in batch.columns]]
            )
            complete, carryover = np.hsplit(rows, [rows[0].searchsorted(rows[0, -1])])
            yield _span(*complete, max_distance)
        yield _span(*carryover, max_distance)

    partitioned = members.select("bucket", "fingerprint").repartition("bucket")
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        generate_edges, "a LONG, b LONG"
    )


def _span(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint to the minimum of its per-bucket component; buckets must be sorted."""
    roots = np.arange(len(buckets))
    left_indices = np.flatnonzero(buckets[:-1] == buckets[1:])
    offset = 1
    bucket_ends = buckets.searchsorted(buckets[left_indices], side="right")
    while len(left_indices):
        differing_bits = (
            fingerprints[left_indices] ^ fingerprints[left_indices + offset]
        ).view(np.uint64)
        match_indices = left_indices[np.bitwise_count(differing_bits) <= max_distance]
        _union_sets(roots, match_indices, match_indices + offset)
        offset += 1
        in_bounds = left_indices + offset < bucket_ends
        left_indices = left_indices[in_bounds]
        bucket_ends = bucket_ends[in_bounds]
    component_min = fingerprints.copy()
    np.minimum.at(component_min, roots, fingerprints)
    needs_edge = component_min[roots] != fingerprints
    return pa.record_batch(
        {"a": fingerprints[needs_edge], "b": component_min[roots[needs_edge]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place, using union-find with full path compression."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left, right = left[unmerged], right[unmerged]
        low, high = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, high, low)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
