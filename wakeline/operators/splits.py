"""Holdout splits and folds. They depend only on the vessels and the seed, not on row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.skew import (
    GROUP_SIZE,
    POSITION,
    scan_groups,
    split_by_size,
    with_position,
)

_HASH_RANGE = 2**32


def _ship_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "ship")


def with_holdout(
    vessels: DataFrame, fraction: float = 0.2, seed: int = 1234
) -> DataFrame:
    """Add a ``held_out`` flag that is true for each vessel with probability ``fraction``."""
    hash_value = F.pmod(_ship_hash(seed), F.lit(_HASH_RANGE))
    return vessels.withColumn("held_out", hash_value < fraction * _HASH_RANGE)


def with_random_folds(vessels: DataFrame, n_folds: int = 5, seed: int = 0) -> DataFrame:
    """Assign a random ``fold`` to each vessel independently. This needs no shuffle."""
    return vessels.withColumn(
        "fold", F.pmod(_ship_hash(seed), F.lit(n_folds)).cast("int")
    )


def with_stratified_folds(
    vessels: DataFrame, n_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Assign a random stratified ``fold``; per ``label``, fold sizes differ by at most one."""
    hashed = vessels.withColumn("ticket", _ship_hash(seed))
    indexed = with_position(hashed, ["label"], ["ticket", "ship"])
    return indexed.withColumn("fold", F.expr(f"int(pos % {n_folds})")).drop(
        "ticket", "pos"
    )


def with_ordered_folds(vessels: DataFrame, n_folds: int = 5) -> DataFrame:
    """Assign a ``fold`` by splitting each ``label``'s vessels, in id order, into contiguous ranges.

    Within a label, fold sizes differ by at most one and the larger folds come first.
    """
    scans = {"pos": POSITION, "n": GROUP_SIZE}
    indexed = scan_groups(split_by_size(vessels, ["label"]), ["ship"], scans)
    base_size = f"(n div {n_folds})"
    n_large = f"(n % {n_folds})"
    in_large_fold = f"pos < {n_large} * ({base_size} + 1)"
    fold = f"if({in_large_fold}, pos div ({base_size} + 1), (pos - {n_large}) div {base_size})"
    return indexed.withColumn("fold", F.expr(f"int({fold})")).drop(*scans)
