"""Skew-aware joins and window functions that stay parallel when one key dominates a table.

Unconfigured transponders all report under the same factory-default id, so a single "track" can be
a third of a table, and most vessels share one gear class. Plain aggregations are unaffected because
Spark partially aggregates before the shuffle. Joins and ordered windows suffer from the skew, so
they use the operators in this module.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wakeline.functions.formulas import as_columns, quoted
from wakeline.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from wakeline.workspace import materialize

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Up to this many hot keys are matched with a literal filter, which pushes down to the Parquet scan.
MAX_LITERAL_KEYS = 16

# A chunk of a hot group may be this many times the maximum size of an ordinary group.
CHUNK_GROWTH_FACTOR = 16

# Once this cap is reached, chunks grow larger and their windows spill to disk.
MAX_CHUNKS = 100_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table that has one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup is broadcast if its
    estimated size is small enough. Otherwise a sort-merge join handles all but the hot keys, whose
    lookup rows are sized separately and use a broadcast join or, if too large, a salted join.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    if _fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)

    hot_keys = (
        _find_hot_keys(df, keys).orderBy(F.desc("_rows"), *keys).limit(MAX_HOT_KEYS)
    )
    hot_keys = materialize(
        hot_keys.select(*(F.col(key).alias(f"_heavy_{key}") for key in keys))
    )
    if hot_keys.isEmpty():
        return df.join(lookup.hint("merge"), keys, how)

    is_hot = reduce(
        operator.and_, (F.col(k).eqNullSafe(F.col(f"_heavy_{k}")) for k in keys)
    )
    ordinary_df = df.join(F.broadcast(hot_keys), is_hot, "left_anti")
    hot_df = df.join(F.broadcast(hot_keys), is_hot, "left_semi")
    hot_lookup = materialize(lookup.join(F.broadcast(hot_keys), is_hot, "left_semi"))
    if _fits_broadcast(hot_lookup):
        hot_joined = hot_df.join(F.broadcast(hot_lookup), keys, how)
    else:
        hot_joined = _partition_salted_join(hot_df, hot_lookup, keys, how)
    return ordinary_df.join(lookup.hint("merge"), keys, how).unionByName(hot_joined)


def _partition_salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a sort-merge join salted by source partition id, to spread each key across tasks."""
    # Materialize the salt so both join sides see the same values, even after an executor is lost.
    salted = materialize(df.withColumn("_origin", F.spark_partition_id()))
    salted_lookup = (
        salted.select(*keys, "_origin").distinct().join(lookup.hint("merge"), keys)
    )
    return salted.join(salted_lookup.hint("merge"), [*keys, "_origin"], how).drop(
        "_origin"
    )


def _fits_broadcast(df: DataFrame) -> bool:
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size_exprs.append(f"ifnull(octet_length(string({quoted(field.name)})), 0)")
    n_bytes = df.selectExpr(f"ifnull(sum({' + '.join(size_exprs)}), 0)").first()[0]
    return n_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], size_expr: str = "count(*)"
) -> DataFrame:
    sizes = df.groupBy(*keys).agg(F.expr(f"{size_expr} AS _rows"))
    return sizes.filter(f"_rows > {MAX_GROUP_ROWS.of(df.sparkSession)}")


@dataclass(frozen=True)
class Groups:
    """A table split into ``ordinary`` groups that fit in one task and ``hot`` ones that do not."""

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_rows: int = 0

    @property
    def n_pieces(self) -> int:
        """Number of chunks for the hot rows; chunks grow larger once there are two per core."""
        spark = self.ordinary.sparkSession
        n_base_chunks = math.ceil(self.hot_rows / MAX_GROUP_ROWS.of(spark))
        target = max(
            2 * spark.sparkContext.defaultParallelism,
            n_base_chunks // CHUNK_GROWTH_FACTOR,
        )
        return min(n_base_chunks, target, MAX_CHUNKS)

    def collected(self, order_by: str, series: Mapping[str, str]) -> DataFrame:
        """Collect each ordinary group's ``series`` into a ``track`` array sorted by ``order_by``."""
        fields = ", ".join(
            f"double({value}) AS {name}" for name, value in series.items()
        )
        track = F.expr(
            f"sort_array(collect_list(struct({order_by}, {fields}))) AS track"
        )
        return self.ordinary.groupBy(*self.keys).agg(track)


def split_by_size(
    df: DataFrame, keys: Sequence[str], size_expr: str = "count(*)"
) -> Groups:
    """Count the rows per non-null key and split off the groups larger than ``MAX_GROUP_ROWS``.

    This triggers a job that reads only the keys. ``df`` is evaluated again afterwards, so it should
    be a scan or a materialized table. For rows that hold arrays, the aggregate ``size_expr`` gives
    the group size in equivalent unpacked rows.
    """
    keys = tuple(keys)
    hot_keys = _find_hot_keys(df, keys, size_expr)
    key_rows = hot_keys.take(MAX_LITERAL_KEYS + 1)
    if not key_rows:
        return Groups(keys, df)
    if len(key_rows) <= MAX_LITERAL_KEYS:
        predicates = (
            reduce(operator.and_, (F.col(k) == row[k] for k in keys))
            for row in key_rows
        )
        is_hot = reduce(operator.or_, predicates)
        return Groups(
            keys,
            df.filter(~is_hot),
            df.filter(is_hot),
            sum(r["_rows"] for r in key_rows),
        )

    hot_keys = materialize(hot_keys)
    with_sizes = lookup_join(df, hot_keys, keys).select(*df.columns, "_rows")
    ordinary = with_sizes.filter("_rows IS NULL").drop("_rows")
    hot = with_sizes.filter("_rows IS NOT NULL").drop("_rows")
    return Groups(keys, ordinary, hot, hot_keys.selectExpr("sum(_rows)").first()[0])


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed on consecutive chunks of a group and then merged."""

    function: str
    value: str
    earlier_rows_only: bool

    def over(
        self, value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        """Build the SQL window expression over ``value``."""
        call = (
            f"last({value}, true)"
            if self.function == "last"
            else f"{self.function}({value})"
        )
        frame_end = "1 PRECEDING" if self.earlier_rows_only else "UNBOUNDED FOLLOWING"
        window = (
            f"{call} OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )
        is_running_sum = self.earlier_rows_only and self.function == "sum"
        return f"coalesce({window}, 0)" if is_running_sum else window

    def per_piece(self, order_by: Sequence[str]) -> str:
        """Build the partial aggregate expression for one chunk."""
        if self.function != "last":
            return f"{self.function}({self.value})"
        non_null_filter = f"FILTER (WHERE {self.value} IS NOT NULL)"
        return f"max_by({self.value}, struct({', '.join(order_by)})) {non_null_filter}"

    def stitched(self, within_chunk: str, across_chunks: str) -> str:
        """Merge the within-chunk and cross-chunk expressions into a row's final value."""
        if not self.earlier_rows_only:
            return across_chunks
        if self.function == "last":
            return f"coalesce({within_chunk}, {across_chunks})"
        return f"{within_chunk} + {across_chunks}"


def sum_before(value: str) -> Scan:
    """Return a scan that sums ``value`` over the group's preceding rows; 0 for the first row."""
    return Scan("sum", value, earlier_rows_only=True)


def last_before(value: str) -> Scan:
    """Return a scan for the last non-null ``value`` in the group's preceding rows."""
    return Scan("last", value, earlier_rows_only=True)


def group_sum(value: str) -> Scan:
    """Return a scan for the sum of ``value`` over the whole group."""
    return Scan("sum", value, earlier_rows_only=False)


def group_min(value: str) -> Scan:
    """Return a scan for the minimum of ``value`` over the whole group."""
    return Scan("min", value, earlier_rows_only=False)


def group_max(value: str) -> Scan:
    """Return a scan for the maximum of ``value`` over the whole group."""
    return Scan("max", value, earlier_rows_only=False)


POSITION = sum_before("1")
GROUP_SIZE = group_sum("1")


def scan_groups(
    groups: Groups, order_by: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Add one column per scan. The ascending ``order_by`` columns must be unique within a group."""
    windows = {
        name: scan.over(scan.value, groups.keys, order_by)
        for name, scan in scans.items()
    }
    windowed = groups.ordinary.select("*", *as_columns(windows))
    if groups.hot is None:
        return windowed
    return windowed.unionByName(scan_hot_groups(groups, order_by, scans))


def scan_hot_groups(
    groups: Groups, order_by: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Compute ``scan_groups`` for the hot groups only.

    The groups are range-partitioned into chunks by ``order_by``. The cross-chunk window then only
    needs one row of partial aggregates per chunk.
    """
    partitioned = groups.hot.repartitionByRange(
        groups.n_pieces, *groups.keys, *order_by
    )
    # Range boundaries are sampled, so materialize to give both consumers the same chunks.
    chunks = materialize(partitioned.withColumn("_piece", F.spark_partition_id()))
    chunk_keys = [*groups.keys, "_piece"]

    partial_aggs = {
        f"_own_{name}": scan.per_piece(order_by) for name, scan in scans.items()
    }
    across_chunks = {
        f"_others_{name}": scan.over(f"_own_{name}", groups.keys, ["_piece"])
        for name, scan in scans.items()
    }
    merged = {
        name: scan.stitched(
            scan.over(scan.value, chunk_keys, order_by), f"_others_{name}"
        )
        for name, scan in scans.items()
    }
    chunk_stats = chunks.groupBy(*chunk_keys).agg(*as_columns(partial_aggs))
    # Without the hint, Spark may send a small hot group to the single task holding its aggregates.
    chunk_stats = chunk_stats.select(*chunk_keys, *as_columns(across_chunks)).hint(
        "shuffle_hash"
    )
    return chunks.join(chunk_stats, chunk_keys).select(
        *groups.hot.columns, *as_columns(merged)
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str = "pos"
) -> DataFrame:
    """Add each row's 0-based index within its group."""
    return scan_groups(split_by_size(df, keys), order_by, {output_col: POSITION})


def salt_column(n_buckets: Column, *id_cols: str) -> Column:
    """Hash the columns that identify a row into a deterministic salt in ``[0, n_buckets)``."""
    return F.pmod(F.xxhash64(*id_cols), n_buckets).cast("int")
