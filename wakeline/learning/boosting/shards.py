"""Sharded data for a group of fits, as a DataFrame with a few consecutive rows per fit and shard.

Each row packs many samples' bin indices (one byte per feature) and current raw scores. The table
is reliably checkpointed, so losing an executor recomputes one pass rather than all earlier rounds.
"""

import math
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.functions.arrays import to_matrix
from wakeline.learning.boosting.binning import Binning, assign_bins
from wakeline.learning.boosting.forests import Forest, count_rounds, from_node_rows
from wakeline.learning.boosting.running_sums import PACKING_RANGE
from wakeline.learning.boosting.settings import FitSpec
from wakeline.learning.boosting.shard_sums import Shard
from wakeline.learning.boosting.teams import Team, meeting_place
from wakeline.workspace import materialize

# Spark copies each row many times in transit, so shards are split into rows of about this size.
ROW_BYTES = 2 * 2**20

# Minimum samples per task for a team (a group of barrier tasks) to grow beyond its required size.
MEMBER_ROWS = 8_192

# Each of these per-sample arrays is serialized as one binary value per row.
_ARRAY_DTYPES = {
    "ships": "i8",
    "labels": "i4",
    "held_out": "?",
    "bins": "u1",
    "scores": "f8",
}
_FIELDS = {
    "fit": pa.int32(),
    "shard": pa.int32(),
    **dict.fromkeys(_ARRAY_DTYPES, pa.binary()),
}

_TALLY_TYPE = pa.struct(
    {
        **dict.fromkeys(("step", "held_out", "label", "pred_class", "n"), pa.int64()),
        "loss": pa.float64(),
    }
)
_MEMBER_SHARD_SCHEMA = pa.schema(_FIELDS).set(1, pa.field("member", pa.int32()))
_UPDATED_SHARD_SCHEMA = pa.schema({**_FIELDS, "tallies": pa.list_(_TALLY_TYPE)})

# Takes a fit's index in its group and one shard; returns batches for Spark to aggregate or store.
ShardTask = Callable[[int, Shard], Iterable[pa.RecordBatch]]
TeamTask = Callable[[int, Shard, Team], Iterable[pa.RecordBatch]]


class DatasetLayout(NamedTuple):
    """Size and sharding of a labelled dataset; a task may hold up to ``shard_rows`` samples.

    A fit's samples may be distributed across up to ``team_tasks`` concurrent tasks.
    """

    n_vessels: int
    n_classes: int
    n_shards: int
    shard_rows: float
    team_tasks: int = 1

    def team_sizes(self) -> range:
        """Return the task counts that can hold all samples without leaving any task empty."""
        min_tasks = math.ceil(self.n_vessels / self.shard_rows)
        is_exact = self.n_vessels**2 * self.n_classes < PACKING_RANGE
        max_tasks = (
            min(self.team_tasks, self.n_vessels // self.n_shards) if is_exact else 1
        )
        return range(
            min_tasks, min(max_tasks, max(min_tasks, self.n_vessels // MEMBER_ROWS)) + 1
        )


@dataclass(frozen=True)
class ShardTable:
    """The shards for a group of fits. Each fit is identified by its index in ``fits``."""

    fleet: DatasetLayout
    fits: Sequence[FitSpec]
    rows: DataFrame

    @classmethod
    def deal(
        cls,
        labelled: DataFrame,
        fleet: DatasetLayout,
        fits: Sequence[FitSpec],
        thresholds: Mapping[Binning, np.ndarray],
    ) -> "ShardTable":
        """Bin features map-side, then hash-partition samples into shards with raw scores of 0."""
        binnings = [Binning.of(fit) for fit in fits]
        binning_groups = [
            (
                thresholds[binning],
                [
                    fit
                    for fit, fit_binning in enumerate(binnings)
                    if fit_binning == binning
                ],
            )
            for binning in set(binnings)
        ]

        def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                features = to_matrix(batch["features"])
                samples = batch.drop_columns("features")
                for bin_edges, fit_indices in binning_groups:
                    bins = pa.array(
                        map(bytes, assign_bins(features, bin_edges)), pa.binary()
                    )
                    fits_column = pa.repeat(
                        pa.scalar(fit_indices, pa.list_(pa.int32())), len(batch)
                    )
                    yield samples.append_column("bins", bins).append_column(
                        "fits", fits_column
                    )

        def pack_shard(rows: pa.Table) -> pa.Table:
            fit = rows["fit"][0].as_py()
            shard = rows["shard"][0].as_py()
            ships, labels, folds = (
                rows[name].to_numpy() for name in ("ship", "label", "fold")
            )
            bins = np.frombuffer(b"".join(rows["bins"].to_pylist()), "u1").reshape(
                len(rows), -1
            )
            scores = np.zeros((len(rows), fleet.n_classes))
            arrays = ships, labels, folds == fits[fit].fold, bins, scores
            return _serialize_in_chunks(fit, shard, arrays)

        shard_expr = f"int(pmod(xxhash64(ship, 'shard'), {fleet.n_shards})) AS shard"
        binned_df = labelled.selectExpr(
            shard_expr, "ship", "label", "fold", "features"
        ).mapInArrow(
            bin_features,
            "shard INT, ship LONG, label INT, fold INT, bins BINARY, fits ARRAY<INT>",
        )
        exploded_df = binned_df.withColumn("fit", F.explode("fits")).drop("fits")
        shard_groups = _group_by_shard(exploded_df, range(len(fits)), fleet.n_shards)
        schema = from_arrow_schema(pa.schema(_FIELDS))
        return cls(
            fleet, fits, materialize(shard_groups.applyInArrow(pack_shard, schema))
        )

    def map(
        self, work: ShardTask, active_fits: Collection[int], schema: pa.Schema
    ) -> DataFrame:
        """Apply ``work`` to each shard of the active fits and append a ``shard`` column."""
        layout, fits = self.fleet, self.fits

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fit, shard_id, shard in _iter_shards(batches, layout, fits):
                for batch in work(fit, shard):
                    yield batch.append_column("shard", pa.repeat(shard_id, len(batch)))

        active_df = self.rows.where(F.col("fit").isin(list(active_fits)))
        return active_df.mapInArrow(
            process_partition, from_arrow_schema(schema).add("shard", "integer")
        )

    def map_in_teams(
        self,
        work: TeamTask,
        active_fits: Collection[int],
        schema: pa.Schema,
        size: int,
        n_teams: int,
    ) -> DataFrame:
        """Run ``work`` with each fit split across ``size`` barrier tasks; materialize the result.

        Teams run concurrently, each processing its fits in sequence. If a task fails, all restart.
        """
        layout, fits = self.fleet, self.fits

        def split_shard(fit: int, shard: Shard) -> Iterator[pa.RecordBatch]:
            n_parts = min(size, len(shard.ships))
            parts = zip(
                *(
                    np.array_split(getattr(shard, name), n_parts)
                    for name in _ARRAY_DTYPES
                )
            )
            for rank, arrays in enumerate(parts):
                table = _serialize_in_chunks(fit, rank, arrays)
                yield from table.rename_columns(_MEMBER_SHARD_SCHEMA.names).to_batches()

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            attempt_id = min(BarrierTaskContext.get().allGather(uuid.uuid4().hex))
            for fit, rank, shard in _iter_shards(batches, layout, fits):
                team = Team(f"{address}/{attempt_id}-{fit}", rank.as_py(), size)
                yield from work(fit, shard, team)

        member_df = (
            self.map(split_shard, active_fits, _MEMBER_SHARD_SCHEMA)
            .drop("shard")
            .toDF(*_FIELDS)
        )
        member_df = _with_partition_ids(member_df, active_fits, size).repartitionById(
            n_teams * size, "part"
        )
        with meeting_place(self.rows.sparkSession) as address:
            sorted_df = member_df.sortWithinPartitions("part")
            result_df = sorted_df.mapInArrow(
                process_partition, from_arrow_schema(schema), barrier=True
            )
            # Spark retries a failed barrier stage only if it ends in a shuffle.
            return materialize(result_df.repartition(n_teams, "fit"))

    def advance(
        self, nodes_df: DataFrame, active_fits: Collection[int]
    ) -> tuple["ShardTable", DataFrame]:
        """Apply a block of rounds to the active fits; return updated shards and per-round metrics.

        ``nodes_df`` is cogrouped with the shards, so no tree is collected or broadcast.
        """
        layout, fits = self.fleet, self.fits

        def apply_trees(shard_rows: pa.Table, node_rows: pa.Table) -> pa.Table:
            if len(shard_rows) == 0:
                return _UPDATED_SHARD_SCHEMA.empty_table()
            trees = from_node_rows(node_rows)
            rows = (
                row
                for batch in shard_rows.to_batches()
                for row in batch.to_struct_array()
            )
            return pa.concat_tables(
                _apply_trees_to_row(row, trees, layout, fits) for row in rows
            )

        replicated_df = nodes_df.withColumn(
            "shard", F.expr(f"explode(sequence(0, {layout.n_shards - 1}))")
        )
        shard_groups, node_groups = (
            _group_by_shard(df, active_fits, layout.n_shards)
            for df in (self.rows, replicated_df)
        )
        updated_df = shard_groups.cogroup(node_groups).applyInArrow(
            apply_trees, from_arrow_schema(_UPDATED_SHARD_SCHEMA)
        )
        updated_df = materialize(updated_df)
        metrics_df = updated_df.select("fit", F.inline("tallies"))
        return replace(self, rows=updated_df.drop("tallies")), metrics_df


def _group_by_shard(
    rows: DataFrame, active_fits: Collection[int], n_shards: int
) -> GroupedData:
    """Group the active fits' rows by fit and shard, balancing the groups across partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(len(active_fits) * n_shards, max(n_shards, parallelism))
    return (
        _with_partition_ids(rows, active_fits, n_shards)
        .repartitionById(n_partitions, "part")
        .groupBy("part")
    )


def _with_partition_ids(
    rows: DataFrame, active_fits: Collection[int], n_shards: int
) -> DataFrame:
    """Filter to the active fits and add a consecutive ``part`` ID for each fit and shard."""
    position_expr = f"array_position(array({', '.join(map(str, active_fits))}), fit)"
    return rows.where(f"{position_expr} > 0").selectExpr(
        "*", f"int({position_expr} * {n_shards} + shard) part"
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], fleet: DatasetLayout, fits: Sequence[FitSpec]
) -> Iterator[tuple[int, pa.Scalar, Shard]]:
    """Yield (fit index, shard ID, shard) from a partition, deserializing one shard at a time."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for (fit, shard_id), shard_rows in groupby(
        rows, lambda row: (row["fit"], row["shard"])
    ):
        yield fit.as_py(), shard_id, _deserialize_shard(list(shard_rows), fleet, fits)


def _serialize_in_chunks(
    fit: int, shard: int, arrays: Sequence[np.ndarray]
) -> pa.Table:
    *_, bins, scores = arrays
    n_chunks = min(len(bins), (bins.nbytes + scores.nbytes) // ROW_BYTES + 1)
    chunks = zip(*(np.array_split(array, n_chunks) for array in arrays))
    return pa.concat_tables(_serialize_shard(fit, shard, chunk) for chunk in chunks)


def _serialize_shard(fit: int, shard: int, arrays: Sequence[np.ndarray]) -> pa.Table:
    values = (
        array.tobytes()
        for array in map(np.ascontiguousarray, arrays, _ARRAY_DTYPES.values())
    )
    return pa.table(
        [[value] for value in (fit, shard, *values)], schema=pa.schema(_FIELDS)
    )


def _deserialize_shard(
    rows: Sequence[pa.StructScalar], fleet: DatasetLayout, fits: Sequence[FitSpec]
) -> Shard:
    buffers = {
        name: b"".join(row[name].as_buffer() for row in rows) for name in _ARRAY_DTYPES
    }
    *vectors, bins, scores = (
        np.frombuffer(buffers[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
    )
    matrices = (values.reshape(len(vectors[0]), -1) for values in (bins, scores))
    return Shard(
        fits[rows[0]["fit"].as_py()].settings, fleet.n_vessels, *vectors, *matrices
    )


def _apply_trees_to_row(
    row: pa.StructScalar, trees: Forest, fleet: DatasetLayout, fits: Sequence[FitSpec]
) -> pa.Table:
    """Update a serialized row's scores with ``trees``, recording metrics after each round."""
    shard, metrics = _deserialize_shard([row], fleet, fits).by_column(), []
    for step in range(count_rounds(trees, fleet.n_classes)):
        shard = shard.after(trees, step)
        step_metrics = shard.tallies()
        metrics.append(step_metrics | {"step": np.full_like(step_metrics["n"], step)})
    columns = [
        np.concatenate([part[name] for part in metrics]) for name in _TALLY_TYPE.names
    ]
    entries = pa.StructArray.from_arrays(columns, type=_TALLY_TYPE)
    arrays = [getattr(shard, name) for name in _ARRAY_DTYPES]
    serialized = _serialize_shard(row["fit"].as_py(), row["shard"].as_py(), arrays)
    return serialized.append_column(
        "tallies", pa.ListArray.from_arrays([0, len(entries)], entries)
    )
