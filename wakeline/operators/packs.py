"""A block nested-loop join whose shuffle size does not grow with the number of row pairs.

Each side is sorted once, split into *packs* (serialized Arrow tables of bounded size) and
materialized. Each task of the Cartesian product then reads one stored pack from each side.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.workspace import materialize

# Approximate number of rows that a task processes from each side of the join.
PACK_ROWS = 16_384

_PACK_SCHEMA = pa.schema({"_root": pa.int64(), "pack": pa.binary()})

Batches = Iterator[pa.RecordBatch]


def meet_in_packs(
    rows: DataFrame,
    others: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Join the packs of ``rows`` and ``others`` on ``_root`` and apply ``work`` to each pair.

    Both sides must be materialized and have a ``cell`` column, used to partition and sort the packs.
    """
    arrow_schema = to_arrow_schema(schema.toNullable())

    def process_pack_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for pair in zip(batch["pack"], batch["other"]):
                result = work(
                    *(pa.ipc.open_stream(pack.as_buffer()).read_all() for pack in pair)
                )
                yield from result.select(arrow_schema.names).cast(
                    arrow_schema
                ).to_batches(PACK_ROWS)

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    right_packs = (
        _pack_rows(others, 1).toDF("_root", "other").hint("shuffle_replicate_nl")
    )
    return (
        _pack_rows(rows, parallelism)
        .join(right_packs, "_root")
        .mapInArrow(process_pack_pairs, schema.toNullable())
    )


def _pack_rows(rows: DataFrame, min_partitions: int) -> DataFrame:
    """Serialize rows into at least ``min_partitions`` partitions, each with a pack per ``_root``."""

    def serialize_partition(batches: Batches) -> Batches:
        if not (buffered := list(batches)):
            return
        table = pa.Table.from_batches(buffered).sort_by("cell")
        for root in table["_root"].unique():
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, table.schema) as writer:
                writer.write_table(table.filter(pc.equal(table["_root"], root)))
            yield pa.record_batch(
                [[root.as_py()], [stream.getvalue().to_pybytes()]], schema=_PACK_SCHEMA
            )

    n_partitions = max(min_partitions, math.ceil(rows.count() / PACK_ROWS))
    partitioned = rows.repartitionByRange(
        n_partitions, "_root", "cell", F.xxhash64(*rows.columns)
    )
    return materialize(
        partitioned.mapInArrow(serialize_partition, from_arrow_schema(_PACK_SCHEMA))
    )
