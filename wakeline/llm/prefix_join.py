"""A sort-merge range join of strings with their prefixes.

The strings that start with a prefix form an interval in sort order, and any two such intervals
are either disjoint or nested. Both sides are range-partitioned and sorted together. A single pass
then maintains a stack of the prefixes whose intervals are open. Neither side is broadcast.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from wakeline.llm.batches import Batches
from wakeline.workspace import materialize

# Range bounds are chosen from a sample of this many keys per range, each truncated to this length.
SAMPLES_PER_RANGE, BOUND_CHARS = 20, 512


def join_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``probe`` with the ``matches`` whose key is a prefix of its key, shortest first.

    ``probes`` has the columns ``key`` and ``probe``. ``prefixes`` has a unique ``key`` and the
    string ``match``. Keys must not be null. Probes with equal keys go to the same partition, so
    hot keys should have a salt appended.
    """
    probes = materialize(probes)
    prefixes = materialize(prefixes)
    bounds = _compute_range_bounds(probes.select("key").union(prefixes.select("key")))
    encoded_bounds = np.array([bound.encode() for bound in bounds], object)
    broadcast_bounds = probes.sparkSession.sparkContext.broadcast(encoded_bounds)

    @F.arrow_udf("int")
    def get_partition_id(keys: pa.Array) -> pa.Array:
        indices = broadcast_bounds.value.searchsorted(
            keys.to_numpy(zero_copy_only=False), side="right"
        )
        return pa.array(indices, pa.int32())

    # Replicate each prefix to every range its interval overlaps. 0xFF sorts after any UTF-8 byte.
    key = F.col("key").cast("binary")
    partition_ids = F.explode(
        F.sequence(
            get_partition_id(key), get_partition_id(F.concat(key, F.lit(b"\xff")))
        )
    )
    combined = probes.withColumn("range", get_partition_id(key)).unionByName(
        prefixes.withColumn("range", partition_ids), allowMissingColumns=True
    )
    partitioned = combined.repartitionById(len(bounds) + 1, "range").drop("range")
    partitioned = partitioned.sortWithinPartitions("key", F.asc_nulls_last("match"))
    matches_field = StructField("matches", ArrayType(prefixes.schema["match"].dataType))
    return partitioned.mapInArrow(
        _match_sorted_prefixes, StructType([combined.schema["probe"], matches_field])
    )


def _compute_range_bounds(keys: DataFrame) -> list[str]:
    """Sample bounds for roughly equal key ranges. They affect load balance, never the result."""
    n_ranges = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, n_ranges * SAMPLES_PER_RANGE / max(1, keys.count()))
    sample = (
        keys.sample(fraction, seed=0)
        .select(F.substring("key", 1, BOUND_CHARS))
        .collect()
    )
    sorted_keys = sorted(key for (key,) in sample)
    step = -(-len(sorted_keys) // n_ranges) or 1
    return sorted(set(sorted_keys[step::step]))


def _match_sorted_prefixes(batches: Batches) -> Batches:
    stack: list[tuple[str, str]] = []
    for batch in batches:
        matches = []
        for key, match in zip(batch["key"].to_pylist(), batch["match"].to_pylist()):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if match is None:
                matches.append([active for _, active in stack])
            else:
                stack.append((key, match))
        probes = batch["probe"].filter(batch["match"].is_null())
        yield pa.record_batch(
            {"probe": probes, "matches": pa.array(matches, pa.list_(pa.string()))}
        )
