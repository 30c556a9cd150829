"""One-vs-rest scores packed into arrays, with thousands of a group's scores per row.

Each packed row stores the scores of vessels in its class as ``positives`` and the rest as
``negatives``. Scores are encoded as integers that preserve Spark's ordering: nulls first, NaN last.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from wakeline.functions.arrays import flatten_to_numpy, to_lists
from wakeline.functions.scores import class_column_names

# Group size in equivalent unpacked rows: a packed score takes 1/16 of the space of a row.
PACKED_SIZE = "sum(size(positives) + size(negatives)) div 16"

_PACK_COLUMNS = ("positives", "negatives")


def pack_scores(scores: DataFrame, by: Sequence[str], n_classes: int) -> DataFrame:
    """Pack scores by group and ``class_id`` without a shuffle, skipping those with null labels."""
    array_cols = (F.lit(None).cast("array<long>").alias(name) for name in _PACK_COLUMNS)
    schema = scores.select(
        *by, F.lit(None).cast("int").alias("class_id"), *array_cols
    ).schema
    # Arrow can only group by atomic types and needs at least one grouping key.
    key_exprs = [
        (
            F.col(name)
            if isinstance(field.dataType, AtomicType)
            else F.to_json(F.struct(name))
        )
        for name, field in zip(by, schema)
    ]
    key_exprs = {f"_key{i}": key for i, key in enumerate(key_exprs or [F.lit(0)])}
    keys = list(key_exprs)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indexed = pa.table(
                {key: batch[key] for key in keys} | {"row": np.arange(len(batch))}
            )
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "list")]
            )
            order, sizes = flatten_to_numpy(groups["row_list"]), pc.list_value_length(
                groups["row_list"]
            )
            starts = np.cumsum(sizes.to_numpy()) - sizes.to_numpy()
            key_values = [
                column.take(order[starts]) for column in batch.columns[: len(by)]
            ]
            labels = batch["_label"].to_numpy(zero_copy_only=False)[order]
            for class_id, name in enumerate(class_column_names("_p", n_classes)):
                values, classes = _to_sort_keys(batch[name])[order], np.full(
                    len(starts), class_id
                )
                arrays = (
                    to_lists(values[mask], np.add.reduceat(mask, starts, dtype=int))
                    for mask in (
                        labels == class_id,
                        (labels != class_id) & ~np.isnan(labels),
                    )
                )
                yield pa.record_batch(
                    [*key_values, classes.astype(np.int32), *arrays], schema.names
                )

    casts = {
        f"_{n}": F.col(n).cast("double")
        for n in ("label", *class_column_names("p", n_classes))
    }
    return (
        scores.withColumns(key_exprs | casts)
        .select(*by, *keys, *casts)
        .mapInArrow(pack, schema)
    )


def count_concordant_pairs(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positives, negatives and concordant pairs (``wins``) per group; ties count as 0.5."""
    counts = (
        "bigint(NULL) AS n_positive",
        "bigint(NULL) AS n_negative",
        "double(NULL) AS wins",
    )
    schema = packed.select(*keys, *map(F.expr, counts)).schema

    def count_pairs(group: pa.Table) -> pa.Table:
        positives, negatives = (
            np.sort(flatten_to_numpy(group[name])) for name in _PACK_COLUMNS
        )
        n_concordant = (
            sum(
                negatives.searchsorted(positives, side).sum()
                for side in ("left", "right")
            )
            / 2
        )
        totals = [len(positives)], [len(negatives)], [n_concordant]
        return pa.table([*(group[key][:1] for key in keys), *totals], schema.names)

    return packed.groupBy(*keys).applyInArrow(count_pairs, schema)


def unpack_scores(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the packed arrays into one row per ``score``, with a ``positive`` flag."""
    stacked = packed.select(
        *keys, F.expr("stack(2, true, positives, false, negatives) (positive, s)")
    )
    return stacked.select(*keys, "positive", F.explode("s").alias("score"))


def _to_sort_keys(scores: pa.Array) -> np.ndarray:
    values = scores.to_numpy(zero_copy_only=False)
    limits = np.iinfo(np.int64)
    # Non-negative doubles keep their order when their bits are reinterpreted as integers.
    magnitudes = np.abs(values).view(np.int64)
    sort_keys = np.where(values < 0, -magnitudes, magnitudes)
    sort_keys[np.isnan(values)] = limits.max
    sort_keys[scores.is_null().to_numpy(zero_copy_only=False)] = limits.min
    return sort_keys
