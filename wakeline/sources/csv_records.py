r"""Splittable, parallel record reader for CSV files of any size with multiline fields.

At the start of a line, the parser is either inside or outside a quoted field. Each line's state
transition depends only on that line, and transitions compose (Ge et al., "Speculative Distributed
CSV Data Parsing for Big Data Analytics", 2019):

1. Each split computes its final state for both possible initial states.
2. A prefix scan over those summaries, one row per split, resolves each split's initial state.
3. Each split assembles its own lines into records. Only the fragments of records that cross a
   split boundary are shuffled.

A quote opens a field only at the start of the field and is literal text elsewhere. An opening quote
is unmatched if, on a later line, its field reaches an unescaped quote that does not end a field, or
reaches the end of the file. The lines in between are then parsed individually, so an unmatched
quote corrupts only its own record. Lines end in ``\n`` or ``\r\n``.
"""

from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.workspace import materialize

# A quote is also treated as unmatched if it is still open after this many bytes of further lines.
MAX_RECORD_BYTES = 16 * 2**20

# Possessive quantifiers match in linear time without growing the stack, for any field length.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_CONTINUES_FIELD = rf'\A{_QUOTED_TEXT}(?:\z|",|"\r?\z)'

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

_SPLIT_KEY = ["file", "split"]
_SPLIT_FIELDS = dict.fromkeys(_SPLIT_KEY, pa.int64())
_SUMMARY_SCHEMA = pa.schema(
    _SPLIT_FIELDS | dict.fromkeys(("from_outside", "from_inside", "filled"), pa.bool_())
)

# A fragment is the part of a record that lies within one split. It is ``open`` if it ends inside
# quotes, and ``shared`` if the record may extend into an adjacent split.
_FRAGMENT_SCHEMA = pa.schema(
    {"text": pa.large_string(), "n_bytes": pa.int64()}
    | dict.fromkeys(("begins", "open", "is_header", "shared"), pa.bool_())
)

Batches = Iterator[pa.RecordBatch]


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read a file or folder into a raw ``record`` column, skipping blank lines and file headers.

    ``max_record_bytes`` limits only multiline records; a single line may have any length.
    """
    lines = _read_lines(spark, path)
    states = materialize(
        _compute_split_states(lines.drop("text")).where("inside OR after OR has_header")
    )
    skip_merge_expr = f"open OR n_bytes > {max_record_bytes}"

    def build_fragments(splits: DataFrame, how: str) -> DataFrame:
        # Safe to broadcast: there is at most one row per split, and the driver already holds the
        # list of splits. The broadcast join also preserves line order.
        joined_df = lines.join(F.broadcast(splits), _SPLIT_KEY, how)
        schema = from_arrow_schema(
            pa.schema([*pa.schema(_SPLIT_FIELDS), *_FRAGMENT_SCHEMA])
        )
        return joined_df.mapInArrow(
            lambda batches: _join_lines(batches, max_record_bytes), schema
        )

    fragments = build_fragments(states, "left").where("NOT shared")
    fragments = fragments.selectExpr(
        "text", "is_header", f"{skip_merge_expr} AS unjoined"
    )
    boundary_splits = states.where("inside OR after")
    if not boundary_splits.isEmpty():
        boundary_fragments = materialize(
            build_fragments(boundary_splits, "inner").where("shared")
        )
        fragments = fragments.unionByName(
            _merge_across_splits(boundary_fragments, skip_merge_expr)
        )

    explode_expr = (
        r"posexplode(if(unjoined, split(text, '\n'), array(text))) AS (place, line)"
    )
    strip_cr_expr = (
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    )
    records = fragments.selectExpr("is_header", explode_expr).where(
        "place > 0 OR NOT is_header"
    )
    return records.where(r"line NOT IN ('', '\r')").selectExpr(strip_cr_expr)


def parse_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if it ends inside a quoted field."""

    def unquote(field: Column) -> Column:
        inner, rest = (
            F.regexp_extract(field, f'(?s)"({_QUOTED_TEXT})"(.*)', n) for n in (1, 2)
        )
        text = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
        return F.when(field.startswith('"'), text).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    fast_path = F.when(~record.contains('"'), F.split(record, ","))
    return fast_path.when(
        ~record.rlike(_ENDS_IN_QUOTES), F.transform(raw_fields, unquote)
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines in file order, with their ``text``, split key and quote state transitions."""
    # Split boundaries depend on the config of the session that created the scan. A dedicated
    # session keeps them stable across passes, even if the cluster or the caller's config changes.
    scan_session = spark.newSession()
    scan_session.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Spark rejects changes to static, application-wide settings.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    scan = scan_session.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path)", "_metadata.file_block_start", "value"
    )
    lines = spark.sql("SELECT 0L AS file, 0L AS split, '' AS text LIMIT 0").union(scan)

    text = F.col("text")
    has_quote = text.contains('"')
    lines = lines.select(
        "*",
        (~text.isin("", "\r")).alias("filled"),
        (has_quote & text.rlike(_ENDS_IN_QUOTES)).alias("from_outside"),
        (~has_quote | text.rlike(_CONTINUES_FIELD)).alias("continues"),
    )
    stays_in_quotes = ~has_quote | F.concat(F.lit('"'), text).rlike(_ENDS_IN_QUOTES)
    from_inside = F.when(F.col("continues"), stays_in_quotes).otherwise(
        F.col("from_outside")
    )
    return lines.withColumn("from_inside", from_inside)


def _compute_split_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial (``inside``) and final (``after``) quote state.

    ``has_header`` marks the split that contains the file's header.
    """

    def summarize(batches: Batches) -> Batches:
        for key, split_batches in _group_by_split(batches):
            end_states, has_content = [False, True], False
            for batch in split_batches:
                end_states = [
                    _quote_states_after(batch, in_quotes)[-1]
                    for in_quotes in end_states
                ]
                has_content |= batch["filled"].true_count > 0
            yield pa.record_batch(
                [[value] for value in (*key, *end_states, has_content)],
                schema=_SUMMARY_SCHEMA,
            )

    # Like a line, a split either preserves the quote state, toggles it, or resets it to a constant.
    window = "OVER (PARTITION BY file ORDER BY split)"
    toggle_parity = (
        f"count_if(from_outside AND NOT from_inside) {window} % 2 = 1 AS swapped"
    )
    last_reset = f"last(if(from_outside = from_inside, from_inside != swapped, NULL), true) {window}"
    return (
        lines.mapInArrow(summarize, from_arrow_schema(_SUMMARY_SCHEMA))
        .selectExpr(
            "*",
            toggle_parity,
            f"filled AND count_if(filled) {window} = 1 AS has_header",
        )
        .selectExpr(
            *_SPLIT_KEY,
            "has_header",
            f"ifnull({last_reset}, false) != swapped AS after",
        )
        .selectExpr("*", f"lag(after, 1, false) {window} AS inside")
    )


def _merge_across_splits(fragments: DataFrame, skip_merge_expr: str) -> DataFrame:
    """Merge record fragments across split boundaries, except where ``skip_merge_expr`` is true."""
    join_keys = [*_SPLIT_KEY, "begins"]
    numbered_df = fragments.drop("text", "is_header").selectExpr(
        "*", "count_if(begins) OVER (PARTITION BY file ORDER BY split, begins) AS run"
    )
    record_window = "OVER (PARTITION BY file, run)"
    totals = (
        f"bool_and(open) {record_window} AS open",
        f"sum(n_bytes) {record_window} AS n_bytes",
    )
    flags_df = numbered_df.selectExpr(*join_keys, "run", *totals).withColumn(
        "unjoined", F.expr(skip_merge_expr)
    )
    joined_df = fragments.select(*join_keys, "text", "is_header").join(
        flags_df, join_keys
    )
    grouped = joined_df.groupBy(
        "file", "run", "unjoined", F.expr("if(unjoined, split, 0) AS part")
    )
    text = F.expr(
        r"array_join(sort_array(collect_list(struct(split, text))).text, '\n') AS text"
    )
    return grouped.agg(text, F.bool_or("is_header").alias("is_header")).drop(
        "file", "run", "part"
    )


def _group_by_split(batches: Batches) -> Iterator[tuple[list[int], Batches]]:
    """Group a task's lines by split, yielding each split's key and batches in order."""

    def slice_batches() -> Batches:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name] for name in _SPLIT_KEY])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        slice_batches(), lambda batch: [batch[name][0].as_py() for name in _SPLIT_KEY]
    )


def _quote_states_after(lines: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
    """Return whether the parser is inside quotes after each line, starting from ``in_quotes``."""
    from_outside = np.asarray(lines["from_outside"])
    from_inside = np.asarray(lines["from_inside"])
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    resets = from_outside == from_inside
    return (
        np.append(in_quotes, (from_inside ^ toggle_parity)[resets])[resets.cumsum()]
        ^ toggle_parity
    )


def _join_lines(batches: Batches, max_record_bytes: int) -> Batches:
    for key, split_batches in _group_by_split(batches):
        for fragments in _iter_split_fragments(split_batches, max_record_bytes):
            texts, *metadata = fragments.columns
            columns = [
                *(np.full(len(fragments), value) for value in key),
                texts.cast(pa.string()),
            ]
            yield pa.record_batch(
                [*columns, *metadata], [*_SPLIT_KEY, *_FRAGMENT_SCHEMA.names]
            )


def _iter_split_fragments(
    batches: Iterable[pa.RecordBatch], max_record_bytes: int
) -> Batches:
    """Yield a split's record fragments.

    An open fragment at the end of a batch is buffered and prepended to the next as a single line.
    """
    pending, in_quotes, expect_header = (
        pa.RecordBatch.from_pylist([], _FRAGMENT_SCHEMA),
        None,
        None,
    )
    for batch in batches:
        if in_quotes is None:
            in_quotes, expect_header = (
                bool(batch[n][0].as_py()) for n in ("inside", "has_header")
            )
        end_states = _quote_states_after(batch, in_quotes)
        has_content = np.asarray(batch["filled"])
        starts_record = ~(
            np.append(in_quotes, end_states[:-1]) & np.asarray(batch["continues"])
        )
        is_header = has_content & (has_content.cumsum() == 1) & expect_header
        in_quotes = end_states[-1]
        expect_header = expect_header and not has_content.any()

        n_bytes = pc.add(pc.binary_length(batch["text"]), 1)
        columns = [
            batch["text"],
            n_bytes,
            starts_record,
            end_states,
            is_header,
            ~starts_record,
        ]
        fragments = _merge_continuation_lines(
            pa.concat_batches(
                [pending, pa.record_batch(columns, schema=_FRAGMENT_SCHEMA)]
            )
        )
        pending = fragments[len(fragments) - int(in_quotes) :]
        yield fragments[: len(fragments) - len(pending)]
        if in_quotes and pending["n_bytes"][0].as_py() > max_record_bytes:
            # These lines will never be merged, so flush the text and buffer only the byte count.
            [fragment] = pending.to_pylist()
            yield pa.RecordBatch.from_pylist(
                [fragment | {"shared": False}], _FRAGMENT_SCHEMA
            )
            pending = pa.RecordBatch.from_pylist(
                [fragment | {"text": ""}], _FRAGMENT_SCHEMA
            )
    yield pa.RecordBatch.from_pylist(
        [fragment | {"shared": True} for fragment in pending.to_pylist()],
        _FRAGMENT_SCHEMA,
    )


def _merge_continuation_lines(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Append each line that does not start a record to the preceding line."""
    offsets = np.flatnonzero(
        np.concatenate([[True], np.asarray(lines["begins"])[1:], [True]])
    )
    grouped_lines = pa.LargeListArray.from_arrays(offsets, lines["text"])
    merged = {
        "text": pc.binary_join(grouped_lines, pa.scalar("\n", pa.large_string())),
        "n_bytes": np.add.reduceat(lines["n_bytes"].to_numpy(), offsets[:-1]),
        "open": lines["open"].take(offsets[1:] - 1),
    }
    first_values = {
        name: lines[name].take(offsets[:-1])
        for name in _FRAGMENT_SCHEMA.names
        if name not in merged
    }
    return pa.record_batch(merged | first_values, schema=_FRAGMENT_SCHEMA)
