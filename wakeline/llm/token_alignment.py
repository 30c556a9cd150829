"""Align two tokenizations of the same text, as needed for cross-tokenizer distillation.

A *boundary* is a byte offset at which both tokenizers end a token. The tokens between consecutive
boundaries form a *group*: the shortest span that both cover with whole tokens. Groups are found by
divide and conquer: a token interval is split at a boundary near its midpoint, and both halves are
split recursively. An interval with no interior boundary is a group.

The last tokens of a group end at the same offset and form a *link*. Spark counts links by id pair
across the corpus, which gives each token's most frequent counterpart in the other vocabulary.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.arrays import flatten_to_numpy, to_lists
from wakeline.llm.batches import (
    Batches,
    slice_batches_by_size,
    get_list_offsets,
    lengths_to_offsets,
)
from wakeline.llm.vocabularies import Vocabulary, read_vocabulary, add_prefix_space

# Bytes per batch slice when aligning texts and looking up links.
SLICE_BYTES = 2**21

ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "a_ends", "b_ends")


@dataclass(frozen=True)
class TokenizerPair:
    """The two tokenizers to align, referred to as A and B."""

    a: Vocabulary
    b: Vocabulary

    @classmethod
    def read(cls, a_path: str | Path, b_path: str | Path) -> "TokenizerPair":
        """Load both tokenizers from files in either format supported by ``read_vocabulary``."""
        return cls(read_vocabulary(a_path), read_vocabulary(b_path))

    @cached_property
    def sizes(self) -> tuple[int, int]:
        """The two vocabulary sizes. A link's *code* is ``a_id * sizes[1] + b_id``."""
        return len(self.a.token_bytes), len(self.b.token_bytes)

    @property
    def code_type(self) -> str:
        """The little-endian integer dtype used to store link codes."""
        return "<u4" if self.sizes[0] * self.sizes[1] < 2**32 else "<i8"


def align_tokens(docs_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return ``doc_id``, token ids and alignment groups for each (``doc_id``, ``text``) row.

    ``a_ids`` and ``b_ids`` encode the full, untruncated text with a prefix space. ``a_ends`` and
    ``b_ends`` have one entry per group: its exclusive end index in that side's tokens.

    All four lists are empty if the text is null, empty or invalid UTF-8, or if either tokenizer
    fails to round-trip it byte for byte. Duplicate rows get identical results, null ids stay null,
    extra columns are ignored regardless of name, and empty input produces empty output.
    """
    array_fields = ", ".join(f"{name} ARRAY<INT>" for name in ALIGNMENT_COLUMNS)
    return map_alignments(
        docs_df, tokenizers, lambda aligned: aligned, f"doc_id LONG, {array_fields}"
    )


def map_alignments(
    docs_df: DataFrame,
    tokenizers: TokenizerPair,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each batch of ``align_tokens`` rows in the worker that produces it.

    Alignments are much larger than their source texts, so they are best reduced in the worker.
    """
    # A plain broadcast would pickle the classes by reference, and executors may not have them.
    tokenizers_bc = docs_df.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(tokenizers)}
    )

    def align_batches(batches: Batches) -> Batches:
        # Workers reuse the broadcast value, so storing the tokenizers in it preserves their caches.
        if "loaded" not in tokenizers_bc.value:
            tokenizers_bc.value["loaded"] = cloudpickle.loads(
                tokenizers_bc.value["pickled"]
            )
        for batch in slice_batches_by_size(batches, "text", SLICE_BYTES):
            aligned = _align(batch["text"], tokenizers_bc.value["loaded"])
            yield transform(
                pa.record_batch(
                    [batch["doc_id"], *aligned], ["doc_id", *ALIGNMENT_COLUMNS]
                )
            )

    texts_df = docs_df.selectExpr(
        "bigint(doc_id) doc_id", "nullif(try_validate_utf8(text), '') text"
    )
    return texts_df.mapInArrow(align_batches, schema)


def extract_token_links(docs_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return ``doc_id`` and binary-packed link codes (``links``) for each ``align_tokens`` row."""
    vocab_sizes = tokenizers.sizes
    code_dtype = tokenizers.code_type

    def extract_links(aligned: pa.RecordBatch) -> pa.RecordBatch:
        links = pack_links(aligned, vocab_sizes, code_dtype)
        return pa.record_batch({"doc_id": aligned["doc_id"], "links": links})

    return map_alignments(
        docs_df, tokenizers, extract_links, "doc_id LONG, links BINARY"
    )


def count_links(links_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return the ``count`` of each (``a_id``, ``b_id``) pair in ``extract_token_links`` output.

    ``is_best`` flags the highest count for each ``b_id``, including ties. Duplicate rows are all
    counted. Counts are pre-aggregated in each task, so frequent tokens do not become hot keys.
    """
    vocab_sizes = tokenizers.sizes
    code_dtype = tokenizers.code_type

    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in slice_batches_by_size(batches, "links", SLICE_BYTES):
            codes, counts = np.unique(
                _unpack_links(batch["links"], code_dtype)[0], return_counts=True
            )
            a_ids, b_ids = np.array(np.divmod(codes, vocab_sizes[1]), np.int32)
            yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "count": counts})

    partial_df = links_df.select("links").mapInArrow(
        compute_partial_counts, "a_id INT, b_id INT, count LONG"
    )
    counts_df = partial_df.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts_df.withColumn("is_best", F.col("count") == max_count)


def score_links(
    links_df: DataFrame, counts_df: DataFrame, tokenizers: TokenizerPair
) -> DataFrame:
    """Replace each row's ``links`` with frequency metrics, using a corpus's ``count_links`` output.

    Adds ``n_links``, ``n_best`` (links flagged ``is_best``) and ``count_sum`` (the total corpus
    count of all the row's links). Pairs missing from the corpus count as 0. Other columns are
    preserved unless they have one of those names.

    The counts are broadcast because their size is bounded by the vocabularies: one token in a link
    is a suffix of the other, so there are at most about as many pairs as vocabulary bytes.
    """
    code_expr = f"a_id * {tokenizers.sizes[1]}L + b_id AS code"
    code_dtype = tokenizers.code_type
    counts_table = (
        counts_df.selectExpr(code_expr, "count", "is_best").toArrow().sort_by("code")
    )
    codes, *values = (column.to_numpy() for column in counts_table.columns)
    # Append a sentinel code so that the binary search always returns a valid index.
    lookup = np.append(codes, 2**63 - 1), np.pad(
        np.array(values, np.int64), [(0, 0), (0, 1)]
    )
    lookup_bc = links_df.sparkSession.sparkContext.broadcast(lookup)

    def score_batches(batches: Batches) -> Batches:
        lookup_codes, lookup_values = lookup_bc.value
        for batch in slice_batches_by_size(batches, "links", SLICE_BYTES):
            batch_codes, row_offsets = _unpack_links(batch["links"], code_dtype)
            encoded = pc.dictionary_encode(batch_codes)
            lookup_idx = lookup_codes.searchsorted(encoded.dictionary.to_numpy())
            metrics = lookup_values[:, lookup_idx] * (
                lookup_codes[lookup_idx] == encoded.dictionary.to_numpy()
            )
            count_sum, n_best = (
                np.diff(lengths_to_offsets(metric[encoded.indices])[row_offsets])
                for metric in metrics
            )
            yield pa.record_batch(
                [batch["row"], np.diff(row_offsets), n_best, count_sum], schema.names
            )

    metric_columns = ["n_links", "n_best", "count_sum"]
    packed_df = links_df.select(
        F.struct("*").dropFields("links", *metric_columns).alias("row"), "links"
    )
    schema = packed_df.selectExpr(
        "row", *(f"0L AS {name}" for name in metric_columns)
    ).schema
    return packed_df.mapInArrow(score_batches, schema).select("row.*", *metric_columns)


def flatten_grouped_ids(
    aligned: pa.RecordBatch, side: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return one side's flattened token ids and each group's end offset into them."""
    ids = aligned[f"{side}_ids"]
    ends = aligned[f"{side}_ends"]
    return (
        flatten_to_numpy(ids),
        flatten_to_numpy(ends) + get_list_offsets(ids)[pc.list_parent_indices(ends)],
    )


def pack_links(
    aligned: pa.RecordBatch, vocab_sizes: tuple[int, int], code_dtype: str
) -> pa.Array:
    """Pack each aligned row's link codes into a binary value."""
    last_token_ids = [
        ids[ends - 1]
        for ids, ends in (flatten_grouped_ids(aligned, side) for side in "ab")
    ]
    codes = np.ravel_multi_index(last_token_ids, vocab_sizes).astype(code_dtype)
    codes_by_row = np.split(codes, get_list_offsets(aligned["a_ends"])[1:-1])
    return pa.array([row_codes.tobytes() for row_codes in codes_by_row], pa.binary())


def find_leaf_intervals(
    a_byte_ends: np.ndarray,
    b_byte_ends: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """Return the index of the last A token of every group, in ascending order.

    ``first`` and ``last`` are the inclusive bounds of A token intervals that start and end on
    boundaries. ``a_byte_ends`` and ``b_byte_ends`` are the ascending byte offsets at which tokens
    end. Each recursion step is vectorized across all intervals. An interval with no boundary within
    ``radius`` of its midpoint doubles that search radius.
    """
    is_leaf_end, radius = np.zeros(len(a_byte_ends), bool), np.zeros_like(first)
    while len(first):
        middle = (first + last - 1) // 2
        low = np.maximum(first, middle - radius)
        high = np.minimum(last, middle + radius + 1)
        interval_idx = np.arange(len(first)).repeat(high - low)
        probes = (
            np.arange(len(interval_idx)) + (high - (high - low).cumsum())[interval_idx]
        )
        probe_ends = a_byte_ends[probes]
        is_boundary = b_byte_ends[b_byte_ends.searchsorted(probe_ends)] == probe_ends
        split_idx = np.full_like(first, -1)
        split_idx[interval_idx[is_boundary]] = probes[is_boundary]

        is_split = split_idx >= 0
        is_leaf = ~is_split & (high - low == last - first)
        is_leaf_end[last[is_leaf]] = True
        # Replace each split interval with its two halves, and carry unresolved intervals forward.
        n_next, radius = 1 + is_split - is_leaf, np.where(is_split, 0, 2 * radius + 1)
        first, last, radius = (
            values.repeat(n_next) for values in (first, last, radius)
        )
        second_halves = n_next.cumsum()[is_split] - 1
        last[second_halves - 1], first[second_halves] = (
            split_idx[is_split],
            split_idx[is_split] + 1,
        )
    return np.flatnonzero(is_leaf_end)


class _Tokens:
    """One tokenizer's flattened output for a batch of texts.

    Attributes:
        ids: Concatenated token ids of all texts.
        first: Offset of each text's first token in ``ids``, plus a final end offset.
        stops: Byte offset at which each token ends.
    """

    def __init__(
        self, id_lists: pa.Array, rows: np.ndarray, n_rows: int, side: Vocabulary
    ) -> None:
        n_tokens = np.zeros(n_rows, np.int64)
        n_tokens[rows] = pc.list_value_length(id_lists)
        self.ids = flatten_to_numpy(id_lists)
        self.first = lengths_to_offsets(n_tokens)
        self.stops = lengths_to_offsets(
            pc.binary_length(side.token_bytes).to_numpy()[self.ids]
        )[1:]

    def listed(self) -> pa.Array:
        return to_lists(self.ids.astype(np.int32), np.diff(self.first))

    def ends_at(self, boundaries: np.ndarray) -> pa.Array:
        """Return, for each text, the number of its tokens before each of its boundaries."""
        last_token_idx = self.stops.searchsorted(boundaries)
        n_groups = np.diff(last_token_idx.searchsorted(self.first))
        return to_lists(
            (last_token_idx + 1 - self.first[:-1].repeat(n_groups)).astype(np.int32),
            n_groups,
        )


def _align(texts: pa.Array, tokenizers: TokenizerPair) -> list[pa.Array]:
    """Compute the ``ALIGNMENT_COLUMNS`` arrays. Texts may be null but must not be empty."""
    non_null_texts = texts.drop_null()
    vocabs = (tokenizers.a, tokenizers.b)
    encoded = [vocab.encode(non_null_texts) for vocab in vocabs]
    expected, is_lossless = add_prefix_space(non_null_texts).cast("binary"), np.ones(
        len(non_null_texts), bool
    )
    for vocab, ids in zip(vocabs, encoded):
        decoded = pa.ListArray.from_arrays(
            ids.offsets, vocab.token_bytes.take(ids.values)
        )
        is_lossless &= np.asarray(pc.equal(pc.binary_join(decoded, b""), expected))

    rows = np.flatnonzero(texts.is_valid())[is_lossless]
    lossless_ids = (ids.filter(is_lossless) for ids in encoded)
    a, b = (
        _Tokens(ids, rows, len(texts), vocab)
        for ids, vocab in zip(lossless_ids, vocabs)
    )
    boundaries = a.stops[
        find_leaf_intervals(a.stops, b.stops, a.first[rows], a.first[rows + 1] - 1)
    ]
    return [a.listed(), b.listed(), a.ends_at(boundaries), b.ends_at(boundaries)]


def _unpack_links(links: pa.Array, code_dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened link codes and each row's offset into them."""
    codes = np.frombuffer(b"".join(links.to_pylist()), code_dtype)
    return (
        codes,
        lengths_to_offsets(pc.binary_length(links).to_numpy()) // codes.itemsize,
    )
