"""Find benchmark passages in training documents, and remove the passages or the documents.

The benchmark's hashed word windows (n-grams) are broadcast. Each document window is looked up
map-side, and each hash match is verified against the actual words, so only hits are shuffled.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.limits import MAX_BROADCAST_BYTES
from wakeline.llm.joins import document_key, salted_join, join_decisions
from wakeline.llm.words import null_to_empty, extract_words
from wakeline.operators.skew import lookup_join
from wakeline.workspace import materialize

# Non-alphanumeric ASCII characters separate words.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_SEPARATOR = f"[{re.escape(SEPARATORS)}]"
_WORD = f"[^{re.escape(SEPARATORS)}]+"

_WINDOW_EXPR = "slice(words, start + 1, width)"

# Overhead in bytes per broadcast word or item id, excluding its characters.
_ENTRY_BYTES = 32

# A Bloom filter is a table of 64-bit slots; each hash sets a few bits in one slot. At this load,
# the false positive rate is about 1 in 200. _SLOT_BYTES is the size of one slot's row.
_FILTER_BITS = 4
_HASHES_PER_SLOT = 4
_SLOT_BYTES = 24

# A Bloom filter may always use this many slots, regardless of the broadcast limit.
_FEWEST_SLOTS = 65_536


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for flagging a document as contaminated.

    Attributes:
        window_words: Number of consecutive words per window. A shorter item is a single window.
        min_percent: Minimum percentage of a document's words covered by benchmark windows.
    """

    window_words: int = 13
    min_percent: int = 5

    def applies(self, n_hit: Column, n_words: Column) -> Column:
        """Return whether ``n_hit`` matched words out of ``n_words`` count as contamination."""
        return (n_hit > 0) & (100 * n_hit >= self.min_percent * n_words)


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Compare documents (``doc_id``, ``text``) against a benchmark (``item_id``, ``text``).

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (words covered by
    benchmark windows), ``spans`` (zero-based, end-exclusive word offsets), ``items`` (matched item
    ids as sorted strings) and ``contaminated``. Matching ignores ASCII case and punctuation.

    Texts are scanned in full, and a null text has no words. Duplicate documents get identical rows,
    and duplicate items count once. An item with a null id still matches but is not listed. If the
    benchmark is empty, no document is contaminated.
    """
    hit_summary = _summarize_hits(docs, benchmark, config).drop("n_words")
    # Count words before the join so that text is never shuffled, however many documents have hits.
    n_words = F.size(_split_normalised_words()).cast("long").alias("n_words")
    word_counts = materialize(
        docs.select("doc_id", document_key().alias("key"), n_words)
    )
    report = lookup_join(word_counts, hit_summary, ["key"]).select(
        "doc_id",
        "n_words",
        F.expr("ifnull(n_hit, 0) AS n_hit"),
        F.expr("ifnull(spans, array()) AS spans"),
        F.expr("ifnull(items, array()) AS items"),
    )
    return report.withColumn(
        "contaminated", config.applies(F.col("n_hit"), F.col("n_words"))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``build_contamination_report`` would flag as contaminated."""
    contaminated = _summarize_hits(docs, benchmark, config).filter(
        config.applies(F.col("n_hit"), F.col("n_words"))
    )
    joined = join_decisions(docs, contaminated.select("key", "n_hit"), document_key())
    return joined.filter("n_hit IS NULL").select("doc.*")


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows.

    Texts with no hits (including nulls) and all other columns are unchanged.
    """
    hit_spans = _summarize_hits(docs, benchmark, config).select("key", "spans")
    words_with_separators = extract_words("doc.text", f"{_WORD}{_SEPARATOR}*")
    joined = join_decisions(docs, hit_spans, document_key()).withColumn(
        "pieces", F.when(F.col("spans").isNotNull(), words_with_separators)
    )
    unmatched_text = F.expr("""array_join(flatten(zip_with(
            array_prepend(spans.end, 0), array_append(spans.start, size(pieces)),
            (start, end) -> slice(pieces, start + 1, end - start))), '')""")
    cleaned_text = F.concat(
        F.regexp_extract("doc.text", f"^{_SEPARATOR}*", 0), unmatched_text
    )
    cleaned_doc = F.col("doc").withField("text", F.coalesce(cleaned_text, "doc.text"))
    return joined.select(cleaned_doc.alias("doc")).select("doc.*")


def _split_normalised_words() -> Column:
    """Split ``text`` into lowercase words. Translate-and-split is twice as fast as regex matching."""
    spaces = " " * len(SEPARATORS)
    normalised = F.translate(
        null_to_empty("text"), ascii_uppercase + SEPARATORS, ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalised, " "), "").alias("words")


def _explode_window_starts(df: DataFrame, width: str) -> DataFrame:
    """Explode to one row per ``start`` offset of a sliding window of ``width`` over ``words``."""
    starts_expr = (
        f"if(size(words) >= {width}, sequence(0, size(words) - {width}), NULL)"
    )
    return df.withColumn("start", F.explode(F.expr(starts_expr)))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct word ``window`` with its ``width`` and the ``items`` containing it."""
    items = benchmark.select(F.col("item_id").cast("string"), _split_normalised_words())
    with_width = items.withColumn(
        "width", F.expr(f"least(greatest(size(words), 1), {window_words})")
    )
    windows = _explode_window_starts(with_width, "width").groupBy(
        F.expr(_WINDOW_EXPR).alias("window"), "width"
    )
    return windows.agg(F.collect_set("item_id").alias("items"))


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return one row per occurrence of a benchmark window in a document.

    If the benchmark exceeds the broadcast limit, only a Bloom filter of its hashes is broadcast.
    The few candidate passages that pass the filter are verified in a join.
    """
    benchmark_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    size_expr = f"aggregate(window || items, 0L, (n, entry) -> n + {_ENTRY_BYTES} + octet_length(entry))"
    n_bytes, widths = benchmark_windows.selectExpr(
        f"ifnull(sum({size_expr}), 0)", "collect_set(width)"
    ).first()

    # Short items produce windows of varying widths. Widths in the same power-of-two bucket are
    # hashed on the same prefix length, so each document position needs only a few lookups.
    prefix_lengths = sorted(
        {min(w for w in widths if w.bit_length() == n.bit_length()) for n in widths}
    )
    prefix_lengths = F.lit(prefix_lengths).cast("array<int>")
    prefix_length = F.array_max(
        F.filter(prefix_lengths, lambda n_words: n_words <= F.col("width"))
    )
    benchmark_windows = benchmark_windows.withColumn(
        "hash", F.xxhash64(F.slice("window", 1, prefix_length))
    )

    doc_words = docs.select(document_key().alias("key"), _split_normalised_words())
    doc_windows = _explode_window_starts(
        doc_words.withColumn("lead", F.explode(prefix_lengths)), "lead"
    )
    doc_windows = doc_windows.withColumn(
        "hash", F.expr("xxhash64(slice(words, start + 1, lead))")
    )

    position_cols = ["key", "bigint(size(words)) AS n_words", "start"]
    if n_bytes <= MAX_BROADCAST_BYTES.of(docs.sparkSession):
        hits = doc_windows.join(F.broadcast(benchmark_windows), "hash").filter(
            f"window = {_WINDOW_EXPR}"
        )
        return materialize(hits.selectExpr(*position_cols, "width", "items"))

    passage_expr = f"slice(words, start + 1, {window_words}) AS passage"
    candidates = (
        df.selectExpr(*position_cols, "hash", passage_expr)
        for df in _apply_bloom_filters(doc_windows, benchmark_windows)
    )
    joined = salted_join(
        reduce(DataFrame.union, map(materialize, candidates)),
        benchmark_windows,
        "hash",
        "key",
    )
    return joined.filter("window = slice(passage, 1, width)").drop(
        "hash", "passage", "window"
    )


def _apply_bloom_filters(
    doc_windows: DataFrame, benchmark_windows: DataFrame
) -> Iterator[DataFrame]:
    """Yield, per blocked Bloom filter, the document windows whose ``hash`` may be in the benchmark.

    One filter within the default broadcast limit holds over five million windows. Larger benchmarks
    need multiple filters with one scan each, which is far cheaper than shuffling a row per word.
    """
    required_slots = math.ceil(benchmark_windows.count() / _HASHES_PER_SLOT)
    n_slots = min(
        required_slots,
        max(
            _FEWEST_SLOTS,
            MAX_BROADCAST_BYTES.of(benchmark_windows.sparkSession) // _SLOT_BYTES,
        ),
    )
    n_filters = math.ceil(required_slots / n_slots)
    slot = F.expr(
        f"shiftrightunsigned(hash, {6 * _FILTER_BITS}) % {n_slots * n_filters}"
    )
    bitmask = " | ".join(
        f"(1L << int((hash >> {6 * i}) & 63))" for i in range(_FILTER_BITS)
    )
    slots = benchmark_windows.groupBy(slot.alias("slot")).agg(
        F.expr(f"bit_or({bitmask}) AS bits")
    )
    for filter_index in range(n_filters):
        bloom_filter = F.broadcast(slots.filter(f"slot div {n_slots} = {filter_index}"))
        yield doc_windows.withColumn("slot", slot).join(bloom_filter, "slot").filter(
            f"(~bits & ({bitmask})) = 0"
        )


def _summarize_hits(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Aggregate hits by document ``key`` into ``n_words``, ``n_hit``, ``spans`` and ``items``."""
    hits_by_doc = (
        _find_benchmark_hits(docs, benchmark, config.window_words)
        .groupBy("key", "n_words")
        .agg(
            F.expr("collect_set(struct(start, width)) AS hits"),
            F.expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items"),
        )
    )
    positions_expr = "flatten(transform(hits, hit -> sequence(hit.start, hit.start + hit.width - 1)))"
    with_positions = hits_by_doc.withColumn(
        "places", F.expr(f"sort_array(array_distinct({positions_expr}))")
    )
    spans_expr = """zip_with(
        filter(places, (place, i) -> NOT get(places, i - 1) <=> place - 1),
        filter(places, (place, i) -> NOT get(places, i + 1) <=> place + 1),
        (first, last) -> named_struct('start', first, 'end', last + 1))"""
    return with_positions.selectExpr(
        "key",
        "n_words",
        "bigint(size(places)) AS n_hit",
        f"{spans_expr} AS spans",
        "items",
    )
