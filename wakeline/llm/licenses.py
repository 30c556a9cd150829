"""Detect license texts and notices in documents using patience alignment.

Spark first prefilters each document's candidate templates by word overlap, ignoring order. This
rules out most documents inside the JVM with no false negatives. The remaining documents are aligned
in Python within their input partitions, so no shuffle is needed.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import starmap
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.llm.license_templates import (
    SPDX_OPERATOR,
    SPDX_TAG,
    TEMPLATES,
    TERMS,
    LicenseTemplate,
)
from wakeline.llm.patience import Pair, align
from wakeline.llm.words import extract_words

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Matches each AND or OR on an SPDX tag's line, capturing the text from the tag or previous match.
_SPDX_OPERATORS = rf"((?:{SPDX_TAG}|\G(?!\A)).*?)\s(?:AND|OR)\s"

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


class _Pattern(NamedTuple):
    """A tokenized template. At least ``needs`` words must match in a window of ``room`` words."""

    template: LicenseTemplate
    words: list[str]
    needs: int
    room: int
    # Word positions of each required phrase, which must match exactly.
    phrases: list[range]


class _Match(NamedTuple):
    """An alignment, scored by ``fit``: matched words minus unmatched words on either side."""

    fit: int
    license: str
    terms: str
    coverage: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find license template matches anywhere in the documents (``doc_id``, ``text``).

    Returns ``doc_id`` and ``matches`` for each row. Each match has a ``license``, its ``terms``, the
    ``coverage`` of the template's words, and zero-based ``start`` and ``end`` word offsets. The
    top-level ``license``, ``terms`` and ``coverage`` come from the match with the strictest terms.

    A match must contain the template's required phrases and cover at least ``min_coverage`` of its
    words, within a window of 1.5 times its length. Case and punctuation are ignored. Overlapping
    matches are resolved by highest alignment score, then strictest terms, then template order. Each
    license in an SPDX expression is a separate match.

    Documents without a license, including null or empty text, get no matches, a null license and
    coverage 0. Duplicate rows get identical results, extra columns are ignored regardless of name,
    and empty input produces empty output.
    """
    patterns = [_compile_pattern(template, min_coverage) for template in templates]
    if not patterns or not all(pattern.needs > 0 for pattern in patterns):
        raise ValueError(
            "there must be templates, with words, and min_coverage must be positive"
        )
    vocabulary = {word for pattern in patterns for word in pattern.words}

    @F.arrow_udf(from_arrow_type(pa.list_(_MATCH_TYPE)))
    def match_licenses(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        matches = [
            (
                _select_best_matches(
                    text.as_py().split(" "), [patterns[i] for i in indices]
                )
                if indices
                else []
            )
            for text, indices in zip(texts, candidates.to_pylist())
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    spdx_text = F.regexp_replace("text", _SPDX_OPERATORS, f"$1 {SPDX_OPERATOR} ")
    text = F.when(F.col("text").contains(SPDX_TAG), spdx_text).otherwise(F.col("text"))
    tokenized = docs.select(
        "doc_id", extract_words(F.lower(text), WORD_PATTERN).alias("words")
    )
    known_words = F.array_distinct(F.expr(_filter_words_sql("words", vocabulary)))
    with_candidates = tokenized.withColumn("known", known_words).withColumn(
        "candidates", _find_candidate_patterns(patterns)
    )
    normalized_text = F.when(F.size("candidates") > 0, F.array_join("words", " "))
    strictest_match = F.get("matches", 0)
    return with_candidates.select(
        "doc_id", match_licenses(normalized_text, "candidates").alias("matches")
    ).select(
        "doc_id",
        strictest_match["license"].alias("license"),
        strictest_match["terms"].alias("terms"),
        F.coalesce(strictest_match["coverage"], F.lit(0.0)).alias("coverage"),
        "matches",
    )


def _compile_pattern(template: LicenseTemplate, min_coverage: float) -> _Pattern:
    words, spans = [], []
    for part in regex.split("[{}]", template.text.lower()):
        start = len(words)
        words += regex.findall(WORD_PATTERN, part)
        spans.append(range(start, len(words)))
    min_words = math.ceil(min_coverage * len(words))
    return _Pattern(template, words, min_words, len(words) * 3 // 2, spans[1::2])


def _find_candidate_patterns(patterns: Sequence[_Pattern]) -> Column:
    """Return the indices of the patterns that could match, given the words in ``known``."""

    def build_candidate_sql(index: int, pattern: _Pattern) -> str:
        distinct_words = set(pattern.words)
        min_distinct = len(distinct_words) - (len(pattern.words) - pattern.needs)
        required_words = sorted(
            {pattern.words[pos] for phrase in pattern.phrases for pos in phrase}
        )
        conditions = [f"array_contains(known, '{word}')" for word in required_words]
        conditions.append(
            f"size({_filter_words_sql('known', distinct_words)}) >= {min_distinct}"
        )
        return f"if({' AND '.join(conditions)}, {index}, NULL)"

    return F.expr(
        f"array_compact(array({', '.join(starmap(build_candidate_sql, enumerate(patterns)))}))"
    )


def _filter_words_sql(column: str, words: set[str]) -> str:
    """Build SQL that filters an array column to ``words``, which must not need escaping."""
    in_list = ", ".join(f"'{word}'" for word in sorted(words))
    return f"filter({column}, word -> word IN ({in_list}))"


def _select_best_matches(words: list[str], patterns: Sequence[_Pattern]) -> list[dict]:
    """Greedily select non-overlapping matches by score and return them strictest first."""
    matches = (match for pattern in patterns for match in _find_matches(words, pattern))
    selected, covered = [], bytearray(len(words))
    for match in sorted(
        matches, key=lambda match: (-match.fit, -TERMS.index(match.terms))
    ):
        if not any(covered[match.start : match.end]):
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    selected.sort(
        key=lambda match: (-TERMS.index(match.terms), -match.fit, match.start)
    )
    return [match._asdict() for match in selected]


def _find_matches(words: list[str], pattern: _Pattern) -> Iterator[_Match]:
    (license, terms, _), pattern_len = pattern.template, len(pattern.words)
    skip_until = 0
    for start in _find_candidate_starts(words, pattern):
        if start < skip_until:
            continue
        pairs = align(words[start : start + pattern.room], pattern.words)
        if len(pairs) >= pattern.needs and _has_required_phrases(pairs, pattern):
            match_start = start + pairs[0][0]
            match_end = start + pairs[-1][0] + 1
            score = 3 * len(pairs) - pattern_len - (match_end - match_start)
            yield _Match(
                score, license, terms, len(pairs) / pattern_len, match_start, match_end
            )
            # No overlapping alignment can outscore an exact match, so skip past it.
            skip_until = match_end if score == pattern_len else skip_until


def _has_required_phrases(pairs: list[Pair], pattern: _Pattern) -> bool:
    offset_by_pos = {
        template_pos: text_pos - template_pos for text_pos, template_pos in pairs
    }
    phrase_offsets = (
        {offset_by_pos.get(pos) for pos in phrase} for phrase in pattern.phrases
    )
    return all(len(offsets) <= 1 and None not in offsets for offsets in phrase_offsets)


def _find_candidate_starts(words: list[str], pattern: _Pattern) -> Iterator[int]:
    """Yield the start of each sliding window that contains enough pattern words, in any order."""
    missing_counts = Counter(pattern.words)
    positions = [pos for pos, word in enumerate(words) if word in missing_counts]
    n_matched = right = 0
    for start in positions:
        while right < len(positions) and positions[right] < start + pattern.room:
            word = words[positions[right]]
            n_matched += missing_counts[word] > 0
            missing_counts[word] -= 1
            right += 1
        if n_matched >= pattern.needs:
            yield start
        missing_counts[words[start]] += 1
        n_matched -= missing_counts[words[start]] > 0
