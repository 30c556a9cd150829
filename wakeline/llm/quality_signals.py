"""Text quality signals, computed per row without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.words import (
    NON_WHITESPACE_PATTERN,
    count_matches,
    null_to_empty,
    extract_words,
)

REPEAT_WINDOW = 3

# Regex for each signal that is a simple match count.
PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\x20\x09-\x0D\p{L}\p{M}]",
    "n_letter_words": r"\p{L}[^\x20\x09-\x0D]*",
}

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on are as with be at by this from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    le la les de et un une du en que qui dans pour pas au sur
    el los las y del se por con no una su para al lo
""".split()


def compute_quality_signals(
    docs: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Return ``passthrough_columns`` and these counts over the full ``text`` (all 0 for null).

    - ``n_words``, ``word_chars`` (their total length) and ``n_stop_words``;
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words`` (words covered by trigrams that occur more than once);
    - ``n_symbols``, ``n_capitals``, ``n_non_letters`` and ``n_letter_words`` (words with a letter).
    """
    lines = F.filter(
        F.split(null_to_empty("text"), "\n"),
        lambda line: line.rlike(NON_WHITESPACE_PATTERN),
    )
    tokenized = docs.select(
        F.struct(*passthrough_columns).alias("carried"),
        "text",
        extract_words("text").alias("words"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        **{name: count_matches("text", pattern) for name, pattern in PATTERNS.items()},
    }
    columns = (count.cast("long").alias(name) for name, count in counts.items())
    return _with_repeat_words(tokenized).select("carried.*", *columns)


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, computed from the ``words`` column.

    Each n-gram's hash and start index are packed into one long, because numbers sort much faster
    than strings. Only the few n-grams that share a hash are then compared by their words.
    """
    ngram_size = REPEAT_WINDOW
    ngram_sql = ", ".join(f"words[start + {offset}]" for offset in range(ngram_size))
    steps = {
        "hashed": f"""sort_array(transform(
            if(size(words) < {ngram_size}, array(), sequence(0, size(words) - {ngram_size})),
            start -> shiftleft(bigint(hash({ngram_sql})), 32) + start))""",
        "suspects": f"""transform(
            {_adjacent_duplicates_sql("hashed", "shiftright({}, 32)")}, packed -> int(packed & 2147483647))""",
        "spelled": f"""sort_array(transform(
            suspects, start -> struct(concat_ws(' ', {ngram_sql}) AS words, start AS start)))""",
        "starts": f"sort_array({_adjacent_duplicates_sql('spelled', '{}.words')}.start)",
        "n_repeat_words": f"""aggregate(
            transform(starts, (start, i) -> least({ngram_size}, get(starts, i + 1) - start)),
            0, (total, fresh) -> total + fresh)""",
    }
    for name, expression in steps.items():
        df = df.withColumn(name, F.expr(expression))
    return df


def _adjacent_duplicates_sql(sorted_array: str, key_template: str) -> str:
    """Build SQL that keeps the entries of a sorted array whose key equals an adjacent entry's."""
    entries = ["entry", f"get({sorted_array}, i - 1)", f"get({sorted_array}, i + 1)"]
    key, prev_key, next_key = map(key_template.format, entries)
    return f"filter({sorted_array}, (entry, i) -> {key} = {prev_key} OR {key} = {next_key})"
