"""Format conversations of typed content parts as training text with a loss mask.

Each turn is rendered as ``<|turn|>role<|content|>parts<|end|>``, with newlines between parts. Text
parts are kept verbatim, except that control tokens are escaped with a backslash. Attachments are
rendered as placeholders and listed with their references and expanded token counts.

Turns are rendered map-side. Each conversation is then assembled in segments of bounded size, so
any length is supported; only very long conversations need more than one segment.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.words import null_to_empty
from wakeline.operators.skew import (
    Groups,
    lookup_join,
    scan_groups,
    scan_hot_groups,
    sum_before,
)
from wakeline.workspace import materialize

PART_TYPE = "STRUCT<type STRING, text STRING, uri STRING, width INT, height INT, seconds DOUBLE, pages INT>"

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>"

TRAINED_ROLE = "assistant"

# Matches the rest of a control token after its first character and any backslashes. Covers this
# template's markers and the special tokens of common tokenizers: <s>, </s>, [INST] and [/INST].
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*(?:\||/?s>|/?INST\]))"


def escape_control_tokens(text: Column) -> Column:
    """Insert a backslash into every control token, including those that are already escaped."""
    return F.regexp_replace(text, r"([<\[])" + _CONTROL_TOKEN_LOOKAHEAD, r"$1\\")


def unescape_control_tokens(text: Column) -> Column:
    """Reverse ``escape_control_tokens``, restoring the exact original text."""
    return F.regexp_replace(text, r"([<\[])\\" + _CONTROL_TOKEN_LOOKAHEAD, "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts by type. To add a type, subclass and define ``visit_<type>``.

    An attachment with an unknown or non-positive size counts as one patch, second or page.

    Attributes:
        patch_pixels: Side length of the square image patch that maps to one token.
        tokens_per_second: Tokens per second of audio.
        tokens_per_page: Tokens per document page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part as a struct of its text (``piece``) and ``attachment`` (null for text)."""
        rendered = self.attachment("attachment", part, F.lit(1))
        for method_name in (name for name in dir(self) if name.startswith("visit_")):
            matches_type = F.coalesce(
                part["type"], F.lit("text")
            ) == method_name.removeprefix("visit_")
            rendered = F.when(matches_type, getattr(self, method_name)(part)).otherwise(
                rendered
            )
        return rendered

    def visit_text(self, part: Column) -> Column:
        """Render a text part with its control tokens escaped."""
        no_attachment = F.lit(None).cast(
            "STRUCT<type STRING, uri STRING, n_tokens LONG>"
        )
        return F.struct(
            escape_control_tokens(null_to_empty(part["text"])).alias("piece"),
            no_attachment.alias("attachment"),
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per full or partial patch."""
        n_patch_cols = F.ceil(_valid_size_or_one(part["width"]) / self.patch_pixels)
        n_patch_rows = F.ceil(_valid_size_or_one(part["height"]) / self.patch_pixels)
        return self.attachment("image", part, n_patch_cols * n_patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting tokens by duration."""
        seconds = _valid_size_or_one(F.nanvl(part["seconds"], F.lit(None)))
        return self.attachment("audio", part, F.ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting tokens by number of pages."""
        pages = _valid_size_or_one(part["pages"]).cast("long")
        return self.attachment("document", part, pages * self.tokens_per_page)

    @staticmethod
    def attachment(kind: str, part: Column, n_tokens: Column) -> Column:
        """Build the ``visit`` result for a placeholder that expands to ``n_tokens`` tokens."""
        metadata = F.struct(
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            n_tokens.cast("long").alias("n_tokens"),
        )
        return F.struct(
            F.lit(f"<|{kind}|>").alias("piece"), metadata.alias("attachment")
        )


def wrap_text_as_parts(conversations: DataFrame) -> DataFrame:
    """Convert plain turns (``conv_id``, ``turn``, ``role``, ``text``) to single-part turns."""
    part = F.expr("struct('text', text, NULL, NULL, NULL, NULL, NULL)").cast(PART_TYPE)
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_conversations(
    turns: DataFrame, visitor: PartVisitor = PartVisitor(), segment_chars: int = 2**20
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``parts`` of ``PART_TYPE``) as training text.

    Returns one row per ``conv_id`` and ``segment`` (an increasing number) with the ``text``, the
    ``loss_spans`` covering the assistant's text parts, the ordered ``attachments`` with their
    placeholder ``start`` offsets, and the total ``attachment_tokens``. Offsets are zero-based,
    end-exclusive and measured in code points. A segment contains whole turns and ends once it
    reaches ``segment_chars``. Only longer conversations (``is_long``) can have multiple segments.

    A null role, text or part list is treated as empty. A part with no type is text, and an unknown
    type becomes a one-token ``<|attachment|>``. Turns are not deduplicated, and are ordered by turn
    (nulls last), then role and content. Rows with a null ``conv_id`` form one conversation.
    """
    keyed_turns = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        F.coalesce("parts", F.array()).alias("parts"),
        F.xxhash64("conv_id").alias("key"),
        F.isnull("turn").alias("unnumbered"),
    )
    size_aggs = F.count("*").alias("n_turns"), F.sum(F.length("text")).alias("n_chars")
    conv_sizes = _render_turns(keyed_turns, visitor).groupBy("key").agg(*size_aggs)
    long_convs = materialize(
        conv_sizes.filter(f"n_chars > {segment_chars}").drop("n_chars")
    )
    flagged_turns = lookup_join(keyed_turns, long_convs, ["key"]).withColumn(
        "is_long", F.isnotnull("n_turns")
    )
    short_df, long_df = (
        _render_turns(flagged_turns.filter(cond), visitor)
        for cond in ("NOT is_long", "is_long")
    )

    # Range-partition long conversations so that multiple tasks compute their turn offsets.
    [n_long_turns] = long_convs.agg(F.sum("n_turns")).first()
    group_keys = ("key", "is_long")
    sort_cols = ["unnumbered", "turn", "role", "text", "parts"]
    offset_scan = {"offset": sum_before("length(text)")}
    offset_dfs = [scan_groups(Groups(group_keys, short_df), sort_cols, offset_scan)]
    if n_long_turns:
        offset_dfs.append(
            scan_hot_groups(
                Groups(group_keys, short_df, long_df, n_long_turns),
                sort_cols,
                offset_scan,
            )
        )
    segment = F.expr(f"offset div {segment_chars} AS segment")
    sorted_turns = F.expr(
        "sort_array(collect_list(struct(offset, role, text, parts))) AS turns"
    )
    segment_dfs = (
        df.groupBy(*group_keys, "conv_id", segment).agg(sorted_turns)
        for df in offset_dfs
    )
    segments = reduce(DataFrame.union, segment_dfs)

    parts_expr = f"""flatten(transform(turns, turn -> transform(turn.parts, part -> struct(
        part.start + turn.offset - turns[0].offset AS start,
        part.end + turn.offset - turns[0].offset AS end,
        part.attachment AS attachment,
        part.attachment IS NULL AND turn.role = '{TRAINED_ROLE}' AS trained))))"""
    assembled = segments.selectExpr(
        "conv_id",
        "segment",
        "is_long",
        "array_join(turns.text, '') AS text",
        f"{parts_expr} AS parts",
    )
    return assembled.selectExpr(
        "conv_id",
        "segment",
        "is_long",
        "text",
        """transform(filter(parts, part -> part.trained),
            part -> struct(part.start AS start, part.end AS end)) AS loss_spans""",
        """transform(filter(parts, part -> part.attachment IS NOT NULL), part -> struct(
            part.start AS start, part.attachment.type AS type, part.attachment.uri AS uri,
            part.attachment.n_tokens AS n_tokens)) AS attachments""",
        """aggregate(parts, 0L, (total, part) -> total + ifnull(part.attachment.n_tokens, 0))
            AS attachment_tokens""",
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Parse segments into ``turns`` (role and text) and the ``loss_text`` under the loss mask."""
    turn_pattern = (
        f"(?s){re.escape(TURN)}(.*?){re.escape(CONTENT)}(.*?){re.escape(END)}"
    )
    roles, texts = (
        F.regexp_extract_all("text", F.lit(turn_pattern), group) for group in (1, 2)
    )
    turns = F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            unescape_control_tokens(role).alias("role"),
            unescape_control_tokens(text).alias("text"),
        ),
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: unescape_control_tokens(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return formatted.withColumns(
        {"turns": turns, "loss_text": F.array_join(loss_texts, "")}
    )


def _render_turns(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Add each turn's formatted ``text`` and replace ``parts`` with their spans in that text."""
    rendered = turns.withColumn("parts", F.transform("parts", visitor.visit))
    header = F.concat(F.lit(TURN), escape_control_tokens(F.col("role")), F.lit(CONTENT))
    text = F.concat(header, F.array_join("parts.piece", "\n"), F.lit(END))
    return rendered.withColumns(
        {"text": text, "parts": _compute_part_spans(F.col("parts"), F.length(header))}
    )


def _valid_size_or_one(size: Column) -> Column:
    return F.when((size > 0) & (size < 2**31), size).otherwise(1)


def _compute_part_spans(parts: Column, start: Column) -> Column:
    """Replace each rendered part's text with its ``start`` and ``end`` offsets in the turn."""

    def append_next_offset(acc: Column, part: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + F.length(part["piece"]) + 1)

    def build_span(part: Column, offset: Column) -> Column:
        end = offset + F.length(part["piece"])
        return F.struct(
            offset.alias("start"),
            end.alias("end"),
            part["attachment"].alias("attachment"),
        )

    offsets = F.aggregate(parts, F.array(start), append_next_offset)
    return F.zip_with(parts, F.slice(offsets, 1, F.size(parts)), build_span)
