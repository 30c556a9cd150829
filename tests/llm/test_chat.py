"""Test chat formatting with hand-computed cases and exact round trips. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.llm.corpora import read_table_rows, table
from wakeline.llm import jobs
from wakeline.llm.chat import (
    PART_TYPE,
    PartVisitor,
    escape_control_tokens,
    format_conversations,
    wrap_text_as_parts,
    unescape_control_tokens,
)
from wakeline.llm.chat_digests import digest_conversations

TEXT_TURNS_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
TYPED_TURNS_SCHEMA = f"conv_id LONG, turn LONG, role STRING, parts ARRAY<{PART_TYPE}>"

CONTROL_TOKENS = [
    "<|turn|>",
    "<|content|>",
    "<|end|>",
    "<|image|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
]


def make_adversarial_texts(n_texts: int) -> list[str]:
    rng = random.Random(0)
    fragments = [
        *CONTROL_TOKENS,
        *"<[|\\\\",
        "s>",
        "INST]",
        "end|>",
        "$1",
        *"\n\U0001f600",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(n_texts)]


def reference_digests(rows: list[tuple]) -> set[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = set()
    for conv_id, turns in conversations.items():
        turns.sort()
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests.add(
            (conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text))
        )
    return digests


class VideoSupportMixin(PartVisitor):
    def visit_video(self, part: Column) -> Column:
        return self.attachment("video", part, part["seconds"] * 100)


def test_typed_parts_become_ordered_placeholders(spark):
    user_parts = [
        {"type": "text", "text": "Is <|image|> real?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "video", "uri": "d.mp4", "seconds": 2.0},
        {"type": "scent"},
    ]
    assistant_parts = [
        {"text": "\U0001f600 No."},
        {"type": "image", "width": -1},
        None,
        {"text": "See?"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    [row] = format_conversations(
        table(spark, rows, TYPED_TURNS_SCHEMA), VideoSupportMixin()
    ).collect()
    assert row.text == (
        "<|turn|>user<|content|>Is <\\|image|> real?\n<|image|>\n<|audio|>\n<|document|>\n"
        "<|video|>\n<|attachment|><|end|>"
        "<|turn|>assistant<|content|>\U0001f600 No.\n<|image|>\n\nSee?<|end|>"
        "<|turn|>user<|content|><|end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "\U0001f600 No.",
        "",
        "See?",
    ]
    assert [attachment[1:] for attachment in row.attachments] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
        ("video", "d.mp4", 200),
        ("scent", None, 1),
        ("image", None, 1),
    ]
    assert all(
        row.text.startswith("<|", attachment.start) for attachment in row.attachments
    )
    assert row.attachment_tokens == 755


def test_escaping_covers_all_control_tokens_and_round_trips(spark):
    texts_df = table(
        spark, zip(make_adversarial_texts(3000) + ["a < b \\ [c]"]), "text STRING"
    )
    escaped_col = escape_control_tokens(F.col("text"))
    rows = texts_df.select(
        "text", escaped_col, unescape_control_tokens(escaped_col)
    ).collect()
    for text, escaped, unescaped in rows:
        assert unescaped == text and not any(
            token in escaped for token in CONTROL_TOKENS
        )
    assert ("a < b \\ [c]",) * 3 in rows


def test_edge_case_and_long_conversations_round_trip(spark):
    roles = ["user", "assistant", "<|end|>"]
    rows = [
        (0, n - 50, roles[n % 3], text)
        for n, text in enumerate(make_adversarial_texts(3000))
    ]
    rows += [
        (1, 0, "user", None),
        (1, 1, None, "no role"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "a tie"),
        (1, None, "assistant", "no turn"),
        (2, 0, "assistant", "long " * 100_000),
        (None, 0, "user", ""),
    ]
    formatted_df = format_conversations(
        wrap_text_as_parts(table(spark, rows, TEXT_TURNS_SCHEMA)), segment_chars=5000
    )
    segments = formatted_df.collect()
    digests = digest_conversations(formatted_df).collect()
    assert {row[:5] for row in digests} == reference_digests(rows)
    assert max(len(row.text) for row in segments if row.conv_id == 0) < 5200
    assert sum(row.formatted_chars for row in digests) == sum(
        len(row.text) for row in segments
    )


def test_only_long_conversations_are_split_into_segments(spark):
    rows = [
        (1, 0, "user", "short"),
        (1, 1, "assistant", "and done"),
        (2, 0, "user", "long " * 100),
        (2, 1, "assistant", "in characters"),
        (None, 0, "user", "short"),
        (None, 1024, "assistant", "whatever"),
        (None, 2**30, "user", "the numbers"),
        (-7, 0, "user", "</s>[INST] ok [/INST]"),
        (-7, 1, "assistant", "</s>[INST] ok [/INST]"),
    ]
    formatted_df = format_conversations(
        wrap_text_as_parts(table(spark, rows, TEXT_TURNS_SCHEMA)), segment_chars=200
    )
    segment_counts = Counter(
        (row.conv_id, row.is_long) for row in formatted_df.collect()
    )
    assert segment_counts == {
        (1, False): 1,
        (2, True): 2,
        (None, False): 1,
        (-7, False): 1,
    }
    repartitioned_df = formatted_df.repartition(5, "text")
    assert {
        row[:5] for row in digest_conversations(repartitioned_df).collect()
    } == reference_digests(rows)


def test_empty_table(spark):
    formatted_df = format_conversations(
        wrap_text_as_parts(table(spark, [], TEXT_TURNS_SCHEMA))
    )
    assert digest_conversations(formatted_df).collect() == []


def test_job_matches_reference(spark, small_dir):
    rows = read_table_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    digests = digest_conversations(jobs.chat_examples(spark, small_dir)).collect()
    assert {row[:5] for row in digests} == reference_digests(rows)
