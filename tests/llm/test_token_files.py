"""Round-trip tests for Simple-8b encoding and token files."""

import os
import random
import tracemalloc
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import DOCUMENTS_SCHEMA, random_words, read_table_rows, table
from wakeline.llm import jobs, tokenizing
from wakeline.llm.simple8b import BLOCK_IDS, pack, unpack
from wakeline.llm.token_files import (
    DEFAULT_TOKENIZER,
    TokenFile,
    read_token_files,
    write_token_files,
)


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(
    texts: list[str | None], name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "n_ids", [0, 1, 239, BLOCK_IDS, BLOCK_IDS + 1, 5 * BLOCK_IDS + 7]
)
def test_packing_round_trips_all_bit_widths(n_ids):
    rng = np.random.default_rng(n_ids)
    for bit_width in range(33):
        ids = rng.integers(0, 2**bit_width, n_ids).astype(np.uint32)
        with_outliers = np.where(rng.random(n_ids) < 0.02, np.uint32(2**32 - 1), ids)
        for values in (ids, with_outliers):
            assert np.array_equal(unpack(pack(values)), values)


def test_packed_words_match_documented_bit_layout():
    packed = pack(np.array([1, 2] * 14 + [50_000, 0], np.uint32))
    slots = [1, 2] * 14 + [0b11, 0]
    assert packed.words.tolist() == [
        3 << 60 | sum(v << 2 * n for n, v in enumerate(slots))
    ]
    assert packed.escapes.tolist() == [50_000] and packed.word_offsets.tolist() == [
        0,
        1,
    ]
    assert pack(np.zeros(960, np.uint32)).words.tolist() == [0] * 4


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 200_000)
    rng = random.Random(0)
    pieces = [
        *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000\u180e\ufeff\0",
        " ",
        " ",
        "\n\n",
    ]
    pieces += (
        "the The s 's 'll ' . , ! ?- 1 23 é 漢 я \U0001f600 < | > <|endoftext|>".split()
    )
    encoder = tokenizing.TextEncoder(read_tokenizer_definition(name))
    for _ in range(5):
        texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(2000)]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == reference_token_ids(texts, name)
    assert encoder.encode(pa.array([""]))[1].tolist() == [0, 0]


def spelled(pieces: pa.Array) -> pa.ListArray:
    return pa.array(
        [list(piece.encode()) for piece in pieces.to_pylist()], pa.list_(pa.uint32())
    )


def test_piece_cache_memory_usage_is_bounded():
    cache = tokenizing.PieceCache()
    batches = [pa.array([f"{batch}-{n}" for n in range(1000)]) for batch in range(100)]
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for pieces in batches:
            cache.ids_of(pieces, spelled)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes + pa.total_allocated_bytes() - initial_arrow_bytes < 2**20


@pytest.mark.parametrize("n_bytes", [64, 2_000, 2**20])
def test_piece_cache_returns_correct_ids_when_full(n_bytes, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", n_bytes)
    cache = tokenizing.PieceCache()
    rng = random.Random(0)
    words = ["", "é" * 500, *map(str, range(100))]
    for _ in range(200):
        pieces = pa.array(rng.choices(words, k=rng.randrange(20)), pa.string())
        assert cache.ids_of(pieces, spelled) == spelled(pieces)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    docs = [(None, "no id"), (-5, None), (0, ""), (3, "twice"), (3, "twice")]
    docs += [(n, " ".join(random_words(n, seed=n))) for n in range(4, 200)]
    docs += [(2**40, " ".join(random_words(50_000, seed=0)))]
    path = tmp_path / "with blank"
    write_token_files(
        table(spark, reversed(docs), DOCUMENTS_SCHEMA), str(path), end_id=2
    )

    expected = [[*ids, 2] for ids in reference_token_ids([text for _, text in docs])]
    rows = read_token_files(spark, str(path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in docs]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected[:-1]))]

    ids_in_file_order = []
    for file in sorted(path.glob("*/*.s8b")):
        with file.open("rb") as stream:
            token_file = TokenFile(stream)
            token_ids = token_file.ids(0, token_file.n_ids).tolist()
            midpoint = len(token_ids) // 2
            assert (
                token_file.ids(midpoint, len(token_ids) - 1).tolist()
                == token_ids[midpoint:-1]
            )
        ids_in_file_order += token_ids
    assert ids_in_file_order == [token for ids in expected for token in ids]


def test_empty_table_replaces_previous_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    for docs in ([(1, "text")], []):
        write_token_files(table(spark, docs, DOCUMENTS_SCHEMA), str(tmp_path), end_id=2)
        assert read_token_files(spark, str(tmp_path)).count() == len(docs)


def test_job_matches_reference(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    )
    encoded = [np.array([*ids, 2], "<u4") for ids in reference_token_ids(texts)]
    sizes = list(map(len, encoded))
    expected = zip(doc_ids, [0, *accumulate(sizes)], sizes, map(zlib.crc32, encoded))
    assert sorted(map(tuple, jobs.tokenize_corpus(spark, small_dir).collect())) == list(
        expected
    )
