"""Common interface for tokenizers that expose the raw bytes of each token.

Every implementation encodes text with a leading space, adds no special tokens, and treats special
token strings in the input as plain text.
"""

import json
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from wakeline.llm.batches import lengths_to_offsets
from wakeline.llm.tokenizing import PieceCache, TextEncoder

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

_IDS_TYPE = pa.list_(pa.uint32())


class Vocabulary(Protocol):
    """A tokenizer that loads lazily so it can be serialized and sent to tasks."""

    @property
    def token_bytes(self) -> pa.Array:
        """Raw bytes of each token, indexed by token ID."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text with a leading space. Texts must be non-null and non-empty."""


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level ``tokenizers`` file (``.json``) or, otherwise, a SentencePiece model."""
    vocab_class = (
        ByteLevelVocabulary if Path(path).suffix == ".json" else SentencePieceVocabulary
    )
    return vocab_class(Path(path).read_bytes())


class ByteLevelVocabulary:
    """A tokenizer whose vocabulary represents each byte as one printable character."""

    def __init__(self, definition: bytes) -> None:
        self._definition = definition

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Raw bytes of each token, indexed by token ID."""
        # Printable bytes map to themselves; the rest map to consecutive code points from 256.
        alphabet = set(map(ord, ByteLevel.alphabet()))
        char_to_byte = dict(
            enumerate((byte for byte in range(256) if byte not in alphabet), 256)
        )
        tokens = {
            i: token
            for token, i in json.loads(self._definition)["model"]["vocab"].items()
        }
        decoded = (
            tokens.get(i, "").translate(char_to_byte) for i in range(max(tokens) + 1)
        )
        return pa.array([token.encode("latin-1") for token in decoded], pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text with a leading space."""
        ids, offsets = self._encoder.encode(add_prefix_space(texts))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    @cached_property
    def _encoder(self) -> TextEncoder:
        return TextEncoder(
            json.dumps(json.loads(self._definition) | {"added_tokens": []})
        )


class SentencePieceVocabulary:
    """A tokenizer backed by a SentencePiece model.

    BPE never merges across a byte pair that appears in none of its tokens. If a BPE model's
    normalization also preserves the text, texts are split at all such pairs, and each distinct
    segment is encoded once and cached per worker. Other models encode full texts.
    """

    def __init__(self, model: bytes) -> None:
        self._model = model

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Raw bytes of each token, indexed by token ID."""
        pieces = map(self._library.id_to_piece, range(len(self._library)))
        decoded = [
            (
                bytes.fromhex(piece[3:5])
                if self._library.is_byte(i)
                else piece.replace(_SPACE_MARKER, " ")
            )
            for i, piece in enumerate(pieces)
        ]
        return pa.array(decoded, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text with a leading space."""
        if not self._encodes_stretches_apart:
            adds_dummy_prefix = self._library.normalize("a").startswith(_SPACE_MARKER)
            full_texts = (
                texts if adds_dummy_prefix else add_prefix_space(texts)
            ).to_pylist()
            return pa.array(self._library.encode(full_texts, num_threads=1), _IDS_TYPE)

        prefixed = pc.replace_substring(
            add_prefix_space(texts), _SPACE_MARKER, " "
        ).cast(pa.binary())
        bounds = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
        data = np.frombuffer(b"".join(prefixed.to_pylist()), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        ids = self._memory.ids_of(segments, self._encode_stretches)
        return pa.ListArray.from_arrays(
            ids.offsets.take(offsets.searchsorted(bounds)), ids.values
        )

    @cached_property
    def _memory(self) -> PieceCache:
        return PieceCache()

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _may_join(self) -> np.ndarray:
        """Lookup table of byte pairs that can occur within a token or a UTF-8 character."""
        can_merge = np.zeros((256, 256), bool)
        can_merge[:, 0x80:0xC0] = True
        pieces = self.token_bytes.to_pylist()
        sides = (
            b"".join(piece[span] for piece in pieces)
            for span in (slice(-1), slice(1, None))
        )
        can_merge[tuple(np.frombuffer(side, np.uint8) for side in sides)] = True
        return can_merge

    @cached_property
    def _encodes_stretches_apart(self) -> bool:
        processor = self._library
        ids = range(len(self._library))
        test_text = "  " + "".join(map(chr, range(0xD800))) + "  "
        return (
            processor.normalize(test_text)
            == f" {test_text}".replace(" ", _SPACE_MARKER)
            and sum(map(processor.is_byte, ids)) == 256
            # BPE scores are merge ranks, so they are always integers.
            and all(processor.get_score(token_id).is_integer() for token_id in ids)
            and not any(
                b"\n" in piece
                for piece in self.token_bytes.to_pylist()
                if len(piece) > 1
            )
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        """Encode newline-prefixed segments in one call, then drop the dummy prefix and newlines."""
        ids = np.array(
            self._library.encode("\n" + "\n".join(segments.to_pylist())), np.uint32
        )
        token_starts = lengths_to_offsets(
            pc.binary_length(self.token_bytes).to_numpy()[ids]
        )
        newline_starts = 1 + lengths_to_offsets(
            pc.binary_length(segments).to_numpy() + 1
        )
        newline_indices = token_starts.searchsorted(newline_starts)
        offsets = lengths_to_offsets(np.diff(newline_indices) - 1).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.delete(ids, [0, *newline_indices[:-1]])
        )


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text."""
    return pc.binary_join_element_wise("", texts, " ")
