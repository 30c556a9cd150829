"""Encode full texts as token IDs using a ``tokenizers`` definition file."""

import json
from collections.abc import Callable
from functools import cached_property
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wakeline.llm.batches import lengths_to_offsets

# Per-worker memory budget for the cache of encoded pieces. The cache is cleared when full.
MEMORY_BYTES = 64 * 2**20

# Maximum pieces per tokenizer call; the library holds on the order of 100 bytes per token.
PIECES_PER_CALL = 2_000

_IDS_TYPE = pa.list_(pa.uint32())

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class TextEncoder:
    """Batch text encoder that matches ``tokenizers`` output exactly, without adding special tokens.

    Byte-level BPE never merges across words, so each distinct word is encoded once and cached per
    worker, which eliminates most of the encoding time. Other tokenizers encode full texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._memory = PieceCache()
        config = json.loads(definition)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._by_word = _is_plain_byte_level_bpe(config)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets. ``texts`` must not contain nulls."""
        if not self._by_word:
            encoded = self._library.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array([encoding.ids for encoding in encoded], _IDS_TYPE)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        pieces, first_piece_indices = self._split(texts)
        ids = self._memory.ids_of(pieces, self._encode_pieces)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_piece_indices]

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by token ID."""
        vocabulary = self._library.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in self._added:
            sizes[vocabulary[token.decode()]] = len(token)
        return sizes

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at guaranteed pre-tokenizer boundaries.

        Returns the pieces and the index of each text's first piece. The last whitespace character
        before a word starts a new piece: a space stays attached to the word, while other whitespace
        forms its own piece. Punctuation after a letter also starts a new piece. Splits avoid added
        tokens.
        """
        bounds = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        ambiguous = (
            bytes(range(33))
            + _UNICODE_SPACE_LEAD_BYTES
            + bytes(token[0] for token in self._added)
        )
        delimiters = set(b'!"#$%&()*,-./:;?') - set(b"".join(self._added))

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        # Whitespace and the delimiters all precede "A" in ASCII. Skip the last byte of each text.
        candidates = np.flatnonzero((data < ord("A")) & ~is_boundary[1:])
        spaces = candidates[
            _byte_membership_mask(data[candidates], b" \t\n\r")
            & ~_byte_membership_mask(data[candidates + 1], ambiguous)
        ]
        is_boundary[spaces] = is_boundary[spaces[data[spaces] != ord(" ")] + 1] = True
        punctuation = candidates[_byte_membership_mask(data[candidates], delimiters)]
        is_boundary[
            punctuation[
                _byte_membership_mask(data[punctuation - 1], ascii_letters.encode())
            ]
        ] = True

        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = pa.py_buffer(offsets), pa.py_buffer(data)
        return pa.StringArray.from_buffers(len(offsets) - 1, *buffers), np.searchsorted(
            offsets, bounds
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        # Merge pieces where a space follows a letter: the tokenizer splits there anyway, and it is
        # faster on longer strings.
        ends_with_letter = pc.utf8_is_alpha(pc.utf8_slice_codeunits(pieces[:-1], -1))
        can_merge = pc.and_(ends_with_letter, pc.starts_with(pieces[1:], " "))
        run_bounds = np.flatnonzero(
            ~np.pad(can_merge.to_numpy(zero_copy_only=False), 1)
        )
        runs = pc.binary_join(
            pa.ListArray.from_arrays(run_bounds.astype(np.int32), pieces), ""
        )
        [encoding] = self._library.encode_batch_fast(
            [runs.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        piece_bounds = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), piece_bounds
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


class PieceCache:
    """Cache of token IDs per text piece, looked up by hash and verified by comparing the text.

    Buffers are preallocated and filled in place, since resizing by copying would leave the
    allocator holding several times their size. A piece evicted by a hash collision is re-encoded.
    """

    def __init__(self) -> None:
        # Budget per piece: 4 hash slots, 2 offsets, 12 bytes of text and 7 token IDs.
        capacity = MEMORY_BYTES // 64
        self._places = np.zeros(4 * capacity, np.int32)
        self._pieces = _ListBuffer(np.uint8, capacity, 12 * capacity)
        self._ids = _ListBuffer(np.uint32, capacity, 7 * capacity)

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return each piece's token IDs, calling ``encode`` only for distinct cache misses."""
        dict_array = pieces.dictionary_encode()
        keys = dict_array.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
        slots = hashes % len(self._places)
        cache_indices = self._places[slots]

        is_miss = pc.not_equal(
            self._pieces.as_texts().take(cache_indices), dict_array.dictionary
        )
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        uncached = dict_array.dictionary.take(misses)
        starts = range(0, len(misses), PIECES_PER_CALL)
        encoded = [encode(uncached.slice(start, PIECES_PER_CALL)) for start in starts]
        ids = pa.concat_arrays([self._ids.as_lists().take(cache_indices), *encoded])
        self._remember(slots[misses], uncached, ids[len(cache_indices) :])
        row_indices = np.arange(len(cache_indices))
        row_indices[misses] = len(cache_indices) + np.arange(len(misses))
        return ids.take(row_indices).take(dict_array.indices)

    def _remember(self, slots: np.ndarray, pieces: pa.Array, ids: pa.ListArray) -> None:
        text_bytes = np.frombuffer(
            b"".join(pieces.cast(pa.binary()).to_pylist()), np.uint8
        )
        pending_writes = [
            (self._pieces, text_bytes, pc.binary_length(pieces).to_numpy()),
            (self._ids, ids.flatten().to_numpy(), pc.list_value_length(ids).to_numpy()),
        ]

        def has_capacity() -> bool:
            return all(buffer.has_room(*args) for buffer, *args in pending_writes)

        if not has_capacity():
            self._forget()
        if has_capacity():
            self._places[slots] = self._pieces.count + np.arange(len(slots))
            for buffer, *args in pending_writes:
                buffer.extend(*args)

    def _forget(self) -> None:
        """Clear the cache, keeping only the empty sentinel piece that unused slots point to."""
        self._places.fill(0)
        self._pieces.count = self._ids.count = 1


class _ListBuffer:
    """Fixed-capacity storage for ``count`` lists, the first of which is always empty."""

    def __init__(self, kind: type, n_lists: int, n_values: int) -> None:
        self._offsets = np.zeros(n_lists + 2, np.int32)
        self._values = np.zeros(n_values, kind)
        self.count = 1

    def has_room(self, values: np.ndarray, lengths: np.ndarray) -> bool:
        n_values = int(self._offsets[self.count]) + len(values)
        return self.count + len(lengths) < len(self._offsets) and n_values <= len(
            self._values
        )

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        start = self._offsets[self.count]
        self._values[start:][: len(values)] = values
        self._offsets[self.count + 1 :][: len(lengths)] = start + lengths.cumsum()
        self.count += len(lengths)

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self._offsets[: self.count + 1], self._values)

    def as_texts(self) -> pa.StringArray:
        buffers = map(pa.py_buffer, (self._offsets, self._values))
        return pa.StringArray.from_buffers(self.count, *buffers)


def _byte_membership_mask(data: np.ndarray, members: bytes | set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(members))[data]


def _is_plain_byte_level_bpe(parts: dict) -> bool:
    """Check for a plain byte-level BPE config that preserves every byte and splits by word."""
    pre_tokenizer = parts["pre_tokenizer"] or {}
    model = parts["model"]
    return (
        parts["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            any(map(token.get, ["lstrip", "rstrip", "single_word"]))
            or token["content"].split() != [token["content"]]
            for token in parts["added_tokens"]
        )
    )
