"""Simple-8b encoding of 32-bit ids (Anh and Moffat, 2010), with escapes, in independent blocks.

The top four bits of a 64-bit word select how the remaining 60 are divided into slots. An all-ones
slot is an escape marker: its id is the next entry in a separate list, so one large id does not
force wider slots on its neighbours. Each block starts on a new word and records its word and escape
offsets, so any range of blocks can be decoded independently and encoding vectorizes across blocks.
"""

from typing import NamedTuple

import numpy as np

from wakeline.llm.batches import lengths_to_offsets

# Slots per word and bits per slot, indexed by selector.
SLOTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

BLOCK_IDS = 1024

# Compare selectors for this many blocks at a time, so the data stays in the CPU cache.
_CACHED_BLOCKS = 64

_SELECTOR_SHIFT = np.uint64(60)

# A multiple of every slot count, so per-id costs can be compared as integers.
_COST_SCALE = 1680


class PackedIds(NamedTuple):
    """Encoded ids. Each offset array holds the start of every block, plus a final end offset."""

    n_ids: int
    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids, giving each word the selector with the fewest bits per id."""
    n_blocks = -(-len(ids) // BLOCK_IDS)
    stride = BLOCK_IDS + max(SLOTS)
    # Zero-pad each block to fill the unused slots of its last word.
    blocks = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK_IDS)).reshape(
        -1, BLOCK_IDS
    )
    padded = np.pad(blocks, ((0, 0), (0, max(SLOTS)))).ravel()
    block_starts = np.arange(n_blocks + 1) * stride

    chunks = np.split(padded, block_starts[_CACHED_BLOCKS:-1:_CACHED_BLOCKS])
    best_selectors = np.concatenate([_cheapest_selectors(chunk) for chunk in chunks])
    word_starts = _find_word_starts(
        best_selectors, block_starts[:-1], _block_sizes(len(ids))
    )
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    is_escaped = np.zeros(len(padded), bool)
    for word_idx, n_slots, bits in _group_by_selector(selectors):
        escape_marker = np.uint64(2**bits - 1)
        starts = word_starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for slot in range(n_slots):
            slot_values = np.minimum(padded[starts + slot], escape_marker)
            is_escaped[starts[slot_values == escape_marker] + slot] = True
            payload |= slot_values << np.uint64(slot * bits)
        words[word_idx] |= payload

    escape_idx = np.flatnonzero(is_escaped)
    offsets = np.searchsorted(word_starts, block_starts), np.searchsorted(
        escape_idx, block_starts
    )
    return PackedIds(len(ids), words, padded[escape_idx], *offsets)


def unpack(packed: PackedIds) -> np.ndarray:
    """Decode packed ids. The offsets may be a slice, provided the words are sliced to match."""
    selectors = (packed.words >> _SELECTOR_SHIFT).astype(np.uint8)
    word_starts = lengths_to_offsets(np.take(SLOTS, selectors))
    values = np.zeros(word_starts[-1], np.uint32)
    is_escaped = np.zeros(word_starts[-1], bool)
    for word_idx, n_slots, bits in _group_by_selector(selectors):
        escape_marker = np.uint64(2**bits - 1)
        starts = word_starts[word_idx]
        words = packed.words[word_idx]
        for slot in range(n_slots):
            slot_values = (words >> np.uint64(slot * bits)) & escape_marker
            values[starts + slot] = slot_values
            is_escaped[starts[slot_values == escape_marker] + slot] = True
    values[is_escaped] = packed.escapes

    block_starts = word_starts[packed.word_offsets[:-1] - packed.word_offsets[0]]
    blocks = (
        values[start : start + size]
        for start, size in zip(block_starts, _block_sizes(packed.n_ids))
    )
    return np.concatenate([values[:0], *blocks])


def _block_sizes(n_ids: int) -> np.ndarray:
    return np.minimum(BLOCK_IDS, n_ids - np.arange(0, n_ids, BLOCK_IDS))


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, slot count, bit width) for each used selector of nonzero width."""
    used = np.flatnonzero(np.bincount(selectors))
    return [
        (np.flatnonzero(selectors == s), SLOTS[s], BITS[s]) for s in used if BITS[s]
    ]


def _cheapest_selectors(ids: np.ndarray) -> np.ndarray:
    """Return the selector with the lowest cost per id for a word starting at each position.

    A word costs as much as two escapes. Zero-width slots hold only zeros and cannot be escaped.
    """
    invalid_rank = np.uint16(2**16 - 1)
    # A rank packs the cost into the upper twelve bits and the selector into the lower four.
    best_rank = np.full(len(ids), 2 * _COST_SCALE * 16 + len(SLOTS) - 1, np.uint16)
    for selector, (n_slots, bits) in enumerate(zip(SLOTS[:-1], BITS)):
        n_overflows = _forward_rolling_sums(
            (ids >= max(2**bits - 1, 1)).view(np.uint8), n_slots
        )
        rank = (n_overflows + np.uint16(2)) * np.uint16(
            _COST_SCALE // n_slots * 16
        ) + selector
        np.minimum(
            best_rank,
            rank if bits else np.where(n_overflows, invalid_rank, rank),
            out=best_rank,
        )
    return (best_rank & 15).astype(np.uint8)


def _forward_rolling_sums(flags: np.ndarray, width: int) -> np.ndarray:
    """Sum the ``width`` flags starting at each position, in about log2(width) passes."""
    if width == 1:
        return flags
    half_sums = _forward_rolling_sums(flags, width // 2)
    sums = half_sums.copy()
    sums[: -(width // 2)] += half_sums[width // 2 :]
    if width % 2:
        sums[: 1 - width] += flags[width - 1 :]
    return sums


def _find_word_starts(
    selectors: np.ndarray, block_starts: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Find the start position of each word by stepping through all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    slot_counts = np.array(SLOTS)
    cursors = block_starts
    ends = block_starts + block_sizes
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + slot_counts[selectors[cursors]]
        is_active = cursors < ends
        cursors = cursors[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)
