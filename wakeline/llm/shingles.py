"""Compute document shingle sets and MinHash signatures on Arrow batches inside Spark tasks."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from wakeline.llm.batches import Batches, slice_batches_by_size, lengths_to_offsets

# Each hash function scans every shingle in a slice, so a slice should fit in the CPU cache.
SLICE_BYTES = 2**19

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text produces a single shingle.
        min_percent: Minimum Jaccard similarity of the shingle sets, as a percentage.
        bands: LSH bands per signature. Documents that match on a whole band become candidates.
        band_rows: MinHash values per band. A pair with similarity s is missed with probability
            ``(1 - s ** band_rows) ** bands``: by default 2e-5 at 0.75, and 1e-7 at 0.8.
        seed: Seed for the hash functions.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be at least 1")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")

    @property
    def n_minima(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows


def sketch_documents(docs_df: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, shingle set ``digest`` and ``signature`` for each row."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_size(batches, "text", SLICE_BYTES):
            shingle_sets = _build_shingle_sets(batch["text"], config.shingle_words)
            signatures = _signatures(shingle_sets, config)
            offsets = pa.array(
                np.arange(len(shingle_sets) + 1) * config.n_minima, pa.int32()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "signature": pa.ListArray.from_arrays(offsets, signatures.ravel()),
                }
            )

    schema = "doc_id LONG, n_shingles LONG, digest BINARY, signature ARRAY<SHORT>"
    return _texts(docs_df).mapInArrow(sketch_batches, schema)


def shingle_documents(docs_df: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``doc_id`` and its distinct ``shingles`` as 64-bit hashes."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_size(batches, "text", SLICE_BYTES):
            shingle_sets = _build_shingle_sets(batch["text"], config.shingle_words)
            shingles = pa.array(
                [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return _texts(docs_df).mapInArrow(
        shingle_batches, "doc_id LONG, shingles ARRAY<LONG>"
    )


def _texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr("bigint(doc_id) AS doc_id", "ifnull(text, '') AS text")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of all lowercased words and each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes[encoded.indices.to_numpy()],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    word_hashes, offsets = _hash_words(texts)
    window_hashes = _hash_windows(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            shingle_sets.append(
                _hash_windows(word_hashes[start:end], max(end - start, 1))
            )
        else:
            hashes = np.sort(window_hashes[start : end - width + 1])
            shingle_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
    return shingle_sets


def _signatures(shingle_sets: list[np.ndarray], config: MinHashConfig) -> np.ndarray:
    """Compute the MinHash signature of each shingle set.

    Keeps 16 bits of the minimum under each multiply-add-shift hash. Empty sets get all zeros.
    """
    hash_params = np.random.PCG64(config.seed).random_raw((config.n_minima, 2))
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    keys = np.concatenate(shingle_sets) >> np.uint64(32)
    hashed = np.empty_like(keys)
    min_hashes = np.empty((config.n_minima, len(starts)), np.uint64)
    for (multiplier, addend), row in zip(hash_params, min_hashes):
        np.multiply(keys, multiplier, out=hashed)
        hashed += addend
        np.minimum.reduceat(hashed, starts, out=row)
    signatures = np.zeros((len(shingle_sets), config.n_minima), np.int16)
    signatures[sizes > 0] = (min_hashes.T >> np.uint64(32)).astype(np.int16)
    return signatures
