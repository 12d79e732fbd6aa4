"""Word shingle sets and their MinHash sketches.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A shingle set holds a 64-bit
hash of each distinct sequence of ``width`` consecutive words. A text with fewer words has a single
shingle covering all of them, and a null text or one with no words has an empty set.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from cashcycle.llm.blocks import (
    Words,
    expand_run_lengths,
    map_texts,
    lengths_to_offsets,
)


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the full shingle set as an array of hashes."""

    def compute_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = _build_shingle_sets(texts, width)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )

    return map_texts(text, lambda: compute_sets, "ARRAY<BIGINT>")


def sketch(
    text: Column | str, width: int, n_half_bands: int, hashes_per_half: int
) -> Column:
    """Return a struct of the set size ``n_shingles``, a 128-bit ``fingerprint`` and ``halves``.

    Each element of ``halves`` is a half-band: the hash of a small group of MinHash values, which
    forms half of an LSH bucket key.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = _build_shingle_sets(texts, width)
        fingerprints = [
            xxhash.xxh3_128_digest(s) for s in np.split(shingles, offsets[1:-1])
        ]
        half_bands = (
            _minhash_half_bands(shingles, offsets, n_half_bands, hashes_per_half)
            .view(np.int64)
            .ravel()
        )
        row_offsets = np.arange(len(texts) + 1, dtype=np.int32) * n_half_bands
        return pa.StructArray.from_arrays(
            [
                np.diff(offsets),
                pa.array(fingerprints),
                pa.ListArray.from_arrays(row_offsets, half_bands),
            ],
            ["n_shingles", "fingerprint", "halves"],
        )

    schema = "n_shingles BIGINT, fingerprint BINARY, halves ARRAY<BIGINT>"
    return map_texts(text, lambda: compute_sketches, schema)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingle sets as one flat array, and their offsets including the end."""
    words = Words.split(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    n_words = words.per_text()
    word_offsets = lengths_to_offsets(n_words)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    text_indices, positions = expand_run_lengths(n_shingles)
    start = word_offsets[text_indices] + positions
    end = word_offsets[text_indices + 1]

    shingles = np.zeros(len(text_indices), np.uint64)
    for step in range(width):
        word_hashes = hashes.take(start + step, mode="clip") * (start + step < end)
        shingles = _splitmix64_mix(shingles ^ word_hashes)
    for text_shingles in np.split(shingles, lengths_to_offsets(n_shingles)[1:-1]):
        text_shingles.sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = (shingles[1:] != shingles[:-1]) | (positions[1:] == 0)
    return shingles[is_new], lengths_to_offsets(
        np.bincount(text_indices[is_new], minlength=len(texts))
    )


def _minhash_half_bands(
    shingles: np.ndarray, offsets: np.ndarray, n_half_bands: int, hashes_per_half: int
) -> np.ndarray:
    """Return the half-band hashes as a matrix of shape ``(n_texts, n_half_bands)``.

    The shingles are already hashed, so multiplying by an odd number is an adequate permutation.
    """
    seeds = np.arange(1, n_half_bands * hashes_per_half + 1, dtype=np.uint64)
    multipliers = (
        (_splitmix64_mix(seeds) | 1)
        .astype(np.uint32)
        .reshape(n_half_bands, hashes_per_half)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    shingles_u32 = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    permuted = np.empty_like(shingles_u32)
    half_bands = np.zeros((len(offsets) - 1, n_half_bands), np.uint64)
    for index, half_band_multipliers in enumerate(multipliers):
        half_band = np.full(len(non_empty), index << 32, np.uint64)
        for multiplier in half_band_multipliers:
            np.multiply(shingles_u32, multiplier, out=permuted)
            half_band = _splitmix64_mix(
                half_band ^ np.minimum.reduceat(permuted, starts)
            )
        half_bands[non_empty, index] = half_band
    return half_bands


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
