"""Vectorised 64-bit hashing of the words and word sequences in a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelspark.llm.arrays import sizes_to_offsets, concat_ranges, to_utf8_buffer

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function, so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in ((30, _MIX_MULTIPLIER_1), (27, _MIX_MULTIPLIER_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def extend(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    return mix64(sequence_hashes) + word_hashes


def hash_to_bucket(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly onto ``0 .. n_buckets - 1`` using their upper 32 bits. The mapping is non-decreasing."""
    return ((hashes >> 32) * np.asarray(n_buckets, np.uint64) >> 32).view(np.int64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes, and the offsets that delimit each text's words in it.

    Words are split on ASCII whitespace, and ASCII letters are lowercased before hashing.
    """
    data, text_offsets = to_utf8_buffer(pc.ascii_lower(texts))
    in_word = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return hash_slices(data, starts, ends), np.searchsorted(starts, text_offsets)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte slices in 8-byte chunks, mixing each chunk with its distance to the end of the slice."""
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = concat_ranges(starts, n_chunks, step=8)
    remaining_bytes = (np.repeat(ends, n_chunks) - chunk_offsets).view(np.uint64)
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunks = uint64_view[chunk_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix64(chunks + remaining_bytes * GOLDEN_GAMMA), sizes_to_offsets(n_chunks)[:-1]
    )
