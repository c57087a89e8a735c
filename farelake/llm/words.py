"""Vectorized hashing of words and word n-grams for a batch of texts.

A word is a run of characters other than ASCII whitespace. Hashes are 64-bit, so the chance of a
collision between distinct n-grams within a pair of documents is negligible.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from farelake.llm.batches import binaries, flatten_bytes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text within it."""
    data, offsets = flatten_bytes(texts)
    in_word = ~is_space(data)
    follows_boundary = np.insert(~in_word, 0, True)
    follows_boundary[offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    words = binaries(
        data[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return hashes[encoded.indices.to_numpy()], np.flatnonzero(
        is_word_start
    ).searchsorted(offsets)


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each complete sliding window of `width` words."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_windows]
    for offset in range(1, width):
        hashes = _mix64(hashes) + word_hashes[offset : offset + num_windows]
    return _mix64(hashes)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
