"""Word splitting and hashing. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa

from pitchframe.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    get_bytes_and_offsets,
    expand_run_lengths,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_set(line: bytes) -> set[bytes]:
    """Return the distinct ASCII-lowercased words in UTF-8 text."""
    return set(line.lower().split())


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, in order, and each text's word count."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts

    lowercased = np.zeros(len(data) + 8, np.uint8)
    is_uppercase = (data >= ord("A")) & (data <= ord("Z"))
    lowercased[: len(data)] = data | (is_uppercase.view(np.uint8) << 5)
    uint64_view = np.ndarray(len(data) + 1, "<u8", lowercased, strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        remaining = bytes_left.view(np.uint64)
        return mix64(
            (uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_idx] - 1) // 8
    word_idx, chunk_idx = expand_run_lengths(tail_counts)
    word_idx = long_word_idx[word_idx]
    chunk_offsets = 8 * (chunk_idx + 1)
    tail_hashes = hash_chunks(
        starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
    )
    hashes[long_word_idx] = mix64(
        hashes[long_word_idx]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_counts)[:-1])
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))
