"""Tokenizer file loading and fast text encoding with the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pitchframe.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from pitchframe.llm.segments import ID_LISTS, SegmentCache

_TEXTS_PER_CALL = 64
_SEGMENTS_PER_TEXT = 64


def read_vocabulary(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()


def _find_byte_level_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer splits regardless of context.

    These are the start of a whitespace run, and a comma or period after a lowercase letter.
    """
    is_space = (data == 0x20) | (data == 0x0A)
    may_end_space = data <= 0x20
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    split_mask = np.zeros(len(data), bool)
    split_mask[1:] = (is_space[1:] & ~may_end_space[:-1]) | (
        is_punctuation[1:] & is_lowercase[:-1]
    )
    return split_mask


def _is_split_invariant(config: dict) -> bool:
    """Return whether a text and its byte-level segments encode to the same token IDs."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and "merges" in config["model"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _find_byte_level_splits(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in config["added_tokens"]
        )
    )


def _bytes_per_token(config: dict) -> np.ndarray:
    """Return byte lengths by token ID. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


class TextEncoder:
    """Encodes text like ``Tokenizer.encode``, without adding special tokens. Treats null as empty."""

    def __init__(self, definition: bytes) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config, self._cache = json.loads(definition), None
        if _is_split_invariant(config):
            self._cache = SegmentCache()
            self._token_bytes = _bytes_per_token(config)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return self._encode(texts.cast(pa.binary()).fill_null(b""))
        data, offsets = get_bytes_and_offsets(texts)
        return self._cache.ids_of(
            data, offsets, _find_byte_level_splits(data), self._encode_segments
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Encode concatenated segments, which is twice as fast, then split the IDs by segment."""
        data, offsets = get_bytes_and_offsets(segments)
        is_continuation = np.append(_find_byte_level_splits(data), False)[offsets]
        is_continuation[::_SEGMENTS_PER_TEXT] = False
        token_ids = self._encode(
            binary_array(data, offsets[~is_continuation])
        ).flatten()
        token_offsets = lengths_to_offsets(self._token_bytes[token_ids.to_numpy()])
        if token_offsets[-1] != len(data):
            # Invalid UTF-8 bytes were replaced, so token lengths cannot locate segment boundaries.
            return self._encode(segments)
        return pa.ListArray.from_arrays(
            token_offsets.searchsorted(offsets).astype(np.int32), token_ids
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = [pa.array([], ID_LISTS)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            decoded = [text.decode(errors="replace") for text in batch]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], ID_LISTS)
            )
        return pa.concat_arrays(encoded_batches)
