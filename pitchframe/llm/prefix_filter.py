"""Executor-side filters for an exact set-similarity join.

With tokens in a global order, rarest first, two similar sets share a token in their prefixes
(prefix filter). Their sizes are close (length filter), and the later the shared token appears,
the smaller the other set must be (positional filter). See Xiao et al., "Efficient similarity joins
for near duplicate detection" (2008). A bitmap per set gives a lower bound on their difference, as
in Sandes et al., "Bitmap filter" (2020). None of the filters produces false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pitchframe.llm.arrays import (
    binary_array,
    mix64,
    lengths_to_offsets,
    is_run_start,
    expand_run_lengths,
)
from pitchframe.llm.words import hash_words

# Fields that locate a line in the corpus, most significant first.
ADDRESS_FIELDS = ("doc", "variant", "number")

# One entry per prefix token of a line. ``fingerprint`` hashes all the line's words, and ``reach``
# is the maximum size of a similar set if this is the first token they share.
ENTRY_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i4"),
        ("number", "<i4"),
        ("fingerprint", "<u8"),
        ("low_bitmap", "<u8"),
        ("high_bitmap", "<u8"),
        ("token", "<u4"),
        ("commonness", "<u4"),
        ("size", "<i4"),
        ("reach", "<i4"),
    ]
)

MAX_LINES_PER_CALL = 1 << 16
_STEPS_PER_DOUBLING = 4
_PAIRS_PER_BATCH = 1 << 16
_MAX_STRIDE = 128
# An entry with this many earlier candidates is in a dense group, so its scan stops early.
_DENSE_GROUP_THRESHOLD = 8


def commonness(counts: np.ndarray) -> np.ndarray:
    """Quantize each hashed token count to one byte: the log of its excess over the median."""
    excess = np.maximum(counts - int(np.median(counts)), 0).astype(np.float32)
    return np.rint(_STEPS_PER_DOUBLING * np.log2(1 + excess)).astype(np.uint8)


def estimate_partition_counts(entries: np.ndarray, partition_size: int) -> np.ndarray:
    """Estimate the number of partitions needed for all occurrences of each entry's token."""
    counts = np.exp2(np.arange(256) / _STEPS_PER_DOUBLING)
    return (
        np.ceil(counts / partition_size).astype(np.uint64).take(entries["commonness"])
    )


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes.astype(np.int64) * threshold.numerator // threshold.denominator)


def _reach(
    sizes: np.ndarray, position: np.ndarray | int, threshold: Fraction
) -> np.ndarray:
    numerator, denominator = threshold.as_integer_ratio()
    return (sizes.astype(np.int64) - position) * (
        numerator + denominator
    ) // numerator - sizes


def build_prefix_entries(
    lines: pa.RecordBatch, freq_table: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Build prefix entries for up to ``MAX_LINES_PER_CALL`` rows with an address and a ``line``."""
    hashes, counts = hash_words(lines["line"])
    # Pack line (16 bits), commonness (8 bits) and token (40 bits) into a single sort key.
    keys = np.repeat(np.arange(len(lines), dtype=np.uint64) << 48, counts)
    keys |= (
        freq_table.take(hashes.view(np.int64) & (len(freq_table) - 1)).astype(np.uint64)
        << 40
    )
    keys |= hashes >> 24
    keys.sort()
    keys = keys[is_run_start(keys)]
    nonempty = np.flatnonzero(counts)
    line_starts = keys.searchsorted(nonempty.astype(np.uint64) << 48)
    sizes = np.diff(line_starts, append=len(keys))

    bits = np.uint64(1) << (keys & 63)
    sets = np.zeros(len(nonempty), ENTRY_DTYPE)
    for field in ADDRESS_FIELDS:
        sets[field] = lines[field].to_numpy()[nonempty]
    sets["size"] = sizes
    sets["fingerprint"] = np.add.reduceat(hashes, lengths_to_offsets(counts)[nonempty])
    sets["high_bitmap"] = np.bitwise_xor.reduceat(
        ((keys >> 6) & 1) << (keys & 63), line_starts
    )
    sets["low_bitmap"] = (
        np.bitwise_xor.reduceat(bits, line_starts) ^ sets["high_bitmap"]
    )

    line_idx, position = expand_run_lengths(sizes - _min_overlap(sizes, threshold) + 1)
    entries = sets.take(line_idx)
    prefix_keys = keys[line_starts[line_idx] + position]
    entries["token"] = prefix_keys.astype(np.uint32)
    entries["commonness"] = (prefix_keys >> 40).astype(np.uint8)
    entries["reach"] = _reach(sizes[line_idx], position, threshold)
    return entries


def pack_entries(entries: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize entries into one row per bucket, byte-transposed for better compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_run_start(buckets[order]))
    rows = entries.take(order).view(np.uint8).reshape(-1, ENTRY_DTYPE.itemsize)
    planes = np.concatenate([block.T.ravel() for block in np.split(rows, starts[1:])])
    blocks = binary_array(
        planes, np.append(starts, len(entries)) * ENTRY_DTYPE.itemsize
    )
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), "entries": blocks}
    )


def unpack_entries(blocks: pa.ChunkedArray) -> np.ndarray:
    """Deserialize entries written by :func:`pack_entries`."""
    planes = [np.frombuffer(block.as_buffer(), np.uint8) for block in blocks]
    return np.concatenate(
        [buf.reshape(ENTRY_DTYPE.itemsize, -1).T.ravel() for buf in planes]
    ).view(ENTRY_DTYPE)


def _precedes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether each ``left`` address sorts before the corresponding ``right`` address."""
    is_earlier = False
    for field in reversed(ADDRESS_FIELDS):
        is_earlier = (left[field] < right[field]) | (
            (left[field] == right[field]) & is_earlier
        )
    return is_earlier


def split_duplicates(
    entries: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Deduplicate lines that consist of the same words, keeping the earliest for each token.

    Returns the retained entries, the duplicates and their originals. Duplicates and originals are
    reported only for each line's first token.
    """
    dedup_keys = entries["fingerprint"] ^ mix64(
        entries["low_bitmap"] + entries["token"]
    )
    order = np.argsort(dedup_keys)
    is_group_start = is_run_start(dedup_keys[order])
    repeated_idx = order[~(is_group_start & np.append(is_group_start[1:], True))]
    address_keys = [entries[field][repeated_idx] for field in reversed(ADDRESS_FIELDS)]
    repeated_idx = repeated_idx[np.lexsort([*address_keys, dedup_keys[repeated_idx]])]
    is_first = is_run_start(dedup_keys[repeated_idx])
    duplicates = entries.take(repeated_idx[~is_first])
    originals = entries.take(repeated_idx[is_first][np.cumsum(is_first)[~is_first] - 1])
    is_first_token = duplicates["reach"] == _reach(duplicates["size"], 0, threshold)
    should_report = is_first_token & _precedes(originals, duplicates)
    retained_idx = np.delete(np.arange(len(entries)), repeated_idx[~is_first])
    return (
        entries.take(retained_idx),
        duplicates[should_report],
        originals[should_report],
    )


class CandidatePairs(NamedTuple):
    """Candidate pairs within a bucket, sorted by ``later`` entry and then by ``distance``.

    Per entry, ``has_any`` is true if it has an earlier or later candidate, and ``stopped`` is true
    if it hit the scan limit and may have earlier candidates that are not listed.
    """

    later: np.ndarray
    earlier: np.ndarray
    distance: np.ndarray
    has_any: np.ndarray
    stopped: np.ndarray


class Bucket:
    """Entries sorted by token and size, so that the length filter becomes a range scan.

    Two entries with the same token form a *candidate pair* if they pass all filters.
    """

    def __init__(self, entries: np.ndarray, threshold: Fraction) -> None:
        keys = (entries["token"].astype(np.int64) << 31) | entries["size"]
        # Break ties randomly so that most entries in a dense group have an earlier line nearby.
        shuffled = np.random.default_rng(0).permutation(len(keys))
        order = shuffled[np.argsort(keys[shuffled])]
        self.entries = entries.take(order)
        self._keys = keys[order]
        self._threshold = threshold
        self._size = self.entries["size"].astype(np.int64)
        self._reach = self.entries["reach"].astype(np.int64)
        self._bitmaps = [
            self.entries[field].copy() for field in ("low_bitmap", "high_bitmap")
        ]

    def partners(self) -> CandidatePairs:
        """Find candidate pairs by scanning each entry's range circularly from its own position.

        A scan stops once it has found at least ``_DENSE_GROUP_THRESHOLD`` earlier candidates.
        """
        token_keys = self._keys - self._size
        start = self._keys.searchsorted(
            token_keys + _min_overlap(self._size, self._threshold)
        )
        end = self._keys.searchsorted(token_keys + self._reach, "right")
        remaining = end - start
        n_found = np.zeros(len(token_keys), np.int64)
        has_any = np.zeros(len(token_keys), bool)
        pairs = [(n_found[:0], n_found[:0], np.empty(0))]
        cursor = active = np.flatnonzero(remaining > 0)
        stride = 2 * _DENSE_GROUP_THRESHOLD
        while len(active):
            cursor = np.where(cursor < end[active], cursor, start[active])
            steps = np.minimum(
                np.minimum(end[active] - cursor, remaining[active]), stride
            )
            for chunk in _chunks(steps):
                probe, candidate, distance = self._passing(
                    active[chunk], cursor[chunk], steps[chunk]
                )
                has_any[probe] = True
                is_earlier = _precedes(
                    self.entries.take(candidate), self.entries.take(probe)
                )
                pairs.append(
                    (probe[is_earlier], candidate[is_earlier], distance[is_earlier])
                )
                np.add.at(n_found, probe[is_earlier], 1)
            remaining[active] -= steps
            still_active = (remaining[active] > 0) & (
                n_found[active] < _DENSE_GROUP_THRESHOLD
            )
            active = active[still_active]
            cursor = (cursor + steps)[still_active]
            stride = min(2 * stride, _MAX_STRIDE)
        later, earlier, distance = map(np.concatenate, zip(*pairs, strict=True))
        order = np.argsort(later + distance / 2)
        return CandidatePairs(
            later[order],
            earlier[order],
            distance[order],
            has_any,
            n_found >= _DENSE_GROUP_THRESHOLD,
        )

    def _passing(
        self, indices: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> tuple:
        """Return the candidate pairs in each given entry's range, with their bitmap distances."""
        candidate = np.repeat(starts - lengths_to_offsets(counts)[:-1], counts)
        candidate += np.arange(len(candidate))
        in_reach = np.flatnonzero(
            np.repeat(self._size[indices], counts) <= self._reach.take(candidate)
        )
        probe, candidate = np.repeat(indices, counts).take(in_reach), candidate.take(
            in_reach
        )
        low, high = (
            np.bitwise_count(bitmap.take(probe) ^ bitmap.take(candidate))
            for bitmap in self._bitmaps
        )
        hamming = low + high
        total_size = self._size.take(probe) + self._size.take(candidate)
        numerator, denominator = self._threshold.as_integer_ratio()
        is_close = hamming * np.int64(denominator + numerator) <= total_size * (
            denominator - numerator
        )
        passed = np.flatnonzero(is_close & (probe != candidate))
        return probe[passed], candidate[passed], hamming[passed] / total_size[passed]


def _chunks(steps: np.ndarray) -> Iterator[slice]:
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(steps)[:-1] // _PAIRS_PER_BATCH)
    )
    return map(slice, starts, [*starts[1:], len(steps)])
