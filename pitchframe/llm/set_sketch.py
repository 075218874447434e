"""Executor-side computation of word shingles and their SetSketch.

See Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog" (2021).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pitchframe.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, is_run_start
from pitchframe.llm.words import hash_words

REGISTER_DTYPE = np.dtype("<u2")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    word_hashes, counts = hash_words(texts)
    offsets = lengths_to_offsets(counts)
    # Zero-pad each text so that a short text's shingle does not include words from the next.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    rolling_hashes = np.zeros(len(padded), np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes[: len(padded) - shift] += padded[shift:]
    rolling_hashes = mix64(rolling_hashes)
    starts = offsets[:-1] + width * np.arange(len(counts))
    ends = starts + np.maximum(counts - width + 1, np.minimum(counts, 1))
    sorted_shingles = (
        np.sort(rolling_hashes[start:end])
        for start, end in zip(starts, ends, strict=True)
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_shingles]


@dataclass(frozen=True)
class SetSketch:
    """``bands * band_width`` registers, each the truncated logarithm of an exponential minimum.

    The sketch of a union is the register-wise maximum. With ``base`` near 1, the probability that
    two sets match in a register approximates their Jaccard similarity. At a similarity of 0.75, the
    defaults give at least one matching band for all but 5 pairs in a million.
    """

    bands: int = 32
    band_width: int = 4
    base: float = 1.001
    rate: float = 20.0

    @property
    def size(self) -> int:
        """The number of registers."""
        return self.bands * self.band_width

    def registers(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of registers per set of hashes; an empty set produces all zeros.

        Each element assigns ascending, exponentially spaced points to random registers, and stops
        once they exceed all minima of its set. In a large set, this happens after one point.
        """
        minima = np.full((len(sets), self.size), np.inf)
        elements = np.concatenate(sets)
        set_idx = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
        last_points, n_drawn = np.zeros(len(elements)), 0
        while len(elements):
            counters = np.arange(
                n_drawn + 1, n_drawn + 1 + max(n_drawn // 2, 1), dtype=np.uint64
            )
            bits = mix64(elements + GOLDEN_GAMMA * counters[:, None])
            gaps = np.log(((bits >> 11).view(np.int64) + 0.5) * 2.0**-53) / -(
                self.size * self.rate
            )
            points = last_points + np.cumsum(gaps, axis=0)
            register_idx = set_idx * self.size + bits.astype(np.uint32) % self.size
            np.minimum.at(minima.reshape(-1), register_idx.ravel(), points.ravel())
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_idx])
            elements = elements[active]
            set_idx = set_idx[active]
            last_points = points[-1][active]
            n_drawn += len(counters)
        levels = np.floor(1 - np.log(minima) / np.log(self.base))
        return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)

    def share_band(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return whether each row of ``candidates`` matches ``query`` in at least one full band."""
        equal = (candidates == query).reshape(-1, self.bands, self.band_width)
        return np.logical_and.reduce(
            [equal[:, :, i] for i in range(self.band_width)]
        ).any(axis=1)

    def compare(
        self,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate Jaccard similarities jointly from larger, smaller and equal registers.

        Returns the maximum likelihood estimate given the set sizes, and the log-likelihood ratio
        against the similarity reaching the threshold.
        """
        larger = (query > candidates).sum(axis=1)
        smaller = (query < candidates).sum(axis=1)
        equal = self.size - larger - smaller
        query_frac = query_size / (query_size + candidate_sizes)
        candidate_frac = candidate_sizes / (query_size + candidate_sizes)

        def log_likelihood(similarity: np.ndarray | float) -> np.ndarray:
            p_larger = self._chance_to_win(query_frac - candidate_frac * similarity)
            p_smaller = self._chance_to_win(candidate_frac - query_frac * similarity)
            probabilities = np.maximum(
                [p_larger, p_smaller, 1 - p_larger - p_smaller], 1e-300
            )
            return (np.log(probabilities) * [larger, smaller, equal]).sum(axis=0)

        # The maximum likelihood estimate has this closed form as the base approaches 1.
        left = query_frac**2 * (equal + smaller)
        right = candidate_frac**2 * (equal + larger)
        root = np.sqrt(
            (left - right) ** 2
            + 4 * larger * smaller * (query_frac * candidate_frac) ** 2
        )
        estimate = (left + right - root) / (2 * self.size * query_frac * candidate_frac)
        log_ratio = log_likelihood(estimate) - log_likelihood(threshold)
        return estimate, np.where(estimate < threshold, log_ratio, 0.0)

    def _chance_to_win(self, exclusive_frac: np.ndarray) -> np.ndarray:
        """Return the probability that a set's register is the larger of the two.

        ``exclusive_frac`` is the fraction of the union that belongs only to that set.
        """
        return -np.log1p(-exclusive_frac * (1 - 1 / self.base)) / np.log(self.base)
