"""Find all occurrences of every vocabulary piece in a batch of text using a suffix array."""

import numpy as np

from pitchframe.llm.arrays import is_run_start, expand_run_lengths


class SuffixArray:
    """The suffixes of a text of positive symbols, sorted by their first ``depth`` symbols.

    A suffix ends at the next 0, and the text must be 0-terminated. Several symbols are packed into
    one integer so that each round of sorting and searching compares them at once. Only suffixes
    that have not yet terminated advance to the next round.
    """

    def __init__(self, text: np.ndarray, symbol_bits: int, depth: int) -> None:
        self._bits = symbol_bits
        self._width = (63 - len(text).bit_length()) // symbol_bits
        packed = self._pack(text, len(text))
        self.order = np.arange(len(text))
        self._rounds = []
        ranks = np.arange(len(text))
        group_start = np.zeros(len(text), np.int64)
        for offset in range(0, depth, self._width):
            keys = (group_start << self._width * self._bits) | packed[
                self.order[ranks] + offset
            ]
            sort_order = np.argsort(keys)
            keys = keys[sort_order]
            self.order[ranks] = self.order[ranks[sort_order]]
            self._rounds.append((keys, np.append(ranks, 0)))
            active = np.flatnonzero(keys & ((1 << self._bits) - 1))
            group_start = np.maximum.accumulate(np.where(is_run_start(keys), ranks, 0))[
                active
            ]
            ranks = ranks[active]

    def _pack(self, symbols: np.ndarray, count: int) -> np.ndarray:
        """Bit-pack a symbol window at each of the first ``count`` positions, zeroed after any 0."""
        padding = [(0, self._width)] + [(0, 0)] * (symbols.ndim - 1)
        symbols = np.pad(symbols, padding)
        packed = np.zeros(symbols[:count].shape, np.int64)
        is_active = True
        for offset in range(self._width):
            next_symbols = symbols[offset : offset + count] * is_active
            packed = (packed << self._bits) | next_symbols
            is_active = next_symbols != 0
        return packed

    def ranges(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each zero-padded pattern row for its first suffix rank and match count."""
        lengths = np.count_nonzero(patterns, axis=1)
        first_rank, count = np.zeros((2, len(patterns)), np.int64)
        active = np.flatnonzero(lengths)
        for round_index, (keys, ranks) in enumerate(self._rounds):
            offset = round_index * self._width
            chunk = self._pack(patterns[active, offset : offset + self._width].T, 1)[0]
            lower_bound = (first_rank[active] << self._width * self._bits) | chunk
            num_wildcards = np.maximum(offset + self._width - lengths[active], 0)
            start = keys.searchsorted(lower_bound)
            count[active] = (
                keys.searchsorted(lower_bound + (1 << num_wildcards * self._bits))
                - start
            )
            first_rank[active] = ranks[start]
            active = active[
                (count[active] > 0) & (lengths[active] > offset + self._width)
            ]
        return first_rank, count

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and text position of every match."""
        first_rank, count = self.ranges(patterns)
        pattern_index, match_index = expand_run_lengths(count)
        return pattern_index, self.order[first_rank[pattern_index] + match_index]


class MergeOrder:
    """Determines which pieces can be adjacent in a BPE encoding.

    A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
    encoding of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
    This holds for a pair unless a merge across its boundary precedes the merges that build it.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray) -> None:
        self._size = len(scores)
        merge_scores = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: scores[piece_id]
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        merge_scores[self._size**2] = -np.inf
        self._joins, self._join_scores = map(
            np.array, zip(*sorted(merge_scores.items()), strict=True)
        )

        # For each piece and merge step: its first and last parts, and the score of the next merge.
        shape = (self._size, max(map(len, ids)))
        self._heads, self._tails = np.zeros((2, *shape), np.int64)
        self._heads[:, 0] = self._tails[:, 0] = np.arange(self._size)
        self._next_scores = np.full(shape, -np.inf)
        self.reachable = np.ones(self._size, bool)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        for piece, piece_id in ids.items():
            self.reachable[piece_id] = self._trace(piece, piece_id, ids, piece_scores)

    def _trace(self, piece: str, piece_id: int, ids: dict, piece_scores: dict) -> bool:
        """Record the BPE merges of a piece's characters and return whether they produce it."""
        parts = list(piece)
        if not all(part in ids for part in parts):
            return False
        for step in range(len(piece)):
            self._heads[piece_id, step], self._tails[piece_id, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            merge_scores = [
                piece_scores.get(left + right, -np.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                break
            self._next_scores[piece_id, step] = best_score
            index = merge_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return len(parts) == 1

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece can follow the corresponding ``left`` piece.

        Replays the merges of both pieces in BPE order: highest score first, then leftmost.
        """
        pairs, inverse = np.unique(left * self._size + right, return_inverse=True)
        allowed = np.ones(len(pairs), bool)
        active_pairs = np.arange(len(pairs))
        left, right = np.divmod(pairs, self._size)
        left_step, right_step = np.zeros((2, len(pairs)), np.int64)
        while len(active_pairs):
            boundary_key = (
                self._tails[left, left_step] * self._size
                + self._heads[right, right_step]
            )
            index = self._joins.searchsorted(boundary_key)
            boundary_score = np.where(
                self._joins[index] == boundary_key, self._join_scores[index], -np.inf
            )
            left_score = self._next_scores[left, left_step]
            right_score = self._next_scores[right, right_step]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_step = (left_step + (left_score >= right_score))[is_active]
            right_step = (right_step + (left_score < right_score))[is_active]
            active_pairs = active_pairs[is_active]
            left = left[is_active]
            right = right[is_active]
        return allowed[inverse]
