"""SentencePiece encoding by suffix-array matching, and decoding.

Each task concatenates the distinct words of a batch and indexes them. One binary search per
vocabulary piece finds all its occurrences, which form the edges of a lattice. Edges are sorted by
position and relaxed from left to right, for all words at once. An edge is valid if BPE would emit
its piece after the preceding one, so the only remaining path matches the library's token ids.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pitchframe.llm.arrays import (
    binary_array,
    slice_batches,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from pitchframe.llm.frames import cache_per_worker, with_computed_columns
from pitchframe.llm.piece_lattice import MergeOrder, SuffixArray
from pitchframe.llm.segments import SegmentCache

SPACE_MARK = "▁"
# A model is supported only if our encoding of this text matches the library's.
_PROBE_TEXT = " The  ﬁnest\tunder-12s won 3:0, étonnamment! \U0001f9a4\n"
_MAX_BATCH_LATTICE_BYTES = 1 << 19
_MAX_VECTORIZED_STEPS = 255


class PieceModel:
    """A BPE model with byte fallback and no normalization, as used by most language models.

    The ``sentencepiece`` library is only used to load and validate the model. Unsupported model
    types raise ``ValueError``.
    """

    def __init__(self, proto: bytes) -> None:
        model = SentencePieceProcessor(model_proto=proto)
        self._unknown = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        }
        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(model))]
        )

        alphabet = sorted({ord(character) for piece in vocab for character in piece})
        self._foreign = len(alphabet) + 1
        self._symbols = np.full(alphabet[-1] + 2, self._foreign, np.int32)
        self._symbols[alphabet] = np.arange(1, self._foreign)
        self._patterns = np.zeros((len(model), max(map(len, vocab))), np.int32)
        self._merges = MergeOrder(
            vocab, np.array(model.get_score(list(range(len(model)))))
        )
        for piece, piece_id in vocab.items():
            if self._merges.reachable[piece_id]:
                self._patterns[piece_id, : len(piece)] = self._symbols[
                    [*map(ord, piece)]
                ]
        self._lengths = np.maximum(np.count_nonzero(self._patterns, axis=1), 1)
        self._cache = SegmentCache()

        spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        if spans_words or self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            model.encode(_PROBE_TEXT)
        ]:
            raise ValueError(
                "the model must be BPE with byte fallback and no normalization"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, preserving nulls."""
        data, offsets = get_bytes_and_offsets(
            pc.replace_substring(texts, SPACE_MARK, " ")
        )
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        offsets += lengths_to_offsets(is_nonempty)
        ids = self._cache.ids_of(data, offsets, is_word_start, self._encode_words)
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null, special and unknown ids."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)), flat_ids, self._unknown
        )
        data, offsets = get_bytes_and_offsets(self._spellings.take(flat_ids))
        text_bytes = binary_array(
            data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0))]
        )
        texts = [
            text.decode(errors="replace").removeprefix(" ")
            for text in text_bytes.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        batches = slice_batches(
            [pa.record_batch({"word": words})], "word", _MAX_BATCH_LATTICE_BYTES
        )
        return pa.concat_arrays(
            [self._encode_batch(batch["word"]) for batch in batches]
        )

    def _encode_batch(self, words: pa.Array) -> pa.ListArray:
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        bounds = lengths_to_offsets([len(word) + 1 for word in decoded])
        code_points = np.frombuffer(
            "\0".join([*decoded, ""]).encode("utf-32-le"), "<u4"
        )
        text = self._symbols.take(code_points, mode="clip")
        text[bounds[1:] - 1] = 0

        backpointers = self._relax(*self._edges(text), len(text))
        path_ids = np.full(len(text), -1)
        cursor = bounds[1:] - 1
        while len(cursor := cursor[backpointers[cursor] >= 0]):
            piece = backpointers[cursor]
            cursor = cursor - self._lengths[piece]
            path_ids[cursor] = piece

        oov_bytes = [
            chr(code_point).encode()
            for code_point in code_points[path_ids == self._unknown]
        ]
        counts = (path_ids >= 0).astype(np.int64)
        counts[path_ids == self._unknown] = [*map(len, oov_bytes)]
        ids = np.repeat(path_ids, counts).astype(np.int32)
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(b"".join(oov_bytes), np.uint8)
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[bounds].astype(np.int32), ids
        )

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's piece id and start; out-of-vocabulary characters get the unknown id."""
        index = SuffixArray(text, self._foreign.bit_length(), self._patterns.shape[1])
        pieces, starts = index.occurrences(self._patterns)
        is_oov = text != 0
        is_oov[starts[self._lengths[pieces] == 1]] = False
        oov_idx = np.flatnonzero(is_oov)
        return np.append(pieces, np.full(len(oov_idx), self._unknown)), np.append(
            starts, oov_idx
        )

    def _relax(
        self, pieces: np.ndarray, starts: np.ndarray, n_positions: int
    ) -> np.ndarray:
        """Return the last piece in the encoding of the word prefix ending at each position, or -1.

        The lattice splits into independent components at positions that no edge spans, and all
        components are processed in lockstep.
        """
        ends = starts + self._lengths[pieces]
        max_ends = np.zeros(n_positions, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        is_component_start = np.maximum.accumulate(max_ends) <= np.arange(n_positions)
        depths = (
            starts
            - np.maximum.accumulate(is_component_start * np.arange(n_positions))[starts]
        )
        steps = np.minimum(depths, _MAX_VECTORIZED_STEPS).astype(np.uint8)
        bounds = np.cumsum(np.bincount(steps, minlength=1))[:_MAX_VECTORIZED_STEPS]
        *edges_by_depth, deep_edges = np.split(np.argsort(steps, kind="stable"), bounds)

        backpointers = np.full(n_positions, -1)
        for depth, edges in enumerate(edges_by_depth):
            if depth:
                edges = edges[
                    self._merges.may_follow(backpointers[starts[edges]], pieces[edges])
                ]
            backpointers[ends[edges]] = pieces[edges]
        # Only repetitive text has longer components. They are rare and have few distinct piece pairs.
        may_follow = cache(
            lambda *pair: self._merges.may_follow(*np.array(pair)[:, None])[0]
        )
        for edge in deep_edges[np.argsort(starts[deep_edges])]:
            if may_follow(backpointers.item(starts[edge]), pieces.item(edge)):
                backpointers[ends[edge]] = pieces[edge]
        return backpointers


def encode_pieces(docs: DataFrame, proto: bytes) -> DataFrame:
    """Add or replace ``ids`` by encoding each full ``text`` with the serialized model ``proto``.

    All rows are preserved. Null text produces null, and empty text produces an empty array.
    """
    get_model = cache_per_worker(docs.sparkSession, PieceModel, proto)
    return with_computed_columns(
        docs, "text", {"ids": "array<int>"}, lambda texts: [get_model().encode(texts)]
    )


def decode_pieces(docs: DataFrame, proto: bytes, into: str = "text") -> DataFrame:
    """Add or replace the column ``into`` with the text decoded from ``ids``, preserving nulls.

    This inverts :func:`encode_pieces`, except that a literal ``SPACE_MARK`` decodes to a space.
    """
    get_model = cache_per_worker(docs.sparkSession, PieceModel, proto)
    return with_computed_columns(
        docs, "ids", {into: "string"}, lambda ids: [get_model().decode(ids)]
    )


def encode_and_check(docs: DataFrame, proto: bytes) -> DataFrame:
    """Encode like :func:`encode_pieces` and add a ``round_trips`` flag in the same pass."""
    get_model = cache_per_worker(docs.sparkSession, PieceModel, proto)

    def encode_and_verify(texts: pa.Array) -> list[pa.Array]:
        ids = get_model().encode(texts)
        return [ids, pc.equal(get_model().decode(ids), texts).fill_null(True)]

    output_types = {"ids": "array<int>", "round_trips": "boolean"}
    return with_computed_columns(docs, "text", output_types, encode_and_verify)
