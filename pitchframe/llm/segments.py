"""Cache token ids so that each distinct text segment is tokenized once.

Tokens never cross certain boundaries, such as the end of a word. When text is split at those
boundaries, most segments have been seen before and their ids can be read from the cache.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchframe.llm.arrays import binary_array

ID_LISTS = pa.list_(pa.int32())
Encoder = Callable[[pa.Array], pa.ListArray]


class SegmentCache:
    """Cache of one encoder's segments and their token ids, limited to about ``capacity`` bytes.

    It keeps no reference to the encoder that owns it, so both are freed as soon as their job ends.
    """

    def __init__(self, capacity: int = 48 << 20) -> None:
        self._capacity = capacity
        self._known = pa.schema({"segment": pa.binary(), "ids": ID_LISTS}).empty_table()

    def ids_of(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_mask: np.ndarray,
        encode: Encoder,
    ) -> pa.ListArray:
        """Return token ids for the texts in ``data``, splitting before each ``split_mask`` byte."""
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = binary_array(data, bounds).dictionary_encode()
        ids = self._look_up(segments.dictionary, encode).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(bounds.searchsorted(offsets)), ids.values
        )

    def _look_up(self, unique_segments: pa.Array, encode: Encoder) -> pa.ListArray:
        if self._known.nbytes > self._capacity:
            # Evict the newer half, since frequent segments tend to be cached first.
            self._known = self._known[: len(self._known) // 2]
        match_idx = pc.index_in(self._known["segment"], unique_segments)
        ids = self._known["ids"].filter(match_idx.is_valid()).chunks
        hits = match_idx.drop_null().to_numpy()
        positions = np.full(len(unique_segments), -1)
        positions[hits] = np.arange(len(hits))
        misses = np.flatnonzero(positions < 0)
        if len(misses):
            positions[misses] = np.arange(len(hits), len(unique_segments))
            new_segments = unique_segments.take(misses)
            ids.append(encode(new_segments))
            new_entries = pa.table([new_segments, ids[-1]], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, new_entries])
        return pa.chunked_array(ids, ID_LISTS).combine_chunks().take(positions)
