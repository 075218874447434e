"""Trailing means and group totals over the rows of one partition."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return (
        pc.dictionary_encode(values, null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _trailing_mean(
    values: pa.Array, group_ids: np.ndarray, sort_indices: np.ndarray, window_size: int
) -> pa.Array:
    """Return the mean of the non-null values in each row's window frame.

    ``sort_indices`` sorts the rows by group, then in window order. Each frame is summed from
    scratch, oldest row first, so a very large value cannot affect the precision of later frames.
    """
    is_valid = values.is_valid().to_numpy(zero_copy_only=False)[sort_indices]
    sorted_values = values.fill_null(0).to_numpy()[sort_indices]
    group_ids = group_ids[sort_indices]
    sums = np.zeros(len(sort_indices))
    counts = np.zeros(len(sort_indices), np.int32)
    for lag in reversed(range(min(window_size, len(sort_indices)))):
        lagged = slice(len(sort_indices) - lag)
        mask = is_valid[lagged] & (group_ids[lagged] == group_ids[lag:])
        np.add(sums[lag:], sorted_values[lagged], out=sums[lag:], where=mask)
        counts[lag:] += mask
    means = np.empty_like(sums)
    is_empty = np.empty_like(is_valid)
    means[sort_indices], is_empty[sort_indices] = (
        sums / np.maximum(counts, 1),
        counts == 0,
    )
    return pa.array(means, mask=is_empty)


def _sum_by_group(values: pa.Array, group_ids: np.ndarray) -> pa.Array:
    return pa.array(np.bincount(group_ids, values.fill_null(0).to_numpy())[group_ids])


def _left_join(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Left join the row indices ``left`` and ``right`` on ``keys``; unmatched rows get null."""
    right = right[np.argsort(keys[right], kind="stable")]
    right_counts = np.bincount(keys[right], minlength=keys.max() + 1)
    match_starts = (np.cumsum(right_counts) - right_counts)[keys[left]]
    match_counts = right_counts[keys[left]]
    repeats = np.maximum(match_counts, 1)
    left_pos = np.repeat(np.arange(len(left)), repeats)
    right_pos = (match_starts + repeats - np.cumsum(repeats))[left_pos] + np.arange(
        len(left_pos)
    )
    return pa.array(left[left_pos]), pa.array(right).take(
        pa.array(right_pos, mask=match_counts[left_pos] == 0)
    )


def summarize(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    order: Sequence[str],
    frames: Mapping[str, tuple[tuple[str, ...], int | None]],
    wanted: str,
    details: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Replace each column in ``frames`` with its window aggregate and yield the ``wanted`` rows.

    ``frames`` maps a column to ``(extra_keys, window_size)``. Each window is partitioned by
    ``keys`` plus its extra keys, and gives a trailing mean, or the group total if the size is None.
    Rows where ``wanted`` is null are excluded from other rows' frames and only supply the
    ``details`` columns, which are left joined on ``keys``.
    """
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    rows = pa.concat_batches(batches)
    max_batch_rows = max(map(len, batches))
    batches.clear()
    is_detail = rows[wanted].is_null().to_numpy(zero_copy_only=False)
    sort_keys = [(name, "ascending") for name in order]
    time_order = (
        pc.sort_indices(rows, sort_keys, null_placement="at_start")
        .to_numpy()
        .astype(np.intp)
    )

    @cache
    def get_group_ids(*names: str) -> np.ndarray:
        codes = _dictionary_encode(rows[names[-1]])
        return (
            _dictionary_encode(pa.array(get_group_ids(*names[:-1]) * len(rows) + codes))
            if names[1:]
            else codes
        )

    @cache
    def get_window_ids(*extra_keys: str) -> np.ndarray:
        codes = 2 * get_group_ids(*keys, *extra_keys) + is_detail
        return codes.astype(np.min_scalar_type(codes.max()))

    @cache
    def get_sort_indices(*extra_keys: str) -> np.ndarray:
        return time_order[
            np.argsort(get_window_ids(*extra_keys)[time_order], kind="stable")
        ]

    columns = {name: rows[name] for name in rows.schema.names if name != wanted}
    for name, (extra_keys, window_size) in frames.items():
        if window_size is None:
            columns[name] = _sum_by_group(rows[name], get_window_ids(*extra_keys))
        else:
            columns[name] = _trailing_mean(
                rows[name],
                get_window_ids(*extra_keys),
                get_sort_indices(*extra_keys),
                window_size,
            )
    # Keep rows clustered by key so the next shuffle or output file compresses better.
    selected_indices = get_sort_indices()[
        rows[wanted].fill_null(False).to_numpy(zero_copy_only=False)[get_sort_indices()]
    ]
    row_indices, detail_indices = _left_join(
        get_group_ids(*keys), selected_indices, np.flatnonzero(is_detail)
    )
    output_columns = {
        name: x.take(detail_indices if name in details else row_indices)
        for name, x in columns.items()
    }
    yield from pa.table(output_columns).to_batches(max_batch_rows)
