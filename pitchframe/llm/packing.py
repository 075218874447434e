"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Chunks of equal length are interchangeable, so best-fit-decreasing can run on their counts. The plan
size depends only on the sequence length, yet the whole corpus is packed as it would be on a single
machine. Each chunk is then assigned a slot by its rank among chunks of the same length. See Krell
et al., "Efficient sequence packing without cross-contamination" (2021), and Ding et al., "Fewer
truncations improve language modeling" (2024).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.numbers import deterministic_uniform
from pitchframe.llm.arrays import (
    binary_array,
    slice_batches,
    lengths_to_offsets,
    expand_run_lengths,
)
from pitchframe.llm.frames import cache_per_worker, with_distributed_rank
from pitchframe.llm.scratch import materialize
from pitchframe.llm.vocabularies import TextEncoder

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_MAX_BATCH_TEXT_BYTES = 4 << 20


class Slots(NamedTuple):
    """Slots for ``count`` equal-length chunks in consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


class _OpenRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def split_into_chunks(
    docs: DataFrame, tokenizer: bytes, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids``
    (little-endian u32). Every chunk except a document's first is full. Null or empty text yields
    only ``end_id``, each duplicate row produces its own chunks, and other columns are ignored.
    """
    get_encoder = cache_per_worker(docs.sparkSession, TextEncoder, tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
            encoded = get_encoder()(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                "<u4"
            )
            token_counts = np.diff(offsets).astype(np.int64) + 1
            chunk_counts = (token_counts + capacity - 1) // capacity
            doc_index, chunk_index = expand_run_lengths(chunk_counts)
            ends = token_counts[doc_index] - capacity * (
                chunk_counts[doc_index] - 1 - chunk_index
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(ids, lengths_to_offsets(lengths)),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_chunk, _CHUNKS_SCHEMA
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan a best-fit-decreasing packing of ``histogram[length]`` chunks of each length.

    Each length adds at most two runs of sequences, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so the plan has fewer than ``(2 * capacity) ** 1.5``
    entries for any corpus.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    runs = [_OpenRun(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        assigned = 0
        while assigned < count:
            run = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(run.room // length, count - assigned)
            num_sequences = min(run.sequences, (count - assigned) // per_sequence)
            plan.append(
                Slots(
                    length,
                    assigned,
                    num_sequences * per_sequence,
                    run.first,
                    per_sequence,
                    capacity - run.room,
                )
            )
            assigned += num_sequences * per_sequence
            insort(
                runs,
                _OpenRun(run.room - per_sequence * length, run.first, num_sequences),
            )
            if num_sequences < run.sequences:
                insort(
                    runs,
                    _OpenRun(
                        run.room,
                        run.first + num_sequences,
                        run.sequences - num_sequences,
                    ),
                )
    return plan


def assign_slots(chunks: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. The seed determines the order of
    equal-length chunks. Other columns are preserved, or overwritten if they have the added names.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    plan = plan_slots(dict(chunks.groupBy("length").count().collect()), capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(Slots._fields)).T
    slots = chunks.sparkSession.createDataFrame(
        pa.table(list(columns), names=Slots._fields)
    )

    key_columns = ["row.doc_id", "row.piece"]
    rows = chunks.select(F.struct("*").alias("row"))
    rows = with_distributed_rank(
        rows,
        F.col("row.length"),
        deterministic_uniform(F.struct(*key_columns), seed),
        key_columns,
    )
    slot_index = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    join_condition = (
        (F.col("row.length") == F.col("length"))
        & (slot_index >= 0)
        & (slot_index < F.col("count"))
    )
    return rows.join(F.broadcast(slots), join_condition).select(
        "row.*",
        (
            F.col("first_sequence") + F.call_function("div", slot_index, per_sequence)
        ).alias("sequence_id"),
        (F.col("offset") + slot_index % per_sequence * F.col("length")).alias("offset"),
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and attention-reset ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
        F.col("parts.doc_id").alias("doc_ids"),
    )
