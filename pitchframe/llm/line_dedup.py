"""Remove exact and near-duplicate lines with an exact set-similarity join.

Each line is treated as a set of words, with A-Z lower-cased. A line is removed if its Jaccard
similarity to any earlier line in the corpus, removed or not, meets the threshold. The result equals
that of an all-pairs comparison, without enumerating all pairs:

1. Shuffle each line's rarest tokens, without the text. Filtering leaves *candidates*: lines that
   may be similar to another line with the same token. Text is fetched only for candidates.
2. Verify each candidate against only its closest earlier candidate, since one match is sufficient.
   This resolves a cluster of near duplicates with one comparison per line.
3. Batch the unmatched candidates by cluster. Verify each batch against all its possible matches,
   in blocks, so a text is shuffled once per batch rather than once per pair.
"""

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pitchframe.llm import prefix_filter
from pitchframe.llm.arrays import (
    binary_array,
    slice_batches,
    mix64,
    is_run_start,
    get_bytes_and_offsets,
)
from pitchframe.llm.frames import (
    index_range,
    count_cells,
    let,
    unused_column_name,
    apply_with_column_aliases,
)
from pitchframe.llm.prefix_filter import (
    ADDRESS_FIELDS,
    MAX_LINES_PER_CALL,
    CandidatePairs,
    commonness,
)
from pitchframe.llm.scratch import materialize, materialize_and_clean_up
from pitchframe.llm.words import WORD_PATTERN, hash_words, word_set
from pitchframe.operators.relational import (
    skew_safe_join,
    get_shuffle_partitions,
    repartition_by_keys,
    union_by_name,
)

_ADDRESS_TYPE = "struct<doc: long, variant: int, number: int>"
_MATCHES_SCHEMA = f"address {_ADDRESS_TYPE}, earlier {_ADDRESS_TYPE}"
_CANDIDATES_SCHEMA = f"{_MATCHES_SCHEMA}, distance double, wants array<long>, offers array<long>, crowd long"
# Sentinel distance for a line with the same word set as an earlier one; it needs no verification.
_DUPLICATE_DISTANCE = -1.0
_MAX_BATCH_TEXT_BYTES = 1 << 20
_ENTRIES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class JoinPartitioning:
    """Partitioning settings for the similarity join. They never affect the result.

    Tokens are counted in ``counters`` hash cells, which must be a power of two. A task filters
    about ``bucket_entries`` prefix tokens at a time, and more frequent tokens are salted. It
    verifies about ``block_bytes`` of lines against an equal amount at a time.
    """

    counters: int = 1 << 22
    bucket_entries: int = 1 << 18
    block_bytes: int = 1 << 21


@dataclass(frozen=True)
class _CandidateFilter:
    """The map and reduce sides of the shuffle by prefix token."""

    threshold: Fraction
    commonness: Broadcast
    bucket_entries: int
    buckets: int

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts into lines and assign each line's prefix tokens to buckets."""
        buffered = []
        line_batches = map(
            _split_lines, slice_batches(batches, "text", _MAX_BATCH_TEXT_BYTES)
        )
        for batch in slice_batches(
            line_batches, "line", _MAX_BATCH_TEXT_BYTES, MAX_LINES_PER_CALL
        ):
            buffered.append(
                prefix_filter.build_prefix_entries(
                    batch, self.commonness.value, self.threshold
                )
            )
            if sum(map(len, buffered)) >= _ENTRIES_PER_BATCH:
                yield self._packed(buffered)
                buffered = []
        if buffered:
            yield self._packed(buffered)

    def _packed(self, buffered: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.frombuffer(b"".join(buffered), prefix_filter.ENTRY_DTYPE)
        doc_hash = mix64((entries["doc"] ^ entries["variant"]).view(np.uint64))
        partition_counts = prefix_filter.estimate_partition_counts(
            entries, self.bucket_entries
        )
        salt = (doc_hash + entries["number"].view("<u4")) % partition_counts
        return prefix_filter.pack_entries(
            entries, (entries["token"] + salt) % self.buckets
        )

    def search(self, rows: pa.Table) -> pa.Table:
        """Return the exact duplicates and near-duplicate candidates in one bucket."""
        entries = prefix_filter.unpack_entries(rows["entries"])
        entries, duplicates, originals = prefix_filter.split_duplicates(
            entries, self.threshold
        )
        pairs = {
            "address": _build_addresses(duplicates),
            "earlier": _build_addresses(originals),
        }
        exact_matches = pa.table(
            {**pairs, "distance": np.full(len(duplicates), _DUPLICATE_DISTANCE)}
        )
        bucket = prefix_filter.Bucket(entries, self.threshold)
        is_salted = (
            prefix_filter.estimate_partition_counts(bucket.entries, self.bucket_entries)
            > 1
        )
        candidates = _select_candidates(bucket.entries, bucket.partners(), is_salted)
        return pa.concat_tables([exact_matches, candidates], promote_options="default")


def _select_candidates(
    entries: np.ndarray, pairs: CandidatePairs, is_salted: np.ndarray
) -> pa.Table:
    """Return the entries that may have a match, each with the closest ``earlier`` entry found.

    ``wants`` holds an entry's probe-side join keys. After a complete scan, these are the
    fingerprints of its earlier candidates. If the scan stopped early or covered only part of a
    salted token's lines, the key is the token, which matches all candidates with that token.
    ``offers`` holds the index-side join keys under which other entries can find it.
    """
    token = entries["token"].astype(np.int64)
    fingerprint = entries["fingerprint"].view(np.int64)
    is_partial = pairs.stopped | is_salted
    selected = np.flatnonzero(pairs.has_any | is_salted)
    from_full_scan = ~is_partial[pairs.later]
    token_indexed = selected[np.isin(token[selected], token[is_partial])]

    def collect_by_row(*rows_and_values: tuple[np.ndarray, np.ndarray]) -> pa.Array:
        rows, values = map(np.concatenate, zip(*rows_and_values, strict=True))
        order = np.argsort(rows)
        offsets = np.append(rows[order].searchsorted(selected), len(rows)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, values[order])

    closest = np.flatnonzero(is_run_start(pairs.later))
    pair_index = pc.index_in(pa.array(selected), pa.array(pairs.later[closest]))
    run_starts = is_run_start(token[selected])
    min_fingerprint = np.minimum.reduceat(
        abs(fingerprint[selected]), np.flatnonzero(run_starts)
    )[run_starts.cumsum() - 1]
    cluster_key = np.where(is_salted[selected], token[selected], min_fingerprint)
    return pa.table(
        {
            "address": _build_addresses(entries.take(selected)),
            "earlier": _build_addresses(entries.take(pairs.earlier[closest])).take(
                pair_index
            ),
            "distance": pa.array(pairs.distance[closest]).take(pair_index),
            "wants": collect_by_row(
                (
                    pairs.later[from_full_scan],
                    fingerprint[pairs.earlier[from_full_scan]],
                ),
                (np.flatnonzero(is_partial), token[is_partial]),
            ),
            "offers": collect_by_row(
                (selected, fingerprint[selected]), (token_indexed, token[token_indexed])
            ),
            "crowd": pa.array(cluster_key, mask=~is_partial[selected]),
        }
    )


def _split_lines(texts: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = get_bytes_and_offsets(texts["text"])
    bounds = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
    row_index = offsets.searchsorted(bounds[:-1], "right") - 1
    line_number = (
        np.arange(len(row_index)) - bounds.searchsorted(offsets)[row_index]
    ).astype(np.int32)
    doc_columns = {field: texts[field].take(row_index) for field in ADDRESS_FIELDS[:2]}
    return pa.record_batch(
        {**doc_columns, "number": line_number, "line": binary_array(data, bounds)}
    )


def _build_addresses(entries: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [entries[field].copy() for field in ADDRESS_FIELDS], ADDRESS_FIELDS
    )


@dataclass(frozen=True)
class _JaccardVerifier:
    """Verifies candidate lines by the exact Jaccard similarity of their word sets."""

    threshold: Fraction

    def _reached(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (denominator + numerator) >= total_size * numerator

    def pairs(self, lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        """Return whether each row's two lines are similar. ``other_lines`` may contain nulls."""
        sides = (
            map(word_set, side.fill_null(b"").to_pylist())
            for side in (lines, other_lines)
        )
        pairs = zip(*sides, strict=True)
        is_similar = [
            self._reached(len(left & right), len(left) + len(right))
            for left, right in pairs
        ]
        return pa.array(is_similar, pa.bool_())

    def block(self, rows: pa.Table) -> pa.Table:
        """Match each probe line (``seeks``) to the first similar indexed line that precedes it."""
        sort_keys = [(f"address.{field}", "ascending") for field in ADDRESS_FIELDS]
        rows = rows.take(
            pc.sort_indices(rows.flatten(), [*sort_keys, ("seeks", "descending")])
        )
        inverted_index = defaultdict(lambda: array("q"))
        sizes = np.zeros(len(rows), np.int64)
        matches = []
        lines = zip(rows["line"].to_pylist(), rows["seeks"].to_pylist(), strict=True)
        for row_index, (line, is_probe) in enumerate(lines):
            posting_lists = [inverted_index[word] for word in word_set(line)]
            sizes[row_index] = len(posting_lists)
            if is_probe:
                overlap = np.bincount(np.frombuffer(b"".join(posting_lists), np.int64))
                is_similar = self._reached(
                    overlap, sizes[row_index] + sizes[: len(overlap)]
                )
                if is_similar.any():
                    matches.append((row_index, is_similar.argmax()))
            else:
                for postings in posting_lists:
                    postings.append(row_index)
        later, earlier = map(
            rows["address"].take, np.array(matches, np.int64).reshape(-1, 2).T
        )
        return pa.table({"address": later, "earlier": earlier})


def _document_key() -> Column:
    """Return the ``doc`` and ``variant`` fields of an address. Null ids sort last."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    return F.struct(doc.alias("doc"), F.hash("text").alias("variant"))


def _group_by_document(lines: DataFrame) -> GroupedData:
    return lines.groupBy(F.struct("address.doc", "address.variant").alias("document"))


def _find_candidate_lines(
    texts: DataFrame, threshold: Fraction, layout: JoinPartitioning
) -> DataFrame:
    """Return one row per duplicate or candidate, aggregating :func:`_select_candidates` output.

    Near duplicates usually share a cluster key (``crowd``): their minimum salted token, or else the
    minimum fingerprint among the candidates of the tokens they probe.
    """

    def hash_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
            yield hash_words(batch["text"])[0].view(np.int64) & (layout.counters - 1)

    frequency_table, word_count = count_cells(
        texts.select("text"), hash_to_cells, layout.counters, commonness
    )
    # A line never has more prefix tokens than words, and typically has about this fraction.
    estimated_entries = word_count * max(1 - threshold, 0.25)
    candidate_filter = _CandidateFilter(
        threshold,
        texts.sparkSession.sparkContext.broadcast(frequency_table),
        layout.bucket_entries,
        buckets=max(
            math.ceil(estimated_entries / layout.bucket_entries),
            4 * get_shuffle_partitions(texts),
        ),
    )
    flattened = texts.select("document.*", "text")
    buckets = flattened.mapInArrow(
        candidate_filter.deal, "bucket long, entries binary"
    ).groupBy("bucket")
    candidates = buckets.applyInArrow(
        lambda rows: candidate_filter.search(rows), _CANDIDATES_SCHEMA
    )
    return candidates.groupBy("address").agg(
        F.min("distance").eqNullSafe(_DUPLICATE_DISTANCE).alias("is_copy"),
        F.min_by("earlier", "distance").alias("earlier"),
        F.min("crowd").alias("crowd"),
        F.array_distinct(F.flatten(F.collect_list("wants"))).alias("wants"),
        F.array_distinct(F.flatten(F.collect_list("offers"))).alias("offers"),
    )


def _with_line_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``line`` at each address, as bytes."""

    def attach_lines(lines: Column) -> Column:
        def with_line(row: Column) -> Column:
            return row.withField("line", lines[row["address"]["number"]].cast("binary"))

        return F.transform("suspects", with_line)

    candidates_by_doc = _group_by_document(candidates).agg(
        F.collect_list(F.struct("*")).alias("suspects")
    )
    joined = skew_safe_join(texts, candidates_by_doc, "document", "inner")
    return joined.select(F.inline(let(F.split("text", "\n"), attach_lines))).distinct()


def _group_into_blocks(
    probes: DataFrame, lines: DataFrame, block_bytes: int
) -> GroupedData:
    """Build size-bounded groups that together pair each probe line with all its candidates."""
    size = F.length("line").alias("size")
    num_blocks = F.ceil(F.sum("size") / block_bytes).alias("blocks")
    hashed_block = F.pmod(F.xxhash64("address"), F.col("blocks"))

    # A probe without a cluster has only a few candidates, so it can go in any batch (``party``).
    fallback_key = F.pmod(F.hash("address"), F.lit(get_shuffle_partitions(probes)))
    probes = probes.withColumn("crowd", F.coalesce("crowd", fallback_key))
    clusters = probes.select("crowd", size).groupBy("crowd").agg(num_blocks)
    batch_id = F.xxhash64("crowd", hashed_block).alias("party")
    probe_batches = materialize(
        skew_safe_join(probes, clusters, "crowd").select(
            batch_id, "address", "line", "wants"
        )
    )

    probe_keys = probe_batches.select(
        "party", F.explode("wants").alias("key")
    ).distinct()
    index_keys = lines.select("address", size, F.explode("offers").alias("key"))
    candidates = materialize(
        skew_safe_join(index_keys, probe_keys, "key", "inner").drop("key").distinct()
    )
    combined = union_by_name(
        rows.select("party", "address", "line", F.lit(is_probe).alias("seeks"))
        for rows, is_probe in (
            (probe_batches, True),
            (skew_safe_join(candidates, lines, "address"), False),
        )
    )
    block = F.explode(
        F.when(F.col("seeks"), index_range("blocks")).otherwise(F.array(hashed_block))
    )
    with_block_counts = skew_safe_join(
        combined, candidates.groupBy("party").agg(num_blocks), "party"
    )
    return repartition_by_keys(
        with_block_counts.withColumn("block", block), "party", "block"
    ).groupBy("party", "block")


def find_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.75,
    layout: JoinPartitioning = JoinPartitioning(),
) -> DataFrame:
    """Return the ``address`` of every line to remove, with one or more ``earlier`` matches.

    An address consists of ``doc`` (the id), ``variant`` (a hash that distinguishes texts with the
    same id) and the zero-based line ``number``. Lines are ordered by address.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    verifier = _JaccardVerifier(Fraction(threshold).limit_denominator(10_000))
    texts = docs.select(_document_key().alias("document"), "text")
    candidates = materialize(_find_candidate_lines(texts, verifier.threshold, layout))
    lines = materialize(_with_line_text(candidates.filter(F.size("offers") > 0), texts))

    earlier_lines = lines.select("address", "line").toDF("earlier", "other")
    pairs = skew_safe_join(
        lines.filter("size(wants) > 0 AND NOT is_copy"), earlier_lines, "earlier"
    )
    is_similar = F.arrow_udf(lambda *sides: verifier.pairs(*sides), "boolean")
    checked_pairs = materialize(
        pairs.withColumn("matched", is_similar("line", "other")).drop("other")
    )

    blocks = _group_into_blocks(
        checked_pairs.filter("NOT matched"), lines, layout.block_bytes
    )
    matches = [
        candidates.filter("is_copy"),
        checked_pairs.filter("matched"),
        blocks.applyInArrow(lambda rows: verifier.block(rows), _MATCHES_SCHEMA),
    ]
    return union_by_name(df.select("address", "earlier") for df in matches)


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.75,
    layout: JoinPartitioning = JoinPartitioning(),
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``removed_lines`` and ``emptied``.

    Lines end at ``\\n`` and are ordered by ``doc_id`` (nulls last), then by line number. Lines
    without words are always kept, and null text stays null. ``removed_lines`` lists the zero-based
    numbers of the removed lines, and ``emptied`` is true if their removal leaves no words. No rows
    are dropped. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash. Existing columns with the added names are
    overwritten.
    """
    join_key = unused_column_name(docs, "document")
    removed_numbers = F.col("removed_lines")

    def aggregate_removed_lines() -> DataFrame:
        lines = _group_by_document(find_repeated_lines(docs, threshold, layout))
        return lines.agg(F.collect_set("address.number")).toDF(
            join_key, "removed_lines"
        )

    def rebuild_text(lines: Column) -> Column:
        retained_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_numbers
        )
        return F.array_join(
            F.transform(retained_numbers, lambda number: lines[number]), "\n"
        )

    text = F.when(removed_numbers.isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), rebuild_text)
    )
    return (
        docs.drop("removed_lines")
        .withColumn(join_key, _document_key())
        .join(
            materialize_and_clean_up(docs.sparkSession, aggregate_removed_lines),
            join_key,
            "left",
        )
        .withColumn("text", text)
        .withColumn(
            "emptied", removed_numbers.isNotNull() & ~F.col("text").rlike(WORD_PATTERN)
        )
        .withColumn(
            "removed_lines", F.sort_array(F.coalesce(removed_numbers, F.array()))
        )
        .drop(join_key)
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Apply :func:`remove_repeated_lines` and drop emptied rows, changing only ``text``."""
    return apply_with_column_aliases(
        docs, lambda df: remove_repeated_lines(df, threshold).filter("NOT emptied")
    )
