"""Group near-duplicate documents using SetSketch, verifying matches on full shingle sets.

Documents with identical sets collapse into one *node*. Nodes that share a band of registers form an
LSH bucket, and all buckets with the same smallest node (the *pivot*) form a *neighbourhood*, so a
text is shuffled a few times rather than once per band. A task emits a spanning forest of a
neighbourhood instead of all its pairs. Neighbourhoods too large for one task are split without
losing connectivity:

1. Link the neighbourhood block by block. Its most central nodes are replicated to every block,
   which is enough to connect a cluster of near duplicates.
2. If many nodes remain outside the main group, as with different texts that share boilerplate,
   regroup the nodes into neighbourhoods based on their rarest shingles.
3. Compare the remaining outliers against every block of their neighbourhood.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.numbers import deterministic_uniform
from pitchframe.llm.arrays import (
    binary_array,
    slice_batches,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from pitchframe.llm.frames import index_range, row_key, with_computed_columns
from pitchframe.llm.scratch import materialize, materialize_and_clean_up
from pitchframe.llm.set_sketch import REGISTER_DTYPE, SetSketch, shingle_sets
from pitchframe.operators.graphs import connected_components
from pitchframe.operators.relational import (
    first_per_key,
    skew_safe_join,
    repartition_by_keys,
    union_by_name,
)

_MAX_BATCH_TEXT_BYTES = 1 << 19
_TEXTS_PER_BATCH = 2048
# A set larger than this counts as multiple members when sizing blocks.
_SHINGLES_PER_BLOCK_MEMBER = 2048
_CENTRAL_NODES = 16
# Skip verification if a pair's sketches make the threshold about a million times less likely.
_EVIDENCE_THRESHOLD = 14.0


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate criteria and the approximate number of documents a task compares at once."""

    threshold: float = 0.75
    shingle_words: int = 5
    sketch: SetSketch = SetSketch()
    block_members: int = 1024

    def is_reached(self, overlap: Column | np.ndarray, total_size: Column | np.ndarray):
        """Check the Jaccard threshold, given two sets' overlap and the sum of their sizes."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        return overlap * (denominator + numerator) >= total_size * numerator

    def sketch_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each ``key`` with the size, digest and sketch registers of its shingle set."""
        for batch in slice_batches(
            batches, "text", _MAX_BATCH_TEXT_BYTES, _TEXTS_PER_BATCH
        ):
            sets = shingle_sets(batch["text"], self.shingle_words)
            offsets = np.arange(len(sets) + 1) * self.sketch.size
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": [
                        blake2b(shingles, digest_size=16).digest() for shingles in sets
                    ],
                    "registers": binary_array(
                        self.sketch.registers(sets).ravel(), offsets
                    ),
                }
            )

    def list_shingles(self, texts: pa.Array) -> list[pa.Array]:
        """Return a single list column holding each text's shingle set."""
        sets = shingle_sets(texts, self.shingle_words)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets]).astype(
            np.int32
        )
        return [pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))]

    def link_block(self, block: pa.Table) -> pa.Table:
        """Return edges that connect a block's ``label`` values as all its similar pairs would.

        Each edge points to the label of its group's most central node. If any rows are flagged as
        probes (``visitor``), only pairs of a probe and a non-probe row are compared.
        """
        sort_keys = [(name, "descending") for name in ("visitor", "centrality", "node")]
        block = block.sort_by(sort_keys).combine_chunks()
        sizes = block["size"].to_numpy()
        labels = block["label"].to_numpy()
        registers = (
            get_bytes_and_offsets(block["registers"].chunk(0))[0]
            .view(REGISTER_DTYPE)
            .reshape(len(block), -1)
        )
        batches = slice_batches(block.to_batches(), "text", _MAX_BATCH_TEXT_BYTES)
        sets = [
            shingles
            for batch in batches
            for shingles in shingle_sets(batch["text"], self.shingle_words)
        ]
        num_probes = int(block["visitor"].to_numpy().sum())

        _, first_rows, label_indices = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = first_rows[label_indices]
        for row in range(num_probes or len(block) - 1):
            start = num_probes or row + 1
            candidates = start + np.flatnonzero(roots[start:] != roots[row])
            candidates = candidates[
                self.sketch.share_band(registers[row], registers[candidates])
            ]
            if not len(candidates):
                continue
            _, evidence = self.sketch.compare(
                registers[row],
                sizes[row],
                registers[candidates],
                sizes[candidates],
                self.threshold,
            )
            candidates = candidates[evidence < _EVIDENCE_THRESHOLD]
            if len(candidates):
                matches = candidates[
                    self._confirmed(
                        sets[row], [sets[candidate] for candidate in candidates]
                    )
                ]
                merged_roots = roots[np.append(matches, row)]
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        edges = pa.table(
            {"pivot": block["pivot"], "source": labels, "target": labels[roots]}
        )
        return edges.filter(labels[roots] != labels)

    def _confirmed(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        flattened = np.concatenate(candidate_sets)
        is_shared = (
            shingles.take(shingles.searchsorted(flattened), mode="clip") == flattened
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return self.is_reached(overlap, len(shingles) + sizes)


def _band_buckets(nodes: DataFrame, sketch: SetSketch) -> DataFrame:
    """Assign each ``node`` to one LSH ``bucket`` per band."""
    band_bytes = sketch.band_width * REGISTER_DTYPE.itemsize
    band = F.explode(F.sequence(F.lit(0), F.lit(sketch.bands - 1))).alias("band")
    band_values = F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    return nodes.select("node", "size", "registers", band).select(
        "node", "size", F.xxhash64("band", band_values).alias("bucket")
    )


def _rare_shingle_buckets(nodes: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Assign each ``node`` a ``bucket`` per shingle that could be its rarest shared with a match.

    Any other shingles the two sets share must be more frequent. A shingle is dropped if too few are
    more frequent to match even the smallest set in its bucket, as is the case for boilerplate.
    """
    sets = with_computed_columns(
        nodes, "text", {"shingles": "array<long>"}, likeness.list_shingles
    )
    postings = (
        materialize(sets.drop("text"))
        .withColumn("bucket", F.explode("shingles"))
        .drop("shingles")
    )
    frequency, size = F.col("holders"), F.col("size")
    bucket_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("holders"), F.min(size).alias("least")
    )
    frequency_window = Window.partitionBy("node").orderBy(frequency.desc(), "bucket")
    return (
        skew_safe_join(postings, bucket_stats.filter(frequency > 1), "bucket", "inner")
        .withColumn("overlap", F.row_number().over(frequency_window).cast("long"))
        .filter(
            likeness.is_reached(F.col("overlap"), size + F.greatest("overlap", "least"))
        )
        .select(postings.columns)
    )


def _build_neighbourhoods(bucketed: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` (smallest set) of every bucket it shares with others.

    A node's ``centrality`` is the sum of the node counts of those buckets.
    """
    # Break size ties by hash, so that every bucket and every retry picks the same node.
    pivot_order = F.col("size") + deterministic_uniform("node", seed=0)
    pivots = (
        bucketed.groupBy("bucket")
        .agg(F.min_by("node", pivot_order).alias("pivot"), F.count("*").alias("met"))
        .filter(F.col("met") > 1)
    )
    return (
        skew_safe_join(bucketed, pivots, "bucket", "inner")
        .repartition("node")
        .groupBy("pivot", *bucketed.drop("bucket").columns)
        .agg(F.sum(F.sum("met")).over(Window.partitionBy("node")).alias("centrality"))
    )


def _assign_blocks(members: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Hash each member to a ``block`` out of its neighbourhood's ``blocks``, and materialize.

    Outliers are members whose ``label`` differs from the neighbourhood's ``main`` label.
    ``parties`` is the number of block-sized batches needed to hold them.
    """
    capacity = likeness.block_members * _SHINGLES_PER_BLOCK_MEMBER
    weight = F.sum(F.greatest("size", F.lit(_SHINGLES_PER_BLOCK_MEMBER))).alias(
        "weight"
    )
    label_weights = members.groupBy("pivot", "label").agg(weight)
    pivot_stats = label_weights.groupBy("pivot").agg(
        F.ceil(F.sum("weight") / capacity).alias("blocks"),
        F.max(F.struct("weight", "label"))["label"].alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / capacity).alias("parties"),
    )
    projected = members.select("pivot", "node", "size", "centrality", "label")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return materialize(
        skew_safe_join(projected, pivot_stats, "pivot").withColumn("block", block)
    )


def _replicate_central_nodes(members: DataFrame) -> DataFrame:
    """Keep each member in its assigned block and replicate the most central ones to all blocks."""
    by_centrality = [F.desc("centrality"), F.desc("node")]
    central_nodes = first_per_key(
        members.filter("blocks > 1"), ["pivot"], by_centrality, _CENTRAL_NODES
    )
    assignments = union_by_name(
        [members, central_nodes.withColumn("block", F.explode(index_range("blocks")))]
    )
    return assignments.withColumns({"party": F.lit(0), "visitor": F.lit(False)})


def _replicate_outliers(members: DataFrame) -> DataFrame:
    """Pair each batch (``party``) of outliers with every block of its neighbourhood."""
    candidates = members.filter("parties > 0").withColumn(
        "party", F.explode(index_range("parties"))
    )
    outliers = (
        members.filter("label <> main")
        .withColumn("party", F.pmod(F.xxhash64("node"), F.col("parties")))
        .withColumn("block", F.explode(index_range("blocks")))
    )
    sides = ((candidates, False), (outliers, True))
    return union_by_name(
        df.withColumn("visitor", F.lit(is_probe)) for df, is_probe in sides
    )


def _links(
    seats: DataFrame, contents: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Compute edges between similar nodes with the same ``pivot``, ``block`` and ``party``."""
    group_keys = ["pivot", "block", "party"]
    seats = seats.select(*group_keys, "node", "centrality", "label", "visitor")
    blocks = repartition_by_keys(
        skew_safe_join(seats, contents, "node", "inner"), *group_keys
    ).groupBy(*group_keys)
    schema = "pivot long, source long, target long"
    return materialize(
        blocks.applyInArrow(lambda rows: likeness.link_block(rows), schema)
    )


def _refine_neighbourhoods(
    members: DataFrame, contents: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Regroup neighbourhoods with multiple outlier batches into finer ones, by rare shingles."""
    to_refine = members.filter("parties > 1")
    if to_refine.isEmpty():
        return members
    labels = to_refine.groupBy("node").agg(F.min("label").alias("label"))
    nodes = contents.join(labels, "node").drop("registers")
    refined = materialize(
        _build_neighbourhoods(materialize(_rare_shingle_buckets(nodes, likeness)))
    )
    return union_by_name(
        [members.filter("parties = 1"), _assign_blocks(refined, likeness)]
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that is similar to another node."""
    members = materialize(_build_neighbourhoods(_band_buckets(nodes, likeness.sketch)))
    candidates = nodes.join(members, "node", "left_semi")
    contents = skew_safe_join(texts, candidates, "key", "inner").select(
        "node", "size", "registers", "text"
    )
    contents = materialize(contents.dropDuplicates(["node"]))

    members = _assign_blocks(members.withColumn("label", F.col("node")), likeness)
    edges = _links(_replicate_central_nodes(members), contents, likeness)
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return connected_components(edges)

    roots = edges.groupBy("pivot", F.col("source").alias("node")).agg(
        F.min("target").alias("head")
    )
    labelled = multi_block_members.join(roots, ["pivot", "node"], "left")
    labelled = _assign_blocks(
        labelled.withColumn("label", F.coalesce("head", "node")), likeness
    )
    cross_block_edges = _links(
        _replicate_outliers(_refine_neighbourhoods(labelled, contents, likeness)),
        contents,
        likeness,
    )
    return connected_components(union_by_name([edges, cross_block_edges]))


def _find_representatives(docs: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Return each input row's ``key``, shingle set ``size`` and minimum group key (``leader``)."""
    texts = docs.select(row_key("text").alias("key"), "text")
    schema = texts.select("key").schema.add("size", "long").add("digest", "binary")
    sketches = materialize(
        texts.mapInArrow(likeness.sketch_texts, schema.add("registers", "binary"))
    )
    distinct_sets = first_per_key(
        sketches.filter(F.col("size") > 0), ["digest"], ["key"]
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    components = _find_components(texts, nodes, likeness)
    grouped = skew_safe_join(nodes.select("node", "digest", "key"), components, "node")
    grouped = materialize(
        grouped.withColumn("component", F.coalesce("component", "node"))
    )
    representatives = grouped.groupBy("component").agg(F.min("key").alias("leader"))
    by_digest = skew_safe_join(grouped, representatives, "component").select(
        "digest", "leader"
    )
    assignments = skew_safe_join(sketches.drop("registers"), by_digest, "digest")
    return assignments.select(
        "key", "size", F.coalesce("leader", "key").alias("leader")
    )


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    A group is a connected component of the similarity graph, identified by its minimum id. Texts
    without words match nothing. Duplicate rows are each returned with the same result, and other
    columns are ignored. Null ids sort last, and a group with only null ids keeps one text.
    """
    assignments = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_representatives(docs, likeness)
    )
    doc_id = F.col("key.doc_id")
    component_id = F.col("leader.doc_id")
    return assignments.select(
        doc_id,
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        F.coalesce(doc_id == component_id, F.col("key") == F.col("leader")).alias(
            "kept"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep each group's row with the minimum ``doc_id``, unchanged and once even if duplicated."""
    assignments = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_representatives(docs, likeness)
    )
    representatives = (
        assignments.filter(F.col("key") == F.col("leader")).select("key").distinct()
    )
    rows = docs.select(row_key("text").alias("key"), F.struct("*").alias("row"))
    return (
        first_per_key(rows, ["key"], ["key"])
        .join(representatives, "key", "left_semi")
        .select("row.*")
    )
