"""Similarity joins between two sets of names that avoid a cross join.

Both joins take *probes* and *candidates*, each a DataFrame with one distinct ``name`` column, and
compare only names that share a blocking key. A key whose pair count would far exceed its input
size is a *hot key* (flagged ``crowded``). Hot keys use finer-grained blocking and are not dropped.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.names import name_tokens, name_trigrams
from pitchframe.operators.relational import (
    with_pushdown_barrier,
    first_per_key,
    skew_safe_join,
    repartition_by_keys,
    union_by_name,
)
from pitchframe.workspace import materialize, materialize_with_metrics

# A key is hot if it would produce more than this many pairs per name with that key.
PAIRS_PER_NAME = 32
# Keys up to this length expand based on the cost of one more token; longer keys use the cost of
# expanding by all remaining tokens.
_GREEDY_TOKENS = 2
# Keys that are not expanded are compared pairwise in blocks of about this many names per side.
_NAMES_PER_BLOCK = 512
# MinHash LSH: hashes per band, and the probability of missing a pair at the threshold.
_HASHES_PER_BAND = 6
_FALSE_NEGATIVE_RATE = 0.0025
_MIN_THRESHOLD = 0.5
# Limit the bands per row so the aggregate stays narrow enough for Spark's code generation.
_BANDS_PER_ROW = 8


def _union_probes_and_candidates(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    sides = ((probes, True), (candidates, False))
    return union_by_name(
        df.select("name", F.lit(is_probe).alias("is_probe")) for df, is_probe in sides
    )


def _select_probes(df: DataFrame) -> DataFrame:
    return (
        df.filter(F.col("is_probe")).drop("is_probe").withColumnRenamed("name", "probe")
    )


def _select_candidates(df: DataFrame) -> DataFrame:
    return (
        df.filter(~F.col("is_probe"))
        .drop("is_probe")
        .withColumnRenamed("name", "candidate")
    )


def _flag_hot_keys(postings: DataFrame, key: str, pairs_per_name: float) -> DataFrame:
    """Keep rows whose key occurs on both sides, and flag hot keys in the ``crowded`` column."""
    probe_count = F.count_if("is_probe")
    candidate_count = F.count_if(~F.col("is_probe"))
    pair_count = probe_count.cast("double") * candidate_count
    key_loads = postings.groupBy(key).agg((pair_count / F.count("*")).alias("load"))
    shared_keys = key_loads.filter(F.col("load") > 0)
    key_flags = shared_keys.select(
        key, "load", (F.col("load") > pairs_per_name).alias("crowded")
    )
    return skew_safe_join(postings, key_flags, key, "inner")


def _select_best_match(matches: DataFrame, probe_col: str) -> DataFrame:
    return first_per_key(matches, [probe_col], [F.desc("shared_tokens"), "candidate"])


def find_best_token_matches(
    probes: DataFrame, candidates: DataFrame, pairs_per_name: float = PAIRS_PER_NAME
) -> DataFrame:
    """Return the candidate that shares the most tokens with each probe, if any.

    The result (``probe``, ``candidate``, ``shared_tokens``) is exact, with ties broken by ascending
    candidate name. A candidate that shares a non-hot token with the probe is found by joining on
    that token. One that shares only hot tokens is found by comparing the names' hot token sets.
    """
    names = _union_probes_and_candidates(probes, candidates).withColumn(
        "tokens", name_tokens("name")
    )
    postings, metrics = materialize_with_metrics(
        _flag_hot_keys(
            names.withColumn("token", F.explode("tokens")), "token", pairs_per_name
        ),
        crowded=F.count_if("crowded"),
    )
    non_hot_postings = postings.filter(~F.col("crowded")).drop("crowded")
    candidate_postings = _select_candidates(non_hot_postings).withColumnRenamed(
        "tokens", "offered"
    )
    matches = _compute_token_overlap(
        skew_safe_join(
            _select_probes(non_hot_postings), candidate_postings, "token", "inner"
        ),
        "probe",
    )
    if metrics["crowded"]:
        matches = union_by_name(
            [matches, _match_on_hot_tokens(postings.filter("crowded"))]
        )
    return _select_best_match(matches, "probe")


def _compute_token_overlap(pairs: DataFrame, probe_col: str) -> DataFrame:
    overlap = F.size(F.array_intersect("tokens", "offered"))
    return pairs.select(probe_col, "candidate", overlap.alias("shared_tokens"))


def _match_on_hot_tokens(postings: DataFrame) -> DataFrame:
    """Match probes to candidates using only their hot tokens.

    Names with the same hot tokens are interchangeable, so token sets are deduplicated before
    matching, keeping the candidate name that sorts first for each set.
    """
    rarest_first = F.sort_array(F.collect_list(F.struct("load", "token")))["token"]
    token_sets = materialize(
        postings.groupBy("name", "is_probe").agg(rarest_first.alias("tokens"))
    )
    distinct_sets = token_sets.groupBy("tokens", "is_probe").agg(
        F.min("name").alias("name")
    )
    best_matches = _select_best_match(find_token_set_overlaps(distinct_sets), "tokens")
    return skew_safe_join(
        _select_probes(token_sets), best_matches, "tokens", "inner"
    ).drop("tokens")


def find_token_set_overlaps(token_sets: DataFrame) -> DataFrame:
    """Return candidate overlaps for each probe's ``tokens``, always including its best match.

    Sets are grouped by a blocking key of shared tokens. A key is expanded one token at a time,
    rarest first, while that produces fewer rows than comparing its sets pairwise. For a key that is
    expanded, a probe is paired only with the candidate that sorts first, since any candidate with
    a larger overlap is found under a longer key. A set of n tokens therefore produces O(2 ** n)
    pairs, regardless of token frequency.
    """
    empty_key = F.array().cast("array<string>")
    frontier = token_sets.withColumns({"key": empty_key, "rest": F.col("tokens")})
    overlaps = []
    can_expand = F.col("grows") & (F.size("rest") > 0)
    for key_length in count(1):
        expanded = frontier.select("*", F.posexplode("rest").alias("at", "token"))
        remaining_tokens = F.slice("rest", F.col("at") + 2, F.size("rest"))
        expanded = expanded.withColumns(
            {"key": F.array_append("key", F.col("token")), "rest": remaining_tokens}
        )
        expanded = expanded.select("name", "is_probe", "tokens", "key", "rest")
        keyed_sets, metrics = materialize_with_metrics(
            skew_safe_join(
                expanded, _plan_blocking_keys(expanded, key_length), "key", "inner"
            ),
            growing=F.count_if(can_expand),
        )
        frontier = keyed_sets.filter("grows")
        min_candidate_cols = (
            F.col("smallest").alias("candidate"),
            F.lit(key_length).alias("shared_tokens"),
        )
        overlaps.append(
            frontier.filter("is_probe").select("tokens", *min_candidate_cols)
        )
        overlaps.append(_compare_in_blocks(keyed_sets.filter(~F.col("grows"))))
        if not metrics["growing"]:
            return union_by_name(overlaps)


def _plan_blocking_keys(keyed_sets: DataFrame, key_length: int) -> DataFrame:
    """Return statistics for each key found on both sides, and whether to expand it (``grows``)."""
    remaining_count = F.size("rest")
    expansion_cost = (
        remaining_count
        if key_length <= _GREEDY_TOKENS
        else F.pow(F.lit(2), remaining_count) - 1
    )
    key_stats = keyed_sets.groupBy("key").agg(
        F.count_if("is_probe").alias("probes"),
        F.count_if(~F.col("is_probe")).alias("candidates"),
        F.min(F.when(~F.col("is_probe"), F.col("name"))).alias("smallest"),
        F.sum(expansion_cost).alias("rows"),
    )
    pair_count = F.col("probes").cast("double") * F.col("candidates")
    return key_stats.filter(pair_count > 0).withColumn(
        "grows", pair_count > F.col("rows")
    )


def _compare_in_blocks(keyed_sets: DataFrame) -> DataFrame:
    def assign_blocks(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
        block_counts = {
            name: F.ceil(F.col(name) / _NAMES_PER_BLOCK)
            for name in (own_col, other_col)
        }
        return df.select(
            "key",
            "name",
            "tokens",
            F.pmod(F.xxhash64("name"), block_counts[own_col]).alias(own_col),
            F.explode(F.sequence(F.lit(0), block_counts[other_col] - 1)).alias(
                other_col
            ),
        )

    probe_blocks = assign_blocks(
        keyed_sets.filter("is_probe"), "probes", "candidates"
    ).drop("name")
    candidate_blocks = assign_blocks(
        keyed_sets.filter(~F.col("is_probe")), "candidates", "probes"
    )
    candidate_blocks = candidate_blocks.withColumnsRenamed(
        {"name": "candidate", "tokens": "offered"}
    )
    return _compute_token_overlap(
        probe_blocks.join(candidate_blocks, ["key", "probes", "candidates"]), "tokens"
    )


def find_similar_names(
    probes: DataFrame,
    candidates: DataFrame,
    threshold: float = 0.7,
    pairs_per_name: float = PAIRS_PER_NAME,
) -> DataFrame:
    """Return name pairs whose trigram Jaccard similarity is at least ``threshold``.

    The output columns are ``probe``, ``candidate`` and ``similarity``. MinHash LSH generates
    candidate pairs that are then verified exactly, so there may be a few false negatives but no
    false positives. Names with identical trigram sets are always found.
    """
    signatures = materialize(
        _compute_minhash_buckets(
            _union_probes_and_candidates(probes, candidates),
            _compute_band_count(threshold),
        )
    )
    buckets = signatures.withColumn("bucket", F.explode("buckets")).drop("buckets")
    postings, metrics = materialize_with_metrics(
        _flag_hot_keys(buckets, "bucket", pairs_per_name), crowded=F.count_if("crowded")
    )
    bucket_members = postings.filter(~F.col("crowded"))
    if metrics["crowded"]:
        bucket_members = union_by_name(
            [
                bucket_members,
                _split_by_rare_trigrams(postings.filter("crowded"), threshold),
            ]
        )

    candidate_postings = _select_candidates(bucket_members).select(
        "bucket", "candidate", F.col("size").alias("offered")
    )
    size_cols = ("size", "offered")
    candidate_pairs = (
        skew_safe_join(
            _select_probes(bucket_members), candidate_postings, "bucket", "inner"
        )
        .filter(F.least(*size_cols) / F.greatest(*size_cols) >= threshold)
        .select("probe", "candidate", *size_cols)
        .distinct()
    )
    overlap = F.size(
        F.array_intersect(name_trigrams("probe"), name_trigrams("candidate"))
    )
    similarity = F.col("shared") / (F.col("size") + F.col("offered") - F.col("shared"))
    verified_pairs = with_pushdown_barrier(candidate_pairs, "shared", overlap).filter(
        similarity >= threshold
    )
    return verified_pairs.select("probe", "candidate", similarity.alias("similarity"))


def _compute_band_count(threshold: float) -> int:
    """Return the band count needed for the target false negative rate (48 at threshold 0.7)."""
    if not _MIN_THRESHOLD <= threshold <= 1:
        raise ValueError(f"the threshold must lie between {_MIN_THRESHOLD} and 1")
    band_miss_rate = 1 - threshold**_HASHES_PER_BAND
    return (
        math.ceil(math.log(_FALSE_NEGATIVE_RATE, band_miss_rate))
        if band_miss_rate
        else 1
    )


def _compute_minhash_buckets(names: DataFrame, num_bands: int) -> DataFrame:
    """Compute each name's trigram count (``size``) and ``buckets``, one per band, several per row."""
    trigrams = repartition_by_keys(names, "name").withColumn(
        "piece", F.explode(name_trigrams("name"))
    )
    band_groups = F.sequence(F.lit(1), F.lit(math.ceil(num_bands / _BANDS_PER_ROW)))
    salted = trigrams.withColumn("part", F.explode(band_groups))
    salted = salted.withColumn("piece", F.xxhash64("piece", "part"))

    def hash_band(band: int) -> Column:
        seeds = range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        return F.xxhash64(*(F.min(F.xxhash64("piece", F.lit(seed))) for seed in seeds))

    buckets = F.array(*map(hash_band, range(_BANDS_PER_ROW))).alias("buckets")
    by_band_group = salted.groupBy("name", "is_probe", "part")
    return by_band_group.agg(F.count("*").alias("size"), buckets).drop("part")


def _split_by_rare_trigrams(postings: DataFrame, threshold: float) -> DataFrame:
    """Split hot buckets by each name's rarest trigrams without losing any similar pairs.

    This is prefix filtering: under any common ordering, two sets with similarity of at least
    ``threshold`` must share an element in the first ``1 - threshold`` of their elements. Ordering
    by ascending frequency puts the trigrams of a long suffix shared by many names last.
    """
    names = postings.select("name").distinct()
    trigrams = names.withColumn("piece", F.explode(name_trigrams("name")))
    trigrams_with_counts = skew_safe_join(
        trigrams, trigrams.groupBy("piece").count(), "piece"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "piece")))["piece"]
    prefix_length = F.count("*") - F.ceil(F.count("*") * threshold - 1e-9) + 1
    prefixes = trigrams_with_counts.groupBy("name").agg(
        F.slice(rarest_first, 1, prefix_length.cast("int")).alias("rare")
    )
    prefix_postings = skew_safe_join(postings, prefixes, "name").withColumn(
        "piece", F.explode("rare")
    )
    return prefix_postings.select(
        "name", "is_probe", "size", F.xxhash64("bucket", "piece").alias("bucket")
    )
