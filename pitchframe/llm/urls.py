"""Rule-based URL filtering, falling back to gradient-boosted trees when no rule matches.

The model uses only lexical features and target encodings of a URL's suffixes: its top-level
domain, domain and file extension. The first path segment is also treated as a suffix.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.numbers import ratio_or_zero, deterministic_uniform
from pitchframe.llm.scratch import materialize
from pitchframe.operators.relational import skew_safe_join

ALLOW, BLOCK = "allow", "block"

_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SUFFIXES = ("top_level", "domain", "extension", "section")
# Pseudo-count for smoothing each suffix's block rate toward the global rate.
_PRIOR_WEIGHT = 10
# Training rows use only out-of-fold suffix statistics to prevent target leakage.
_FOLDS = 5
# Fraction of suffixes masked during training, so the model learns to handle unseen ones.
_MASKED_FRACTION = 0.2
_MIN_ROWS_PER_LEAF = 10
_TRAINING_ROWS_PER_TASK = 25_000


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier (None unless both classes were seen) and per-suffix label statistics."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float


def extract_host(url: Column) -> Column:
    """Extract the text from after the first ``://`` to ``/``, ``?`` or ``#``, ASCII-lowercased, or ""."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower())


def extract_path(url: Column) -> Column:
    """Extract the URL path without the query or fragment, or "" if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Ties go to the rule listed first.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parsed_df = pages.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = ratio_or_zero(
            F.length(text) - F.length(F.replace(text, char)), F.length(text)
        )
        return acc - F.zeroifnull(probability * F.log2(probability))

    return F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over the ``url``, ``host`` and ``path`` columns."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": ratio_or_zero(count_matches(url, "[0-9]"), F.length(url)),
        "host_digit_ratio": ratio_or_zero(count_matches(host, "[0-9]"), F.length(host)),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, r"[^&]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def _extract_url_features(pages: DataFrame) -> DataFrame:
    """Pack each input row into a ``row`` struct and add its lexical features and suffixes."""
    url = F.col("url")
    parsed_df = pages.select(
        F.struct("*").alias("row"),
        url,
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    suffixes = (
        F.substring_index("host", ".", -1),
        F.substring_index("host", ".", -2),
        F.regexp_extract("path", r"\.([^./]*)\z", 1),
        F.regexp_extract("path", r"\A/([^/]*)/", 1),
    )
    suffix_cols = dict(zip(_SUFFIXES, suffixes, strict=True))
    return parsed_df.withColumns(lexical_features() | suffix_cols).drop(
        "url", "host", "path"
    )


def _fold_id() -> Column:
    return F.pmod(F.hash("row.url"), F.lit(_FOLDS))


def _suffix_statistics(labelled_df: DataFrame) -> DataFrame:
    """Compute per-fold ``urls`` and ``blocked`` counts for each ``kind`` and ``suffix``."""
    fold_filters = [F.col("fold") == fold for fold in range(_FOLDS)]
    return (
        _extract_url_features(labelled_df)
        .select("row.blocked", _fold_id().alias("fold"), *_SUFFIXES)
        .unpivot(["blocked", "fold"], list(_SUFFIXES), "kind", "suffix")
        .groupBy("kind", "suffix")
        .agg(
            F.array(*map(F.count_if, fold_filters)).alias("urls"),
            F.array(
                *(F.count_if(in_fold & F.col("blocked")) for in_fold in fold_filters)
            ).alias("blocked"),
        )
    )


def _with_features(
    features_df: DataFrame, model: UrlModel, training: bool = False
) -> DataFrame:
    def sum_folds(counts_col: str) -> Column:
        counts = F.col(counts_col)
        held_out_count = F.get(counts, _fold_id()) if training else 0
        return F.zeroifnull(
            sum(counts[fold] for fold in range(_FOLDS)) - held_out_count
        )

    prior = _PRIOR_WEIGHT * model.blocked_share
    block_rate = (sum_folds("blocked") + prior) / (sum_folds("urls") + _PRIOR_WEIGHT)
    for kind in _SUFFIXES:
        if training:
            is_unmasked = (
                deterministic_uniform(F.struct("row.url", F.lit(kind)), seed=0)
                >= _MASKED_FRACTION
            )
            features_df = features_df.withColumn(kind, F.when(is_unmasked, F.col(kind)))
        stats_df = model.suffixes.filter(F.col("kind") == kind).drop("kind")
        features_df = (
            skew_safe_join(
                features_df, stats_df.withColumnRenamed("suffix", kind), kind
            )
            .withColumns(
                {f"{kind}_known": sum_folds("urls") > 0, f"{kind}_blocked": block_rate}
            )
            .drop(kind, "urls", "blocked")
        )
    assembler = VectorAssembler(
        inputCols=features_df.drop("row").columns, outputCol="features"
    )
    return assembler.transform(features_df).select("row", "features")


def fit_url_model(
    labelled_df: DataFrame,
    max_training_rows: int = 200_000,
    max_iter: int = 20,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Fit a model on rows with a ``url`` and a boolean ``blocked`` label, skipping null labels.

    Suffix statistics cover all rows. The classifier is fitted on at most ``max_training_rows``
    distinct rows, sampled by a seeded hash.
    """
    labelled_df = materialize(
        labelled_df.select("url", "blocked").dropna(subset="blocked")
    )
    total_count, blocked_count = labelled_df.agg(
        F.count("*"), F.count_if("blocked")
    ).first()
    model = UrlModel(
        None,
        materialize(_suffix_statistics(labelled_df)),
        blocked_count / max(total_count, 1),
    )
    if blocked_count in (0, total_count):
        return model

    distinct_df = materialize(labelled_df.distinct())
    sample_key = deterministic_uniform("url", seed)
    candidates_df = distinct_df.filter(
        sample_key < 2 * max_training_rows / distinct_df.count()
    )
    sample_df = candidates_df.orderBy(sample_key, "blocked").limit(max_training_rows)
    train_df = _with_features(_extract_url_features(sample_df), model, training=True)
    label = F.col("row.blocked").cast("double").alias("label")
    train_df = materialize(train_df.select("features", label))
    num_partitions = min(total_count, max_training_rows) // _TRAINING_ROWS_PER_TASK + 1
    classifier = GBTClassifier(
        maxIter=max_iter,
        maxDepth=max_depth,
        minInstancesPerNode=_MIN_ROWS_PER_LEAF,
        seed=seed,
    )
    return replace(model, trees=classifier.fit(train_df.repartition(num_partitions)))


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add or replace ``block_score``, the predicted probability that ``url`` should be blocked."""
    if model.trees is None:
        return pages.withColumn("block_score", F.lit(model.blocked_share))
    features_df = _extract_url_features(pages.drop("block_score"))
    scored_df = model.trees.transform(_with_features(features_df, model))
    return scored_df.select(
        "row.*", vector_to_array("probability")[1].alias("block_score")
    )


def filter_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    If no rule matches, a URL is blocked when its score exceeds 0.5. A null URL is treated as an
    empty string, and no rows are dropped. A model fitted without labels allows everything.
    """
    predicted_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    scored_df = score_urls(apply_rules(pages, rules), model)
    return scored_df.withColumn("verdict", F.coalesce("verdict", predicted_verdict))
