"""Document-level and host-level quality filters, using only Spark SQL.

If too many of a host's documents fail the rules, the whole host is blocked. Its failure rate is
first shrunk toward the mean across hosts, so that sampling noise does not block a small host.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.frames import row_key, unused_column_name
from pitchframe.llm.scratch import materialize
from pitchframe.llm.words import WORD_PATTERN
from pitchframe.operators.relational import skew_safe_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
# Minimum and maximum weight of the prior, as an equivalent number of documents.
_PRIOR_WEIGHTS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds.

    A host is blocked if its pass rate is below ``min_host_pass_ratio`` times the mean across hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 20
    max_dup_line_percent: int = 50
    max_capital_percent: int = 50
    min_host_pass_ratio: float = 0.5


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules. All are 0 for null or empty text.

    Adds or replaces ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_lines`` (lines with a word), ``n_dup_lines`` (duplicates of an earlier line)
    and ``n_repeat_words`` (words in a trigram that occurs more than once).
    """
    words, lines, windows = (
        unused_column_name(docs, name) for name in ("words", "lines", "windows")
    )
    text = F.coalesce("text", F.lit(""))
    tokenized_df = docs.withColumns(
        {
            words: F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            lines: F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(F.col(windows)),
    }
    return (
        tokenized_df.withColumn(windows, _sorted_windows(F.col(words)))
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
        .drop(words, lines, windows)
    )


def _sorted_windows(words: Column) -> Column:
    """Return each word n-gram with its start position, sorted so that duplicates are adjacent."""
    count = F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    shifted = [F.slice(words, offset + 1, count) for offset in range(_WINDOW_WORDS)]
    positions = F.slice(F.sequence(F.lit(0), count), 1, count)
    return F.sort_array(
        F.arrays_zip(F.arrays_zip(*shifted).alias("words"), positions.alias("place"))
    )


def _count_words_in_repeats(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        before = F.get(windows, index - 1)
        after = F.get(windows, index + 1)
        return (window["words"] == before["words"]) | (
            window["words"] == after["words"]
        )

    starts = F.filter(windows, is_repeated)["place"]
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + (_WINDOW_WORDS - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def check_rules(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed`` (too short or repetitive) and ``failed`` (fails any rule)."""

    def exceeds(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    too_short = F.col("n_words") < rules.min_words
    base_failed = too_short | exceeds(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    failed = (
        base_failed
        | exceeds("n_symbols", rules.max_symbols_per_100_words, "n_words")
        | exceeds("n_dup_lines", rules.max_dup_line_percent, "n_lines")
        | exceeds("n_capitals", rules.max_capital_percent, "word_chars")
    )
    return metrics_df.withColumns({"base_failed": base_failed, "failed": failed})


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates by the method of moments.

    Returns its mean and weight (alpha + beta). The observed variance combines between-host variance
    and sampling noise. Only the former belongs in the prior; if there is none, the prior gets its
    maximum weight.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = host_counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHTS
    if not variance or sampling_noise == 1:
        return mean or 0.0, max_weight
    overdispersion = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    weight = 1 / overdispersion - 1 if overdispersion > 0 else max_weight
    return mean, min(max(weight, min_weight), max_weight)


def evaluate_hosts(
    checked_df: DataFrame, host: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the counts, smoothed failure rate and blocked flag for each non-null ``host``."""
    host_counts = materialize(
        checked_df.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    prior_mean, prior_weight = fit_beta_prior(host_counts)
    rate = (F.col("failures") + prior_mean * prior_weight) / (
        F.col("documents") + prior_weight
    )
    blocked = 1 - rate < rules.min_host_pass_ratio * (1 - prior_mean)
    return host_counts.withColumns({"host_failure_rate": rate, "host_blocked": blocked})


def evaluate_quality(
    metrics_df: DataFrame, host: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the rule columns, ``host_failure_rate``, ``host_blocked`` and ``kept`` to the metrics.

    A document is kept if it passes every rule and its host is not blocked. With a null host, only
    the document rules apply. Duplicate rows are each counted and returned. The input is
    materialized, so drop unneeded columns first.
    """
    checked_df = materialize(
        check_rules(metrics_df, rules).drop("host_failure_rate", "host_blocked")
    )
    hosts_df = evaluate_hosts(checked_df, host, rules)
    hosts_df = hosts_df.select(
        F.col("host").alias(host), "host_failure_rate", "host_blocked"
    )
    joined_df = skew_safe_join(checked_df, hosts_df, host).fillna(
        False, ["host_blocked"]
    )
    return joined_df.withColumn("kept", ~F.col("failed") & ~F.col("host_blocked"))


def drop_low_quality(
    docs: DataFrame, host: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps, unchanged.

    Metrics are computed once, and the text is not materialized.
    """
    key = unused_column_name(docs, "key")
    keyed_df = docs.withColumn(key, row_key("text", host))
    quality_df = evaluate_quality(
        with_quality_metrics(keyed_df.select(key, host, "text")).drop("text"),
        host,
        rules,
    )
    return keyed_df.join(
        quality_df.filter(~F.col("kept")).select(key), key, "left_anti"
    ).drop(key)
