"""Tests for quality metrics, filtering rules and host-level blocking."""

import random
import re
from collections import Counter

import pytest

from pitchframe.llm import jobs, quality
from tests.llm import corpora
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, create_df

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def judged(docs_df):
    return quality.evaluate_quality(quality.with_quality_metrics(docs_df), "source")


def test_metrics_match_worked_example(spark):
    result = judged(
        create_documents_df(spark, [(1, "a b c #\n\n\na b c #\nx é|")])
    ).select(METRIC_COLUMNS)
    assert_same_rows(result, [(10, 11, 3, 1, 8, True)])


def test_metrics_match_reference_on_edge_cases_and_random_texts(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices("ab  \n\r\x0c\x1c<é😀", k=rng.randrange(200))))
        for n in range(300)
    ]
    result = judged(create_documents_df(spark, rows))
    assert_same_rows(
        result.select("doc_id", *METRIC_COLUMNS),
        [(r[0], *reference_metrics(r[1])) for r in rows],
    )


def test_job_keeps_clean_documents_and_rejects_low_quality(spark, medium_dir):
    result = {
        row.doc_id: row for row in jobs.judge_quality(spark, medium_dir).collect()
    }
    for row in read_rows(medium_dir):
        assert tuple(
            result[row["doc_id"]][name] for name in METRIC_COLUMNS
        ) == reference_metrics(row["text"])
    for label in read_rows(medium_dir, "labels"):
        row = result[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_high_failure_rate_blocks_host_unless_sample_is_small(spark):
    host_counts = {f"fine{n}": (90 - n, 10 + n) for n in range(20)}
    host_counts |= {"bad": (20, 180), "unlucky": (1, 2), None: (1, 30)}
    rows = [
        (0, text, "en", host)
        for host, (num_clean, num_junk) in host_counts.items()
        for text in [generate_text(0, 60)] * num_clean + ["junk"] * num_junk
    ]
    clean_rows = (
        judged(create_documents_df(spark, rows))
        .filter("NOT failed")
        .drop("text")
        .distinct()
        .collect()
    )
    rows_by_host = {row.source: row for row in clean_rows}
    assert {host for host, row in rows_by_host.items() if not row.kept} == {"bad"}
    assert (
        rows_by_host["fine0"].host_failure_rate
        < rows_by_host["unlucky"].host_failure_rate
        < 0.5
    )
    assert rows_by_host["bad"].host_failure_rate == pytest.approx(0.9, abs=0.03)


def test_beta_prior_recovers_host_failure_distribution(spark):
    rng = random.Random(1)
    sizes = [rng.choice([5, 20, 200]) for _ in range(4000)]
    rows = [(size, rng.binomialvariate(size, rng.betavariate(3, 12))) for size in sizes]
    mean, weight = quality.fit_beta_prior(
        create_df(spark, "documents long, failures long", rows)
    )
    assert (mean, weight) == (pytest.approx(0.2, abs=0.01), pytest.approx(15, rel=0.2))


def test_filtering_preserves_input_columns_despite_name_conflicts(spark):
    docs_df = corpora.with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "kept", "n_words", "host"
    )
    filtered_df = quality.drop_low_quality(docs_df, "source")
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [(n,) for n in (1, 1, 2, 2, None, None, 6)]
    )
    corpora.assert_conflicting_columns_preserved(judged(docs_df))
    corpora.assert_no_python_udfs(quality.with_quality_metrics(docs_df))


def test_empty_input(spark):
    assert judged(create_documents_df(spark, [])).count() == 0
