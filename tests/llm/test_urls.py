"""Tests for URL rules and the boosted-tree URL classifier. All URLs are synthetic."""

import random

import pytest

from pitchframe.llm import jobs, urls
from tests.llm import corpora
from tests.support import assert_same_rows, create_df

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULE_MATCH_CASES = [
    ("http://a.org/x", "a.org", "/x", "org/", "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    ("http://a.org", "a.org", "", None, None),
    ("http://a.org?q=/es/", "a.org", "", None, None),
    (
        "HTTPS://W.Example.ORG/es/1#x?y",
        "w.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "x://example.org/en/19?a=b://c",
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
    ("http://a.com:80/fr/", "a.com:80", "/fr/", None, None),
    ("http://telecom/fr/", "telecom", "/fr/", None, None),
    ("a.org/x", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs; blocked URLs have many digits, many query parameters or a bad TLD."""
    rng = random.Random(seed)
    for _ in range(count):
        kind = rng.choice(["fine", "fine", "digits", "parameters", "suffix"])
        domain = "".join(
            rng.choices("abcdef0123456789" if kind == "digits" else "abcdef", k=12)
        )
        tld = rng.choice(["top", "xyz"] if kind == "suffix" else ["com", "net"])
        num_params = rng.randint(4, 6) if kind == "parameters" else rng.randrange(3)
        yield f"https://{domain}.{tld}/page?{'&'.join(['k=v'] * num_params)}", kind != "fine"


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = create_df(
        spark,
        LABELLED_URLS_SCHEMA,
        [*generate_labelled_urls(0, 3000), (None, True), ("x", None)],
    )
    return urls.fit_url_model(labelled_df, max_training_rows=800)


def test_apply_rules_parses_host_and_path_and_picks_longest_match(spark):
    pages_df = create_df(spark, "url string", [row[:1] for row in RULE_MATCH_CASES])
    assert_same_rows(urls.apply_rules(pages_df, jobs.URL_RULES), RULE_MATCH_CASES)


def test_lexical_features_match_worked_example(spark):
    pages_df = urls.apply_rules(
        create_df(spark, "url string", [("s://a-1.a-1./p/%20?x&y=2#&",)]), []
    )
    row = pages_df.withColumns(urls.lexical_features()).first()
    assert (row.url_length, row.host_depth, row.path_depth, row.parameters) == (
        26,
        2,
        2,
        2,
    )
    assert (row.host_digit_ratio, row.host_entropy, row.escapes) == (0.25, 2.0, 1)


def test_held_out_accuracy(spark, model):
    rows = urls.filter_urls(
        create_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(1, 500)),
        [],
        model,
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in rows) >= 0.97 * 500


def test_urls_with_unseen_tlds_are_classified_by_lexical_features(spark, model):
    rows = [
        (url.replace(".com/", ".new/"), blocked)
        for url, blocked in generate_labelled_urls(2, 900)
    ]
    unseen_tld_df = create_df(
        spark, LABELLED_URLS_SCHEMA, [row for row in rows if ".new/" in row[0]]
    )
    rows = urls.filter_urls(unseen_tld_df, [], model).collect()
    assert sum((row.verdict == "block") == row.blocked for row in rows) >= 0.95 * len(
        rows
    )


def test_model_trained_on_rules_beats_allow_all_baseline_on_held_out_pages(
    spark, medium_dir
):
    verdicts_df = urls.apply_rules(
        jobs.read_corpus(spark, medium_dir, "pages"), jobs.URL_RULES
    )
    labelled_df = verdicts_df.selectExpr(
        "url", "verdict = 'block' AS blocked", "pmod(hash(url), 4) AS part"
    )
    fitted_model = urls.fit_url_model(labelled_df.filter("part > 0"))
    rows = urls.filter_urls(
        labelled_df.filter("part = 0").dropna(), [], fitted_model
    ).collect()
    num_correct = sum((row.verdict == "block") == row.blocked for row in rows)
    assert num_correct > sum(not row.blocked for row in rows)


def test_rules_override_model_and_edge_case_rows_are_classified(spark, model):
    rows = [row[:1] for row in RULE_MATCH_CASES] * 2 + [
        ("http://a.net/" + "ab/" * 100_000,)
    ]
    pages_df = corpora.with_conflicting_columns(
        create_df(spark, "url string", rows), "host", "prediction"
    )
    result = urls.filter_urls(pages_df, jobs.URL_RULES, model)
    matched_df = result.filter("rule IS NOT NULL").select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_same_rows(matched_df, [row for row in RULE_MATCH_CASES if row[3]] * 2)
    assert result.filter("verdict IN ('allow', 'block')").count() == len(rows)
    corpora.assert_conflicting_columns_preserved(result)
    assert urls.filter_urls(pages_df.limit(0), jobs.URL_RULES, model).count() == 0


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([("x", True)], "block")]
)
def test_fewer_than_two_classes_yields_constant_model(spark, labels, verdict):
    constant_model = urls.fit_url_model(create_df(spark, LABELLED_URLS_SCHEMA, labels))
    pages_df = create_df(spark, "url string", [("http://a.net/",)])
    assert urls.filter_urls(pages_df, [], constant_model).first().verdict == verdict


def test_job_classifies_every_page(spark, sample_dir):
    result = jobs.judge_urls(spark, sample_dir)
    assert result.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    classified_df = result.filter("verdict IN ('allow', 'block')").select("page_id")
    assert_same_rows(
        classified_df,
        [(row["page_id"],) for row in corpora.read_rows(sample_dir, "pages")],
    )
