"""Tests for name matching and the alias graph, checked against brute-force results."""

import random
import re

import pytest

from pitchframe.operators.graphs import connected_components, resolve_pointer_chains
from pitchframe.operators.names import resolve_names, build_league_rosters
from pitchframe.operators.similarity import (
    find_best_token_matches,
    find_token_set_overlaps,
    find_similar_names,
)
from pitchframe.plans import names as jobs
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)


def _create_names_df(spark, names):
    return create_df(spark, "name string", [(name,) for name in names])


def test_resolve_names_prefers_alias_then_exact_then_token_match(spark):
    known_names = ["Northwick City", "Northwick United", "Southby", "Old Moor"]
    teams = create_df(
        spark, "teams", [(team_id, name) for team_id, name in enumerate(known_names)]
    )
    aliases = create_df(
        spark, "team_aliases", [(1, "Old Moor", "Southby"), (2, "Old Moor", "Gone")]
    )
    names_df = _create_names_df(
        spark, ["Old Moor", "Southby", "AFC Northwick", "FC United"]
    )
    assert collect_sorted_rows(resolve_names(names_df, aliases, teams)) == [
        ("AFC Northwick", "Northwick City", "tokens", 1),
        ("FC United", None, "none", None),
        ("Old Moor", "Gone", "alias", None),
        ("Southby", "Southby", "exact", None),
    ]


@pytest.mark.parametrize(
    "pairs_per_name", [0, 3, 1000], ids=["all crowded", "some", "none"]
)
def test_best_token_match_is_exact_regardless_of_token_frequency(spark, pairs_per_name):
    rng = random.Random(5)

    def generate_name():
        length = rng.choice([1, 2, 2, 3, 4, 7, 20])
        return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(length))

    probes, candidates = ({generate_name() for _ in range(150)} for _ in range(2))
    expected = []
    for probe in probes:
        neg_overlap, best = min(
            (-len({*probe.split()} & {*name.split()}), name) for name in candidates
        )
        expected += [(probe, best, -neg_overlap)] if neg_overlap else []
    actual = find_best_token_matches(
        _create_names_df(spark, probes),
        _create_names_df(spark, candidates),
        pairs_per_name,
    )
    assert_same_rows(actual, expected)


def _generate_common_token_sets(count):
    rng = random.Random(count)
    vocabulary = [f"w{i:02}" for i in range(40)]
    return [sorted(rng.sample(vocabulary, rng.randint(7, 10))) for _ in range(count)]


def test_best_token_match_is_exact_for_long_names_with_only_common_tokens(spark):
    probes, candidates = (
        {*map(" ".join, _generate_common_token_sets(count))} for count in (700, 701)
    )
    candidate_tokens = {name: {*name.split()} for name in candidates}
    expected = []
    for probe in probes:
        probe_tokens = {*probe.split()}
        neg_overlap, best = min(
            (-len(probe_tokens & tokens), name)
            for name, tokens in candidate_tokens.items()
        )
        expected.append((probe, best, -neg_overlap))
    assert_same_rows(
        find_best_token_matches(
            _create_names_df(spark, probes), _create_names_df(spark, candidates)
        ),
        expected,
    )


def test_overlap_count_scales_near_linearly_for_long_names_with_common_tokens(spark):
    def count_overlaps(num_names):
        rows = [
            (tokens, n % 2 == 0, str(n))
            for n, tokens in enumerate(_generate_common_token_sets(num_names))
        ]
        token_sets = create_df(
            spark, "tokens array<string>, is_probe boolean, name string", rows
        )
        return find_token_set_overlaps(token_sets).count()

    small_count = count_overlaps(4000)
    large_count = count_overlaps(16_000)
    assert large_count < 5.5 * small_count and large_count < 16_000 * 2**8


def _brute_force_similar_pairs(probes, candidates):
    def extract_trigrams(name):
        return set(re.findall("(?s)(?=(...))", name.lower()))

    candidate_trigrams = {name: extract_trigrams(name) for name in candidates}
    scored_pairs = (
        (probe, name, len(probe_trigrams & trigrams) / len(probe_trigrams | trigrams))
        for probe in probes
        if (probe_trigrams := extract_trigrams(probe))
        for name, trigrams in candidate_trigrams.items()
    )
    return {pair for pair in scored_pairs if pair[2] >= 0.7}


def _assert_high_recall(actual, expected):
    missed = expected - set(actual)
    assert len(expected) > 20 and len(actual) == len(expected) - len(missed)
    assert len(missed) <= max(1, 0.05 * len(expected)) and all(
        pair[2] < 1 for pair in missed
    )


@pytest.mark.parametrize("pairs_per_name", [0, 1000], ids=["all crowded", "none"])
def test_find_similar_names_has_high_recall_with_long_common_suffix(
    spark, pairs_per_name
):
    rng = random.Random(9)
    stems = [
        "".join(rng.choices("abcdefghé🦊", k=rng.randrange(4, 12))) for _ in range(120)
    ]
    candidates = {f"{stem} Athletic Club" for stem in stems} | {"ab", "abc"}
    probes = {name.upper() for name in candidates} | {name[1:] for name in candidates}
    actual = find_similar_names(
        _create_names_df(spark, probes),
        _create_names_df(spark, candidates),
        0.7,
        pairs_per_name,
    )
    _assert_high_recall(
        collect_sorted_rows(actual), _brute_force_similar_pairs(probes, candidates)
    )


def test_proposed_aliases_cover_misspelled_names(spark, medium_dir):
    def fetch_names(query):
        return {
            name for (name,) in connect_duckdb(medium_dir).sql(query).fetchall()
        } - {None}

    known_names = fetch_names("SELECT team_long_name FROM teams")
    raw_names = fetch_names("SELECT unnest([home_team, away_team]) FROM fixtures")
    raw_names |= fetch_names("SELECT team_name FROM league_tables")
    probes = raw_names - known_names - fetch_names("SELECT alias FROM team_aliases")
    actual = collect_sorted_rows(jobs.approx_similar_team_names(spark, medium_dir))
    _assert_high_recall(actual, _brute_force_similar_pairs(probes, known_names))


def test_long_pointer_chains_resolve_unless_they_reach_a_cycle(spark):
    chain = [(node, node + 1) for node in range(130)]
    cyclic_chain = [(node, node + 1) for node in range(200, 240)]
    pointers = create_df(
        spark, "source int, target int", [*chain, (130, 130), *cyclic_chain, (240, 237)]
    )
    resolved = [(node, 130, 130 - node) for node in range(131)]
    assert_same_rows(
        resolve_pointer_chains(pointers),
        resolved + [(n, None, None) for n in range(200, 241)],
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    groups = [range(300), range(1000, 1100), range(2000, 2003)]
    edges = [(node + 1, node) for node in groups[0][:-1]] + [
        (node, 1000) for node in groups[1]
    ]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2000, 2001), (3000, 3000)]
    nodes_by_component = {}
    labels = connected_components(create_df(spark, "source int, target int", edges))
    for node, component in labels.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == list(map(list, groups))


def test_rosters_use_preferred_league_column_and_reject_invalid_input(spark):
    schema = "league_name string, league_id int, team_long_name string"
    teams = create_df(
        spark, schema, [("x", 1, "B"), ("x", 1, "A"), ("x", 1, "A"), ("x", 2, None)]
    )
    assert collect_sorted_rows(build_league_rosters(teams, [1])) == [
        (1, 3, ["A", "A", "B"])
    ]
    with pytest.raises(ValueError, match=r"no teams found for league_id \[2\]"):
        build_league_rosters(teams, [1, 2])
    with pytest.raises(ValueError, match="none of the league columns"):
        build_league_rosters(teams.select("team_long_name"))


def test_unmapped_names_and_all_suggestions_are_written(spark, awkward_dir, tmp_path):
    mapping = jobs.resolve_team_names(spark, awkward_dir, str(tmp_path))
    unmapped = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/unmapped"))
    assert ("Nowhere",) in unmapped
    assert unmapped == collect_sorted_rows(
        mapping.filter("resolved_name IS NULL").select("team_name")
    )

    unknown_df = jobs.verify_team_names(spark, awkward_dir, str(tmp_path)).dropna()
    suggestion_counts = (
        spark.read.parquet(f"{tmp_path}/suggestions").groupBy("prefix").count()
    )
    assert_same_rows(
        suggestion_counts, unknown_df.select("prefix", "suggestion_count").distinct()
    )
