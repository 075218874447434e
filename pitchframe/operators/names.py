"""Resolve team names from providers or users to the names used in the match database."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.names import name_tokens, strip_club_prefix
from pitchframe.operators.graphs import connected_components, resolve_pointer_chains
from pitchframe.operators.relational import (
    skew_safe_join,
    latest_per_key,
    with_global_row_number,
    union_by_name,
)
from pitchframe.operators.similarity import find_best_token_matches
from pitchframe.workspace import materialize

SUGGESTION_PREFIX_LENGTH = 4
# Candidate columns for identifying a team's league, in order of preference.
LEAGUE_COLUMNS = ("league", "league_id", "name", "league_name")


def get_distinct_names(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct non-null values across the given columns as ``name``."""
    names = df.select(F.explode(F.array(*columns)).alias("name"))
    return names.filter(F.col("name").isNotNull()).distinct()


def build_catalogue(teams: DataFrame) -> DataFrame:
    """Return the distinct team names in the match database as ``name``."""
    return get_distinct_names(teams, "team_long_name")


def build_numbered_catalogue(teams: DataFrame) -> DataFrame:
    """Return the catalogue with ``catalogue_no``, a 1-based row number in code-point order."""
    return with_global_row_number(build_catalogue(teams), "name", "catalogue_no")


def compute_token_frequencies(teams: DataFrame) -> DataFrame:
    """Count the catalogue names containing each ``token`` and return the first in sort order."""
    tokens = (
        build_catalogue(teams)
        .withColumn("token", F.explode(name_tokens("name")))
        .groupBy("token")
    )
    return tokens.agg(
        F.count("*").alias("name_count"), F.min("name").alias("first_name")
    )


def get_latest_aliases(aliases: DataFrame) -> DataFrame:
    """Return the latest dictionary entry for each alias."""
    return latest_per_key(aliases, ["alias"], ["alias_id"])


def apply_aliases(
    df: DataFrame, aliases: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Add the historical name for each ``input column: output column`` pair in ``column_map``.

    Names without an alias are unchanged. Aliases are applied once, not transitively.
    """
    targets = get_latest_aliases(aliases).select("alias", "target")
    for input_column, output_column in column_map.items():
        df = skew_safe_join(df, targets.toDF(input_column, "_target"), input_column)
        df = df.withColumn(output_column, F.coalesce("_target", input_column)).drop(
            "_target"
        )
    return df


def with_current_name(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``current_name``: the team's latest alias, falling back to its own name."""
    latest_aliases = latest_per_key(
        get_latest_aliases(aliases), ["target"], ["alias_id"]
    )
    latest_aliases = latest_aliases.select(
        F.col("target").alias("team_long_name"), "alias"
    )
    joined = skew_safe_join(teams, latest_aliases, "team_long_name")
    return joined.select(
        *teams.columns, F.coalesce("alias", "team_long_name").alias("current_name")
    )


def resolve_team_ids(
    names: DataFrame, aliases: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the distinct ids of all teams that the given names resolve to."""
    resolved = apply_aliases(names, aliases, {"name": "team_long_name"})
    requested_names = resolved.select("team_long_name").distinct()
    return skew_safe_join(teams, requested_names, "team_long_name", "left_semi").select(
        "team_api_id"
    )


def with_team_ids(
    df: DataFrame, aliases: DataFrame, teams: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Add the highest matching team id for each ``name column: id column`` pair in ``column_map``."""
    max_ids = teams.groupBy("team_long_name").agg(F.max("team_api_id"))
    for name_column, id_column in column_map.items():
        df = apply_aliases(df, aliases, {name_column: "_name"})
        df = skew_safe_join(df, max_ids.toDF("_name", id_column), "_name").drop("_name")
    return df


def _with_catalogue_flag(df: DataFrame, column: str, teams: DataFrame) -> DataFrame:
    """Add a non-null ``in_catalogue`` flag."""
    catalogue = (
        build_catalogue(teams).toDF(column).withColumn("in_catalogue", F.lit(True))
    )
    return skew_safe_join(df, catalogue, column).fillna(False, ["in_catalogue"])


def resolve_names(names: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve each distinct ``name`` by alias, then exact match, then highest token overlap.

    Adds ``resolved_name``, the match ``method`` (``none`` if unmatched) and, for token matches,
    ``shared_tokens``. An alias applies even if its target is not in the catalogue.
    """
    targets = get_latest_aliases(aliases).select(F.col("alias").alias("name"), "target")
    flagged = materialize(
        _with_catalogue_flag(skew_safe_join(names, targets, "name"), "name", teams)
    )
    unmatched = flagged.filter(F.col("target").isNull() & ~F.col("in_catalogue"))
    token_matches = find_best_token_matches(
        unmatched, build_catalogue(teams)
    ).withColumnRenamed("probe", "name")
    exact_match = F.when(F.col("in_catalogue"), F.col("name"))
    method = (
        F.when(F.col("target").isNotNull(), "alias")
        .when(F.col("in_catalogue"), "exact")
        .when(F.col("candidate").isNotNull(), "tokens")
        .otherwise("none")
    )
    return flagged.join(token_matches, "name", "left").select(
        *names.columns,
        F.coalesce("target", exact_match, "candidate").alias("resolved_name"),
        method.alias("method"),
        "shared_tokens",
    )


def _with_lookup_columns(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the alias ``target``, the ``lookup_name`` join key and the suggestion ``prefix``."""
    targets = get_latest_aliases(aliases).select(F.col("alias").alias("name"), "target")
    lookup_name = F.coalesce("target", strip_club_prefix("name"))
    prefix = F.left(F.lower("lookup_name"), F.lit(SUGGESTION_PREFIX_LENGTH))
    aliased = skew_safe_join(names, targets, "name")
    return aliased.withColumn("lookup_name", lookup_name).withColumn("prefix", prefix)


def find_unknown_names(
    names: DataFrame, aliases: DataFrame, teams: DataFrame
) -> DataFrame:
    """Find names not in the catalogue after applying an alias, or else stripping the club prefix.

    Returns ``name``, the unmatched ``lookup_name`` and the suggestion ``prefix``.
    """
    lookups = _with_lookup_columns(names, aliases)
    unknown = skew_safe_join(
        lookups, build_catalogue(teams).toDF("lookup_name"), "lookup_name", "left_anti"
    )
    return unknown.select("name", "lookup_name", "prefix")


def validate_input_names(
    names: DataFrame, aliases: DataFrame, teams: DataFrame
) -> DataFrame:
    """Add the name used to compute odds (``lookup``) and whether it is in the catalogue (``known``).

    Unknown, non-empty names also get a suggestion ``prefix``.
    """
    lookups = _with_lookup_columns(names, aliases).withColumn(
        "lookup", F.coalesce("target", "name")
    )
    needs_suggestion = ~F.col("in_catalogue") & (F.col("name") != "")
    return _with_catalogue_flag(lookups, "lookup", teams).select(
        *names.columns,
        "lookup",
        F.col("in_catalogue").alias("known"),
        F.when(needs_suggestion, F.col("prefix")).alias("prefix"),
    )


def with_suggestion(names: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Add the ``suggestion_count`` and first ``suggestion`` for each row's ``prefix``."""
    summary = suggestions.groupBy("prefix").agg(
        F.count("*").alias("suggestion_count"), F.min("suggestion").alias("suggestion")
    )
    return skew_safe_join(names, summary, "prefix").fillna(0, ["suggestion_count"])


def find_suggestions_by_prefix(prefixes: DataFrame, teams: DataFrame) -> DataFrame:
    """Return every catalogue name (``suggestion``) that starts with one of the ``prefix`` values.

    Each name is indexed by all its short prefixes, which turns prefix matching into an equi-join.
    """
    lowercase_name = F.lower("name")
    name_prefixes = [
        F.left(lowercase_name, F.lit(length))
        for length in range(SUGGESTION_PREFIX_LENGTH + 1)
    ]
    prefix_index = build_catalogue(teams).select(
        F.explode(F.array_distinct(F.array(*name_prefixes))).alias("prefix"),
        F.col("name").alias("suggestion"),
    )
    return skew_safe_join(
        prefix_index, prefixes.select("prefix").distinct(), "prefix", "left_semi"
    )


def build_league_rosters(
    teams: DataFrame, leagues: Sequence | None = None
) -> DataFrame:
    """Return the ``team_count`` and sorted ``team_names`` for each league.

    Raises ``ValueError`` if there is no league column, or if any of ``leagues`` has no teams.
    """
    league_column = next(
        (name for name in LEAGUE_COLUMNS if name in teams.columns), None
    )
    if league_column is None:
        raise ValueError(
            f"the teams have none of the league columns {', '.join(LEAGUE_COLUMNS)}"
        )
    members = teams.filter(
        F.col(league_column).isNotNull() & F.col("team_long_name").isNotNull()
    )
    if leagues is not None:
        members = members.filter(F.col(league_column).isin(list(leagues)))
        found_leagues = members.agg(F.collect_set(league_column)).first()[0]
        if missing_leagues := [
            league for league in leagues if league not in found_leagues
        ]:
            raise ValueError(f"no teams found for {league_column} {missing_leagues}")
    return members.groupBy(league_column).agg(
        F.count("*").cast("int").alias("team_count"),
        F.sort_array(F.collect_list("team_long_name")).alias("team_names"),
    )


def resolve_alias_chains(aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve each alias transitively to its final name, flagging chains that lead to a cycle."""
    pointers = get_latest_aliases(aliases).select(
        F.col("alias").alias("source"), "target"
    )
    return _with_catalogue_flag(resolve_pointer_chains(pointers), "end", teams).select(
        F.col("source").alias("alias"),
        F.col("end").alias("final_name"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("cyclic"),
        "in_catalogue",
    )


def find_identity_clusters(aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each name with its cluster (connected component of aliases) and the cluster's size."""
    name_occurrences = union_by_name(
        [
            aliases.select(F.explode(F.array("alias", "target")).alias("node")),
            teams.select(F.col("team_long_name").alias("node"), "team_api_id"),
        ]
    )
    names = name_occurrences.filter(F.col("node").isNotNull()).groupBy("node")
    names = names.agg(F.count("team_api_id").alias("team_ids"))
    components = connected_components(
        aliases.select(F.col("alias").alias("source"), "target")
    )
    members = materialize(
        names.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_name"),
        F.count("*").alias("name_count"),
        F.sum("team_ids").alias("team_id_count"),
    )
    return skew_safe_join(members, clusters, "component").select(
        F.col("node").alias("name"), "cluster_name", "name_count", "team_id_count"
    )
