"""Entity resolution jobs for team names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.operators import names
from pitchframe.operators.relational import union_by_name
from pitchframe.operators.similarity import find_similar_names
from pitchframe.sources.tables import read_table, read_tables, store_table
from pitchframe.workspace import materialize, resolve_output_dir


def _read_provider_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.get_distinct_names(
        read_table(spark, data_dir, "league_tables"), "team_name"
    )


def _read_aliases_and_teams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "team_aliases", "teams")


def resolve_team_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map provider team names to match database names by alias, exact match or shared tokens.

    Writes the ``mapping`` table, and an ``unmapped`` table of names that need a manual alias.
    """
    output_path = resolve_output_dir(spark, output_dir)
    provider_names = _read_provider_names(spark, data_dir)
    resolved = names.resolve_names(
        provider_names, *_read_aliases_and_teams(spark, data_dir)
    )
    mapping = store_table(
        resolved.withColumnRenamed("name", "team_name"), f"{output_path}/mapping"
    )
    store_table(
        mapping.filter(F.col("method") == "none").select("team_name"),
        f"{output_path}/unmapped",
    )
    return mapping


def verify_team_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List provider names missing from the match database, with prefix-based suggestions.

    Many names share a prefix, so the full ``suggestions`` are written once per prefix.
    """
    aliases, teams = _read_aliases_and_teams(spark, data_dir)
    unknown_names = materialize(
        names.find_unknown_names(_read_provider_names(spark, data_dir), aliases, teams)
    )
    output_path = f"{resolve_output_dir(spark, output_dir)}/suggestions"
    suggestions = store_table(
        names.find_suggestions_by_prefix(unknown_names, teams), output_path
    )
    return names.with_suggestion(unknown_names, suggestions).select(
        F.col("name").alias("team_name"),
        "lookup_name",
        "prefix",
        "suggestion_count",
        F.col("suggestion").alias("first_suggestion"),
    )


def team_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tokens used for matching, with the number of match database names containing each.

    A match on a common token is ambiguous: it always resolves to that token's ``first_name``.
    """
    return names.compute_token_frequencies(read_table(spark, data_dir, "teams"))


def current_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each historical team with its current name using a reverse alias lookup."""
    aliases, teams = _read_aliases_and_teams(spark, data_dir)
    return names.with_current_name(
        teams.select("team_api_id", "team_long_name"), aliases
    )


def team_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct team names, numbered in sorted order."""
    catalogue = names.build_numbered_catalogue(read_table(spark, data_dir, "teams"))
    return catalogue.withColumnRenamed("name", "team_long_name")


def league_rosters(
    spark: SparkSession, data_dir: str, league_id: int | None = None
) -> DataFrame:
    """List the match database's team names per league, or for one league, which must have teams."""
    league_ids = None if league_id is None else [league_id]
    return names.build_league_rosters(read_table(spark, data_dir, "teams"), league_ids)


def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias transitively to its final name, and flag cycles."""
    return names.resolve_alias_chains(*_read_aliases_and_teams(spark, data_dir))


def team_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster name variants linked by aliases, to identify teams and reveal incorrect merges."""
    return names.find_identity_clusters(*_read_aliases_and_teams(spark, data_dir))


def approx_similar_team_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Suggest aliases for misspelled team names that exact and token matching miss."""
    aliases, teams = _read_aliases_and_teams(spark, data_dir)
    fixture_names = names.get_distinct_names(
        read_table(spark, data_dir, "fixtures"), "home_team", "away_team"
    )
    catalogue = names.build_catalogue(teams)
    known_names = union_by_name(
        [catalogue, aliases.select(F.col("alias").alias("name"))]
    )
    unknown_names = union_by_name(
        [_read_provider_names(spark, data_dir), fixture_names]
    ).subtract(known_names.distinct())
    pairs = find_similar_names(unknown_names, catalogue, threshold)
    return pairs.withColumnsRenamed(
        {"probe": "probe_name", "candidate": "catalogue_name"}
    )
