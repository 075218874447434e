"""Jobs that score fixtures and evaluate the resulting odds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.scorelines import scorelines
from pitchframe.ml.odds_weights import compare_weights
from pitchframe.operators import evaluation, head_to_head, names
from pitchframe.operators.form import form_by_name
from pitchframe.operators.head_to_head import HISTORICAL_NAMES
from pitchframe.operators.league_tables import form_factors
from pitchframe.operators.odds import backtest_odds, get_odds_columns
from pitchframe.operators.relational import skew_safe_join
from pitchframe.operators.standings import LEAGUE_SEASON_KEY
from pitchframe.plans.inputs import read_matches, read_odds_lookups, read_results
from pitchframe.sources.tables import read_table, read_tables, store_table, write_tables
from pitchframe.workspace import materialize, resolve_output_dir

_NAME_CHECK_COLUMNS = ("lookup", "known", "suggestion_count", "suggestion")


def _read_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixtures")


def score_fixtures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute odds for each requested fixture from head-to-head history and recent form.

    Writes ``scored_fixtures`` and ``names_used``, which maps requested names to historical names.
    """
    lookups = read_odds_lookups(spark, data_dir)
    fixtures = _read_fixtures(spark, data_dir)
    scored = lookups.score(fixtures).select(
        "fixture_id",
        "home_form",
        "away_form",
        "raw_home",
        "raw_draw",
        "raw_away",
        *get_odds_columns(),
    )
    requested_names = names.get_distinct_names(fixtures, *HISTORICAL_NAMES)
    return write_tables(
        resolve_output_dir(spark, output_dir),
        scored_fixtures=scored,
        names_used=names.apply_aliases(
            requested_names, lookups.aliases, {"name": "historical_name"}
        ),
    )["scored_fixtures"]


def check_fixture_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each odds request, flag unknown team names, and suggest similar names."""
    return answer_requests(
        _read_fixtures(spark, data_dir), data_dir, resolve_output_dir(spark, output_dir)
    )


def answer_requests(requests: DataFrame, data_dir: str, folder: str) -> DataFrame:
    """Return the odds for each request, with name validation results and a suggestion per team.

    Writes ``answers``, ``unknown_names`` with request counts, and ``suggestions`` listed once per
    prefix. An unknown team is scored as a team with no match history.
    """
    spark = requests.sparkSession
    lookups = read_odds_lookups(spark, data_dir)
    teams = read_table(spark, data_dir, "teams")
    input_names = requests.select(
        F.explode(F.array_distinct(F.array(*HISTORICAL_NAMES))).alias("name")
    )
    input_names = input_names.groupBy("name").agg(F.count("*").alias("requests"))
    validated = materialize(
        names.validate_input_names(input_names, lookups.aliases, teams)
    )
    suggestions = write_tables(
        folder,
        suggestions=names.find_suggestions_by_prefix(validated, teams),
        unknown_names=validated.filter(~F.col("known")).select("name", "requests"),
    )["suggestions"]

    checks = names.with_suggestion(validated, suggestions)
    scored = lookups.score(requests)
    check_columns = []
    for side in ("home", "away"):
        side_columns = [f"{side}_{column}" for column in _NAME_CHECK_COLUMNS]
        side_checks = checks.select("name", *_NAME_CHECK_COLUMNS).toDF(
            f"{side}_team", *side_columns
        )
        null_defaults = {f"{side}_known": False, f"{side}_suggestion_count": 0}
        scored = skew_safe_join(scored, side_checks, f"{side}_team").fillna(
            null_defaults
        )
        check_columns += side_columns
    return store_table(
        scored.select("fixture_id", *check_columns, *get_odds_columns()),
        f"{folder}/answers",
    )


def h2h_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical home win, draw and away win rates for each requested home/away pairing."""
    lookups = read_odds_lookups(spark, data_dir)
    pairings = (
        _read_fixtures(spark, data_dir).select(*HISTORICAL_NAMES).dropna().distinct()
    )
    resolved = names.apply_aliases(pairings, lookups.aliases, HISTORICAL_NAMES)
    outcome_shares = head_to_head.with_outcome_shares(resolved, lookups.records)
    return outcome_shares.select(*HISTORICAL_NAMES, "match_count", *get_odds_columns())


def h2h_score_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested pair's match count and home score rate across both venues.

    Team aliases are not applied.
    """
    pairs = head_to_head.unordered_pairs(
        _read_fixtures(spark, data_dir), *HISTORICAL_NAMES
    )
    return head_to_head.host_score_rates(
        pairs, read_odds_lookups(spark, data_dir).records
    )


def weighted_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current team's recency-weighted form over its last five matches."""
    tables, aliases, teams = read_tables(
        spark, data_dir, "league_tables", "team_aliases", "teams"
    )
    current_teams = names.get_distinct_names(tables, "team_name").toDF("team_name")
    resolved = names.apply_aliases(current_teams, aliases, {"team_name": "name"})
    team_form = skew_safe_join(
        resolved, form_by_name(read_matches(spark, data_dir), teams), "name"
    )
    return team_form.select("team_name", "games", "form").fillna(0)


def table_form_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form factor from its current league rank and form string."""
    return form_factors(read_table(spark, data_dir, "league_tables"))


def form_adjusted_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each fixture's odds toward the team in better league form, then smooth them."""
    lookups = read_odds_lookups(spark, data_dir)
    factors = table_form_factor(spark, data_dir)
    scored = lookups.score_with_league_form(_read_fixtures(spark, data_dir), factors)
    return scored.select("fixture_id", "shift", *get_odds_columns())


def bounded_fixture_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid probabilities for each fixture, weighted by league form and clamped to bounds."""
    lookups = read_odds_lookups(spark, data_dir)
    factors = table_form_factor(spark, data_dir)
    scored = lookups.score_within_bounds(_read_fixtures(spark, data_dir), factors)
    return scored.select("fixture_id", *get_odds_columns())


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fixture's probability distribution over the 24 possible scorelines."""
    odds = bounded_fixture_odds(spark, data_dir)
    return odds.select("fixture_id", F.inline(scorelines(get_odds_columns())))


def historical_match_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time odds for each historical match, using only pre-match data."""
    predictions = backtest_odds(read_results(spark, data_dir))
    return predictions.select("match_id", *get_odds_columns(), "pick", "outcome")


def fitted_odds_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights that minimize the backtest Brier score and compare them with the current ones."""
    return compare_weights(backtest_odds(read_results(spark, data_dir)))


def odds_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the odds formula against the default odds baseline, per league and season."""
    predictions = backtest_odds(read_results(spark, data_dir, *LEAGUE_SEASON_KEY))
    return evaluation.backtest(predictions, LEAGUE_SEASON_KEY)


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the odds formula's predicted probabilities with observed outcome frequencies."""
    return evaluation.calibration(historical_match_odds(spark, data_dir))


def odds_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy and per-class precision, recall and F1 for the formula's predicted outcome."""
    predictions = historical_match_odds(spark, data_dir)
    return evaluation.classification_report(predictions, "outcome", "pick")
