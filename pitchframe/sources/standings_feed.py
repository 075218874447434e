"""Parsing of raw standings API responses, stored as one row per request with its JSON body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pitchframe.operators.relational import (
    with_pushdown_barrier,
    first_per_key,
    latest_per_key,
)
from pitchframe.sources.schemas import INT, STRING, build_schema

_HTTP_OK = 200
# These schemas cover only the response fields that are used.
ENTRIES_SCHEMA = ArrayType(
    build_schema(
        rank=INT,
        team=build_schema(name=STRING),
        points=INT,
        goalsDiff=INT,
        form=STRING,
        all=build_schema(played=INT, win=INT, draw=INT, lose=INT),
        update=STRING,
    )
)
RESPONSE_SCHEMA = build_schema(
    response=ArrayType(
        build_schema(league=build_schema(standings=ArrayType(ENTRIES_SCHEMA)))
    )
)
# Maps each league table column to its field path within an entry.
ENTRY_FIELDS = {
    "rank": "rank",
    "team_name": "team.name",
    "points": "points",
    "played": "all.played",
    "win": "all.win",
    "draw": "all.draw",
    "lose": "all.lose",
    "goals_diff": "goalsDiff",
    "form": "form",
    "last_update": "update",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def _parse_body() -> Column:
    """Parse the body inside an envelope, as Spark otherwise stops after the first JSON value."""
    wrapped_body = F.concat(F.lit('{"values":['), "body", F.lit("]}"))
    return F.from_json(
        wrapped_body,
        build_schema(values=ArrayType(RESPONSE_SCHEMA), unparsed=STRING),
        _STRICT_JSON_OPTIONS,
    )


def parse_responses(pulls_df: DataFrame) -> DataFrame:
    """Parse each pull into standings ``entries`` or a ``failure`` (refused, malformed or empty).

    Successful pulls have a null ``failure``, and their ``body`` is set to null. Only the first
    standings group of the first ``response`` element is read.
    """
    is_http_ok = F.col("status_code") == _HTTP_OK
    parsed_df = with_pushdown_barrier(
        pulls_df, "_parsed", F.when(is_http_ok, _parse_body())
    )
    values = F.col("_parsed.values")
    is_well_formed = F.col("_parsed.unparsed").isNull() & F.array_size(
        values
    ).eqNullSafe(1)
    entries = F.get(F.get(F.get(values, 0)["response"], 0)["league"]["standings"], 0)
    failure_reason = (
        F.when(~is_http_ok, "refused")
        .when(~is_well_formed, "malformed")
        .when(F.zeroifnull(F.array_size(entries)) == 0, "empty")
    )
    classified_df = parsed_df.withColumn("failure", failure_reason)
    return classified_df.withColumns(
        {
            "body": F.when(~is_successful_pull(), F.col("body")),
            "entries": F.when(is_successful_pull(), entries),
        }
    ).drop("_parsed")


def is_successful_pull() -> Column:
    """Return a predicate matching rows from :func:`parse_responses` that contain standings."""
    return F.col("failure").isNull()


def get_successful_pulls(responses_df: DataFrame) -> DataFrame:
    """Return successful pulls without their body, deduplicated by ``pull_id``."""
    return (
        responses_df.filter(is_successful_pull())
        .drop("body", "failure")
        .dropDuplicates(["pull_id"])
    )


def get_failed_pulls(responses_df: DataFrame) -> DataFrame:
    """Return failed pulls with their status, body and ``failure``, deduplicated by ``pull_id``."""
    return (
        responses_df.filter(~is_successful_pull())
        .drop("entries")
        .dropDuplicates(["pull_id"])
    )


def get_latest_successful_pulls(responses_df: DataFrame, league_col: str) -> DataFrame:
    """Return the most recently fetched successful pull for each value of ``league_col``."""
    successful_df = responses_df.filter(is_successful_pull()).drop("body", "failure")
    return latest_per_key(successful_df, [league_col], ["fetched_at", "pull_id"])


def explode_entries(pulls_df: DataFrame) -> DataFrame:
    """Explode ``entries`` into flat rows numbered by ``entry_no``, keeping the pull's columns."""
    passthrough_cols = pulls_df.drop("entries").columns
    return pulls_df.select(
        *passthrough_cols, F.posexplode("entries").alias("place", "entry")
    ).select(
        *passthrough_cols,
        (F.col("place") + 1).alias("entry_no"),
        *(
            F.col(f"entry.{field_path}").alias(name)
            for name, field_path in ENTRY_FIELDS.items()
        ),
    )


def explode_unique_team_entries(pulls_df: DataFrame) -> DataFrame:
    """Like :func:`explode_entries`, but keep only the first entry per pull and non-null team name."""
    entries_df = explode_entries(pulls_df).filter(F.col("team_name").isNotNull())
    return first_per_key(entries_df, ["pull_id", "team_name"], ["entry_no"])
