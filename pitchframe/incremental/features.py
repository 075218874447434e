"""Descriptive match features, updated incrementally from new and late-arriving results."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pitchframe.functions.dates import timestamp_literal
from pitchframe.functions.results import home_outcome
from pitchframe.operators.features import (
    AWAY_FORM_FEATURES,
    FEATURES,
    HOME_FORM_FEATURES,
    MEETING_FEATURES,
    PAIR,
    meeting_counts,
    result_features,
    rolling_form,
    with_pair,
)
from pitchframe.operators.matches import (
    GOAL_COLUMNS,
    MATCH_ORDER,
    TEAM_ID_COLUMNS,
    explode_appearances,
)
from pitchframe.operators.relational import (
    skew_safe_join,
    with_bloom_filter_flag,
    latest_per_key,
    union_by_name,
)
from pitchframe.operators.tactics import MATCH_RATINGS
from pitchframe.settings import FORM_WINDOW
from pitchframe.sources.keyed_table import KeyedTable
from pitchframe.sources.schemas import BIGINT, DOUBLE, TIMESTAMP_NTZ, INT, build_schema
from pitchframe.workspace import materialize, materialize_with_metrics, scratch_scope

RESULT_FEATURES = [name for name in FEATURES if name not in MATCH_RATINGS]
_MATCH_COLUMNS = [*MATCH_ORDER, *TEAM_ID_COLUMNS, *GOAL_COLUMNS]
_SCHEMA = build_schema(
    match_date=TIMESTAMP_NTZ,
    **dict.fromkeys(
        ["match_id", *TEAM_ID_COLUMNS, *GOAL_COLUMNS, *MEETING_FEATURES], BIGINT
    ),
    **dict.fromkeys([*HOME_FORM_FEATURES, *AWAY_FORM_FEATURES], DOUBLE),
)
# Groups of features that are updated together.
_FEATURE_GROUPS = {
    "host": HOME_FORM_FEATURES,
    "visitor": AWAY_FORM_FEATURES,
    "pair": MEETING_FEATURES,
}
_APPEARANCE_SCHEMA = build_schema(
    team_api_id=BIGINT,
    match_id=BIGINT,
    day=INT,
    is_home=BooleanType(),
    opponent_api_id=BIGINT,
)
_INDEX_KEY = ["team_api_id", "match_id"]
_LOAD_SCHEMA = build_schema(batch=INT, loaded_through=TIMESTAMP_NTZ)


class FeatureStore:
    """Incremental store of features derived only from match results, with a log of applied loads.

    An index of each team's match dates identifies the stored matches within a load's window frames.
    A load shuffles only those matches and the head-to-head history of its team pairs.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, window_size: int = FORM_WINDOW
    ) -> None:
        self._table = KeyedTable(spark, f"{base_dir}/features", _SCHEMA, ["match_id"])
        self._index = KeyedTable(
            spark, f"{base_dir}/appearances", _APPEARANCE_SCHEMA, _INDEX_KEY
        )
        self._loads = KeyedTable(spark, f"{base_dir}/loads", _LOAD_SCHEMA, ["batch"])
        self._window = window_size

    def loaded_through(self) -> datetime | None:
        """Return the high watermark: the maximum ``loaded_at`` across completed loads."""
        return self._loads.read().agg(F.max("loaded_through")).first()[0]

    @scratch_scope()
    def catch_up(self, matches_df: DataFrame, cutoffs: Sequence[datetime] = ()) -> None:
        """Apply the valid matches loaded at or after the current watermark.

        Runs one load per ``loaded_at`` cutoff, plus one for the remaining rows. Once the store is
        populated, all pending rows are checked against it in a single pass, so each load only
        needs to be deduplicated against earlier pending loads.
        """
        loaded_at = F.col("loaded_at")
        watermark = self.loaded_through()
        cutoff_filters = [
            *(loaded_at < timestamp_literal(cutoff) for cutoff in sorted(cutoffs)),
            F.lit(True),
        ]
        while cutoff_filters and not watermark:
            watermark = self.apply(matches_df.filter(cutoff_filters.pop(0)))
        if not cutoff_filters:
            return
        pending_df = matches_df.filter(
            loaded_at >= timestamp_literal(watermark)
        ).select(*_MATCH_COLUMNS, "loaded_at")
        unseen_df = materialize(self._unseen(materialize(pending_df)))
        for is_applied, is_before_cutoff in pairwise([F.lit(False), *cutoff_filters]):
            batch_df = unseen_df.filter(
                is_before_cutoff & (loaded_at >= timestamp_literal(watermark))
            )
            new_df = batch_df.join(
                unseen_df.filter(is_applied), "match_id", "left_anti"
            )
            watermark = self._add(new_df) or watermark

    def apply(self, batch_df: DataFrame) -> datetime | None:
        """Upsert a batch's new matches and any stored matches whose features they change.

        Returns the maximum ``loaded_at`` of the new matches, or None if there are none.
        """
        return self._add(self._unseen(batch_df.select(*_MATCH_COLUMNS, "loaded_at")))

    def read(self) -> DataFrame:
        """Return the ``target`` label and features for every stored match."""
        target = home_outcome().alias("target")
        return self._table.read().select("match_id", target, *RESULT_FEATURES)

    def _unseen(self, matches_df: DataFrame) -> DataFrame:
        return self._table.unseen(matches_df, before=self._table.next_batch())

    @scratch_scope()
    def _add(self, unseen_df: DataFrame) -> datetime | None:
        """Like :meth:`apply`, but assumes that none of the matches are already stored."""
        batch_id = self._table.next_batch()
        new_df, metrics = materialize_with_metrics(
            unseen_df, loaded_through=F.max("loaded_at").cast("string")
        )
        if metrics["loaded_through"] is None:
            return None
        self._index.upsert(
            explode_appearances(new_df).withColumn("day", _match_epoch_day()), batch_id
        )
        if batch_id == 0:
            self._table.upsert(result_features(new_df, self._window), batch_id)
        else:
            self._table.upsert(self._changes(new_df, batch_id), batch_id)
        watermark = datetime.fromisoformat(metrics["loaded_through"])
        entry = {
            "batch": F.lit(batch_id),
            "loaded_through": timestamp_literal(watermark),
        }
        self._loads.upsert(
            unseen_df.sparkSession.range(1, numPartitions=1).withColumns(entry),
            batch_id,
        )
        return watermark

    def _changes(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return feature rows for new matches and for stored matches whose features changed.

        Each update carries its full target row, so unaffected rows are never shuffled.
        """
        matches_df = union_by_name(
            [materialize(self._within_reach(new_df, batch_id)), new_df]
        )
        row = F.struct(*_SCHEMA.names).alias("row")
        is_home = F.col("is_home")
        form_updates_df = self._affected_sides(matches_df, new_df).select(
            row,
            F.when(is_home, _aliased_struct(HOME_FORM_FEATURES)).alias("host"),
            F.when(~is_home, _aliased_struct(AWAY_FORM_FEATURES)).alias("visitor"),
        )
        new_pairs_df = with_pair(new_df).select(PAIR).distinct()
        h2h_df = skew_safe_join(with_pair(matches_df), new_pairs_df, PAIR, "left_semi")
        counts_df = meeting_counts(h2h_df).select(
            *PAIR, F.struct(*MEETING_FEATURES).alias("pair")
        )
        h2h_updates_df = skew_safe_join(
            with_pair(matches_df), counts_df, PAIR, "inner"
        ).select(row, "pair")

        updates_by_match = union_by_name([form_updates_df, h2h_updates_df]).groupBy(
            "row.match_id"
        )
        merged_df = updates_by_match.agg(
            *(F.any_value(name, True).alias(name) for name in ["row", *_FEATURE_GROUPS])
        )
        updated_row = F.col("row")
        for group, feature_names in _FEATURE_GROUPS.items():
            for name in feature_names:
                current_value = F.when(F.col(group).isNull(), F.col("row")[name])
                updated_row = updated_row.withField(
                    name, current_value.otherwise(F.col(group)[name])
                )
        merged_df = merged_df.withColumn("revised", updated_row)
        return merged_df.filter(F.col("revised") != F.col("row")).select("revised.*")

    def _within_reach(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return stored matches that may share a window frame or team pair with a new match.

        Teams are hashed into a bounded table holding the date of their earliest new match. Hash
        collisions can only move that date earlier, causing false positives but no false negatives.
        """
        appearances_df = explode_appearances(new_df)
        min_day = F.min(_match_epoch_day()).alias("since")
        index_df = self._index.candidates(
            appearances_df.select("team_api_id"), before=batch_id, sifted=False
        )
        index_df = with_bloom_filter_flag(
            index_df, appearances_df, ["team_api_id"], "has_arrival", min_day
        )
        team_cols = dict(
            zip(TEAM_ID_COLUMNS, [F.col("team_api_id"), F.col("opponent_api_id")])
        )
        index_df = with_pair(index_df.filter("has_arrival").withColumns(team_cols))
        index_df = with_bloom_filter_flag(
            index_df, with_pair(new_df), PAIR, "meet_again"
        )
        is_older = (F.col("day") < F.col("since")).eqNullSafe(True)
        is_home = F.col("is_home")
        is_lookback_only = is_older & ~(is_home & F.col("meet_again"))
        # For matches needed only as window lookback, keep the latest few per team and venue.
        # All others get their own window partition, so they are retained in the same index scan.
        keyed_df = index_df.select(
            F.when(is_lookback_only, F.col("team_api_id"))
            .otherwise(F.col("match_id"))
            .alias("group"),
            F.when(is_lookback_only, is_home).alias("venue"),
            "day",
            "match_id",
        )
        recency_rank = F.rank().over(
            Window.partitionBy("group", "venue").orderBy(F.desc("day"))
        )
        ranked_df = keyed_df.withColumn("recency", recency_rank)
        candidates_df = ranked_df.filter(F.col("recency") <= max(self._window - 1, 1))
        match_ids_df = materialize(candidates_df.select("match_id").distinct())
        return self._table.rows_for(match_ids_df, before=batch_id)

    def _affected_sides(self, matches_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Recompute rolling form for each team's appearances from its earliest new match onward.

        Only the latest few older matches per venue are needed to fill the initial window frames.
        """
        teams_df = (
            explode_appearances(new_df)
            .groupBy("team_api_id")
            .agg(F.min("match_date").alias("since"))
        )
        appearances_df = skew_safe_join(
            explode_appearances(matches_df),
            materialize(teams_df),
            "team_api_id",
            "inner",
        )
        is_affected = F.col("match_date") >= F.col("since")
        lookback_df = latest_per_key(
            appearances_df.filter(~is_affected),
            ["team_api_id", "is_home"],
            MATCH_ORDER,
            self._window - 1,
        )
        input_df = materialize(
            union_by_name(
                [lookback_df.drop(*RESULT_FEATURES), appearances_df.filter(is_affected)]
            )
        )
        return rolling_form(input_df, self._window).filter(is_affected)


def _match_epoch_day() -> Column:
    return F.unix_date(F.col("match_date").cast("date"))


def _aliased_struct(source_by_alias: Mapping[str, str]) -> Column:
    return F.struct(
        *(F.col(source).alias(alias) for alias, source in source_by_alias.items())
    )
