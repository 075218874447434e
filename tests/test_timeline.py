"""Tests that sliced windows match a per-key Python reference regardless of slice boundaries."""

import random

import pytest
from pyspark.sql import functions as F

from pitchframe.operators.timeline import SLICE_ROWS_SETTING, Timeline
from tests.support import assert_same_rows, create_df, settings

SCHEMA = "key string, time long, id long, lane int, amount long"


def _generate_events():
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot"] * 6 + ["warm", "warm", None, f"rare {event_id % 9}"]),
            rng.choice([5] * 12 + list(range(25))),
            event_id,
            int(rng.random() < 0.08),
            rng.choice([None, 1, 2, 7]),
        )
        for event_id in range(300)
    ]


EVENTS = _generate_events()


def _get_preceding_events(event, *, earlier_only, same_lane=False):
    """Return events with the same key up to and including ``event``, oldest first.

    ``earlier_only`` requires a strictly earlier time; ``same_lane`` requires a matching lane.
    """
    key, time, event_id, lane, _ = event
    preceding = [
        other
        for other in EVENTS
        if other[0] == key
        and (other[1] < time if earlier_only else other[1:3] <= (time, event_id))
        and (other[3] == lane or not same_lane)
    ]
    return sorted(preceding, key=lambda other: other[1:3])


def _sum_amounts(events):
    return sum(event[4] or 0 for event in events)


@pytest.fixture(params=[1, 4, 37, 1_000_000])
def timeline(request, spark):
    with settings(spark, {SLICE_ROWS_SETTING: request.param}):
        return Timeline(create_df(spark, SCHEMA, EVENTS), ["key"], ["time", "id"])


@pytest.mark.parametrize("earlier_only", [False, True])
def test_running_totals(timeline, earlier_only):
    amounts = {"total": F.col("amount"), "rows": F.lit(1)}
    actual = timeline.running_totals(amounts, earlier_only=earlier_only)
    frames = {
        event[2]: _get_preceding_events(event, earlier_only=earlier_only)
        for event in EVENTS
    }
    expected = [
        (event_id, _sum_amounts(events), len(events))
        for event_id, events in frames.items()
    ]
    assert_same_rows(actual.select("id", *amounts), expected)


def test_rolling_frames_span_slices_even_in_sparse_partitions(timeline):
    rolling_sums = {
        name: F.sum(F.zeroifnull("amount")).over(
            timeline.window(*partition_cols).rowsBetween(-3, 0)
        )
        for name, partition_cols in (("overall", []), ("in_lane", ["lane"]))
    }
    actual = timeline.look_back(rolling_sums, depth=3, reads=["amount"], lanes=["lane"])
    expected = [
        (
            event[2],
            _sum_amounts(_get_preceding_events(event, earlier_only=False)[-4:]),
            _sum_amounts(
                _get_preceding_events(event, earlier_only=False, same_lane=True)[-4:]
            ),
        )
        for event in EVENTS
    ]
    assert_same_rows(actual.select("id", *rolling_sums), expected)


def test_earlier_only_frames_exclude_rows_with_same_timestamp(timeline):
    actual = timeline.look_back(
        {
            "recent": F.sum(F.zeroifnull("amount")).over(
                timeline.window("lane").rowsBetween(-2, 0)
            )
        },
        *timeline.as_of_earlier_time(["recent"], "lane"),
        depth=3,
        reads=["amount"],
        lanes=["lane"],
        earlier_only=True,
    )
    frames = {
        event[2]: _get_preceding_events(event, earlier_only=True, same_lane=True)[-3:]
        for event in EVENTS
    }
    expected = [
        (event_id, _sum_amounts(events) if events else None)
        for event_id, events in frames.items()
    ]
    assert_same_rows(actual.select("id", "recent"), expected)


def test_skewed_key_with_identical_timestamps_is_split_across_slices(spark):
    key = F.when(F.col("id") < 100_000, -1).otherwise(F.col("id"))
    df = spark.range(300_000).select(key.alias("key"), F.lit(0).alias("time"), "id")
    with settings(spark, {SLICE_ROWS_SETTING: 2_000}):
        timeline = Timeline(df, ["key"], ["time", "id"])
    window_exprs = {"place": F.row_number().over(timeline.window())}
    numbered_df = timeline.look_back(window_exprs, depth=1, reads=[])
    assert numbered_df.agg(F.count("*"), F.max("place") < 6_000).first() == (
        300_000,
        True,
    )
