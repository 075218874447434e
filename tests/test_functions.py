"""Tests for column expressions, using worked examples."""

import csv
import io
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchframe.functions import (
    csv_text,
    dates,
    histories,
    names,
    probabilities,
    scorelines,
)
from pitchframe.functions.results import (
    likeliest_outcome,
    outcome_label,
    recency_weighted_form,
)
from pitchframe.settings import OddsFormula
from tests import support


def evaluate(spark, function, inputs, data_type="string"):
    """Apply a column function to each input and return the results as a list."""
    df = support.create_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return df.select(function(F.col("x"))).toArrow().column(0).to_pylist()


def assert_cases(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def values(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_parse_instant_uses_utc_in_any_session_time_zone(spark, zone):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-03-14T02:30:00.25Z": datetime(2021, 3, 14, 2, 30, 0, 250_000),
        "2000-01-01T00:00:00.000+02:00": datetime(1999, 12, 31, 22),
        "2000-01-01T00:00:00-00:30": datetime(2000, 1, 1, 0, 30),
    }
    invalid_inputs = [
        None,
        "",
        "TBD",
        "2023-02-29",
        "0000-01-01",
        "2024",
        "2024-1-5",
        "today",
    ]
    invalid_inputs += [
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "2024-01-05 ",
        "2024-01-05\n",
    ]
    with support.settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_cases(
            spark, dates.parse_instant, valid_cases | dict.fromkeys(invalid_inputs)
        )


def test_age_years_rounds_half_to_even(spark):
    def compute_age(birth_date):
        return dates.age_years(
            dates.parse_instant(birth_date),
            dates.timestamp_literal(datetime(2025, 4, 1)),
        )

    half_year_cases = {
        "2022-10-01 21:00:00": 2,
        "2021-10-01 15:00:00": 3,
        "2021-09-30 15:00:00": 4,
    }
    assert_cases(
        spark,
        compute_age,
        {
            "2000-06-01": 25,
            "2000-12-01": 24,
            "2022-09-30 21:00:00": 2,
            **half_year_cases,
        },
    )


def test_staleness_floors_days_for_past_and_future_timestamps(spark):
    def compute_staleness(text):
        updated_at = dates.parse_instant(text)
        now = dates.timestamp_literal(datetime(2025, 4, 1))
        return F.array(*dates.days_and_hours_between(updated_at, now))

    cases = {
        "2025-03-29 21:00:01": [2, 2],
        "2025-04-01": [0, 0],
        "2025-04-01 00:00:01": [-1, 23],
    }
    assert_cases(spark, compute_staleness, cases)


def test_name_tokens_remove_stop_words_even_as_substrings(spark):
    cases = {
        "Rivermouth\tRIVERMOUTH  Old Boys": ["rivermouth", "old", "boys"],
        "Mill&Forge && 1904": ["mill", "forge", "1904"],
        "Leafcutters Reunited": ["leutters", "re"],
        "Cifcty Albionians": ["ians"],
        "Fcityc Dockers": ["ityc", "dockers"],
        "Velocity FC": ["velo"],
        "FC United": [],
        "ŽARN\u00a0žarn St.": ["žarn", "st."],
        None: None,
    }
    assert_cases(spark, names.name_tokens, cases)


def test_club_prefixes_are_stripped_in_order_only_if_name_starts_with_them(spark):
    cases = {
        "AFC FC Moor": "Moor",
        "FC A FC B": "A B",
        "FC AFC B": "AB",
        "Moor FC ": "Moor FC ",
    }
    assert_cases(spark, names.strip_club_prefix, cases)


def test_trigrams_count_code_points(spark):
    cases = {
        "Abab": ["aba", "bab"],
        "ab": [],
        "🦊🦊a\n": ["🦊🦊a", "🦊a\n"],
        "aaaa": ["aaa"],
    }
    assert_cases(spark, names.name_trigrams, cases)


def test_largest_fee_is_null_if_any_entry_is_invalid(spark):
    null_cases = dict.fromkeys(["5, N/A", "1,2", "", "NaN", None])
    assert_cases(
        spark,
        histories.largest_in_history,
        {"1.8E8, 0.0": 1.8e8, "9, 10": 10.0, **null_cases},
    )


def test_fees_are_formatted_as_whole_euros_without_scientific_notation(spark):
    cases = {
        1.8e8: "180000000",
        999.99: "999",
        -0.5: "-1",
        1e20: "1" + "0" * 20,
        None: None,
    }
    assert_cases(spark, histories.whole_euros, cases, "double")


def test_weighted_form(spark):
    def compute_form(*points):
        return recency_weighted_form([F.lit(value).cast("int") for value in points])

    actual = values(
        spark,
        compute_form(3, 1, 0, 3, 3),
        compute_form(3, None),
        compute_form(None, None),
    )
    assert actual == pytest.approx((0.708029, 1, 0), abs=1e-6)


def test_outcome_labels_and_probability_tie_breaking(spark):
    assert_cases(spark, outcome_label, {"draw": 0, "loss": 1, "win": 2, None: None})
    predictions = (
        likeliest_outcome(*map(F.lit, odds))
        for odds in [(4, 4, 2), (2, 4, 4), (1, 2, 7)]
    )
    assert values(spark, *predictions) == ("win", "draw", "loss")


@pytest.mark.parametrize(
    ("form", "expected"), [(0.0, (0.1575, 0.06)), (1.0, (0.8075, 0.71))]
)
def test_raw_probabilities_without_history(spark, form, expected):
    probability_fns = (probabilities.raw_home_chance, probabilities.raw_away_chance)
    actual = values(spark, *(fn(F.lit(None), F.lit(form)) for fn in probability_fns))
    assert actual == pytest.approx(expected)


def test_smoothing_with_and_without_form_shift(spark):
    unshifted = probabilities.smoothed_odds(F.lit(0.6), F.lit(0.2))
    shift = probabilities.form_shift(F.lit(0.8), F.lit(0.3))
    shifted = probabilities.smoothed_odds(0.6 + shift, 0.2 - shift)
    assert values(spark, *unshifted) == pytest.approx((0.555, 0.215, 0.23))
    assert values(spark, *shifted) == pytest.approx((0.59, 0.215, 0.195))


def test_negative_draw_probability_is_preserved_unless_clipped(spark):
    odds = probabilities.smoothed_odds(F.lit(0.8075), F.lit(0.71))
    draw, *clipped = values(spark, odds.draw, *probabilities.clip_negative_draw(odds))
    assert draw < 0 and clipped[1] == 0 and sum(clipped) == pytest.approx(1)


def test_form_factor_and_bounded_odds(spark):
    rows = [
        (1, "WWWDW"),
        (2, "WDWDW"),
        (4, "WWDLW"),
        (30, "L"),
        (1, "WWX"),
        (1, ""),
        (None, "W"),
    ]
    factors = [
        probabilities.form_factor(F.lit(rank), F.lit(form)) for rank, form in rows
    ]
    assert values(spark, *factors) == pytest.approx(
        (0.925, 0.85, 0.75, -0.25, 0.5, 0.5, 0.5)
    )
    odds = probabilities.with_bounded_draw(
        probabilities.bounded_home_chance(F.lit(0.45), factors[0]),
        probabilities.bounded_away_chance(F.lit(0.30), factors[1]),
    )
    assert values(spark, *odds) == pytest.approx((0.455625, 0.266875, 0.2775))


def test_odds_formula_defaults_must_sum_to_one():
    with pytest.raises(ValueError, match="sum to 1"):
        OddsFormula(default_draw=0.5)


def test_scoreline_weights():
    wins = scorelines.win_weights()
    draws = scorelines.draw_weights()
    assert (len(wins), len(draws)) == (10, 4)
    assert math.fsum(wins.values()) == pytest.approx(1) == math.fsum(draws.values())
    actual = (wins[1, 0], wins[2, 1], wins[4, 3], draws[1])
    assert actual == pytest.approx((0.5, 0.170672, 0.000518, 0.382925), abs=1e-6)
    assert scorelines.expected_goals() == (1.681405, 0.275689, 1.066807)


_CSV_FIELDS = st.text(alphabet='ab ,"\r\n\\é🦊', max_size=5)
_CSV_DOCUMENTS = st.lists(st.lists(_CSV_FIELDS, min_size=1, max_size=4), max_size=4)


def _parse_csv(content):
    return F.transform(csv_text.split_csv_records(content), csv_text.csv_fields)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(_CSV_DOCUMENTS, min_size=10, max_size=10),
    st.sampled_from(["\n", "\r\n", "\n\r\n"]),
)
def test_csv_parser_round_trips_csv_writer_output(spark, documents, line_end):
    def serialize_record(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    contents = [
        "\ufeff" + line_end.join(map(serialize_record, records))
        for records in documents
    ]
    assert evaluate(spark, _parse_csv, contents) == documents


def test_csv_parser_handles_very_long_fields_and_records(spark):
    content = '"' + 'x""\n' * 200_000 + '"\n' + "," * 50_000
    first, second = evaluate(spark, _parse_csv, [content])[0]
    assert first == ['x"\n' * 200_000] and second == [""] * 50_001
