"""Tests for preference pair formatting. All chat turns here are synthetic."""

import random

from pitchframe.llm.preferences import ChatTemplate, format_preferences, collect_turns
from tests.llm import corpora
from tests.support import create_df

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIRS_SCHEMA = f"pair_id long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"


def normalize_turns(turns):
    return [
        tuple(field or "" for field in turn or (None, None)) for turn in turns or []
    ]


def reference_render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_formats_prompt_completions_and_masks_with_custom_template(spark):
    prompt_turns = [("system", "Be brief."), ("user", "Score?")]
    pair = (
        1,
        [*prompt_turns, ("assistant", "2:1")],
        [*prompt_turns, ("assistant", "No"), ("user", "Why?")],
    )
    template = ChatTemplate("[", "] ", "$", "|")
    row = format_preferences(create_df(spark, PAIRS_SCHEMA, [pair]), template).first()
    assert (row.n_shared_turns, row.prompt) == (
        2,
        "[system] Be brief.$|[user] Score?$|",
    )
    assert (row.chosen_completion, row.chosen_mask) == ("[assistant] 2:1$|", [(12, 16)])
    assert row.rejected_completion == "[assistant] No$|[user] Why?$|"
    assert (row.rejected_mask, row.usable) == ([(12, 15)], True)


def test_random_and_edge_case_pairs_match_reference(spark):
    rng = random.Random(0)
    texts = ["yes", "😀 é", "", None, "<|im_end|>\n"]
    turns = [(role, text) for role in ("user", "assistant", None) for text in texts] + [
        None
    ]
    pairs = [
        (0, None, None),
        (1, [], [("assistant", "long " * 200_000)]),
        (None, turns, turns),
    ]
    for pair_id in range(2, 300):
        shared, *suffixes = (rng.choices(turns, k=rng.randrange(4)) for _ in range(3))
        pairs.append((pair_id, shared + suffixes[0], shared + suffixes[1]))
    rows = format_preferences(create_df(spark, PAIRS_SCHEMA, pairs * 2)).collect()
    assert len(rows) == 2 * len(pairs)
    for row in rows:
        conversations = {
            "chosen": normalize_turns(row.chosen),
            "rejected": normalize_turns(row.rejected),
        }
        shared = [
            *(chosen == rejected for chosen, rejected in zip(*conversations.values())),
            False,
        ].index(False)
        assert (row.n_shared_turns, row.prompt) == (
            shared,
            reference_render(conversations["chosen"][:shared]),
        )
        for name, conversation in conversations.items():
            completion = row[f"{name}_completion"]
            assert row.prompt + completion == reference_render(conversation)
            expected_targets = [
                f"{text}<|im_end|>"
                for role, text in conversation[shared:]
                if role == "assistant"
            ]
            assert [
                completion[start:end] for start, end in row[f"{name}_mask"]
            ] == expected_targets
        assert row.usable == bool(row.chosen_mask and row.rejected_mask)


def test_collect_turns_sorts_and_deduplicates(spark):
    rows = [(1, 2, "b", "y"), (1, 2, "a", "z"), (1, 0, "c", "x"), (1, 0, "c", "x")]
    rows += [(1, None, None, None), (None, 0, "user", "lost")]
    turns = create_df(spark, "conv_id long, turn long, role string, text string", rows)
    conversations = collect_turns(
        corpora.with_conflicting_columns(turns, "turns")
    ).collect()
    assert conversations == [(1, [(None, None), ("c", "x"), ("a", "z"), ("b", "y")])]


def test_handles_conflicting_columns_and_empty_input(spark):
    pairs = corpora.with_conflicting_columns(
        create_df(spark, PAIRS_SCHEMA, [(1, [], [])]), "prompt", "usable"
    )
    result = format_preferences(pairs)
    assert result.select("prompt", "usable").collect() == [("", False)]
    corpora.assert_conflicting_columns_preserved(result)
    corpora.assert_no_python_udfs(result)
    assert format_preferences(create_df(spark, PAIRS_SCHEMA, [])).count() == 0
