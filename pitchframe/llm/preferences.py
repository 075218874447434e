"""Format preference pairs as a shared prompt and two masked completions, using only Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.frames import let

_TURNS_TYPE = "array<struct<role: string, text: string>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns contribute to the loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        """Return the role header that precedes the turn's text."""
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        """Return the part the model must generate: the text and the end-of-turn marker."""
        return F.concat(turn["text"], F.lit(self.end_of_turn))

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""
        sep = F.lit(self.between_turns)
        rendered = F.transform(
            turns, lambda turn: F.concat(self.header(turn), self.body(turn), sep)
        )
        return F.array_join(rendered, "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the spans of the rendered turns to train on, as half-open code point ranges."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self.header(turn))
            end = start + F.length(self.body(turn))
            span = F.struct(start.alias("start"), end.alias("end"))
            spans = F.when(
                turn["role"] == self.trained_role, F.array_append(acc["spans"], span)
            )
            length = end + len(self.between_turns)
            return F.struct(
                length.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
            )

        initial = F.struct(
            F.lit(0).alias("length"), F.array().cast(_SPANS_TYPE).alias("spans")
        )
        return F.aggregate(turns, initial, add_turn, lambda acc: acc["spans"])


def collect_turns(turns: DataFrame) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``conv_id`` and ``turns``.

    Turns are sorted by number (nulls first), then role and text. Duplicate rows and rows with a
    null ``conv_id`` are dropped. Each conversation becomes one training row and must fit in it.
    """
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return (
        turns.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(
            F.transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(
                "turns"
            )
        )
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render ``chosen`` and ``rejected``, two arrays of turns with ``role`` and ``text``.

    Adds or replaces ``n_shared_turns`` (the length of the longest common prefix), ``prompt`` (the
    shared turns), and for each side ``*_completion`` (its remaining turns) and ``*_mask`` (the
    completion's :meth:`ChatTemplate.loss_spans`). Prompt plus completion is the full conversation.
    ``usable`` is true if both sides have a loss span, so it is false for identical sides.
    Null sides, roles and texts are treated as empty. Each input row produces one output row.
    """
    sides = {name: _fill_null_turns(F.col(name)) for name in ("chosen", "rejected")}
    turns_match = F.zip_with(
        *sides.values(), lambda left, right: left.eqNullSafe(right)
    )
    first_mismatch = F.array_position(F.array_append(turns_match, False), False)
    n_shared = F.col("n_shared_turns")
    rendered = {"prompt": template.render(F.slice(sides["chosen"], 1, n_shared))}
    for name, turns in sides.items():
        suffix = let(
            turns, lambda all_turns: F.slice(all_turns, n_shared + 1, F.size(all_turns))
        )
        rendered[f"{name}_completion"] = template.render(suffix)
        rendered[f"{name}_mask"] = template.loss_spans(suffix)
    return (
        pairs.withColumn("n_shared_turns", (first_mismatch - 1).cast("int"))
        .withColumns(rendered)
        .withColumn(
            "usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
        )
    )


def _fill_null_turns(turns: Column) -> Column:
    def fill_nulls(turn: Column) -> Column:
        fields = (
            F.coalesce(turn[field], F.lit("")).alias(field)
            for field in ("role", "text")
        )
        return F.struct(*fields)

    return F.coalesce(F.transform(turns, fill_nulls), F.array().cast(_TURNS_TYPE))
