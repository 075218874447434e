"""Synthetic test documents, reference implementations and shared assertions."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "rank",
        "total",
        "lane",
        "count",
        "place",
        "copy",
        "words",
        "lines",
    ),
    *(
        "windows",
        "document",
        "address",
        "node",
        "size",
        "label",
        "features",
        "draw",
        "a.b",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to ``text``."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [words[index], new_word]]
        )
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id``, ``text`` and optional ``lang`` and ``source``."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and huge texts, and duplicate rows and IDs."""
    return [
        (1, generate_text(1, 80), "en", "a"),
        (1, generate_text(1, 80), "en", "a"),
        (2, generate_text(2, 80), "en", None),
        (2, generate_text(3, 80), None, "a"),
        (None, generate_text(4, 80), "en", "a"),
        (None, generate_text(5, 80), "en", "b"),
        (3, None, "en", "a"),
        (4, "", None, "b"),
        (5, " \n\t\r\n", "en", "a"),
        (6, generate_text(6, 200_000), "en", "a"),
        (-7, "x" * 30_000, "en", "b"),
        (8, "Ünï\u00a0cödé \0 😀\x0bΣ\u2003 ▁ <|endoftext|>", None, "b"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)}
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    values = {row[name] for row in result.collect() for name in INTERNAL_COLUMN_NAMES}
    assert values == {"mine"}


def assert_no_python_udfs(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InArrow|InPandas", plan)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
