"""Normalize and tokenize team names for fuzzy matching across sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.columns import ColumnOrName, as_column

# Stop words too common to distinguish clubs, in removal order.
GENERIC_WORDS = ("afc", "fc", "united", "city", "albion")
# Name prefixes that the provider includes and the match database omits.
CLUB_PREFIXES = ("AFC ", "FC ", "& Hove")

_WORD = r"[^&\p{IsWhite_Space}\x1c-\x1f]+"


def name_tokens(name: ColumnOrName) -> Column:
    """Split a name on whitespace and ``&`` into distinct lowercase tokens.

    Stop words are removed as substrings, so ``Velocity FC`` yields the single token ``velo``.
    """
    normalized = F.lower(name)
    for word in GENERIC_WORDS:
        normalized = F.replace(normalized, F.lit(word))
    return F.array_distinct(F.regexp_extract_all(normalized, F.lit(_WORD), 0))


def strip_club_prefix(name: ColumnOrName) -> Column:
    """Check each club prefix in order and remove all occurrences if the name starts with it."""
    name = as_column(name)
    for prefix in CLUB_PREFIXES:
        name = F.replace(name, F.when(name.startswith(prefix), prefix).otherwise(""))
    return name


def name_trigrams(name: ColumnOrName) -> Column:
    """Return the distinct code point trigrams of the lowercased name; empty if it is too short."""
    # The lookahead allows overlapping matches; \P{Cs} prevents starting inside a surrogate pair.
    return F.array_distinct(
        F.regexp_extract_all(F.lower(name), F.lit(r"(?s)(?=(\P{Cs}..))"), 1)
    )
