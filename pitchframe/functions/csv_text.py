"""Parse CSV content stored in a string column.

``from_csv`` parses a single record with a fixed schema. Landed files are whole documents, each with
its own header, so they are split into records and fields with regular expressions instead.
Possessive quantifiers keep matching linear and avoid recursion on large files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.columns import ColumnOrName, as_column, matches_fully
from pitchframe.functions.dates import DAY_PATTERN, TIME_PATTERN, parse_day

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_csv_records(content: ColumnOrName) -> Column:
    """Split a CSV document into records, header first, skipping empty lines."""
    return F.regexp_extract_all(
        F.regexp_replace(content, _BYTE_ORDER_MARK, ""), F.lit(_RECORD), 0
    )


def csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into unquoted fields, preserving whitespace."""
    record = as_column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(matches_fully(field, _QUOTED), unescaped).otherwise(field)


def parse_bigint(text: ColumnOrName) -> Column:
    """Parse 1 to 18 digits with an optional minus sign as a bigint, or return null."""
    return F.when(matches_fully(text, r"-?\d{1,18}"), as_column(text).try_cast("long"))


def check_castable_types(text: Column) -> dict[str, Column]:
    """Map each non-string type, narrowest first, to whether the text can be cast to it."""
    has_valid_date = parse_day(F.left(text, F.lit(len("yyyy-MM-dd")))).isNotNull()
    return {
        "bigint": parse_bigint(text).isNotNull(),
        "double": matches_fully(text, r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"),
        "date": parse_day(text).isNotNull(),
        "timestamp": matches_fully(text, f"{DAY_PATTERN}(?: {TIME_PATTERN})?")
        & has_valid_date,
        "boolean": text.isin("true", "false"),
    }
