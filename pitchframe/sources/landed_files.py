"""Parsing of landed partner files, stored as one row per file (``path``, ``content``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.csv_text import (
    csv_fields,
    split_csv_records,
    check_castable_types,
    parse_bigint,
)
from pitchframe.functions.dates import parse_day
from pitchframe.functions.missing import nullify_missing_text
from pitchframe.operators.relational import (
    with_pushdown_barrier,
    latest_per_key,
    repartition_by_keys,
)
from pitchframe.sources.schemas import BIGINT, DATE, SCHEMAS, STRING

VALUATION_FILE = "player_valuations.csv"
VALUATION_COLUMNS = SCHEMAS["player_valuations"].names
# Sort columns that order records from earliest to latest arrival.
ARRIVAL_ORDER = ["landed_at", "file_id", "record_no"]
_RECORDS_PER_CHUNK = 1000
_PARSERS = {BIGINT: parse_bigint, DATE: parse_day, STRING: F.col}


def parse_csv_records(files_df: DataFrame) -> DataFrame:
    """Parse ``content`` into one row per CSV record, with its ``fields`` and the file's ``header``.

    The header is record 0. An empty file yields one row with null ``record_no``, ``fields`` and
    ``header``. Files are chunked first so that a large file's fields are parsed in parallel.
    """
    split_df = files_df.withColumn("_records", split_csv_records("content")).drop(
        "content"
    )
    last_index = F.greatest(F.array_size("_records") - 1, F.lit(0))
    offsets = F.sequence(F.lit(0), last_index, F.lit(_RECORDS_PER_CHUNK))
    slices = F.transform(
        offsets, lambda offset: F.slice("_records", offset + 1, _RECORDS_PER_CHUNK)
    )
    with_header_df = split_df.withColumn("header", csv_fields(F.get("_records", 0)))
    chunks_df = with_header_df.select(
        "*", F.posexplode(slices).alias("_chunk_no", "_chunk")
    ).drop("_records")
    records_df = repartition_by_keys(chunks_df, "file_id", "_chunk_no").select(
        "*", F.posexplode_outer("_chunk")
    )
    numbered_df = records_df.withColumn(
        "record_no", F.col("_chunk_no") * _RECORDS_PER_CHUNK + F.col("pos")
    )
    parsed_df = with_pushdown_barrier(numbered_df, "fields", csv_fields("col"))
    return parsed_df.drop("_chunk_no", "_chunk", "pos", "col")


def _filter_csv_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(F.col("path").endswith(".csv"))


def _matches_header_length() -> Column:
    return (F.col("record_no") > 0) & (F.array_size("fields") == F.array_size("header"))


def _get_field(column_name: str) -> Column:
    return F.get("fields", (F.array_position("header", column_name) - 1).cast("int"))


def profile_file_keys(files_df: DataFrame, key: str, key_count_col: str) -> DataFrame:
    """Return each CSV file's column, record and distinct key counts, and whether it has the key."""
    records_df = parse_csv_records(_filter_csv_files(files_df))
    by_file = records_df.groupBy(
        "file_id",
        "path",
        F.zeroifnull(F.array_size("header")).alias("column_count"),
        F.coalesce(F.array_contains("header", key), F.lit(False)).alias("has_key"),
    )
    distinct_key_count = F.count_distinct(
        F.when(_matches_header_length(), parse_bigint(_get_field(key)))
    )
    profile_df = by_file.agg(
        F.count_if(F.col("record_no") > 0).alias("record_count"),
        distinct_key_count.alias("keys"),
    )
    return profile_df.select(
        "file_id",
        "path",
        "column_count",
        "record_count",
        "has_key",
        F.when(F.col("has_key"), F.col("keys")).alias(key_count_col),
    )


def parse_keyed_records(files_df: DataFrame, key: str) -> DataFrame:
    """Parse all CSV files into records with a ``table_name``, ``key`` and validation ``status``.

    The table name comes from the file name. Data records are ``ok``, ``bad_shape`` or ``bad_key``.
    Each file also yields one file-level row: ``header``, or ``skipped`` if it lacks the key column.
    """
    is_data_record = F.coalesce(F.col("record_no") > 0, F.lit(False))
    has_key = F.coalesce(F.array_contains("header", key), F.lit(False))
    status = (
        F.when(~has_key, "skipped")
        .when(~is_data_record, "header")
        .when(~_matches_header_length(), "bad_shape")
        .when(F.col(key).isNull(), "bad_key")
        .otherwise("ok")
    )
    table_name = F.regexp_extract("path", r"([^/]*)\.csv\z", 1)
    records_df = parse_csv_records(_filter_csv_files(files_df)).filter(
        has_key | ~is_data_record
    )
    keyed_df = records_df.withColumns(
        {"table_name": table_name, key: parse_bigint(_get_field(key))}
    )
    return keyed_df.withColumn("status", status)


def get_latest_records(records_df: DataFrame, key: str) -> DataFrame:
    """Return the latest valid record per table and key from :func:`parse_keyed_records`."""
    return latest_per_key(
        records_df.filter(_is_ok()), ["table_name", key], ARRIVAL_ORDER
    )


def unpivot_fields(records_df: DataFrame, key: str) -> DataFrame:
    """Unpivot non-key fields into ``column_name`` and ``value``. Empty strings become null."""
    exploded_fields = F.inline(F.arrays_zip("header", "fields")).alias(
        "column_name", "text"
    )
    fields_df = records_df.select(key, "table_name", "file_id", exploded_fields).filter(
        F.col("column_name") != key
    )
    value = F.nullif("text", F.lit("")).alias("value")
    return fields_df.select(key, "table_name", "column_name", value, "file_id")


def infer_schemas(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest data type and count missing values for each column of each CSV file."""
    is_header = F.col("record_no") == 0
    records_df = parse_csv_records(_filter_csv_files(files_df)).filter(
        is_header | _matches_header_length()
    )
    fields_df = records_df.select(
        "file_id",
        "record_no",
        F.posexplode(F.arrays_zip("header", "fields")).alias("at", "cell"),
    )
    fields_df = fields_df.withColumn(
        "value", F.when(~is_header, nullify_missing_text("cell.fields"))
    )
    value = F.col("value")
    candidate_types = [
        F.when(F.bool_and(F.when(value.isNotNull(), is_castable)), type_name)
        for type_name, is_castable in check_castable_types(value).items()
    ]
    by_column = fields_df.groupBy(
        "file_id",
        (F.col("at") + 1).alias("column_no"),
        F.col("cell.header").alias("column_name"),
    )
    return by_column.agg(
        F.coalesce(*candidate_types, F.lit("string")).alias("data_type"),
        F.count_if(~is_header & value.isNull()).alias("missing_count"),
    )


def parse_valuation_records(files_df: DataFrame) -> DataFrame:
    """Parse valuation files into records with a ``status`` and, for valid records, typed values.

    Columns are matched by exact header name. The status is ``bad_shape`` for a wrong field count,
    ``bad_value`` for a field that fails to parse, and ``no_key`` for a missing player ID or date.
    """
    valuation_files_df = files_df.filter(
        F.substring_index("path", "/", -1) == VALUATION_FILE
    )
    records_df = parse_csv_records(valuation_files_df).filter(F.col("record_no") > 0)
    raw_cols = {name: f"_{name}_text" for name in VALUATION_COLUMNS}
    raw_df = records_df.withColumns(
        {
            raw_col: nullify_missing_text(_get_field(name))
            for name, raw_col in raw_cols.items()
        }
    )
    typed_df = raw_df.withColumns(
        {
            field.name: _PARSERS[field.dataType](raw_cols[field.name])
            for field in SCHEMAS["player_valuations"]
        }
    )
    parse_failures = [
        F.col(raw_col).isNotNull() & F.col(name).isNull()
        for name, raw_col in raw_cols.items()
    ]
    status = (
        F.when(~_matches_header_length(), "bad_shape")
        .when(F.greatest(*parse_failures), "bad_value")
        .when(F.col("player_id").isNull() | F.col("date").isNull(), "no_key")
        .otherwise("ok")
    )
    return with_pushdown_barrier(typed_df, "status", status).select(
        *ARRIVAL_ORDER,
        "path",
        "status",
        *(F.when(_is_ok(), F.col(name)).alias(name) for name in VALUATION_COLUMNS),
        F.when(~_is_ok(), F.col("fields")).alias("fields"),
    )


def _is_ok() -> Column:
    return F.col("status") == "ok"


def get_accepted_records(records_df: DataFrame) -> DataFrame:
    """Return the valid records from :func:`parse_valuation_records` with their lineage columns."""
    return records_df.filter(_is_ok()).select(*VALUATION_COLUMNS, *ARRIVAL_ORDER)


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the invalid records with the details needed to report them to the sender."""
    return records_df.filter(~_is_ok()).select(
        "file_id", "path", "record_no", "status", "fields"
    )
