"""Read and write CSV with headers, preserving whitespace, quotes, backslashes and line breaks."""

import uuid
from collections import defaultdict
from collections.abc import Mapping
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from pitchframe.functions.missing import nullify_missing_text
from pitchframe.operators.relational import union_by_name
from pitchframe.sources.folders import literal_path

# Quotes are escaped by doubling; no other character is special inside a quoted field.
_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
# A nullValue that matches no field, so only unquoted empty fields are null and "" stays a string.
_UNMATCHABLE_SENTINEL = uuid.uuid4().hex
# Multiline CSV files cannot be split across tasks, so cap the file size.
_ROWS_PER_FILE = 500_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer in overwrite mode that preserves whitespace."""
    return (
        df.write.format("csv")
        .mode("overwrite")
        .options(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .option("lineSep", "\n")
    )


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | None = None,
    *,
    missing: str = "",
) -> DataFrame:
    """Recursively read CSV files with headers into one DataFrame.

    If ``schema`` is given, each header is validated against it. Otherwise the schema is inferred,
    which requires an extra pass over the files. Fields equal to ``missing`` are read as null.
    Malformed records fail the read to prevent silent data loss.
    """
    path_list = [paths] if isinstance(paths, str) else paths
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=missing,
        enforceSchema=False,
        recursiveFileLookup=True,
    )
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv([literal_path(path) for path in path_list], mode="FAILFAST")


def write_csv(
    df: DataFrame, folder: str, *, files: int | None = None, compression: str = "none"
) -> DataFrame:
    """Overwrite a CSV table and return a DataFrame that reads back exactly the rows written.

    ``files`` sets the number of shards. Single-file output is intended for human-readable reports.
    """
    if files:
        csv_writer(df.repartition(files)).save(folder, compression=compression)
    else:
        csv_writer(df).save(
            folder, compression=compression, maxRecordsPerFile=_ROWS_PER_FILE
        )
    return read_csv(df.sparkSession, folder, df.schema, missing=_UNMATCHABLE_SENTINEL)


def find_csv_tables(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Recursively list the CSV files under ``root``, grouped by table name.

    The table name is the file stem, or the parent folder's stem for ``part-`` files.
    """
    listing = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    paths_by_table = defaultdict(list)
    for path in sorted(map(unquote, listing.inputFiles())):
        file = PurePosixPath(path)
        paths_by_table[
            (file.parent if file.name.startswith("part-") else file).stem
        ].append(path)
    return dict(paths_by_table)


def read_csv_tables(
    spark: SparkSession,
    files: Mapping[str, list[str]],
    schemas: Mapping[str, StructType],
) -> dict[str, DataFrame]:
    """Read each table found by :func:`find_csv_tables`, allowing headers to differ between files.

    Tables in ``schemas`` use their declared types, with undeclared columns read as strings. Other
    tables use schema inference. A value that cannot be cast to its column's type fails the read.
    """

    def read_group(name: str, group: list[str]) -> DataFrame:
        if name in schemas:
            return _read_with_schema(spark, group, schemas[name])
        return read_csv(spark, group)

    return {
        name: union_by_name(
            read_group(name, group) for group in _group_by_header(spark, paths)
        )
        for name, paths in files.items()
    }


def _group_by_header(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Group files by header line, assuming a folder's ``part-`` files share the first one's header."""
    exports = defaultdict(list)
    for path in paths:
        file = PurePosixPath(path)
        exports[file.parent if file.name.startswith("part-") else file].append(path)
    if len(exports) == 1:
        return [paths]
    files_by_first_path = {PurePosixPath(files[0]): files for files in exports.values()}
    lines = spark.read.text(
        [literal_path(files[0]) for files in files_by_first_path.values()]
    )
    header_hashes = (
        lines.where((F.col("_metadata.file_block_start") == 0) & (F.col("value") != ""))
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("place"),
        )
        .groupBy("file_path")
        .agg(F.md5(F.min_by("value", "place")))
    )
    groups = defaultdict(list)
    for first_path, header_hash in sorted(header_hashes.collect()):
        groups[header_hash] += files_by_first_path[PurePosixPath(unquote(first_path))]
    return list(groups.values()) or [paths]


def _read_with_schema(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    columns = spark.read.options(**_CSV_OPTIONS).csv(literal_path(paths[0])).columns
    string_schema = StructType(
        [StructField(column, StringType()) for column in columns]
    )
    raw_df = read_csv(spark, paths, string_schema)
    fields_to_cast = (
        field
        for field in schema
        if field.name in columns and field.dataType != StringType()
    )
    return raw_df.withColumns(
        {field.name: _parse_column(field) for field in fields_to_cast}
    )


def _parse_column(field: StructField) -> Column:
    """Cast a string column to its declared type. Integers may end in ``.0``, as written by pandas."""
    text = nullify_missing_text(field.name)
    parsed = text.try_cast(field.dataType)
    if isinstance(field.dataType, IntegralType):
        parsed = F.coalesce(
            parsed, F.regexp_replace(text, r"\.0+\z", "").try_cast(field.dataType)
        )
    message = (
        f"{field.name} must be {field.dataType.simpleString()}, but a CSV file has: "
    )
    cast_error = F.when(text.isNotNull(), F.raise_error(F.concat(F.lit(message), text)))
    return F.coalesce(parsed, cast_error)
