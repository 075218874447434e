"""Clean and merge tables that share a join key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pitchframe.functions.columns import quoted
from pitchframe.functions.missing import NOT_AVAILABLE, nullify_nan
from pitchframe.operators.relational import union_by_name

FLOATING_TYPES = ("double", "float")


def _nullify_missing(name: str, dtype: str) -> Column:
    column = F.col(quoted(name))
    if dtype == "string":
        return F.nullif(column, F.lit(""))
    return nullify_nan(column) if dtype in FLOATING_TYPES else column


def blanks_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null, leaving all other values unchanged."""
    return rows.select(
        [_nullify_missing(name, dtype).alias(name) for name, dtype in rows.dtypes]
    )


def format_missing_values(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast columns (all by default) to strings for export, filling missing values with ``N/A``."""
    return rows.withColumns(
        {
            name: F.coalesce(
                _nullify_missing(name, dtype).cast("string"), F.lit(NOT_AVAILABLE)
            )
            for name, dtype in rows.dtypes
            if columns is None or name in columns
        }
    )


def collision_renames(
    tables: Mapping[str, DataFrame], join_key: str, prefixes: Mapping[str, str]
) -> dict[str, dict[str, str]]:
    """Return each table's rename mapping for columns that collide with those of an earlier table.

    A table's prefix comes from ``prefixes`` and defaults to its name plus an underscore. Names are
    compared case-insensitively, as they are in Spark.
    """
    used_names, renames = set(), {}
    for table, df in tables.items():
        prefix = prefixes.get(table, f"{table}_")
        table_cols = {name.lower() for name in df.columns}
        renames[table] = {}
        for name in df.columns:
            if name != join_key and name.lower() in used_names:
                new_name = prefix + name
                while new_name.lower() in used_names | table_cols:
                    new_name = prefix + new_name
                renames[table][name] = new_name
                table_cols.add(new_name.lower())
        used_names |= table_cols
    return renames


def prefix_collisions(
    tables: Mapping[str, DataFrame], join_key: str, prefixes: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Apply :func:`collision_renames` so that the join key is the only shared column."""
    renames = collision_renames(tables, join_key, prefixes)
    return {
        table: df.withColumnsRenamed(renames[table]) for table, df in tables.items()
    }


def pivot_records(
    records: DataFrame, key: str, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Pivot to one row per key from at most one record (``header``, ``fields``) per ``table_name``.

    ``columns`` lists the table and field name of each output column. A name that is already in use
    (ignoring case) is prefixed with its table name.
    """
    record = F.struct("table_name", F.map_from_arrays("header", "fields"))
    merged_df = records.groupBy(key).agg(
        F.map_from_entries(F.collect_list(record)).alias("records")
    )
    used_names, output_cols = {key.lower(), ""}, []
    for table, field_name in columns:
        name = field_name
        while name.lower() in used_names:
            name = f"{table}_{name}"
        used_names.add(name.lower())
        output_cols.append(
            F.nullif(F.col("records")[table][field_name], F.lit("")).alias(name)
        )
    return merged_df.select(key, *output_cols)


def deduplicate_and_join(
    tables: Mapping[str, DataFrame],
    join_key: str,
    observation: Observation | None = None,
) -> DataFrame:
    """Deduplicate each table by join key and full outer join the results, dropping null keys.

    The greatest row in column order is kept, so the result is deterministic. Both steps run as a
    single aggregation, with one shuffle regardless of the number of tables. ``observation`` records
    how many rows each table contributed.
    """
    struct_cols = {table: f"_row_{i}" for i, table in enumerate(tables)}
    packed_df = union_by_name(
        df.filter(F.col(join_key).isNotNull()).select(
            join_key, F.struct("*").alias(struct_cols[table])
        )
        for table, df in tables.items()
    )
    merged_df = packed_df.groupBy(join_key).agg(
        *(F.max(name).alias(name) for name in struct_cols.values())
    )
    if observation is not None:
        counts = [F.count(name).alias(table) for table, name in struct_cols.items()]
        merged_df = merged_df.observe(observation, *counts)
    fields = [
        F.col(struct_cols[table])[name].alias(name)
        for table, df in tables.items()
        for name in df.columns
        if name != join_key
    ]
    return merged_df.select(join_key, *fields)
