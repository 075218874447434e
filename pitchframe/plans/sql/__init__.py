"""Reference implementations of the jobs in DuckDB SQL, written for clarity rather than scale.

Tests compare each job with the SQL file of the same name. A file can reference other files, here
or in ``shared``, as tables by listing them in a ``-- uses:`` line, and can use the
``instant(column)`` macro to parse date strings as timestamps.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    "([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?"
    "(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?"
)
_PARSE_TIMESTAMP_SQL = rf"""(CASE WHEN regexp_full_match(\1, '{_TIMESTAMP_PATTERN}') AND NOT starts_with(\1, '0000') THEN
    TRY_CAST(regexp_replace(\1, '(Z|[+-]..:..)$', '') AS TIMESTAMP)
    - to_minutes(CASE WHEN regexp_matches(\1, '[+-]..:..$')
        THEN 60 * TRY_CAST(\1[-6:-4] AS INT) + TRY_CAST(\1[-6] || \1[-2:] AS INT) ELSE 0 END)
END)"""


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


def build_query(job: str) -> str:
    """Build a self-contained query over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _load_query_steps(job).items()
    )
    return re.sub(
        r"\binstant\(([\w.]+)\)",
        _PARSE_TIMESTAMP_SQL,
        f"WITH {ctes}\nSELECT * FROM {job}",
    )


def _load_query_steps(name: str) -> dict[str, str]:
    sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    steps = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            steps |= _load_query_steps(dependency)
    return steps | {name: sql}
