"""DuckDB SQL reference implementations that compute exact query results from archive tables.

The statements are deliberately naive (plain window functions, all-pairs comparisons) and share no
code with the Spark jobs, so they provide an independent check. A statement declares dependencies on
other statements, or on helpers such as ``current_notices``, in its first line: ``-- uses: a, b``.
"""

from __future__ import annotations

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"

# Shared regular expressions, substituted for {{name}} placeholders in the SQL.
_PATTERNS = {
    "number": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "iso_time": (
        r"^(\d{4}-\d\d-\d\d($|[ T]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?))(Z|[+-]\d\d(:?\d\d)?)?$"
    ),
    "word": r"[\p{L}\p{N}]+",
}


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    for placeholder, pattern in _PATTERNS.items():
        ctes = ctes.replace("{{" + placeholder + "}}", f"'{pattern}'")
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    sql_by_name: dict[str, str] = {}
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            sql_by_name |= _load_sql_with_dependencies(dependency.strip())
    return sql_by_name | {name: sql}
