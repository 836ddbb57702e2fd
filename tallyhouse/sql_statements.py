"""Reference implementations of the jobs, written as plain DuckDB SQL over the input tables.

Each package keeps these statements in its `sql` folder. They specify exactly what a job returns,
and the tests compare job output against them. A first-line directive such as
`-- uses: orders, ledger` declares dependencies on other statements, which are queried as tables.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    return sorted(_read_sql_files())


def load_statement(name: str) -> str:
    """Load the bundled statement `<name>.sql` with its dependencies inlined."""
    return inline_dependencies(_read_sql_files()[name])


def inline_dependencies(sql: str) -> str:
    """Make a statement self-contained by prepending its transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql_files()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    first_line = sql.partition("\n")[0]
    if not first_line.startswith(_USES_DIRECTIVE):
        return []
    names = [
        name.strip() for name in first_line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in names
            for dep in (*_resolve_dependencies(_read_sql_files()[name]), name)
        )
    )


@cache
def _read_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
