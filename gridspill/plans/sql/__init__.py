"""DuckDB SQL reference implementations of the jobs with default settings. Tests compare job output against them.

The statements favour readability over speed and share no code with the jobs. A statement declares its dependencies on
other statements with a ``-- uses:`` line. Raw feeds are views under their own names, and result timestamps are in UTC.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def list_statements() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies, ready to run against the raw feeds."""
    return with_dependencies(_read_sql(name))


def with_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as common table expressions."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_read_sql(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
        for name in line.removeprefix(_USES_PREFIX).split()
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_sql(name)), name)
    ]


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
