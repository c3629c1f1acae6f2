"""DuckDB reference queries that independently compute the exact reports, for validating results on a sample.

Each query lives in the ``sql`` directory next to its report's code. The queries reference the input tables
by name and share the CTEs in ``sources/sql/readings.sql``.
"""

from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")


def _find_sql_files() -> dict:
    sql_dirs = (files("tillbeat") / package / "sql" for package in _PACKAGES)
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of the reports that have a reference query."""
    return sorted(_find_sql_files())


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a statement to make it self-contained."""
    shared_ctes = (files("tillbeat") / "sources" / "sql" / "readings.sql").read_text()
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def load_duckdb_statement(report_name: str) -> str:
    """Load a report's reference query as a self-contained DuckDB statement."""
    return with_shared_ctes(_find_sql_files()[report_name].read_text())
