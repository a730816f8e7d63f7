"""Reference SQL of the queries, one ``.sql`` file per query in ``plans/sql``.

Each file states, in plain SQL over the input tables registered as views
under their own names, what the query of the same name returns. The test
suite runs them on DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL text for query ``name``, or None when it has none."""
    path = resources.files("arremate.plans").joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("arremate.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
