"""Reference DuckDB queries that define each job's expected output, stored in ``<job>.sql`` next to its code.

The queries are written for clarity rather than performance. They never run on Spark: the tests compare
job output against them on small datasets. ``shared_views.sql`` defines their common views.
"""

from __future__ import annotations

from importlib.resources import files

from cabpulse.plans import all_jobs


def with_shared_views(query: str) -> str:
    views_sql = (files(__package__) / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views_sql}SELECT * FROM (\n{query}\n)"


def all_statements() -> dict[str, str]:
    """Return a self-contained query for every job whose output can be expressed exactly in SQL."""
    sql_paths = {
        name: files(job.__module__) / f"{name}.sql" for name, job in all_jobs().items()
    }
    existing_paths = {name: path for name, path in sql_paths.items() if path.is_file()}
    return {
        name: with_shared_views(path.read_text(encoding="utf-8"))
        for name, path in existing_paths.items()
    }
