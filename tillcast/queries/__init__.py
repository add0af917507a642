"""Predefined queries over a folder of warehouse tables, using the default periods and settings.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that also write files accept an
`output` folder, which defaults to a new folder under `spark.checkpoint.dir`.

Where a query can be expressed in plain SQL, `sql/NAME.sql` provides an independent DuckDB reference
implementation that the query is tested against.
"""

from importlib.resources import files


def with_shared_views(select_sql: str) -> str:
    """Prepend the view definitions in `sql/shared_views.sql` so that `select_sql` runs on the base tables."""
    return f"{_read('shared_views')}SELECT * FROM (\n{select_sql})"


def get_query_sql(query_name: str) -> str:
    """Return the DuckDB reference SQL that produces the same rows as the named query."""
    return with_shared_views(_read(query_name))


def _read(name: str) -> str:
    return files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
