"""Plain SQL equivalents of selected plans, written in DuckDB's dialect over the input tables."""

from importlib.resources import files

# CTEs shared between queries. Each must be listed before the CTEs it depends on.
_SHARED_CTES = ("connector_deliveries", "feed_writes", "feed_events")


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_query(name: str) -> str:
    """Load ``<name>.sql`` and prepend the shared CTEs it references."""
    query = _read_sql_file(name)
    for cte_name in _SHARED_CTES:
        if f" {cte_name}" in query:
            query = f"WITH {cte_name} AS (\n{_read_sql_file(cte_name)})\nSELECT * FROM (\n{query})\n"
    return query
