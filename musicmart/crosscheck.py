"""DuckDB reference queries over the packed feed tables, used to cross-check job results.

Each query is stored in a ``sql`` directory next to the code it validates. It can reference another query by using
``{name}`` in place of a table name.
"""

import re
from functools import cache
from pathlib import Path

_SQL_REFERENCE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def has_duckdb_sql(name: str) -> bool:
    return name in _load_sql_statements()


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained query, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            ctes[cte_name] = _SQL_REFERENCE_PATTERN.sub(
                lambda m: add_cte(m[1]), _load_sql_statements()[cte_name]
            )
        return cte_name

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
