"""Reference DuckDB SQL for testing the named queries. It is not written to scale.

`sql/<query>.sql` computes a query's expected result from the input tables. It may reference the
views in `sql/shared/`, which are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load_sql_statements() -> dict[str, str]:
    """Load a self-contained statement for each query that has an exact SQL equivalent."""
    views = {
        path.stem: path.read_text().strip()
        for path in (_SQL_DIR / "shared").glob("*.sql")
    }
    paths = sorted(_SQL_DIR.glob("*.sql"))
    return {
        path.stem: _prepend_view_ctes(path.read_text().strip(), views) for path in paths
    }


def _prepend_view_ctes(statement: str, views: dict[str, str]) -> str:
    dependencies = dict.fromkeys(_resolve_view_dependencies(statement, views))
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{views[name]}\n)" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def _resolve_view_dependencies(sql: str, views: dict[str, str]) -> list[str]:
    """Return the views that `sql` transitively depends on, each after its own dependencies."""
    names = [
        name for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql) if name in views
    ]
    return [
        view
        for name in names
        for view in (*_resolve_view_dependencies(views[name], views), name)
    ]
