"""Reference SQL for the predefined queries, which the tests run on DuckDB to get expected results.

A query's SQL is in ``sql/<name>.sql`` next to its module. A ``{{part}}`` placeholder includes the file
``sources/sql/parts/<part>.sql``, so fragments shared by several statements are defined only once.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_FRAGMENTS_DIR = Path(__file__).parent / "sources" / "sql" / "parts"


def load_reference_sql(query: Callable) -> str | None:
    """Return the DuckDB SQL for ``query``, or None for approximations and models that have no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_sql_includes(path) if path.exists() else None


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_sql_includes(_SQL_FRAGMENTS_DIR / f"{match[1]}.sql"),
        sql,
    )
