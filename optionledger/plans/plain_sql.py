"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

The tests compare each job with its reference query. In the SQL files, `{{name}}` expands to the
query in `name.sql`, in parentheses. Queries shared by several jobs are in `shared_sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def load_plain_sql(job: Callable) -> str | None:
    """Load the job's query on the input tables from `<job>.sql` beside its module, or None."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return expand_named_queries(path.read_text("utf-8")) if path.exists() else None


def expand_named_queries(sql: str) -> str:
    """Recursively replace each `{{name}}` placeholder with the subquery in `name.sql`."""

    def load_subquery(match: re.Match) -> str:
        path = next(_PLANS_DIR.rglob(f"{match[1]}.sql"))
        return "(\n" + expand_named_queries(path.read_text("utf-8")) + ")"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, sql)
