"""Single-node reference SQL (DuckDB) that defines each job's expected result.

Each query is stored as ``<job>.sql`` next to the job's module and uses ``plans/feed_views.sql``.
Jobs never run these queries: they serve as documentation, and tests compare job output with them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_FEED_VIEWS_PATH = Path(__file__).parent / "plans" / "feed_views.sql"


def with_feed_views(query: str) -> str:
    """Prepend the feed view definitions so the query depends only on the input tables."""
    return f"{_FEED_VIEWS_PATH.read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def sql_of(job: Callable) -> str | None:
    """Return the job's reference SQL query, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_feed_views(path.read_text("utf-8")) if path.exists() else None
