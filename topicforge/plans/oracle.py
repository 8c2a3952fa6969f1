"""Reference SQL for the jobs whose result plain SQL can state exactly.

Each ``<job>.sql`` file beside the job modules computes, over views named
like the input tables, what the job of the same name returns. The tests
run them with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    folder = resources.files("topicforge.plans")
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
