"""Reference SQL of queries that read raw tables only, for DuckDB.

Each ``<name>.sql`` file beside this module states, over views named like the
raw tables, what one query returns.  The tests compare both.
"""

from __future__ import annotations

from pathlib import Path


def reference_queries() -> dict[str, str]:
    """Every query with a reference statement, by name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(Path(__file__).parent.glob("*.sql"))}
