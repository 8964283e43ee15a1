"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the job code (batch jobs here, stream jobs in
``linktime/streaming``) computes the job's result over
the input tables registered as views under their own names; the test suite
compares the Spark jobs against it.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for d in _FOLDERS for p in sorted(d.glob("*.sql"))}


def sql_for(name: str) -> str:
    return all_sql()[name]
