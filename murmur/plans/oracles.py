"""DuckDB statements that state what some jobs return, for checking them.

Each ``<job name>.sql`` file in this folder is a DuckDB query over the tables registered
as views under their own names (``posts``, ``trend_snapshots``, ...), with the jobs'
default parameters written in. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every ``.sql`` file beside the jobs."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
