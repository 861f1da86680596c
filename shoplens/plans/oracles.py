"""DuckDB SQL that states what a job returns, for checking the Spark jobs.

Each ``<query>.sql`` file beside this module is written for DuckDB over the input tables
registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
