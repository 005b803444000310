"""Reference SQL stating what some jobs return, written independently for DuckDB.

Each ``<job>.sql`` file reads the raw tables as views of the same names. The
clean battle table, the two-sides view and the typed catalog are shared steps
in ``clean_battles.sql``; a job file either starts with its final ``SELECT``
or with further common table expressions that follow the shared ones.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
SHARED = "clean_battles"


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != SHARED)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    shared = (HERE / f"{SHARED}.sql").read_text()
    body = (HERE / f"{name}.sql").read_text()
    joiner = "\n" if re.match(r"\s*select\b", body, re.IGNORECASE) else ",\n"
    return f"WITH\n{shared.rstrip()}{joiner}{body}"
