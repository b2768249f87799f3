"""Reference SQL kept beside the jobs it checks.

Each ``<job name>.sql`` file in the package states, in plain DuckDB SQL over
the input tables (one view per table, under the table's name), what that job
returns for the default run clock. Tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(PACKAGE.rglob("*.sql"))}
