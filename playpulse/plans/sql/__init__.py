"""Independent SQL statements of what the jobs compute, for DuckDB.

Each ``NAME.sql`` states one job's result over the raw tables registered as
views under their own names.  Files that start with ``-- uses: staging``
are prefixed with the staging definitions of ``staging.sql``.  The tests run
them in DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "staging")
