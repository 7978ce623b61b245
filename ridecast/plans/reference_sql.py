"""Reference SQL for named jobs, one ``.sql`` file per job in the ``sql`` folder.

Each file states, in DuckDB's dialect over the same tables registered as views
under their names, what the job of the same name returns.  The test suite runs
both and compares them; the library itself never executes this SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> dict[str, str]:
    """Job name to reference SQL, for every job that has a ``.sql`` file."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(SQL_DIR.glob("*.sql"))}
