"""Reference SQL statements that define the expected query results, in DuckDB's dialect.

Each statement is in the ``sql`` folder next to the code it describes. The statements favor clarity
over performance and share no logic with the Spark plans, which are tested against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_statement_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by statement name."""
    return {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively inlining each ``${other}`` reference."""
    sql = find_statement_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{load_statement(match[1])}", sql)
