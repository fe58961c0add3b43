"""Reference SQL statements in DuckDB's dialect, used to verify job results independently.

Each statement is stored in the ``sql`` folder of its job's package. A file named ``_name.sql`` defines either a
partial result or a fragment that other statements include as ``${name}``. ``$(name)`` expands to a job's full
statement as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    """Return the names of the jobs that have a reference statement."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/[!_]*.sql"))


def load_statement(name: str) -> str:
    """Load and expand a job's statement, ready to run against views named after the source tables."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace ``$(name)`` placeholders with job subqueries and ``${name}`` placeholders with shared fragments."""
    sql = re.sub(r"\$\((\w+)\)", lambda match: f"({load_statement(match[1])})", sql)
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_statement(f"_{match[1]}"), sql
    ).strip()
