"""Plain SQL kept beside the operators, as independent statements of their results.

Each ``<name>.sql`` file next to an operator module states in plain SQL (the
DuckDB dialect, over views named like the tables) what the query of that name
returns with its default parameters.  Files whose name starts with ``_`` hold
shared common table expressions; ``@name`` in a statement stands for the
fragment ``_name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_ROOT = Path(__file__).resolve().parent

_INCLUDE = re.compile(r"@([a-z_]+)")


def _fragments() -> dict[str, str]:
    out = {}
    for path in PACKAGE_ROOT.rglob("_*.sql"):
        lines = [ln for ln in path.read_text().splitlines() if not ln.startswith("--")]
        out[path.stem[1:]] = "\n".join(lines).strip()
    return out


def expand(sql: str, fragments: dict[str, str] | None = None) -> str:
    """Replace every ``@name`` with its fragment, recursively."""
    fragments = _fragments() if fragments is None else fragments
    for _ in range(10):
        new = _INCLUDE.sub(lambda m: fragments[m.group(1)], sql)
        if new == sql:
            return new
        sql = new
    raise ValueError("fragments include each other in a cycle")


def oracle_sql() -> dict[str, str]:
    """Every SQL statement in the package, keyed by the query it describes."""
    fragments = _fragments()
    out = {}
    for path in sorted(PACKAGE_ROOT.rglob("*.sql")):
        if not path.stem.startswith("_"):
            out[path.stem] = expand(path.read_text(), fragments)
    return out
