"""Plain-SQL statements of what the jobs compute, for DuckDB over the raw source tables.

They state each result independently of the Spark code, so the tests can compare the two.
A statement is the shared macros, the shared table chain and one final ``SELECT``.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from leadlens.config import DEFAULT_AS_OF

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / name).read_text(encoding="utf-8")


def timestamp_literal(moment: datetime) -> str:
    return f"TIMESTAMP '{moment.strftime('%Y-%m-%d %H:%M:%S')}'"


def macros() -> str:
    return _read("macros.sql")


def with_lead_tables(final_select: str, as_of: datetime = DEFAULT_AS_OF) -> str:
    """Macros, the lead table chain as CTEs, then ``final_select`` over any of them."""
    chain = _read("lead_tables.sql").replace("{as_of}", timestamp_literal(as_of))
    body = "\n".join(line for line in chain.splitlines() if not line.startswith("--"))
    return f"{macros()}\n{body}\n{final_select}"


def with_macros(statement: str) -> str:
    return f"{macros()}\n{statement}"
