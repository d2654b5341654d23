"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each ``<query>.sql`` file computes one query over views named after the input tables. A marker
``@name@`` stands for the file ``name.sql`` as a parenthesised subquery, so shared steps are written
once. Reports also read the views in ``BUILT_VIEWS``, which hold tables that the library has built.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_MARKER = re.compile(r"@([A-Za-z_][A-Za-z0-9_]*)@")

BUILT_VIEWS = {
    "revops_mart": "mart",
    "previous_revops_mart": "previous_mart",
    "staged_page_views": "page_views",
    "staged_accounts": "accounts",
    "staged_opportunities": "opportunities",
    "pipeline_history": "pipeline_snapshot_history",
}


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The self-contained SQL of ``name`` with every ``@fragment@`` expanded."""
    text = (_HERE / f"{name}.sql").read_text()

    def expand(m: re.Match) -> str:
        return "(\n" + reference_sql(m.group(1)) + "\n)"

    return _MARKER.sub(expand, text)


def reads_built_views(name: str) -> bool:
    """Whether the SQL of ``name`` needs more than the input tables."""
    return any(re.search(rf"\b{view}\b", reference_sql(name)) for view in BUILT_VIEWS)
