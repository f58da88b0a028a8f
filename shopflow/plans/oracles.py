"""DuckDB reference SQL for the batch reports, used by the test-suite as independent checks.

Each ``<name>.sql`` beside this module states what the query of that name returns,
over views named like the landed tables.  A first line ``-- uses: <cte>`` pulls in
the shared CTEs of ``<cte>.sql``.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def sql_names() -> list[str]:
    """Names of the queries that have reference SQL (shared CTE files excluded)."""
    out = []
    for f in sorted(os.listdir(_HERE)):
        if f.endswith(".sql"):
            with open(os.path.join(_HERE, f), encoding="utf-8") as fh:
                first = fh.readline()
            if first.startswith("-- uses:") or first.startswith("-- query"):
                out.append(f[:-4])
    return out


def load_sql(name: str) -> str:
    """The runnable SQL of query ``name`` with its shared CTEs in front."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses:"):
        parts = [p.strip() for p in first[len("-- uses:"):].split(",")]
        ctes = []
        for p in parts:
            with open(os.path.join(_HERE, f"{p}.sql"), encoding="utf-8") as fh:
                body = "\n".join(line for line in fh.read().splitlines() if not line.startswith("--"))
            ctes.append(body.strip())
        return "WITH " + ",\n".join(ctes) + "\n" + rest
    return rest if first.startswith("-- query") else text
