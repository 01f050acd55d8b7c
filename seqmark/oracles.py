"""SQL (DuckDB dialect) stating the result of jobs that plain SQL can state.

Each ``<job>.sql`` file beside ``seqmark/queries.py`` states the result of
the job of that name, reading the input tables as views named after them.
The tests run the job and the statement on the same tables and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def sql_statements(folder: str = _HERE) -> dict[str, str]:
    """{job name: SQL text} of the ``.sql`` files in ``folder``."""
    out = {}
    for name in sorted(os.listdir(folder)):
        if name.endswith(".sql"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out


def oracle_queries() -> dict[str, str]:
    return sql_statements()
