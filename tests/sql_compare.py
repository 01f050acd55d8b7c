"""Run a SQL statement of a job's result with DuckDB over a folder's tables and
compare its rows with a Spark job's, as multisets."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["node_exports", "highlight_exports", "contract_pages", "page_urls", "tagged_contracts",
          "box_deletions", "token_logits", "tag_labels"]


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def as_bag(rows) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in rows)


def spark_bag(df, cols) -> Counter:
    return as_bag([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])
