"""The Spark jobs against the plain-Python statement of the rules, on the
small tables (including the one with nulls and repeated rows)."""

from collections import Counter

import pytest

import naive
from seqmark import queries as Q

DIRS = ["sf001", "odd"]


def rounded(v):
    return round(v, 9) if isinstance(v, float) else v


def bag(rows):
    return Counter(tuple(rounded(v) for v in r) for r in rows)


def spark_bag(df, cols):
    return bag([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


@pytest.fixture(scope="module", params=DIRS)
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, naive.pipeline(data_dir)


def test_ordered_highlights(spark, case):
    data_dir, model = case
    cols = ["slot_idx", "member_idx", "hl_order", "top_line", "size"]
    want = bag([(cid, *[r[k] for k in cols]) for cid, c in model.items() if c.get("ordered")
                for r in c["ordered"]])
    got = spark_bag(Q.ordered_highlights(spark, data_dir), ["contract_id", *cols])
    assert got == want


def test_node_split(spark, case):
    data_dir, model = case
    want = bag([(cid, i, x, t) for cid, c in model.items() if c.get("split") is not None
                for i, (x, t) in enumerate(c["split"])])
    got = spark_bag(Q.node_split(spark, data_dir), ["contract_id", "node_order", "xpath", "text"])
    assert got == want
