"""Per-contract reports against plain-Python statements of their rules."""

from collections import defaultdict
import json

import pytest

import naive
from seqmark import queries as Q
from test_pipeline_vs_naive import bag, spark_bag

DIRS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, naive.current_files(data_dir), naive.pipeline(data_dir)


def test_contract_size_profile(spark, case):
    data_dir, _, model = case
    prof = defaultdict(lambda: [0, 0, 0, set()])
    for cid, c in model.items():
        if c.get("nodes"):
            prof[cid][0] = len(c["nodes"])
        if c.get("rows"):
            prof[cid][1] = len(c["rows"])
    for r in naive.read(data_dir, "token_logits"):
        p = prof[r["contract_id"]]
        p[2] += 1
        p[3].add(r["window_idx"])
    want = [(cid, n, h, t, len(w)) for cid, (n, h, t, w) in prof.items() if n or h or t]
    assert spark_bag(Q.contract_size_profile(spark, data_dir),
                     ["contract_id", "n_nodes", "n_highlight_rows", "n_tokens", "n_windows"]) == \
        bag(want)


def test_dropped_row_counts(spark, case):
    data_dir, files, model = case
    want = []
    for cid, c in model.items():
        f = files[cid]
        if c.get("nodes") is not None:
            obj = json.loads(f["nodes"]["payload"])
            n_pairs = len(json.loads(obj["xpaths"]))
            want.append((cid, "node_filter", n_pairs, n_pairs - len(c["nodes"])))
        if c.get("rows") is not None:
            live = [s for s in c["slots"] if not s["deleted"] and s["xpaths"] is not None
                    and s["texts"] is not None]
            n_before = sum(len(s["xpaths"]) for s in live)
            want.append((cid, "highlight_filter", n_before, n_before - len(c["rows"])))
        if c.get("ordered") is not None and c["rows"]:
            ordered = c["ordered"]
            n_period = sum(1 for r in ordered if naive.period_removed(r))
            want.append((cid, "period_title", len(ordered), n_period))
            want.append((cid, "duplicate", len(ordered) - n_period,
                         len({(r["slot_idx"], r["member_idx"]) for r, _ in c["dropped"]})))
    assert spark_bag(Q.dropped_row_counts(spark, data_dir),
                     ["contract_id", "step", "n_before", "n_dropped"]) == bag(want)
