"""Jobs derived from nodes and highlight rows, against plain-Python
statements of their rules over the model in ``naive`` (small tables,
including the one with nulls and repeated rows)."""

from collections import Counter, defaultdict
import json

import pytest

import naive
from seqmark import queries as Q
from test_pipeline_vs_naive import bag, spark_bag

DIRS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, naive.pipeline(data_dir)


def nodes_of(model):
    return {cid: c["nodes"] for cid, c in model.items() if c.get("nodes") is not None}


def rows_of(model):
    return {cid: c["rows"] for cid, c in model.items() if c.get("rows")}


def test_text_normalize_ascii_and_search(spark, case):
    data_dir, model = case
    norm = [(cid, i, t.replace("\n", " ")) for cid, ns in nodes_of(model).items()
            for i, (_, t) in enumerate(ns)]
    assert spark_bag(Q.text_newline_normalize(spark, data_dir),
                     ["contract_id", "node_order", "text"]) == bag(norm)
    ascii_rows = [(cid, i, "".join(ch for ch in t if ord(ch) < 128),
                   sum(1 for ch in t if ord(ch) >= 128)) for cid, i, t in norm]
    assert spark_bag(Q.ascii_strip_text(spark, data_dir),
                     ["contract_id", "node_order", "text", "n_removed"]) == bag(ascii_rows)
    found = [(cid, i, x, t.find("agreement")) for cid, ns in nodes_of(model).items()
             for i, (x, t) in enumerate(ns) if "agreement" in t]
    assert spark_bag(Q.text_search(spark, data_dir),
                     ["contract_id", "node_order", "xpath", "first_pos"]) == bag(found)


def test_node_lists_and_repack(spark, case):
    data_dir, model = case
    lists = [(cid, tuple(t.replace("\n", " ") for _, t in ns), tuple(x for x, _ in ns), len(ns))
             for cid, ns in nodes_of(model).items() if ns]
    got_lists = [(r.contract_id, tuple(r.texts), tuple(r.xpaths), r.n_nodes)
                 for r in Q.contract_node_lists(spark, data_dir).collect()]
    assert bag(got_lists) == bag(lists)
    got = Q.export_repack(spark, data_dir).collect()
    repacked = [(r.contract_id, tuple(json.loads(r.xpaths_json)), tuple(json.loads(r.texts_json)),
                 r.n_nodes) for r in got]
    want = [(cid, tuple(x for x, _ in ns), tuple(t for _, t in ns), len(ns))
            for cid, ns in nodes_of(model).items() if ns]
    assert bag(repacked) == bag(want)


def test_xpath_counts_top_and_unhighlighted(spark, case):
    data_dir, model = case
    counts = defaultdict(lambda: [0, 0])
    for cid, ns in nodes_of(model).items():
        for x, _ in ns:
            counts[(cid, x)][0] += 1
    for cid, rows in rows_of(model).items():
        for r in rows:
            counts[(cid, r["xpath"])][1] += 1
    want = [(cid, x, n, h) for (cid, x), (n, h) in counts.items()]
    assert spark_bag(Q.xpath_counts(spark, data_dir),
                     ["contract_id", "xpath", "n_nodes", "n_highlights"]) == bag(want)

    top = []
    for cid, rows in rows_of(model).items():
        c = Counter(r["xpath"] for r in rows)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        top += [(cid, k + 1, x, n) for k, (x, n) in enumerate(ranked[:3])]
    assert spark_bag(Q.top_highlight_xpaths(spark, data_dir),
                     ["contract_id", "rank", "xpath", "n"]) == bag(top)

    hl = {(cid, r["xpath"]) for cid, rows in rows_of(model).items() for r in rows}
    un = [(cid, i, x) for cid, ns in nodes_of(model).items() for i, (x, _) in enumerate(ns)
          if (cid, x) not in hl]
    assert spark_bag(Q.unhighlighted_nodes(spark, data_dir),
                     ["contract_id", "node_order", "xpath"]) == bag(un)


def test_first_record_per_segment(spark, case):
    data_dir, model = case
    want = {}
    for cid, rows in rows_of(model).items():
        for r in rows:
            k = (cid, r["slot_idx"])
            if k not in want or r["member_idx"] < want[k]["member_idx"]:
                want[k] = r
    cols = ["member_idx", "xpath", "label", "top", "left", "width", "height"]
    assert spark_bag(Q.first_record_per_segment(spark, data_dir),
                     ["contract_id", "slot_idx", *cols]) == \
        bag([(cid, s, *[r[c] for c in cols]) for (cid, s), r in want.items()])


def test_joins_of_nodes_and_ordered_highlights(spark, case):
    data_dir, model = case
    first, contain, one_use, outside, spans = [], [], [], [], []
    for cid, ns in nodes_of(model).items():
        hls = model[cid].get("ordered") or []
        used_keys = set()
        for i, (x, t) in enumerate(ns):
            same_x = [h for h in hls if h["xpath"] == x]
            eq = [h for h in same_x if h["text"] == t]
            best = min(eq, key=lambda h: h["hl_order"]) if eq else None
            first.append((cid, i, best and best["hl_order"], best and best["slot_idx"],
                          best and best["label"]))
            cont = [h for h in same_x if h["text"] in t]
            cb = min(cont, key=lambda h: h["hl_order"]) if cont else None
            contain.append((cid, i, cb and cb["hl_order"], cb and cb["slot_idx"],
                            cb and cb["label"]))
            key = (x, t)
            if best is not None and key not in used_keys:
                one_use.append((cid, i, best["hl_order"]))
                used_keys.add(key)
            else:
                one_use.append((cid, i, None))
            if same_x:
                outside += [(cid, i, h["hl_order"], False) for h in same_x]
            else:
                outside.append((cid, i, None, True))
        for r in model[cid].get("rows") or []:
            for i, (x, t) in enumerate(ns):
                if x == r["xpath"]:
                    p = t.find(r["text"])
                    spans.append((cid, r["slot_idx"], r["member_idx"], i,
                                  p if p >= 0 else None,
                                  p + len(r["text"]) if p >= 0 else None))
    cols = ["contract_id", "node_order", "hl_order", "slot_idx", "label"]
    assert spark_bag(Q.first_match_join(spark, data_dir), cols) == bag(first)
    assert spark_bag(Q.containment_match_join(spark, data_dir), cols) == bag(contain)
    assert spark_bag(Q.one_use_match(spark, data_dir),
                     ["contract_id", "node_order", "hl_order"]) == bag(one_use)
    assert spark_bag(Q.outside_flag_join(spark, data_dir),
                     ["contract_id", "node_order", "hl_order", "is_outside"]) == bag(outside)
    assert spark_bag(Q.highlight_span_offsets(spark, data_dir),
                     ["contract_id", "slot_idx", "member_idx", "node_order", "span_start",
                      "span_end"]) == bag(spans)

    keep, repair = [], []
    by_contract = defaultdict(list)
    for cid, i, h, _, _ in first:
        by_contract[cid].append((i, h))
    for cid, seq in by_contract.items():
        last = -1
        prev = None
        for k, (i, h) in enumerate(sorted(seq)):
            if h is not None and (h == 0 or h == last + 1):
                keep.append((cid, i, h))
                last = h
            if h is None:
                cur = None
            elif k > 0 and prev is not None and h < prev:
                cur = prev + 1
            else:
                cur = h
            repair.append((cid, i, cur))
            prev = cur
    assert spark_bag(Q.order_keep_chain(spark, data_dir),
                     ["contract_id", "node_order", "hl_order"]) == bag(keep)
    assert spark_bag(Q.order_repair(spark, data_dir),
                     ["contract_id", "node_order", "repaired_order"]) == bag(repair)


def test_tag_sequence_checks(spark, case):
    data_dir, model = case
    want = []
    for cid, c in model.items():
        tags = c.get("tags")
        if not tags:
            continue
        p = [t.split("_", 1)[0] for t in tags]
        nb = ni = ne = 0
        for k, cur in enumerate(p):
            prev = p[k - 1] if k > 0 else None
            nxt = p[k + 1] if k + 1 < len(p) else None
            if cur == "b" and ((prev is not None and prev not in "soe") or nxt not in ("i", "e")):
                nb += 1
            if cur == "i" and (prev not in ("b", "i") or nxt not in ("i", "e")):
                ni += 1
            if cur == "e" and (prev not in ("b", "i") or (nxt is not None and nxt not in "sob")):
                ne += 1
        want.append((cid, nb, ni, ne))
    assert spark_bag(Q.tag_sequence_checks(spark, data_dir),
                     ["contract_id", "n_b_bad", "n_i_bad", "n_e_bad"]) == bag(want)
