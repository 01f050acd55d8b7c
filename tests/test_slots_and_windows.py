"""Slot-level jobs, window cutting and length percentiles against
plain-Python statements of their rules, on the small tables and on rows
built here."""

from collections import Counter, defaultdict
import math

import pytest

import naive
from seqmark import queries as Q
from seqmark.operators.ordering import line_tops
from seqmark.operators.tokens import boundary_windows_of
from test_pipeline_vs_naive import bag, spark_bag

DIRS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    files = naive.current_files(data_dir)
    return data_dir, files, naive.segments(files)


def live(segs):
    for cid, slots in segs.items():
        for i, s in enumerate(slots):
            if not s["deleted"]:
                yield cid, i, s


def test_label_counts(spark, case):
    data_dir, _, segs = case
    c = Counter(s["label"] for _, _, s in live(segs))
    want = [(lab, n, lab in naive.CODES) for lab, n in c.items()]
    assert spark_bag(Q.highlight_label_counts(spark, data_dir),
                     ["label", "n_slots", "valid"]) == bag(want)


def test_period_element_removal(spark, case):
    data_dir, _, segs = case
    want = []
    for cid, i, s in live(segs):
        xs, ts = s["xpaths"], s["texts"]
        if xs is None or ts is None:
            continue
        if "st" in (s["label"] or ""):
            keep = [k for k, t in enumerate(ts) if not (isinstance(t, str) and t.startswith("."))]
            want.append((cid, i, tuple(xs[k] for k in keep if k < len(xs)),
                         tuple(ts[k] for k in keep), len(ts) - len(keep)))
        else:
            want.append((cid, i, tuple(xs), tuple(ts), 0))
    got = [(r.contract_id, r.slot_idx, tuple(r.xpaths), tuple(r.texts), r.n_removed)
           for r in Q.period_element_removal(spark, data_dir).collect()
           if r.xpaths is not None and r.texts is not None]
    assert bag(got) == bag(want)


def iou(a, b):
    (t1, l1, w1, h1), (t2, l2, w2, h2) = a, b
    ix = max(0.0, min(l1 + w1, l2 + w2) - max(l1, l2))
    iy = max(0.0, min(t1 + h1, t2 + h2) - max(t1, t2))
    inter = ix * iy
    union = w1 * h1 + w2 * h2 - inter
    return None if union == 0 else inter / union


def test_box_overlap(spark, case):
    data_dir, _, segs = case
    want = []
    for cid, slots in segs.items():
        boxes = [(i, s["coords"]) for i, s in enumerate(slots)
                 if not s["deleted"] and s["coords"] and len(s["coords"]) >= 4
                 and all(v is not None for v in s["coords"][:4])]
        for (pi, pc), (ci, cc) in zip(boxes, boxes[1:]):
            v = iou(cc[:4], pc[:4])
            want.append((cid, ci, pi, v, v is not None and v > 0.1))
    got = Q.box_overlap_check(spark, data_dir)
    assert spark_bag(got, ["contract_id", "slot_idx", "prev_slot_idx", "iou", "overlaps"]) == \
        bag(want)


def test_label_boundary_windows(spark, case):
    data_dir, _, _ = case
    pieces = defaultdict(list)
    for r in naive.read(data_dir, "token_logits"):
        if r["token"] not in ("<s>", "</s>"):
            pieces[r["contract_id"]].append((r["window_idx"], r["token_pos"], r["gold_label_id"]))
    want = []
    for cid, ps in pieces.items():
        labs = [g for _, _, g in sorted(ps)]
        n, start = len(labs), 0
        k = 0
        while start < n:
            if n - start <= 512:
                end = n
            else:
                end = start + 512
                while end > start and labs[end] == -100:
                    end -= 1
                if end == start:
                    end = start + 512
            want.append((cid, k, start, end))
            start, k = end, k + 1
    assert spark_bag(Q.label_boundary_windows(spark, data_dir),
                     ["contract_id", "window", "start", "end"]) == bag(want)


def test_boundary_rule_examples():
    import numpy as np

    assert boundary_windows_of(np.array([1, 5, 7]), 10, 4) == [(0, 1), (1, 5), (5, 7), (7, 10)]
    assert boundary_windows_of(np.zeros(0, int), 10, 4) == [(0, 4), (4, 8), (8, 10)]


def test_node_length_quantiles(spark, case):
    data_dir, files, _ = case
    lengths = sorted(len(t) for f in files.values() if "nodes" in f
                     for _, t in (naive.nodes_of(f["nodes"]["payload"]) or []))
    n = len(lengths)
    got = {r.q: (r.value, r.n) for r in Q.node_length_quantiles(spark, data_dir).collect()}
    for q in (0.5, 0.9, 0.99, 1.0):
        value, count = got[q]
        assert count == n
        if q == 1.0:
            assert value == lengths[-1]
            continue
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
        assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_line_grouping_worked_case(spark):
    rows = spark.createDataFrame(
        [(1, 0, 0.0, 10.0), (1, 1, 20.0, 10.0), (1, 2, 6.0, 10.0), (1, 3, 12.0, 12.0),
         (2, 0, 5.0, 1.0)],
        "contract_id bigint, slot_idx int, top double, height double")
    got = sorted((r.contract_id, r.slot_idx, r.top_line) for r in line_tops(rows).collect())
    assert got == [(1, 0, 0.0), (1, 1, 12.0), (1, 2, 0.0), (1, 3, 12.0), (2, 0, 5.0)]


def test_line_tops_equal_the_rule_for_any_boxes():
    import random

    import numpy as np

    from seqmark.operators.ordering import line_tops_of

    rng = random.Random(7)
    for n in (0, 1, 2, 9, 40):
        for tall in (0.0, 500_000.0):
            top = [rng.choice([rng.uniform(0, 50), float(rng.randrange(9))]) for _ in range(n)]
            height = [rng.choice([0.0, 0.001, rng.uniform(0, 9)]) for _ in range(n)]
            height[n // 2:n // 2 + 1] = [tall] if n else []

            def overlaps(i, j):
                low, high = max(top[i], top[j]), min(top[i] + height[i], top[j] + height[j])
                span = max(top[i] + height[i], top[j] + height[j]) - min(top[i], top[j])
                return high - low >= 0 and span > 0 and (high - low) / span > 0.15

            root, sets = [], []
            for j in range(n):
                earlier = [i for i in range(j) if overlaps(i, j)]
                root.append(root[earlier[-1]] if earlier else j)
                sets.append({root[i] for i in earlier} or {j})
            want = [min(top[i] for i in range(n) if max(s) in sets[i]) for s in sets]
            got = line_tops_of(np.array(top), np.array(height))
            assert [g if h > 0 else t for g, h, t in zip(got, height, top)] == want
