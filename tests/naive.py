"""Plain-Python statement of the tagging rules, one contract at a time.

Deliberately simple and slow (nested loops, all pairs); the Spark jobs are
checked against it on small tables.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

CODES = {"t", "tn", "n", "st", "sn", "sst", "ssn", "ssst", "sssn", "ssssn", "sssst"}
TOMB = {"DEL", "DELETED"}


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def kind_of(path, from_nodes):
    if from_nodes:
        return "nodes"
    return "edits" if "edits" in path.split("/")[:-1] else "highlights"


def current_files(data_dir):
    """{contract_id: {kind: row}}"""
    out = {}
    for table, from_nodes in (("node_exports", True), ("highlight_exports", False)):
        for r in read(data_dir, table):
            k = kind_of(r["file_path"], from_nodes)
            cur = out.setdefault(r["contract_id"], {}).get(k)
            if cur is None or (r["exported_at"], r["export_id"]) > (cur["exported_at"],
                                                                    cur["export_id"]):
                out[r["contract_id"]][k] = r
    return out


def _loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def hidden(x):
    return x == "" or "/script" in x or "/noscript" in x


def nodes_of(payload):
    obj = _loads(payload)
    if not isinstance(obj, dict):
        return None
    xs, ts = _loads(obj.get("xpaths")), _loads(obj.get("segmentedTexts"))
    if not isinstance(xs, list) or not isinstance(ts, list) or len(xs) != len(ts):
        return None
    if any(v is None for v in xs) or any(v is None for v in ts):
        return None
    return [(x, t) for x, t in zip(xs, ts) if not hidden(x)]


def _num(v):
    if isinstance(v, str):
        v = v[:-2] if v.endswith("px") else v
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(f) else f


def slots_of(payload, source):
    obj = _loads(payload)
    if not isinstance(obj, dict):
        return None
    arrs = [_loads(obj.get(k)) for k in ("xpaths", "segmentedTexts", "labels", "texts", "c")]
    if any(not isinstance(a, list) for a in arrs) or len({len(a) for a in arrs}) != 1:
        return None
    slots = []
    for x, s, lab, t, c in zip(*arrs):
        deleted = any(isinstance(v, str) and v in TOMB for v in (x, s, lab, t, c))
        if deleted:
            slots.append(dict(source=source, deleted=True, label=lab, xpaths=None, texts=None,
                              coords=None))
        else:
            slots.append(dict(source=source, deleted=False, label=lab,
                              xpaths=x if isinstance(x, list) else None,
                              texts=s if isinstance(s, list) else None,
                              coords=[_num(v) for v in c] if isinstance(c, list) else None))
    return slots


def segments(files):
    """{cid: slots} for contracts whose files decode."""
    out = {}
    for cid, f in files.items():
        if "highlights" not in f:
            continue
        main = slots_of(f["highlights"]["payload"], "main")
        if main is None:
            continue
        if "edits" in f:
            ed = slots_of(f["edits"]["payload"], "edits")
            if ed is None:
                continue
            main = main + ed
        out[cid] = main
    return out


def rows_of(slots):
    """Highlight rows of one contract, or None when it is quarantined."""
    for s in slots:
        if s["deleted"]:
            continue
        if (len(s["xpaths"]) if s["xpaths"] is not None else None) != (
                len(s["texts"]) if s["texts"] is not None else None):
            return None
        if s["label"] not in CODES:
            return None
    rows = []
    for i, s in enumerate(slots):
        if s["deleted"] or s["xpaths"] is None:
            continue
        c = s["coords"] or []
        get = (lambda k: c[k] if k < len(c) else None)
        for k, (x, t) in enumerate(zip(s["xpaths"], s["texts"])):
            if x is None or t is None or hidden(x):
                continue
            rows.append(dict(slot_idx=i, member_idx=k, xpath=x, text=t, label=s["label"],
                             top=get(0), left=get(1), width=get(2), height=get(3),
                             num_entries=len(s["xpaths"])))
    return rows


def line_tops(rows, thr=0.15):
    n = len(rows)
    ext = [(r["top"], None if r["top"] is None or r["height"] is None else r["top"] + r["height"])
           for r in rows]

    def ov(i, j):
        (t1, b1), (t2, b2) = ext[i], ext[j]
        if None in (t1, b1, t2, b2):
            return False
        inter = min(b1, b2) - max(t1, t2)
        den = max(b1, b2) - min(t1, t2)
        return inter >= 0 and den != 0 and inter / den > thr

    parent = [None] * n
    S = [None] * n
    for j in range(n):
        ps = [i for i in range(j) if ov(i, j)]
        parent[j] = max(ps) if ps else None
    root = [None] * n
    for j in range(n):
        root[j] = j if parent[j] is None else root[parent[j]]
    for j in range(n):
        ps = [i for i in range(j) if ov(i, j)]
        S[j] = {root[i] for i in ps} if ps else {j}
    mintop = {}
    for j in range(n):
        for r in S[j]:
            t = rows[j]["top"]
            if t is not None:
                mintop[r] = min(mintop.get(r, t), t)
    return [mintop.get(max(S[j])) for j in range(n)]


def _key(v):
    return (v is None, v if v is not None else 0)


def ordered(rows):
    tops = line_tops(rows)
    for r, t in zip(rows, tops):
        r["top_line"] = t
    order = sorted(range(len(rows)), key=lambda i: (_key(rows[i]["top_line"]),
                                                    _key(rows[i]["left"]),
                                                    rows[i]["slot_idx"], rows[i]["member_idx"]))
    out = [rows[i] for i in order]
    sizes = {}
    for r in out:
        sizes[r["slot_idx"]] = sizes.get(r["slot_idx"], 0) + 1
    for k, r in enumerate(out):
        r["hl_order"] = k
        r["size"] = sizes[r["slot_idx"]]
    return out


PERIOD = re.compile(r"^(\. |\.\t|\.\u00a0|\.$)")


def period_removed(r):
    return "st" in r["label"] and bool(PERIOD.match(r["text"]))


def dedupe(rows):
    """(kept rows renumbered, [(row, rule)] dropped)"""
    rows = [r for r in rows if not period_removed(r)]
    kept, dropped = [], []
    for k, r in enumerate(rows):
        if k == 0:
            kept.append(r)
            continue
        p = rows[k - 1]
        empty = r["text"] == ""
        dup = (r["xpath"] == p["xpath"] and "st" in r["label"]
               and (r["text"].startswith(p["text"]) or p["text"].startswith(r["text"])))
        if empty:
            dropped.append((r, "empty_text"))
        if dup:
            dropped.append((r, "duplicate_prefix"))
        if not (empty or dup):
            kept.append(r)
    sizes = {}
    for r in kept:
        sizes[r["slot_idx"]] = sizes.get(r["slot_idx"], 0) + 1
    out = []
    for k, r in enumerate(kept):
        out.append(dict(r, hl_order=k, size=sizes[r["slot_idx"]]))
    return out, dropped


def split_nodes(nodes, kept):
    nodes = [(x, t.replace("\n", " ")) for x, t in nodes]
    hl = [(r["xpath"], r["text"].replace("\n", " "), r["label"]) for r in kept
          if "sn" in r["label"] or "st" in r["label"]]
    out = []
    for x, t in nodes:
        n_nodes = sum(1 for xx, _ in nodes if xx == x)
        at = [h for h in hl if h[0] == x]
        titles = [h for h in at if "st" in h[2]]
        if n_nodes == 1 and len(at) >= 2 and len(titles) == 1 and titles[0][1] in t:
            title = titles[0][1]
            i = t.find(title)
            pieces = [t[:i], title]
            rest = t[i + len(title):]
            if rest:
                pieces.append(rest)
            out.extend((x, p) for p in pieces)
        else:
            out.append((x, t))
    return out


def greedy(nodes, kept):
    """hl index per node (None when unmatched)."""
    res = [None] * len(nodes)
    p = 0
    for i, (x, _) in enumerate(nodes):
        if p < len(kept) and x == kept[p]["xpath"]:
            res[i] = p
            p += 1
    return res


def bies(nodes, kept, match):
    c = 1
    tags = []
    for i in range(len(nodes)):
        h = match[i]
        if h is None:
            tags.append("o")
            continue
        s, lab = kept[h]["size"], kept[h]["label"]
        if s == 1:
            tags.append("s_" + lab)
            c = 1
        elif c == s:
            tags.append("e_" + lab)
            c = 1
        elif c < s:
            tags.append(("b_" if c == 1 else "i_") + lab)
            c += 1
        else:
            return None
    return tags


def pipeline(data_dir):
    """Everything the checks need, per contract."""
    files = current_files(data_dir)
    segs = segments(files)
    out = {}
    for cid, f in files.items():
        c = {}
        if "nodes" in f:
            c["nodes"] = nodes_of(f["nodes"]["payload"])
        if cid in segs:
            c["slots"] = segs[cid]
            c["rows"] = rows_of(segs[cid])
        if c.get("rows") is not None:
            c["ordered"] = ordered([dict(r) for r in c["rows"]])
            c["kept"], c["dropped"] = dedupe(c["ordered"])
        if c.get("nodes") is not None:
            c["split"] = split_nodes(c["nodes"], c.get("kept") or [])
            if c.get("kept"):
                c["match"] = greedy(c["split"], c["kept"])
                c["tags"] = bies(c["split"], c["kept"], c["match"])
        out[cid] = c
    return out
