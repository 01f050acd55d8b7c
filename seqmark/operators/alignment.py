"""Greedy ordered alignment of highlights to nodes, and BIES tagging.

Both rules are left-to-right scans whose state depends on every earlier
row (a pointer into the highlights; a counter moved only by matched
nodes), so they run as one grouped pass per contract. A contract's nodes
and highlights each come from a single export payload, which bounds the
group; the grouped function receives only the keys it needs
(orders, xpaths, sizes) and all other columns are joined back natively.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALIGN_SCHEMA = ("contract_id long, node_order int, hl_order int, prefix string, "
                "tag_failed boolean")


def greedy_positions(node_xpaths: list, hl_xpaths: list) -> np.ndarray:
    """Index of the node each highlight attaches to, -1 when it never does.

    Walk the nodes with one pointer into the highlights: a node whose xpath
    equals the pointed highlight's takes it and the pointer advances. Here
    that walk is done per highlight: each takes the first later node with
    its xpath; once one finds none, no later highlight can match.
    """
    where: dict = {}
    for i, x in enumerate(node_xpaths):
        where.setdefault(x, []).append(i)
    out = np.full(len(hl_xpaths), -1, dtype=np.int64)
    pos = -1
    for h, x in enumerate(hl_xpaths):
        occ = where.get(x)
        if not occ:
            break
        k = bisect_right(occ, pos)
        if k == len(occ):
            break
        pos = occ[k]
        out[h] = pos
    return out


def bies_prefixes(sizes: list) -> tuple[list, bool]:
    """Tag prefixes for matched rows in node order, from their segment sizes.

    Counter c starts at 1. Size 1 gives s and resets c; c equal to the size
    gives e and resets c; c below the size gives b (c = 1) or i, then c
    grows; c above the size fails the contract.
    """
    c = 1
    out = []
    for s in sizes:
        if s == 1:
            out.append("s")
            c = 1
        elif c == s:
            out.append("e")
            c = 1
        elif c < s:
            out.append("b" if c == 1 else "i")
            c += 1
        else:
            return out, True
    return out, False


def _align_group(nodes: pd.DataFrame, hls: pd.DataFrame) -> pd.DataFrame:
    if nodes.empty or hls.empty:
        return pd.DataFrame({"contract_id": pd.Series([], dtype="int64"),
                             "node_order": pd.Series([], dtype="int32"),
                             "hl_order": pd.Series([], dtype="Int32"),
                             "prefix": pd.Series([], dtype="object"),
                             "tag_failed": pd.Series([], dtype="bool")})
    nodes = nodes.sort_values("node_order")
    hls = hls.sort_values("hl_order")
    pos = greedy_positions(nodes["xpath"].tolist(), hls["xpath"].tolist())
    n = len(nodes)
    node_hl = np.full(n, -1, dtype=np.int64)
    matched = pos >= 0
    node_hl[pos[matched]] = hls["hl_order"].to_numpy()[matched]
    sizes_by_hl = dict(zip(hls["hl_order"].tolist(), hls["size"].tolist()))
    matched_nodes = np.flatnonzero(node_hl >= 0)
    prefixes, failed = bies_prefixes([sizes_by_hl[int(node_hl[i])] for i in matched_nodes])
    prefix_col = np.full(n, "o", dtype=object)
    if not failed:
        prefix_col[matched_nodes] = prefixes
    hl_col = pd.array([int(v) if v >= 0 else None for v in node_hl], dtype="Int32")
    return pd.DataFrame({
        "contract_id": np.full(n, int(nodes["cid"].iloc[0]), dtype=np.int64),
        "node_order": nodes["node_order"].to_numpy().astype(np.int32),
        "hl_order": hl_col,
        "prefix": prefix_col,
        "tag_failed": np.full(n, failed, dtype=bool),
    })


def align_and_tag(nodes: DataFrame, highlights: DataFrame) -> DataFrame:
    """Per node: the matched ``hl_order`` (or null), its tag prefix and
    whether tagging failed for the contract. Contracts without highlight
    rows produce no rows."""
    left = nodes.select(F.col("contract_id").alias("cid"), "node_order", "xpath")
    right = highlights.select(F.col("contract_id").alias("hl_cid"), "hl_order", "xpath", "size")
    return (left.groupBy("cid").cogroup(right.groupBy("hl_cid"))
            .applyInPandas(_align_group, ALIGN_SCHEMA))


def greedy_alignment(nodes: DataFrame, highlights: DataFrame, aligned: DataFrame) -> DataFrame:
    """One row per node of contracts with highlights: node xpath and the
    attached highlight's hl_order, slot_idx, label and size (null when
    unmatched)."""
    hl = highlights.select("contract_id", "hl_order", "slot_idx", "label", "size")
    base = aligned.select("contract_id", "node_order", "hl_order")
    out = (base.join(nodes.select("contract_id", "node_order", "xpath"),
                     ["contract_id", "node_order"])
           .join(hl, ["contract_id", "hl_order"], "left"))
    return out.select("contract_id", "node_order", "xpath", "hl_order", "slot_idx", "label",
                      "size")


def bies_tags(alignment: DataFrame, aligned: DataFrame) -> DataFrame:
    """BIES tag per node for contracts that tag cleanly."""
    ok = aligned.where(~F.col("tag_failed")).select("contract_id", "node_order", "prefix")
    out = alignment.join(ok, ["contract_id", "node_order"])
    tag = F.when(F.col("hl_order").isNull(), F.lit("o")).otherwise(
        F.concat(F.col("prefix"), F.lit("_"), F.col("label")))
    return out.select("contract_id", "node_order", "xpath", tag.alias("tagged_sequence"))


def failed_tagging(aligned: DataFrame) -> DataFrame:
    return (aligned.where("tag_failed").select("contract_id").distinct()
            .withColumn("reason", F.lit("tag_counter_exceeds_size")))


def _keep_chain_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("node_order")
    keep = []
    last = -1
    for v in pdf["hl_order"].tolist():
        if v == 0 or v == last + 1:
            keep.append(True)
            last = v
        else:
            keep.append(False)
    return pdf[np.array(keep, dtype=bool)] if len(pdf) else pdf


def keep_order_chain(matched: DataFrame) -> DataFrame:
    """Keep matched rows (non-null hl_order) while their hl_order is 0 or
    continues the last kept one by one, scanning in node order."""
    rows = matched.where(F.col("hl_order").isNotNull()).select(
        "contract_id", "node_order", "hl_order")
    return rows.groupBy("contract_id").applyInPandas(
        _keep_chain_group, "contract_id long, node_order int, hl_order int")


def _repair_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("node_order")
    values = pdf["hl_order"].tolist()
    out = []
    prev = None
    for v in values:
        if v is None or pd.isna(v):
            cur = None
        elif prev is not None and v < prev:
            cur = prev + 1
        else:
            cur = int(v)
        out.append(cur)
        prev = cur
    return pd.DataFrame({
        "contract_id": pdf["contract_id"].to_numpy(),
        "node_order": pdf["node_order"].to_numpy(),
        "repaired_order": pd.array(out, dtype="Int32"),
    })


def repair_order(matched: DataFrame) -> DataFrame:
    """Left to right, a value below its (repaired) predecessor becomes the
    predecessor plus one; a null stays null and breaks the chain."""
    rows = matched.select("contract_id", "node_order", "hl_order")
    return rows.groupBy("contract_id").applyInPandas(
        _repair_group, "contract_id long, node_order int, repaired_order int")
