"""How a selected text divides over the page nodes it covers.

The annotation tool stores, for each box, the text as selected and a piece of it
per page node. The pieces are found again here, node by node, each using up its
part of the selection, so stored pieces that no longer fit their page show up.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_SCHEMA = "contract_id long, slot_idx int, pieces array<string>, first_diff int"


def split_selection(selected: str, texts: list[str]) -> list[str]:
    """The piece of ``selected`` that each node text holds. A node that does not
    hold all that is left of the selection gives its beginning."""
    left, pieces = selected.strip(), []
    for text in texts:
        text = text.strip()
        if text:
            start = max(text.find(left), 0)
            pieces.append(text[start:start + len(left)])
            left = left.replace(pieces[-1], "", 1)
    return pieces


def _split_group(nodes: pd.DataFrame, slots: pd.DataFrame) -> pd.DataFrame:
    out: dict[str, list] = {"contract_id": [], "slot_idx": [], "pieces": [], "first_diff": []}
    places, texts = defaultdict(list), {}
    for order, xpath, text in sorted(zip(nodes["node_order"], nodes["xpath"], nodes["text"])):
        places[xpath].append(order)
        texts[order] = text
    for cid, slot, selected, xpaths, stored in zip(slots["cid"], slots["slot_idx"], slots["selected_text"],
                                                   slots["xpaths"], slots["texts"]):
        covered, last = [], -1
        for xpath in [] if xpaths is None else xpaths:
            found = places.get(xpath, [])
            at = bisect_right(found, last)
            if at < len(found):
                last = found[at]
                covered.append(texts[last])
        pieces = split_selection(selected or "", covered)
        pairs = zip_longest(pieces, [] if stored is None else stored, fillvalue=0)  # 0 equals no text
        out["contract_id"].append(cid)
        out["slot_idx"].append(slot)
        out["pieces"].append(pieces)
        out["first_diff"].append(next((i for i, (a, b) in enumerate(pairs) if a != b), None))
    frame = pd.DataFrame(out).astype({"contract_id": "int64", "slot_idx": "int32", "pieces": object, "first_diff": "Int32"})
    return frame if len(nodes) else frame[:0]


def selection_split(nodes: DataFrame, decoded: DataFrame) -> DataFrame:
    """(contract_id, slot_idx, pieces, first_diff) of every live slot of
    contracts with nodes; ``first_diff`` is the first position where the pieces
    differ from the stored ones, null when they are equal.

    An xpath stands for the first node with it behind the node found before. A
    contract's nodes and slots come from one file each, which bounds a group.
    """
    slots = decoded.where("segments_ok").select(
        F.col("contract_id").alias("cid"), F.posexplode("slots").alias("slot_idx", "s")).where("not s.is_deleted").select(
        "cid", F.col("slot_idx").cast("int").alias("slot_idx"), "s.selected_text", "s.xpaths", "s.texts")
    return nodes.groupBy("contract_id").cogroup(slots.groupBy("cid")).applyInPandas(_split_group, SPLIT_SCHEMA)
