"""Join-based ways of relating nodes and highlight rows.

Highlights are reduced per join key before joining wherever the rule only
needs one highlight per key (first match, one-use match), so a key repeated
many times in a contract costs one row, not a product of rows.

Inputs: ``nodes`` (contract_id, node_order, xpath, text) and ``highlights``
(contract_id, slot_idx, member_idx, hl_order, xpath, text, label).
"""

from __future__ import annotations

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def outside_flag_join(nodes: DataFrame, highlights: DataFrame) -> DataFrame:
    """Every (node, highlight) pair on equal xpath, plus one row with null
    hl_order for each node no highlight covers."""
    hl = highlights.select("contract_id", "xpath", "hl_order")
    out = nodes.select("contract_id", "node_order", "xpath").join(
        hl, ["contract_id", "xpath"], "left")
    return out.select("contract_id", "node_order", "hl_order",
                      F.col("hl_order").isNull().alias("is_outside"))


def _first_highlight(highlights: DataFrame, keys: list[str]) -> DataFrame:
    first = F.min(F.struct("hl_order", "slot_idx", "label")).alias("first")
    return highlights.groupBy("contract_id", *keys).agg(first)


def first_match_join(nodes: DataFrame, highlights: DataFrame) -> DataFrame:
    """Each node takes the earliest highlight (by hl_order) whose xpath and
    text equal its own; one highlight may serve several nodes."""
    first = _first_highlight(highlights, ["xpath", "text"])
    out = nodes.join(first, ["contract_id", "xpath", "text"], "left")
    return out.select("contract_id", "node_order", F.col("first.hl_order").alias("hl_order"),
                      F.col("first.slot_idx").alias("slot_idx"),
                      F.col("first.label").alias("label"))


def _first_contained(nodes: pd.DataFrame, highlights: pd.DataFrame) -> pd.DataFrame:
    """For each node of one contract the earliest highlight on its xpath whose
    text occurs in the node's. An automaton per xpath finds all of its highlight
    texts in one pass over a node text."""
    found: dict[str, ahocorasick.Automaton] = {}
    anywhere: dict[str, int] = {}  # an empty text occurs in every text
    highlights = highlights.sort_values("hl_order").reset_index(drop=True)
    for place, (xpath, text) in enumerate(zip(highlights["xpath"], highlights["text"])):
        if text == "":
            anywhere.setdefault(xpath, place)
        elif not found.setdefault(xpath, ahocorasick.Automaton()).exists(text):
            found[xpath].add_word(text, place)
    for automaton in found.values():
        automaton.make_automaton()
    best = []
    for xpath, text in zip(nodes["xpath"], nodes["text"]):
        places = [place for _, place in found[xpath].iter(text)] if xpath in found else []
        best.append(min(places + [anywhere[xpath]] if xpath in anywhere else places, default=-1))
    matched = highlights[["hl_order", "slot_idx", "label"]].reindex(best)
    return pd.DataFrame({"contract_id": nodes["contract_id"].to_numpy(), "node_order": nodes["node_order"].to_numpy(),
                         "hl_order": matched["hl_order"].astype("Int32").array,
                         "slot_idx": matched["slot_idx"].astype("Int32").array,
                         "label": matched["label"].astype(object).where(matched["label"].notna(), None).array})


def containment_match_join(nodes: DataFrame, highlights: DataFrame) -> DataFrame:
    """Each node takes the earliest highlight with equal xpath whose text
    occurs in the node text. Nodes and highlights meet per contract, whose rows
    come from one export file each; no pairs of them are made."""
    left = nodes.select("contract_id", "node_order", "xpath", "text")
    right = highlights.select(F.col("contract_id").alias("hl_cid"), "hl_order", "slot_idx", "label", "xpath", "text")
    return left.groupBy("contract_id").cogroup(right.groupBy("hl_cid")).applyInPandas(
        _first_contained, "contract_id long, node_order int, hl_order int, slot_idx int, label string")


def one_use_match(nodes: DataFrame, highlights: DataFrame) -> DataFrame:
    """Per (xpath, text) key the earliest highlight attaches to the earliest
    node with that key only; every other node stays unmatched."""
    keys = ["contract_id", "xpath", "text"]
    hl = highlights.groupBy(*keys).agg(F.min("hl_order").alias("hl_order"))
    first_node = nodes.groupBy(*keys).agg(F.min("node_order").alias("node_order"))
    attached = first_node.join(hl, keys).select("contract_id", "node_order", "hl_order")
    return nodes.select("contract_id", "node_order").join(
        attached, ["contract_id", "node_order"], "left")


def unhighlighted_nodes(nodes: DataFrame, highlights: DataFrame) -> DataFrame:
    """Nodes whose (contract_id, xpath) has no highlight row."""
    hl = highlights.select("contract_id", "xpath")
    return nodes.join(hl, ["contract_id", "xpath"], "left_anti").select(
        "contract_id", "node_order", "xpath")


def highlight_span_offsets(nodes: DataFrame, highlights: DataFrame) -> DataFrame:
    """For each (highlight row, node) pair on equal xpath: 0-based code point
    span of the first occurrence of the highlight text in the node text."""
    hl = highlights.select("contract_id", "slot_idx", "member_idx", "xpath",
                           F.col("text").alias("hl_text"))
    pairs = hl.join(nodes.select("contract_id", "node_order", "xpath", "text"),
                    ["contract_id", "xpath"])
    pos = F.expr("locate(hl_text, text)")
    start = F.when(pos > 0, pos - 1)
    return pairs.select(
        "contract_id", "slot_idx", "member_idx", "node_order",
        start.cast("int").alias("span_start"),
        (start + F.length("hl_text")).cast("int").alias("span_end"),
    )


def xpath_counts(nodes: DataFrame, highlights: DataFrame) -> DataFrame:
    """Occurrences of each xpath among a contract's nodes and highlight rows."""
    n = nodes.groupBy("contract_id", "xpath").agg(F.count(F.lit(1)).alias("n_nodes"))
    h = highlights.groupBy("contract_id", "xpath").agg(F.count(F.lit(1)).alias("n_highlights"))
    out = n.join(h, ["contract_id", "xpath"], "full")
    return out.select("contract_id", "xpath",
                      F.coalesce("n_nodes", F.lit(0)).cast("bigint").alias("n_nodes"),
                      F.coalesce("n_highlights", F.lit(0)).cast("bigint").alias("n_highlights"))


def top_highlight_xpaths(highlights: DataFrame, k: int = 3) -> DataFrame:
    """The k most highlighted xpaths of each contract (count desc, xpath asc)."""
    counts = highlights.groupBy("contract_id", "xpath").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("contract_id").orderBy(F.desc("n"), F.asc("xpath"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("contract_id", "rank", "xpath",
                                                   F.col("n").cast("bigint").alias("n"))


def first_record_per_segment(highlights: DataFrame) -> DataFrame:
    """The row with the smallest member_idx of each slot."""
    first = F.min(F.struct("member_idx", "xpath", "label", "top", "left", "width", "height", "text"))
    out = highlights.groupBy("contract_id", "slot_idx").agg(first.alias("r"))
    return out.select("contract_id", "slot_idx", *[F.col(f"r.{c}").alias(c) for c in (
        "member_idx", "xpath", "label", "top", "left", "width", "height", "text")])


def compare_matches(nodes: DataFrame, ordered: DataFrame, kept: DataFrame,
                    matches: dict[str, DataFrame]) -> DataFrame:
    """Per contract and way of attaching highlights: nodes matched, highlights
    lost, and whether highlight order never decreases along the nodes.

    ``matches`` maps a way's name to its rows, one per node with a nullable
    hl_order; ``greedy_alignment`` attaches the ``kept`` highlights, the others
    the ``ordered`` ones. ``outside_flag_join`` is added here: it pairs a node
    with every highlight of its xpath, so the lowest and the highest of them
    say all that is asked, and no pair is built.
    """
    def spans(name: str, rows: DataFrame, low: str, high: str) -> DataFrame:
        return rows.select("contract_id", F.lit(name).alias("method"), "node_order",
                           F.col(low).alias("low"), F.col(high).alias("high"))

    per_xpath = ordered.groupBy("contract_id", "xpath").agg(
        F.min("hl_order").alias("low"), F.max("hl_order").alias("high"))
    rows = spans("outside_flag_join", nodes.join(per_xpath, ["contract_id", "xpath"], "left"), "low", "high")
    for name, found in matches.items():
        rows = rows.unionByName(spans(name, found, "hl_order", "hl_order"))
    on_nodes = (ordered.join(nodes, ["contract_id", "xpath"], "left_semi").groupBy("contract_id")
                .agg(F.count(F.lit(1)).alias("n_on_nodes")))
    totals = (ordered.groupBy("contract_id").agg(F.count(F.lit(1)).alias("n_ordered"))
              .join(kept.groupBy("contract_id").agg(F.count(F.lit(1)).alias("n_kept")), "contract_id", "left")
              .join(on_nodes, "contract_id", "left"))

    before = Window.partitionBy("contract_id", "method").orderBy("node_order").rowsBetween(
        Window.unboundedPreceding, -1)
    last = F.last("high", ignorenulls=True).over(before)
    out = (rows.withColumn("in_order", F.coalesce(F.col("low") >= last, F.lit(True)))
           .groupBy("contract_id", "method")
           .agg(F.count("low").alias("n_matched"), F.countDistinct("low").alias("n_used"),
                F.bool_and("in_order").alias("order_ok"))
           .join(totals, "contract_id"))
    lost = (F.when(F.col("method") == "outside_flag_join",
                   F.col("n_ordered") - F.coalesce("n_on_nodes", F.lit(0)))
            .when(F.col("method") == "greedy_alignment", F.col("n_kept") - F.col("n_used"))
            .otherwise(F.col("n_ordered") - F.col("n_used")))
    return out.select("contract_id", "method", "n_matched", lost.alias("n_lost"), "order_ok")
