"""Rules that hold between the stages of the tagging job, checked on the rows.

The stages keep these rules by the way they are built; the report shows it for
the data at hand, and shows which contract breaks a rule when a stage changes.
Rows before and after a stage are compared by fingerprints that don't depend on
their order, so nothing is sorted or joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqmark.functions.columns import is_hidden_or_blank_xpath, is_tombstone


def _usable(*extra: Column) -> Column:
    """Whether all rows have a text and an xpath that can carry visible text."""
    bad = F.col("xpath").isNull() | F.col("text").isNull() | is_hidden_or_blank_xpath(F.col("xpath"))
    for condition in extra:
        bad = bad | condition
    return ~F.bool_or(F.coalesce(bad, F.lit(True)))


def _fingerprint(nodes: DataFrame, name: str) -> DataFrame:
    rows = F.struct(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node_order", "xpath").cast("decimal(38,0)")).alias("sum"))
    return nodes.groupBy("contract_id").agg(rows.alias(name))


def stage_rules(nodes: DataFrame, highlights: DataFrame, split_nodes: DataFrame, alignment: DataFrame) -> DataFrame:
    """One row per contract with nodes. ``nodes_clean`` and ``highlights_clean``:
    the filters left no hidden, blank, missing or deleted value (null without
    highlights). ``nodes_ordered``: nodes are numbered from 0 without gap or
    repeat. ``no_lost_node``: the alignment holds exactly the nodes it was given
    (null without alignment)."""
    order = F.col("node_order")
    numbered = (F.min(order) == 0) & (F.max(order) == F.count(order) - 1) & (F.countDistinct(order) == F.count(F.lit(1)))
    checked = nodes.groupBy("contract_id").agg(_usable().alias("nodes_clean"), numbered.alias("nodes_ordered"))
    rows = highlights.groupBy("contract_id").agg(
        _usable(is_tombstone(F.col("xpath"))).alias("highlights_clean"))
    same = F.col("after") == F.col("before")
    kept = _fingerprint(alignment, "after").join(_fingerprint(split_nodes, "before"), "contract_id", "left").select(
        "contract_id", F.coalesce(same, F.lit(False)).alias("no_lost_node"))
    return checked.join(rows, "contract_id", "left").join(kept, "contract_id", "left").select(
        "contract_id", "nodes_clean", "highlights_clean", "nodes_ordered", "no_lost_node")
