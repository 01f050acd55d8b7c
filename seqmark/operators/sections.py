"""The section tree of an annotated contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqmark.constants import HEADING_CODES, HEADING_NUMBER_CODES


def headings(nodes: DataFrame, highlights: DataFrame) -> DataFrame:
    """One row per heading: the node it starts at, its level (0 for the
    contract's title), number and title. Slots that start at the same node
    give one heading, the first in reading order."""
    places = nodes.groupBy("contract_id", "xpath").agg(F.min("node_order").alias("start_node"))
    rows = highlights.join(places, ["contract_id", "xpath"])
    titles = (rows.where(F.col("label").isin(*HEADING_CODES)).groupBy("contract_id", "slot_idx")
              .agg(F.min(F.struct("hl_order", "start_node", "xpath", "label")).alias("first"),
                   F.array_sort(F.collect_list(F.struct("hl_order", "text"))).alias("parts"))
              .select("contract_id", "first.*",
                      F.array_join(F.transform("parts", lambda p: p["text"]), " ").alias("title")))
    first = F.min(F.struct("hl_order", "xpath", "label", "title")).alias("h")
    found = titles.groupBy("contract_id", "start_node").agg(first).select(
        "contract_id", "start_node", "h.xpath", "h.title",
        (F.array_position(F.array(*map(F.lit, HEADING_CODES)), F.col("h.label")) - 1).cast("int").alias("level"))
    numbers = (rows.where(F.col("label").isin(*HEADING_NUMBER_CODES))
               .groupBy("contract_id", "xpath",
                        (F.array_position(F.array(*map(F.lit, HEADING_NUMBER_CODES)), F.col("label")) - 1)
                        .cast("int").alias("level"))
               .agg(F.min_by("text", "hl_order").alias("number")))
    return found.join(numbers, ["contract_id", "xpath", "level"], "left")


def contract_sections(nodes: DataFrame, highlights: DataFrame) -> DataFrame:
    """One row per heading with its parent section and the text up to the next
    heading. ``highlights`` carries hl_order, slot_idx, xpath, label and text."""
    order = Window.partitionBy("contract_id").orderBy("start_node")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    parent = F.lit(None).cast("int")
    for level in range(1, len(HEADING_CODES)):
        above = F.max(F.when(F.col("level") < level, F.col("start_node"))).over(earlier)
        parent = F.when(F.col("level") == level, above).otherwise(parent)
    tree = headings(nodes, highlights).withColumn("parent_node", parent)

    so_far = Window.partitionBy("contract_id").orderBy("node_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    starts = tree.select("contract_id", "start_node", F.col("start_node").alias("node_order"))
    texts = (nodes.join(starts, ["contract_id", "node_order"], "left")
             .select("contract_id", "node_order", "text", F.max("start_node").over(so_far).alias("start_node"))
             .where(F.col("start_node").isNotNull()).groupBy("contract_id", "start_node")
             .agg(F.max("node_order").alias("end_node"),
                  F.array_sort(F.collect_list(F.struct("node_order", "text"))).alias("parts")))
    return tree.join(texts, ["contract_id", "start_node"]).select(
        "contract_id", "start_node", "end_node", "level", "number", "title", "parent_node",
        F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"))
