"""Model datasets built from the tagged output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmark.functions.columns import ascii_only, newline_to_space


def training_records(split_nodes: DataFrame, mapped_tags: DataFrame) -> DataFrame:
    """One record per tagged contract: node texts stripped to ASCII, xpaths
    and tag ids, all in node order.

    Rows of one contract are gathered into its record; a contract's nodes
    come from one export payload, which bounds the record.
    """
    rows = split_nodes.join(mapped_tags.select("contract_id", "node_order", "label_id"),
                            ["contract_id", "node_order"])
    item = F.struct("node_order", ascii_only(F.col("text")).alias("text"), "xpath", "label_id")
    grouped = rows.groupBy("contract_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    return grouped.select(
        "contract_id",
        F.transform("items", lambda x: x["text"]).alias("texts"),
        F.transform("items", lambda x: x["xpath"]).alias("xpaths"),
        F.transform("items", lambda x: x["label_id"]).alias("label_ids"),
        F.size("items").cast("int").alias("n_nodes"),
    )


def split_records(split_nodes: DataFrame, mapped_tags: DataFrame, alignment: DataFrame,
                  highlights: DataFrame, registry: DataFrame) -> DataFrame:
    """One record per contract of ``mapped_tags`` for its data split, ``train``
    when the registry does not know it.

    Test contracts hold raw node texts and no labels, as for inference. In the
    other splits a matched node takes its highlight's text, unless that is
    empty, and texts are stripped to ASCII.
    """
    texts = highlights.select("contract_id", "hl_order", newline_to_space(F.col("text")).alias("hl_text"))
    rows = (split_nodes.select("contract_id", "node_order", "xpath", "text")
            .join(mapped_tags.select("contract_id", "node_order", "label_id"), ["contract_id", "node_order"])
            .join(alignment.select("contract_id", "node_order", "hl_order"), ["contract_id", "node_order"], "left")
            .join(texts, ["contract_id", "hl_order"], "left"))
    marked = F.when(F.col("hl_text") != "", F.col("hl_text")).otherwise(F.col("text"))
    item = F.struct("node_order", "text", ascii_only(marked).alias("marked"), "xpath", "label_id")
    grouped = (rows.groupBy("contract_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
               .join(registry.select("contract_id", "split"), "contract_id", "left")
               .withColumn("split", F.coalesce("split", F.lit("train"))))
    is_test = F.col("split") == "test"
    return grouped.select(
        "contract_id", "split",
        F.when(is_test, F.col("items.text")).otherwise(F.col("items.marked")).alias("nodes"),
        F.col("items.xpath").alias("xpaths"),
        F.when(~is_test, F.col("items.label_id")).alias("label_ids"))
