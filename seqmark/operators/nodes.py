"""Node table: the ordered text nodes of each contract's current nodes file.

Decoding, filtering and numbering happen inside each contract's row with
array functions, before anything is exploded: ``node_order`` is the
position in the filtered array, so no window or shuffle is needed to number
the nodes, and the work is split across files, not across a contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqmark.functions.columns import (ascii_only, char_length, corrected, decode_string_array,
                                       is_hidden_or_blank_xpath, newline_to_space)

NODES_PAYLOAD_SCHEMA = "struct<xpaths:string, segmentedTexts:string>"


def decoded_arrays(current: DataFrame) -> DataFrame:
    """Per contract with a current nodes file: its arrays of xpaths (``xs``) and
    texts (``ts``), and whether it is ``decoded``: both are string arrays of one
    length without nulls."""
    files = current.where(F.col("nodes_payload").isNotNull()).select(
        "contract_id",
        F.col("nodes_export_id").alias("export_id"),
        F.col("nodes_exported_at").alias("exported_at"),
        F.from_json(F.col("nodes_payload"), NODES_PAYLOAD_SCHEMA).alias("obj"),
    )
    files = files.select(
        "contract_id", "export_id", "exported_at",
        decode_string_array(F.col("obj.xpaths")).alias("xs"),
        decode_string_array(F.col("obj.segmentedTexts")).alias("ts"),
    )
    xs, ts = F.col("xs"), F.col("ts")
    decoded = (xs.isNotNull() & ts.isNotNull() & (F.size(xs) == F.size(ts))
               & ~F.exists(xs, lambda x: x.isNull()) & ~F.exists(ts, lambda t: t.isNull()))
    return files.withColumn("decoded", decoded)


def decode_node_files(current: DataFrame, corrections: DataFrame | None = None) -> DataFrame:
    """Per contract with a current nodes file: ``decoded`` (true when the
    payload holds equal-length string arrays without nulls), ``n_pairs``,
    and ``kept``, the array of kept (xpath, text) pairs in order.
    ``corrections`` replaces pairs before the filter: per contract a map from
    a pair's position to its new values, null when it was removed."""
    files = decoded_arrays(current)
    xs, ts, decoded = F.col("xs"), F.col("ts"), F.col("decoded")
    pairs = F.arrays_zip(xs.alias("xpath"), ts.alias("text"))
    if corrections is not None:
        files = files.join(corrections, "contract_id", "left")
        pairs = F.transform(pairs, lambda p, i: corrected(p, F.col("corrections"), i))
    kept = F.filter(pairs, lambda p: p["text"].isNotNull() & ~is_hidden_or_blank_xpath(p["xpath"]))
    return files.select(
        "contract_id", "export_id", "exported_at",
        "decoded",
        F.when(decoded, F.size(xs)).alias("n_pairs"),
        F.when(decoded, kept).alias("kept"),
    )


def contract_nodes(decoded_files: DataFrame) -> DataFrame:
    """(contract_id, node_order, xpath, text) of every decodable contract."""
    good = decoded_files.where("decoded")
    exploded = good.select("contract_id", F.posexplode("kept").alias("node_order", "node"))
    return exploded.select(
        "contract_id",
        F.col("node_order").cast("int").alias("node_order"),
        F.col("node.xpath").alias("xpath"),
        F.col("node.text").alias("text"),
    )


def node_quarantine(decoded_files: DataFrame) -> DataFrame:
    """Contracts whose current nodes file cannot be decoded."""
    return (decoded_files.where(~F.col("decoded"))
            .select("contract_id", "export_id", F.lit("nodes_bad").alias("reason")))


def node_filter_counts(decoded_files: DataFrame) -> DataFrame:
    """Pairs before and after the script/noscript/blank filter, per contract."""
    good = decoded_files.where("decoded")
    return good.select(
        "contract_id",
        F.col("n_pairs").cast("bigint").alias("n_before"),
        (F.col("n_pairs") - F.size("kept")).cast("bigint").alias("n_dropped"),
    )


def normalize_newlines(nodes: DataFrame) -> DataFrame:
    """Line feeds become spaces; every other character stays."""
    return nodes.withColumn("text", newline_to_space(F.col("text")))


def strip_non_ascii(nodes: DataFrame) -> DataFrame:
    """Keep only U+0000..U+007F; ``n_removed`` counts dropped characters."""
    stripped = ascii_only(F.col("text"))
    return nodes.select(
        "contract_id", "node_order",
        stripped.alias("text"),
        (char_length(F.col("text")) - char_length(stripped)).cast("int").alias("n_removed"),
    )


def search_text(nodes: DataFrame, literal: str) -> DataFrame:
    """Nodes whose text contains ``literal``, with its first 0-based position."""
    pos = F.locate(literal, F.col("text"))
    return (nodes.where(F.col("text").contains(literal))
            .select("contract_id", "node_order", "xpath", (pos - 1).cast("int").alias("first_pos")))


def ordered_node_lists(decoded_files: DataFrame, text_transform=None) -> DataFrame:
    """One row per contract with its node xpaths and texts in node order.

    Built from the per-contract array directly, so no group is collected.
    """
    good = decoded_files.where(F.col("decoded") & (F.size("kept") > 0))
    texts = F.transform("kept", lambda p: p["text"])
    if text_transform is not None:
        texts = F.transform(texts, text_transform)
    return good.select(
        "contract_id",
        texts.alias("texts"),
        F.transform("kept", lambda p: p["xpath"]).alias("xpaths"),
        F.size("kept").cast("int").alias("n_nodes"),
    )


def repack_nodes(decoded_files: DataFrame) -> DataFrame:
    """Filtered nodes packed back into export form: arrays as JSON text."""
    lists = ordered_node_lists(decoded_files)
    return lists.select(
        "contract_id",
        F.to_json("xpaths").alias("xpaths_json"),
        F.to_json("texts").alias("texts_json"),
        "n_nodes",
    )


def node_length_quantiles(nodes: DataFrame, quantiles=(0.5, 0.9, 0.99, 1.0),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of node text length (exact maximum for q=1).

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, so no node list is ever gathered; its rank error is below
    1/accuracy of the row count.
    """
    lengths = nodes.select(char_length(F.col("text")).cast("bigint").alias("len"))
    qs = [q for q in quantiles if q < 1.0]
    stats = lengths.agg(
        F.percentile_approx("len", qs, accuracy).alias("approx"),
        F.max("len").alias("max_len"),
        F.count(F.lit(1)).alias("n"),
    )
    rows = [F.struct(F.lit(float(q)).alias("q"), F.col("approx")[i].alias("value"))
            for i, q in enumerate(qs)]
    if 1.0 in quantiles:
        rows.append(F.struct(F.lit(1.0).alias("q"), F.col("max_len").alias("value")))
    return stats.select(F.explode(F.array(*rows)).alias("r"), "n").select(
        F.col("r.q").alias("q"), F.col("r.value").cast("bigint").alias("value"), "n")


def split_title_nodes(nodes: DataFrame, highlights: DataFrame) -> DataFrame:
    """Split a node holding a section number and a title into pieces.

    ``nodes``: (contract_id, node_order, xpath, text), newlines already
    replaced. ``highlights``: (contract_id, xpath, text, label) of number and
    title highlights (label contains sn or st), newlines replaced.

    An xpath qualifies when it names exactly one node and at least two such
    highlights; when exactly one of them is a title (label contains st) and
    its text T occurs in the node text, the node becomes [before T, T, rest],
    the rest only when non-empty. All counting is done by aggregation on
    (contract_id, xpath); nodes are renumbered per contract afterwards.
    """
    node_counts = nodes.groupBy("contract_id", "xpath").agg(F.count(F.lit(1)).alias("n_nodes"))
    is_title = F.col("label").contains("st")
    hl_counts = highlights.groupBy("contract_id", "xpath").agg(
        F.count(F.lit(1)).alias("n_hl"),
        F.count_if(is_title).alias("n_title"),
        F.min(F.when(is_title, F.col("text"))).alias("title"),
    )
    targets = (node_counts.join(hl_counts, ["contract_id", "xpath"])
               .where((F.col("n_nodes") == 1) & (F.col("n_hl") >= 2) & (F.col("n_title") == 1))
               .select("contract_id", "xpath", "title"))
    joined = nodes.join(targets, ["contract_id", "xpath"], "left")
    text, title = F.col("text"), F.col("title")
    pos = F.expr("locate(title, text)")
    found = title.isNotNull() & (pos > 0)
    before = F.substring(text, F.lit(1), pos - 1)
    after = F.expr("substring(text, locate(title, text) + char_length(title))")
    pieces = F.when(
        found,
        F.when(after != "", F.array(before, title, after)).otherwise(F.array(before, title)),
    ).otherwise(F.array(text))
    exploded = joined.select("contract_id", "node_order", "xpath",
                             F.posexplode(pieces).alias("piece", "text"))
    w = Window.partitionBy("contract_id").orderBy("node_order", "piece")
    return exploded.select(
        "contract_id",
        (F.row_number().over(w) - 1).cast("int").alias("node_order"),
        "xpath", "text",
    )
