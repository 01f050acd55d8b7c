"""Checks and mappings on BIES-tagged node sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns of the quality report that must hold for a contract's tags to be used.
RULE_COLUMNS = ("hl_increasing", "no_lost_highlight", "tag_count_ok", "tags_ok")


def tag_prefix(tag: Column) -> Column:
    """b, i, e, s or o: the part of a tag before its first underscore."""
    return F.when(tag == "o", F.lit("o")).otherwise(F.split(tag, "_", 2)[0])


def sequence_violations(tagged: DataFrame) -> DataFrame:
    """BIES transition violations per tagged contract.

    b: a previous row that is not s/o/e, or no next row / a next row that is
    not i/e. i: previous missing or not b/i, next missing or not i/e.
    e: previous missing or not b/i, or a next row that is not s/o/b.
    Row 0 has no previous row.
    """
    w = Window.partitionBy("contract_id").orderBy("node_order")
    p = tag_prefix(F.col("tagged_sequence"))
    rows = tagged.select("contract_id", p.alias("p"), F.lag(p).over(w).alias("prev"),
                         F.lead(p).over(w).alias("next"))
    prev, nxt, cur = F.col("prev"), F.col("next"), F.col("p")
    prev_bi = F.coalesce(prev.isin("b", "i"), F.lit(False))
    next_ie = F.coalesce(nxt.isin("i", "e"), F.lit(False))
    b_bad = (prev.isNotNull() & ~prev.isin("s", "o", "e")) | ~next_ie
    i_bad = ~prev_bi | ~next_ie
    e_bad = ~prev_bi | (nxt.isNotNull() & ~nxt.isin("s", "o", "b"))
    return rows.groupBy("contract_id").agg(
        F.count_if((cur == "b") & b_bad).alias("n_b_bad"),
        F.count_if((cur == "i") & i_bad).alias("n_i_bad"),
        F.count_if((cur == "e") & e_bad).alias("n_e_bad"),
    )


def map_label_ids(tagged: DataFrame, tag_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(mapped rows, quarantine). A contract with any tag missing from the
    label map is quarantined as a whole."""
    labels = tag_labels.select("tag", "label_id")
    joined = tagged.join(labels, tagged["tagged_sequence"] == labels["tag"], "left")
    bad = (joined.where(F.col("label_id").isNull()).select("contract_id").distinct()
           .withColumn("reason", F.lit("unmapped_tag")))
    good = joined.join(bad.select("contract_id"), "contract_id", "left_anti")
    return (good.select("contract_id", "node_order", "tagged_sequence",
                        F.col("label_id").cast("int").alias("label_id")), bad)


def quality_report(nodes: DataFrame, rows: DataFrame, alignment: DataFrame, kept: DataFrame,
                   tagged: DataFrame, violations: DataFrame) -> DataFrame:
    """One row per contract with nodes and highlight rows, with the run-time
    rules of the tagging job as pass/fail columns."""
    base = (nodes.select("contract_id").distinct()
            .join(rows.select("contract_id").distinct(), "contract_id"))
    w = Window.partitionBy("contract_id").orderBy("node_order")
    prev_hl = F.lag("hl_order").over(w)
    adj = alignment.select("contract_id", "hl_order", prev_hl.alias("prev_hl"))
    inc = adj.groupBy("contract_id").agg(F.bool_and(F.when(
        F.col("hl_order").isNotNull() & F.col("prev_hl").isNotNull(),
        F.col("hl_order") > F.col("prev_hl"))).alias("hl_increasing"))
    matched = alignment.where(F.col("hl_order").isNotNull()).select("contract_id", "hl_order")
    lost = (kept.select("contract_id", "hl_order").join(matched, ["contract_id", "hl_order"],
                                                         "left_anti")
            .select("contract_id").distinct().withColumn("lost", F.lit(True)))
    n_kept = kept.groupBy("contract_id").agg(F.count(F.lit(1)).alias("n_kept"))
    n_tagged = tagged.groupBy("contract_id").agg(
        F.count_if(F.col("tagged_sequence") != "o").alias("n_tagged"))
    checks = violations.select("contract_id", (
        (F.col("n_b_bad") == 0) & (F.col("n_i_bad") == 0) & (F.col("n_e_bad") == 0))
        .alias("tags_ok"))
    out = (base.join(inc, "contract_id", "left").join(lost, "contract_id", "left")
           .join(n_kept, "contract_id", "left").join(n_tagged, "contract_id", "left")
           .join(checks, "contract_id", "left"))
    failed = F.col("n_tagged").isNull()
    return out.select(
        "contract_id",
        F.coalesce(F.col("hl_increasing"), F.lit(True)).alias("hl_increasing"),
        F.coalesce(~F.col("lost"), F.lit(True)).alias("no_lost_highlight"),
        F.when(~failed, F.col("n_tagged") <= F.coalesce(F.col("n_kept"), F.lit(0)))
        .alias("tag_count_ok"),
        F.when(~failed, F.col("tags_ok")).alias("tags_ok"),
        failed.alias("tagging_failed"),
    )


def tagging_quarantine(report: DataFrame, export_quarantine: DataFrame, without_highlights: DataFrame,
                       nodes: DataFrame, given: DataFrame) -> DataFrame:
    """(contract_id, reasons) of every contract of ``given`` that fails an export
    check or a rule of the quality report, or has nothing left to tag, so that
    each contract ends up tagged or with a reason."""
    rule_reasons = report.select("contract_id", F.explode(F.array_compact(F.array(
        *[F.when(~F.coalesce(F.col(r), F.lit(True)), F.lit(f"rule_{r}")) for r in RULE_COLUMNS],
        F.when(F.col("tagging_failed"), F.lit("tagging_failed")),
    ))).alias("reason"))
    export_reasons = export_quarantine.select("contract_id", F.explode("reasons").alias("reason"))
    no_nodes = (given.select("contract_id").distinct().join(nodes.select("contract_id"), "contract_id", "left_anti")
                .withColumn("reason", F.lit("no_nodes")))
    silent = without_highlights.unionByName(no_nodes).join(export_reasons, "contract_id", "left_anti")
    return (export_reasons.unionByName(rule_reasons).unionByName(silent).groupBy("contract_id")
            .agg(F.array_sort(F.collect_set("reason")).alias("reasons")))
