"""Manual-edit mode of the tagging job.

The job stages two of its tables per contract as drafts: the highlight rows
in reading order (before the title and duplicate rules) and the node table
(after splitting, before alignment). A person may correct a draft, for
example re-label a box or fix a text, and then run the job again in edit
mode: a contract's staged draft replaces all of its computed rows, the
title and duplicate rules run again on the staged highlight rows, the
nodes are aligned and tagged again, and the run-time rules are checked.

A third, optional draft holds tagged rows: a contract staged there keeps
its staged tags for the final checks, as when a person fixes a tag by hand
after tagging.

Replacing is per contract (``left_anti`` on the staged contract ids, then
``unionByName``), so contracts without drafts keep their computed rows and
no contract is read twice.

Drafts may also hold single corrected rows of the exports instead of whole
tables (``with_corrections``): those replace the exported rows before any
filter, and every later step runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmark.operators.nodes import decode_node_files
from seqmark.operators.tagging import sequence_violations
from seqmark.plans.workload import Workload

# Columns of the staged highlight draft: ordered highlight rows.
HIGHLIGHT_DRAFT_COLUMNS = ["contract_id", "slot_idx", "member_idx", "xpath", "text", "label",
                           "top", "left", "width", "height", "num_entries", "top_line",
                           "hl_order", "size"]

# Columns of the staged node draft.
NODE_DRAFT_COLUMNS = ["contract_id", "node_order", "xpath", "text"]

TAGGED_COLUMNS = ["contract_id", "node_order", "xpath", "tagged_sequence"]


def replace_by_contract(computed: DataFrame, staged: DataFrame | None) -> DataFrame:
    """Rows of ``computed`` for contracts without a draft, plus every staged row."""
    if staged is None:
        return computed
    staged = staged.select(*computed.columns)
    drafted = staged.select("contract_id").distinct()
    return computed.join(drafted, "contract_id", "left_anti").unionByName(staged)


def highlight_draft(w: Workload) -> DataFrame:
    """The highlight rows the job stages as a draft."""
    return w.ordered_highlights.select(*HIGHLIGHT_DRAFT_COLUMNS)


def node_draft(w: Workload) -> DataFrame:
    """The node table the job stages as a draft."""
    return w.split_nodes.select(*NODE_DRAFT_COLUMNS)


def rerun_with_drafts(w: Workload, staged_highlights: DataFrame | None,
                      staged_nodes: DataFrame | None,
                      staged_tags: DataFrame | None = None) -> dict[str, DataFrame]:
    """Re-run the rules, alignment and tagging with staged drafts in place.

    Returns ``tagged`` (with ``source``: staged or computed), ``violations``
    (BIES transition checks on the final tags) and ``audit`` (rows the
    re-run rules removed).
    """
    ordered = replace_by_contract(highlight_draft(w), staged_highlights)
    nodes = replace_by_contract(node_draft(w), staged_nodes)
    edited = Workload(w.spark, w.data_dir, checkpoint=w.checkpoint, frames={
        "node_exports": w.node_exports,
        "highlight_exports": w.highlight_exports,
        "ordered_highlights": ordered,
        "split_nodes": nodes,
    })
    computed = edited.tagged.withColumn("source", F.lit("computed"))
    if staged_tags is not None:
        staged = staged_tags.select(*TAGGED_COLUMNS).withColumn("source", F.lit("staged"))
        tagged = replace_by_contract(computed, staged)
    else:
        tagged = computed
    return {"tagged": tagged,
            "violations": sequence_violations(tagged.select(*TAGGED_COLUMNS)),
            "audit": edited.audit_rows}


def _by_place(drafts: DataFrame, place: list[str], values: list[str], exported: DataFrame) -> DataFrame:
    """Per contract a map from a row's place to its corrected values. The
    latest correction of a row counts; those saved before the current file was
    exported (``exported``: contract_id, exported_at) are out of date."""
    latest = (drafts.join(exported, "contract_id").where(F.col("saved_at") > F.col("exported_at"))
              .groupBy("contract_id", *place)
              .agg(F.max_by(F.struct(*values), F.struct("saved_at", "draft_id")).alias("value")))
    key = F.struct(*place) if len(place) > 1 else F.col(place[0])
    return latest.groupBy("contract_id").agg(
        F.map_from_entries(F.collect_list(F.struct(key.alias("key"), "value"))).alias("corrections"))


def with_corrections(w: Workload, highlight_drafts: DataFrame, node_drafts: DataFrame) -> tuple[Workload, DataFrame]:
    """The workload with rows corrected by hand in place of the exported ones,
    and the contracts that have corrections.

    A row whose corrected values are null was removed. Corrections of rows that
    the current main files do not have are ignored.
    """
    def exported(time: str) -> DataFrame:
        return w.current_times.select("contract_id", F.col(time).alias("exported_at"))

    nodes = _by_place(node_drafts, ["node_idx"], ["xpath", "text"], exported("nodes_exported_at"))
    rows = _by_place(highlight_drafts, ["slot_idx", "member_idx"], ["xpath", "text", "label"],
                     exported("hl_exported_at"))
    edited = Workload(w.spark, w.data_dir, checkpoint=w.checkpoint, frames={
        "node_files": w._stage(decode_node_files(w.current_node_files, nodes)),
        "highlight_files": w._stage(w.highlight_files.join(rows, "contract_id", "left")),
    })
    return edited, nodes.select("contract_id").union(rows.select("contract_id")).distinct()
