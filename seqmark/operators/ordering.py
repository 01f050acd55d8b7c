"""Reading order of highlight rows and the title/duplicate clean-up rules.

Boxes are grouped into visual lines by one pass over each contract's slots
in drawing order. A contract's slots come from its annotation files, so they
fit in one task; only their coordinates are sent there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqmark.constants import LINE_IOU_THRESHOLD
from seqmark.functions.columns import is_period_title_text


def line_tops_of(top: np.ndarray, height: np.ndarray,
                 threshold: float = LINE_IOU_THRESHOLD) -> np.ndarray:
    """Top of the visual line of each box, boxes given in drawing order.

    The parent of a box is the last earlier box that overlaps it vertically;
    a box without one is a root. S(j) is the set of roots of all earlier boxes
    overlapping j ({j} for a root), mintop(r) the smallest top over boxes whose
    S holds r, and the line's top is mintop(max S(j)). S keeps boxes that later
    moved to another line, which is why this is not a union-find.

    Boxes without a top or a positive height overlap nothing. Only boxes that
    begin near enough to overlap by ``threshold`` are compared, found in a list
    sorted by top, so the work grows with the boxes per line, not per contract.
    """
    top = np.where(height > 0, top, np.nan)
    bottom = top + height
    by_top = np.argsort(top, kind="stable")
    # An overlapping box is at most height / threshold high; a little more allows for rounding.
    first = np.searchsorted(top[by_top], top - 1.01 * height / threshold, side="left")
    last = np.searchsorted(top[by_top], top + 1.01 * height, side="right")
    root = np.arange(len(top))
    line = root.copy()
    least = np.full(len(top), np.inf)
    for j in range(len(top)):
        near = by_top[first[j]:last[j]]
        near = near[near < j]
        shared = np.minimum(bottom[near], bottom[j]) - np.maximum(top[near], top[j])
        spanned = np.maximum(bottom[near], bottom[j]) - np.minimum(top[near], top[j])
        earlier = near[(shared >= 0) & (shared / spanned > threshold)]
        if len(earlier):
            root[j] = root[earlier.max()]
            reached = root[earlier]
            line[j] = reached.max()
            np.minimum.at(least, reached, top[j])
        else:
            least[j] = top[j]
    return least[line]


def line_tops(rows: DataFrame, threshold: float = LINE_IOU_THRESHOLD) -> DataFrame:
    """``rows`` plus ``top_line``, the top of each row's visual line. The rows
    of a slot share its box, so they stand on one line."""

    def group(part: pd.DataFrame) -> pd.DataFrame:
        slots = part.drop_duplicates("slot_idx").sort_values("slot_idx")
        top, height = (slots[c].to_numpy(np.float64) for c in ("top", "height"))
        return slots[["contract_id", "slot_idx"]].assign(top_line=line_tops_of(top, height, threshold))

    boxes = rows.where(F.col("top").isNotNull() & (F.col("height") > 0)).select(
        "contract_id", "slot_idx", "top", "height")
    lines = boxes.groupBy("contract_id").applyInPandas(
        group, "contract_id long, slot_idx int, top_line double")
    return (rows.join(lines, ["contract_id", "slot_idx"], "left")
            .withColumn("top_line", F.coalesce("top_line", "top")))


def reading_order(lined: DataFrame) -> DataFrame:
    """Rank rows by (top_line, left, slot_idx, member_idx) into ``hl_order``
    and count rows per slot into ``size``. Missing coordinates sort last."""
    w = Window.partitionBy("contract_id").orderBy(
        F.col("top_line").asc_nulls_last(), F.col("left").asc_nulls_last(),
        "slot_idx", "member_idx")
    per_slot = Window.partitionBy("contract_id", "slot_idx")
    return lined.select(
        "*",
        (F.row_number().over(w) - 1).cast("int").alias("hl_order"),
        F.count(F.lit(1)).over(per_slot).cast("int").alias("size"),
    )


def flag_period_titles(ordered: DataFrame) -> DataFrame:
    """``removed``: title rows (label contains st) whose text is a stray
    leading period."""
    removed = F.col("label").contains("st") & is_period_title_text(F.col("text"))
    return ordered.withColumn("removed", F.coalesce(removed, F.lit(False)))


def drop_adjacent_duplicates(flagged: DataFrame) -> DataFrame:
    """On rows not removed as period titles, in hl_order: row k >= 1 is
    dropped when its text is empty, or when it repeats row k-1 on the same
    xpath as a title fragment (label contains st and either text starts with
    the other). Row k-1 is the preceding input row even when dropped itself.

    Returns all input rows with ``empty_text`` and ``duplicate_prefix``
    flags and, for kept rows, the renumbered ``hl_order`` and recounted
    ``size``.
    """
    rows = flagged.where(~F.col("removed")).drop("removed")
    w = Window.partitionBy("contract_id").orderBy("hl_order")
    prev_text = F.lag("text").over(w)
    prev_xpath = F.lag("xpath").over(w)
    first = F.row_number().over(w) == 1
    rows = rows.select("*", first.alias("_first"), prev_text.alias("_pt"),
                       prev_xpath.alias("_px"))
    text, pt = F.col("text"), F.col("_pt")
    empty = ~F.col("_first") & (text == "")
    dup = (~F.col("_first") & (F.col("xpath") == F.col("_px")) & F.col("label").contains("st")
           & (text.startswith(pt) | pt.startswith(text)))
    rows = rows.select("*", F.coalesce(empty, F.lit(False)).alias("empty_text"),
                       F.coalesce(dup, F.lit(False)).alias("duplicate_prefix"))
    return rows.drop("_first", "_pt", "_px")


def renumber_kept(marked: DataFrame) -> DataFrame:
    kept = marked.where(~F.col("empty_text") & ~F.col("duplicate_prefix"))
    w = Window.partitionBy("contract_id").orderBy("hl_order")
    per_slot = Window.partitionBy("contract_id", "slot_idx")
    return kept.select(
        *[c for c in kept.columns if c not in ("hl_order", "size", "empty_text",
                                                "duplicate_prefix")],
        F.col("hl_order").alias("old_hl_order"),
        (F.row_number().over(w) - 1).cast("int").alias("hl_order"),
        F.count(F.lit(1)).over(per_slot).cast("int").alias("size"),
    )


AUDIT_COLUMNS = ["contract_id", "slot_idx", "member_idx", "rule", "xpath", "text", "label",
                 "hl_order"]


def removed_rows(flagged: DataFrame, marked: DataFrame) -> DataFrame:
    """One row per (removed row, rule met), with the row's values and its
    hl_order before removal."""
    titles = flagged.where("removed").withColumn("rule", F.lit("period_title"))
    empties = marked.where("empty_text").withColumn("rule", F.lit("empty_text"))
    dups = marked.where("duplicate_prefix").withColumn("rule", F.lit("duplicate_prefix"))
    return (titles.select(*AUDIT_COLUMNS).unionByName(empties.select(*AUDIT_COLUMNS))
            .unionByName(dups.select(*AUDIT_COLUMNS)))
