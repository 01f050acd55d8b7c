"""Whole segments in tagged word pieces: scoring them, and finding the
pieces that an annotation box covers."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqmark.functions.columns import is_inside_tag, tag_code, without_white_space

SIDES = ("gold", "pred")


def _starts(tag: Column, before: Column) -> Column:
    """Whether ``tag`` starts a segment when the row before has tag ``before``
    (null: there is none)."""
    fresh = (before.isNull() | ~is_inside_tag(before) | before.rlike("^[es]_")
             | ~tag_code(tag).eqNullSafe(tag_code(before)))
    return is_inside_tag(tag) & (tag.rlike("^[bs]_") | fresh)


def segment_boundaries(records: DataFrame) -> DataFrame:
    """Gold-labelled pieces with, for the gold and the predicted tags, whether
    a segment starts or ends there and the place of the latest start so far.

    Neighbours may lie in another window. As one contract may hold a large
    share of all pieces, only one summary row per window is ordered over a
    contract; pieces are ordered inside their window.
    """
    keys = ["contract_id", "window_idx"]
    tags = F.struct("gold", "pred")
    inside = Window.partitionBy(*keys).orderBy("token_pos")
    rows = (records.where(F.col("gold_tag").isNotNull())
            .select(*keys, "token_pos", F.col("gold_tag").alias("gold"),
                    F.coalesce("pred_tag", F.lit("o")).alias("pred"))
            .select("*", F.lag(tags).over(inside).alias("before"), F.lead(tags).over(inside).alias("after")))

    place = F.struct("window_idx", "token_pos")
    latest = [F.max(F.when(F.col("before").isNotNull() & _starts(F.col(s), F.col(f"before.{s}")), place))
              .alias(f"{s}_inner") for s in SIDES]
    windows = rows.groupBy(*keys).agg(
        F.min("token_pos").alias("token_pos"), F.min_by(tags, "token_pos").alias("first"),
        F.max_by(tags, "token_pos").alias("last"), *latest)
    order = Window.partitionBy("contract_id").orderBy("window_idx")
    windows = windows.select("*", F.lag("last").over(order).alias("window_before"),
                             F.lead("first").over(order).alias("window_after"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.max(F.coalesce(
        f"{s}_inner", F.when(_starts(F.col(f"first.{s}"), F.col(f"window_before.{s}")), place)))
        .over(earlier).alias(f"{s}_carried") for s in SIDES]
    rows = rows.join(windows.select(*keys, "window_before", "window_after", *carried), keys)

    rows = rows.withColumns({"before": F.coalesce("before", "window_before"),
                             "after": F.coalesce("after", "window_after")})
    for s in SIDES:
        tag, after = F.col(s), F.col(f"after.{s}")
        rows = rows.withColumns({
            f"{s}_starts": _starts(tag, F.col(f"before.{s}")),
            f"{s}_ends": is_inside_tag(tag) & (after.isNull() | ~is_inside_tag(after) | _starts(after, tag))})
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("*", *[F.coalesce(
        F.max(F.when(F.col(f"{s}_starts"), place)).over(upto), F.col(f"{s}_carried")).alias(f"{s}_from")
        for s in SIDES])


def segment_scores(records: DataFrame, tag_labels: DataFrame) -> DataFrame:
    """Precision, recall and F1 per label code over whole segments. A predicted
    segment counts as correct when a gold one has the same extent and code."""
    gold, pred = tag_code(F.col("gold")), tag_code(F.col("pred"))
    correct = (F.col("gold_ends") & F.col("pred_ends") & (F.col("gold_from") == F.col("pred_from"))
               & gold.eqNullSafe(pred))

    def part(code: Column, n_gold: Column, n_pred: Column, n_correct: Column) -> Column:
        return F.struct(code.alias("label_code"), n_gold.cast("long").alias("n_gold"),
                        n_pred.cast("long").alias("n_pred"), n_correct.cast("long").alias("n_correct"))

    none = F.lit(0)
    counts = (segment_boundaries(records)
              .select(F.explode(F.array(part(gold, F.col("gold_starts"), none, F.coalesce(correct, F.lit(False))),
                                        part(pred, none, F.col("pred_starts"), none))).alias("c"))
              .select("c.*").groupBy("label_code")
              .agg(*[F.sum(c).alias(c) for c in ("n_gold", "n_pred", "n_correct")]))
    codes = tag_labels.select("label_code").where(F.col("label_code").isNotNull()).distinct()
    out = codes.join(counts, "label_code", "left").fillna(0, ["n_gold", "n_pred", "n_correct"])
    p, r = F.col("precision"), F.col("recall")
    return (out.withColumn("precision", F.try_divide(F.col("n_correct").cast("double"), F.col("n_pred")))
            .withColumn("recall", F.try_divide(F.col("n_correct").cast("double"), F.col("n_gold")))
            .withColumn("f1", F.try_divide(2 * p * r, p + r)))


def _covered_pieces(pieces: pd.DataFrame, boxes: pd.DataFrame) -> pd.DataFrame:
    """Tags of the pieces that each box's text covers, on one xpath."""
    pieces = pieces[pieces["piece"] != ""].sort_values(["window_idx", "token_pos"])
    texts = pieces["piece"].tolist()
    starts = list(accumulate(map(len, texts), initial=0))[:-1]
    joined, gold, pred = "".join(texts), pieces["gold_tag"].tolist(), pieces["pred_tag"].tolist()
    out = []
    for cid, slot, text in zip(boxes["contract_id"], boxes["slot_idx"], boxes["compact"]):
        at = joined.find(text) if text else -1
        first, end = (bisect_left(starts, at), bisect_left(starts, at + len(text))) if at >= 0 else (0, 0)
        tags = Counter(t for t in pred[first:end] if t is not None)
        out.append((cid, slot, next((t for t in gold[first:end] if t is not None), None),
                    max(tags, key=tags.get) if tags else None, end - first))
    return pd.DataFrame(out, columns=["contract_id", "slot_idx", "gold_tag", "pred_tag", "n_pieces"])


def segment_prediction_records(first_rows: DataFrame, records: DataFrame, scored: DataFrame) -> DataFrame:
    """One record per annotation slot of the ``scored`` contracts: label and box
    of its first row, gold tag and most frequent predicted tag of its pieces.

    A slot's pieces are those that start inside the first occurrence of its
    text in the pieces of the same xpath, white space left aside. The pieces
    of one page element form a group, and only elements with a slot are sent.
    """
    rows = first_rows.join(scored.select("contract_id").distinct(), "contract_id", "left_semi")
    boxes = rows.select("contract_id", "xpath", "slot_idx",
                        F.coalesce(without_white_space(F.col("text")), F.lit("")).alias("compact"))
    pieces = (records.join(boxes, ["contract_id", "xpath"], "left_semi")
              .select("contract_id", "xpath", "window_idx", "token_pos", "gold_tag", "pred_tag",
                      without_white_space(F.regexp_replace("token", "^##", "")).alias("piece")))
    keys = ["contract_id", "xpath"]
    found = pieces.groupBy(*keys).cogroup(boxes.groupBy(*keys)).applyInPandas(
        _covered_pieces, "contract_id long, slot_idx int, gold_tag string, pred_tag string, n_pieces int")
    return rows.join(found, ["contract_id", "slot_idx"]).select(
        "contract_id", "slot_idx", "label", "top", "left", "width", "height", "gold_tag", "pred_tag", "n_pieces")
