"""Word-piece level operators over model output.

``token_logits`` holds one row per word piece of each model window. One
contract may hold a large share of all pieces, so nothing here partitions
by contract alone: per-window work is partitioned by (contract_id,
window_idx), and positions in a contract's whole sequence are built with
the two-level scans of ``seqmark.operators.scans``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql import functions as F

from seqmark.constants import (IGNORED_LABEL_ID, PAD_TOKEN, SECTION_NUMBER_CODES,
                               WINDOW_LENGTH)
from seqmark.functions.columns import char_length, is_special_token
from seqmark.operators.scans import running_sum


PREDICTION_RECORD_SCHEMA = StructType([
    StructField("contract_id", LongType()),
    StructField("window_idx", IntegerType()),
    StructField("token_pos", IntegerType()),
    StructField("token", StringType()),
    StructField("xpath", StringType()),
    StructField("pred_label_id", IntegerType()),
    StructField("pred_tag", StringType()),
    StructField("gold_tag", StringType()),
])


def argmax_ignoring_nan(logits) -> F.Column:
    """0-based index of the largest score, NaN ignored, first of ties; null
    when every score is NaN."""
    valid = F.filter(logits, lambda x: ~F.isnan(x))
    best = F.array_max(valid)
    return F.when(F.size(valid) > 0, F.array_position(logits, best) - 1).cast("int")


def prediction_records(token_logits: DataFrame, tag_labels: DataFrame) -> DataFrame:
    """One row per non-special piece with its predicted and gold tags."""
    labels = tag_labels.select("label_id", "tag")
    pieces = token_logits.where(~is_special_token(F.col("token"))).select(
        "contract_id", "window_idx", "token_pos", "token", "xpath", "gold_label_id",
        argmax_ignoring_nan(F.col("logits")).alias("pred_label_id"))
    pred = labels.select(F.col("label_id").alias("pred_label_id"), F.col("tag").alias("pred_tag"))
    gold = labels.select(F.col("label_id").alias("gold_label_id"), F.col("tag").alias("gold_tag"))
    out = pieces.join(pred, "pred_label_id", "left").join(gold, "gold_label_id", "left")
    return out.select("contract_id", "window_idx", "token_pos", "token", "xpath",
                      "pred_label_id", "pred_tag",
                      F.when(F.col("gold_label_id") != IGNORED_LABEL_ID, F.col("gold_tag"))
                      .alias("gold_tag"))


def prediction_flags(records: DataFrame) -> DataFrame:
    """Mismatch and section-number flags of each gold-labelled piece."""
    rows = records.where(F.col("gold_tag").isNotNull())
    pred_code = F.when(F.col("pred_tag").isNotNull() & (F.col("pred_tag") != "o"),
                       F.split(F.col("pred_tag"), "_", 2)[1])
    return rows.select(
        "contract_id", "window_idx", "token_pos", "pred_tag", "gold_tag",
        (~F.col("pred_tag").eqNullSafe(F.col("gold_tag"))).alias("mismatch"),
        pred_code.alias("pred_code"),
        F.coalesce(pred_code.isin(*SECTION_NUMBER_CODES), F.lit(False)).alias(
            "is_section_number"),
    )


def _counts_per_key(contributions: DataFrame, key: str) -> DataFrame:
    """Sum the (g, p, c) contributions per key in one map-side-combined
    aggregation; rows whose key is null count nowhere."""
    x = contributions.select(F.explode("contrib").alias("x")).where(F.col("x.k").isNotNull())
    return x.groupBy(F.col("x.k").alias(key)).agg(
        F.sum("x.g").alias("n_gold"), F.sum("x.p").alias("n_pred"), F.sum("x.c").alias("n_correct"))


def _contribution(k, g, p, c):
    return F.struct(k.alias("k"), F.lit(g).alias("g"), F.lit(p).alias("p"), c.alias("c"))


def eval_by_tag(records: DataFrame, tag_labels: DataFrame) -> DataFrame:
    """Per-tag precision, recall and F1 over gold-labelled pieces.

    Each piece contributes once to its gold tag (gold count, and correct
    when the prediction equals it) and once to its predicted tag, so all
    three counts come from one pass and one aggregation over the pieces.
    """
    rows = records.where(F.col("gold_tag").isNotNull())
    correct = F.coalesce((F.col("pred_tag") == F.col("gold_tag")).cast("long"), F.lit(0))
    contrib = rows.select(F.array(
        _contribution(F.col("gold_tag"), 1, 0, correct),
        _contribution(F.col("pred_tag"), 0, 1, F.lit(0).cast("long")),
    ).alias("contrib"))
    counts = _counts_per_key(contrib, "tag")
    labels = tag_labels.select("tag")
    out = labels.join(counts, "tag", "left").na.fill(0, ["n_gold", "n_pred", "n_correct"])
    precision = F.try_divide(F.col("n_correct").cast("double"), F.col("n_pred"))
    recall = F.try_divide(F.col("n_correct").cast("double"), F.col("n_gold"))
    out = out.select("tag", F.col("n_gold").cast("bigint").alias("n_gold"),
                     F.col("n_pred").cast("bigint").alias("n_pred"),
                     F.col("n_correct").cast("bigint").alias("n_correct"),
                     precision.alias("precision"), recall.alias("recall"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"),
                      F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def tag_frequency(token_logits: DataFrame, tag_labels: DataFrame) -> DataFrame:
    """Gold and predicted counts per tag, zero counts included, from one pass
    over the pieces: every piece counts for its gold label id, and a
    non-special piece also for its predicted label id."""
    pred = F.when(~is_special_token(F.col("token")), argmax_ignoring_nan(F.col("logits")))
    contrib = token_logits.select(F.array(
        _contribution(F.col("gold_label_id"), 1, 0, F.lit(0).cast("long")),
        _contribution(pred, 0, 1, F.lit(0).cast("long")),
    ).alias("contrib"))
    counts = _counts_per_key(contrib, "label_id")
    labels = tag_labels.select("label_id", "tag")
    out = labels.join(counts, "label_id", "left")
    return out.select("tag", F.coalesce("n_gold", F.lit(0)).cast("bigint").alias("n_gold"),
                      F.coalesce("n_pred", F.lit(0)).cast("bigint").alias("n_pred"))


def trim_special_tokens(token_logits: DataFrame) -> DataFrame:
    """Pieces strictly between the first and last special token of their window."""
    w = Window.partitionBy("contract_id", "window_idx")
    special_pos = F.when(is_special_token(F.col("token")), F.col("token_pos"))
    rows = token_logits.select("token_row_id", "contract_id", "window_idx", "token_pos", "token",
                               F.min(special_pos).over(w).alias("f"),
                               F.max(special_pos).over(w).alias("l"))
    return rows.where((F.col("token_pos") > F.col("f")) & (F.col("token_pos") < F.col("l"))).select(
        "token_row_id", "contract_id", "window_idx", "token_pos", "token")


def sequence_pieces(token_logits: DataFrame) -> DataFrame:
    """Non-special pieces with ``seq_pos``, their 0-based position in the
    contract's whole sequence ordered by (window_idx, token_pos)."""
    pieces = token_logits.where(~is_special_token(F.col("token")))
    with_pos = running_sum(pieces, "contract_id", "window_idx", ["token_pos"], F.lit(1), "_rank")
    return with_pos.withColumn("seq_pos", (F.col("_rank") - 1).cast("int")).drop("_rank")


def fixed_stride_windows(token_logits: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """Consecutive windows of at most ``length`` pieces over each sequence."""
    counts = (token_logits.where(~is_special_token(F.col("token")))
              .groupBy("contract_id").agg(F.count(F.lit(1)).alias("n")))
    n_windows = F.ceil(F.col("n") / F.lit(length)).cast("int")
    wins = counts.where(F.col("n") > 0).select(
        "contract_id", "n", F.explode(F.sequence(F.lit(0), n_windows - 1)).alias("window"))
    start = F.col("window") * F.lit(length)
    end = F.least(start + F.lit(length), F.col("n"))
    return wins.select("contract_id", F.col("window").cast("int").alias("window"),
                       start.cast("int").alias("start"), end.cast("int").alias("end"),
                       (end - start).cast("int").alias("n_tokens"))


def padded_windows(pieces: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """Each fixed-stride window's pieces in order, padded to ``length``, with
    the attention mask (1 real, 0 pad). Groups hold at most ``length`` rows."""
    rows = pieces.select("contract_id", (F.col("seq_pos") / length).cast("int").alias("window"),
                         F.col("seq_pos"), "token")
    grouped = rows.groupBy("contract_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("seq_pos", "token"))).alias("items"))
    tokens = F.transform("items", lambda x: x["token"])
    n_pad = F.lit(length) - F.size("items")
    return grouped.select(
        "contract_id", "window",
        F.concat(tokens, F.array_repeat(F.lit(PAD_TOKEN), n_pad)).alias("tokens"),
        F.concat(F.array_repeat(F.lit(1), F.size("items")), F.array_repeat(F.lit(0), n_pad))
        .alias("attention"),
    )


def non_special_pieces(token_logits: DataFrame) -> DataFrame:
    """The pieces that prediction records are made of, without their scores."""
    return token_logits.where(~is_special_token(F.col("token"))).select(
        "contract_id", "window_idx", "token_pos", "token", "xpath")


def token_offsets(records: DataFrame) -> DataFrame:
    """Offset of each piece inside the run of consecutive pieces sharing its
    xpath (null equals null), and a colour index cycling over 5.

    A run may span windows. The work is one pass over the pieces in three
    steps, so the input is read once:

    1. inside each window (partitioned by contract and window, at most a few
       hundred pieces): rank, running character total, previous xpath;
    2. one summary row per window: piece and character totals, first and
       last xpath, and the last run start strictly inside the window; a
       window function over a contract's summary rows (hundreds of times
       fewer than pieces) gives each window its offsets, whether its first
       piece starts a run, and the last run start before it;
    3. one join of the summary back to the pieces, already partitioned by
       (contract, window), and a running max inside the window for the
       latest run start at or before each piece.
    """
    keys = ["contract_id", "window_idx"]
    in_window = Window.partitionBy(*keys).orderBy("token_pos")
    upto = in_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = records.select(*keys, "token_pos", "xpath",
                          char_length(F.col("token")).alias("len"))
    rows = rows.select(
        "*",
        F.row_number().over(in_window).alias("_rank"),
        F.sum("len").over(upto).alias("_chars"),
        F.lag(F.struct("xpath")).over(in_window).alias("_prev"),
    )
    inner_start = F.col("_prev").isNotNull() & ~F.col("xpath").eqNullSafe(F.col("_prev.xpath"))
    rows = rows.withColumn("_inner_start", inner_start)

    inner_run = F.struct((F.col("_rank") - 1).alias("seq"),
                         (F.col("_chars") - F.col("len")).alias("before"))
    summary = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("len").alias("_c"),
        F.min_by(F.struct("xpath"), "token_pos").alias("_first_x"),
        F.max_by(F.struct("xpath"), "token_pos").alias("_last_x"),
        F.max(F.when(F.col("_inner_start"), inner_run)).alias("_inner_last"),
    )
    by_window = Window.partitionBy("contract_id").orderBy("window_idx")
    before = by_window.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "*",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off_c"),
        F.lag("_last_x").over(by_window).alias("_prev_last"),
    )
    first_starts = (F.col("_prev_last").isNull()
                    | ~F.col("_first_x.xpath").eqNullSafe(F.col("_prev_last.xpath")))
    last_start = F.when(F.col("_inner_last").isNotNull(), F.struct(
        (F.col("_off_n") + F.col("_inner_last.seq")).alias("seq"),
        (F.col("_off_c") + F.col("_inner_last.before")).alias("before"),
    )).when(first_starts, F.struct(F.col("_off_n").alias("seq"), F.col("_off_c").alias("before")))
    summary = summary.select(*keys, "_off_n", "_off_c", first_starts.alias("_first_starts"),
                             last_start.alias("_last_start"))
    summary = summary.select(*keys, "_off_n", "_off_c", "_first_starts",
                             F.max("_last_start").over(before).alias("_carried"))

    out = rows.join(summary, keys)
    seq = F.col("_off_n") + F.col("_rank") - 1
    chars_before = F.col("_off_c") + F.col("_chars") - F.col("len")
    start = F.when(F.col("_prev").isNull(), F.col("_first_starts")).otherwise(
        F.col("_inner_start"))
    out = out.select(*keys, "token_pos", seq.alias("_seq"), chars_before.alias("_before"),
                     F.when(start, F.struct(seq.alias("seq"), chars_before.alias("before")))
                     .alias("_here"), "_carried")
    run = F.coalesce(F.max("_here").over(upto), F.col("_carried"))
    out = out.select(*keys, "token_pos", "_seq", "_before", run.alias("_run"))
    return out.select(
        *keys, "token_pos",
        (F.col("_before") - F.col("_run.before")).cast("int").alias("offset"),
        F.pmod(F.col("_seq") - F.col("_run.seq"), F.lit(5)).cast("int").alias("colour_idx"),
    )


def boundary_windows_of(labelled: np.ndarray, n: int, length: int) -> list[tuple[int, int]]:
    """Windows of at most ``length`` pieces that end just before a labelled
    piece, given the sorted positions of the labelled ones among ``n``.

    From start s: the last window when n - s <= length; else the end is the
    last labelled position in (s, s + length], or s + length if there is none.
    """
    out, start = [], 0
    while n - start > length:
        at = int(np.searchsorted(labelled, start + length, side="right")) - 1
        end = int(labelled[at]) if at >= 0 and labelled[at] > start else start + length
        out.append((start, end))
        start = end
    if start < n:
        out.append((start, n))
    return out


BOUNDARY_SCHEMA = "contract_id long, window int, start int, end int"
PACKED_PIECES = 4096


def label_boundary_windows(pieces: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """Training windows of at most ``length`` pieces that end just before a
    labelled piece. ``pieces`` carries ``seq_pos`` and ``gold_label_id``.

    Stretches of 4,096 pieces are first reduced to one row each with the
    positions of their labelled pieces, so a contract reaches the task that
    cuts it as a few packed rows, however long it is.
    """
    position = F.when(F.col("gold_label_id") != IGNORED_LABEL_ID, F.col("seq_pos"))
    packed = (pieces.groupBy("contract_id", F.floor(F.col("seq_pos") / PACKED_PIECES).alias("stretch"))
              .agg(F.collect_list(position.cast("long")).alias("labelled"), F.count(F.lit(1)).alias("n")))

    def cut(part: pd.DataFrame) -> pd.DataFrame:
        labelled = np.sort(np.concatenate(part["labelled"].to_list()))
        out = pd.DataFrame(boundary_windows_of(labelled, int(part["n"].sum()), length),
                           columns=["start", "end"])
        return out.assign(contract_id=part["contract_id"].iloc[0], window=range(len(out)))[
            ["contract_id", "window", "start", "end"]]

    return packed.groupBy("contract_id").applyInPandas(cut, BOUNDARY_SCHEMA)


def mismatch_tally(flags: DataFrame) -> DataFrame:
    """(gold_tag, n_pieces, n_mismatch) over the flagged pieces."""
    return flags.groupBy("gold_tag").agg(F.count(F.lit(1)).alias("n_pieces"),
                                         F.count_if("mismatch").alias("n_mismatch"))
