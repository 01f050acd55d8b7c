"""Scoring word-piece windows with a trained segment tagger.

The tagger is any callable that takes a batch of windows (lists of pieces
with their attention masks) and returns, per window, one row of scores per
piece. ``score_windows`` runs it inside ``mapInArrow`` so each task loads
the model once (``scorer_factory`` is called on the executor) and scores
a few windows at a time, which bounds the scores in memory; windows are
independent, so they spread over all tasks however large a contract is. Only
real pieces (attention 1) are emitted. The predicted tag is the NaN-ignoring argmax of the scores mapped
through the label table, with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmark.operators.tagger import few_windows
from seqmark.operators.tokens import argmax_ignoring_nan

Scorer = Callable[[Sequence[Sequence[str]], Sequence[Sequence[int]]], Sequence[np.ndarray]]

SCORED_SCHEMA = ("contract_id long, window int, piece_pos int, token string, "
                 "logits array<float>")


def score_windows(windows: DataFrame, scorer_factory: Callable[[], Scorer]) -> DataFrame:
    """(contract_id, window, tokens, attention) -> one row per real piece with
    its scores."""
    types = {"contract_id": pa.int64(), "window": pa.int32(), "piece_pos": pa.int32(), "token": pa.string(),
             "logits": pa.list_(pa.float32())}

    def run(batches):
        scorer = scorer_factory()
        for part in few_windows(batches):
            cids, wins, tokens, masks = part.to_pydict().values()
            out = {name: [] for name in types}
            for cid, win, toks, mask, s in zip(cids, wins, tokens, masks, scorer(tokens, masks)):
                for pos, (tok, m) in enumerate(zip(toks, mask)):
                    if m != 1:
                        continue
                    out["contract_id"].append(cid)
                    out["window"].append(win)
                    out["piece_pos"].append(pos)
                    out["token"].append(tok)
                    out["logits"].append(np.asarray(s[pos], dtype=np.float32))
            yield pa.RecordBatch.from_pydict({name: pa.array(out[name], kind, from_pandas=True)
                                              for name, kind in types.items()})

    return windows.select("contract_id", "window", "tokens", "attention").mapInArrow(
        run, SCORED_SCHEMA)


def predicted_tags(scored: DataFrame, tag_labels: DataFrame) -> DataFrame:
    """Scored pieces with ``pred_label_id`` and ``pred_tag``."""
    labels = tag_labels.select(F.col("label_id").alias("pred_label_id"), F.col("tag").alias("pred_tag"))
    with_id = scored.withColumn("pred_label_id", argmax_ignoring_nan(F.col("logits")))
    return with_id.join(labels, "pred_label_id", "left").select(
        "contract_id", "window", "piece_pos", "token", "logits", "pred_label_id", "pred_tag")
