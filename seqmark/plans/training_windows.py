"""The tagger's input, from dataset records to padded windows of word pieces.

A contract's record holds all its nodes, so its pieces are cut, labelled and
dealt into windows inside that one row; only the finished windows are exploded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqmark.constants import IGNORED_LABEL_ID, PAD_TOKEN, SPECIAL_TOKENS, WINDOW_LENGTH
from seqmark.operators.token_zip import PieceRules, word_pieces, words_of
from seqmark.operators.tokens import boundary_windows_of


def _labelled(piece: Column, label: Column) -> Column:
    return F.struct(piece.alias("piece"), label.cast("int").alias("label"))


def labelled_sequence(records: DataFrame, rules: PieceRules) -> DataFrame:
    """(contract_id, split, pieces): each record's whole sequence between its
    special pieces. A word's first piece carries its node's label."""
    ignored = F.lit(IGNORED_LABEL_ID)
    labels = F.coalesce("label_ids", F.array_repeat(ignored, F.size("nodes")))
    nodes = F.filter(F.arrays_zip("nodes", "xpaths", labels.alias("label")),
                     lambda n: ~n["xpaths"].contains(rules.skip_xpath_containing))

    def pieces(node: Column) -> Column:
        return F.flatten(F.transform(words_of(node["nodes"]), lambda word: F.transform(
            word_pieces(word, rules), lambda p, k: _labelled(p, F.when(k == 0, node["label"]).otherwise(ignored)))))

    opening, closing = (F.array(_labelled(F.lit(p), ignored)) for p in SPECIAL_TOKENS)
    return records.select("contract_id", "split", F.concat(opening, F.flatten(F.transform(nodes, pieces)), closing).alias("pieces"))


def training_windows(records: DataFrame, rules: PieceRules, length: int = WINDOW_LENGTH) -> DataFrame:
    """(contract_id, window, split, n_tokens, tokens, label_ids), padded to
    ``length``. Test contracts are cut every ``length`` pieces and have no
    labels; in other splits windows end just before a labelled piece, so that no
    word is cut. A contract's windows in order give back its sequence."""

    @F.pandas_udf("array<int>")
    def starts(labels: pd.Series) -> pd.Series:
        return pd.Series([np.array([a for a, _ in boundary_windows_of(
            np.flatnonzero(np.asarray(x) != IGNORED_LABEL_ID), len(x), length)], np.int32) for x in labels], dtype=object)

    is_test = F.col("split") == "test"
    rows = labelled_sequence(records, rules).withColumn("boundaries", starts(F.col("pieces.label")))
    rows = rows.withColumn("starts", F.when(
        is_test, F.sequence(F.lit(0), F.size("pieces") - 1, F.lit(length))).otherwise(F.col("boundaries")))
    windows = F.transform("starts", lambda s, i: F.slice(
        "pieces", s + 1, F.coalesce(F.get("starts", i + 1), F.size("pieces")) - s))
    cut = rows.select("contract_id", "split", F.posexplode(windows).alias("window", "pieces"))

    def padded(values: str, fill: Column) -> Column:
        return F.concat(F.col(values), F.array_repeat(fill, length - F.size("pieces")))

    return cut.select("contract_id", F.col("window").cast("int").alias("window"), "split",
                      F.size("pieces").cast("int").alias("n_tokens"), padded("pieces.piece", F.lit(PAD_TOKEN)).alias("tokens"),
                      F.when(~is_test, padded("pieces.label", F.lit(IGNORED_LABEL_ID))).alias("label_ids"))
