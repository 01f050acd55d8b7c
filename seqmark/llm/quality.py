"""Keep or drop documents by fixed rules and a learned quality score.

Fixed rules drop very short texts and texts made of repeated passages. All
others are scored by boosted trees over statistics of the whole text, learned
from labelled documents. The score never rises with symbols, repeated lines or
repeated passages, whatever the labels say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmark.llm.boosting import BoostedTrees, fit_trees

WINDOW = 8
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
# Per feature: whether the score may only fall (-1) as the statistic rises.
FEATURES = {"word_length": 0, "symbols": -1, "duplicate_lines": -1, "repeated_words": -1, "capitals": 0,
            "digits": 0, "exclamations": 0, "stops": 0, "distinct_words": 0, "line_words": 0, "words": 0}
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of 8 words that occur twice or more in the text,
    the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    number = (number ^ (number >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    key = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        key = key * np.uint64(0xD6E8FEB86659FD93) + number[i:i + n]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n + 1, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(twice)
    edge[at] += 1
    np.add.at(edge, at + WINDOW, -1)
    return int((edge.cumsum()[:-1] > 0).sum())


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in ``STATISTICS`` and the values of ``FEATURES``."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n = len(words)
    word_chars = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(map(text.count, SYMBOLS))
    seen: set[str] = set()
    lines = duplicates = 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            lines += 1
            duplicates += line in seen
            seen.add(line)
    repeats = repeated_words(words)
    counts = [n, word_chars, symbols, duplicates, repeats]
    per_char, per_word = 1 / max(1, word_chars), 1 / max(1, n)
    features = [word_chars * per_word, symbols * per_char, duplicates / max(1, lines), repeats * per_word,
                sum(map(bytes.isupper, words)) * per_word, sum(map(text.count, "0123456789")) * per_char,
                text.count("!") * per_word, text.count(".") * per_word, len(set(words)) * per_word,
                n / max(1, lines), float(min(n, 1000))]
    return counts, features


@dataclass(frozen=True)
class QualityModel:
    """Trees, and the least score of a document that is kept."""

    trees: BoostedTrees
    least: float


def _measured(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Statistics of every text, with the features or the model's score."""

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [text_statistics(t) for t in part["text"]]
            out = part.drop(columns="text")
            counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(STATISTICS))
            features = np.array([f for _, f in found], float).reshape(-1, len(FEATURES))
            for i, name in enumerate(STATISTICS):
                out[name] = counts[:, i]
            if model:
                out["score"] = model.trees.score(features)
            else:
                out["features"] = list(features)
            yield out

    kept = [f for f in docs.schema if f.name != "text"]
    columns = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                        + [f"{s} long" for s in STATISTICS] + ["score double" if model else "features array<double>"])
    return docs.mapInPandas(measure, columns)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000,
                good_lost: float = 0.002) -> QualityModel | None:
    """Learn from documents labelled good (``quality`` 1) or bad (0).

    About ``sample_rows`` labelled documents, chosen by a hash of the id, are
    used; every fourth is held back to set the threshold, under which at most
    ``good_lost`` of the good ones may fall. None without labels of both kinds.
    """
    labelled = labels.filter(F.col("quality").isNotNull()).select(F.col("doc_id"), F.col("quality"))
    share = min(1.0, sample_rows / max(1, labelled.count()))
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    # The chosen ids are bounded by sample_rows, so they can travel to every task.
    sample = _measured(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), None).select(
        "doc_id", "quality", "features").toPandas().sort_values("doc_id", kind="stable")
    good = sample["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return None
    rows, held = np.stack(sample["features"].to_list()), np.arange(len(good)) % 4 == 3
    trees = fit_trees(rows[~held], good[~held].astype(float), tuple(FEATURES.values()))
    scores = trees.score(rows[held & good])
    return QualityModel(trees, min(0.5, float(np.quantile(scores, good_lost)) - 1e-9 if len(scores) else 0.5))


def judge_quality(docs: DataFrame, model: QualityModel | None, least_words: int = 20,
                  most_repeated: int = 30) -> DataFrame:
    """Per document its ``doc_id``, statistics, ``score``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated windows. Such documents are
    never kept; others are kept when their score reaches the model's threshold,
    or always without a model. A null text has no words.
    """
    rows = docs.select("doc_id", "text")
    always = QualityModel(BoostedTrees(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), 0.0), 0.0)
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    return (_measured(rows, model or always).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= (model or always).least)))
