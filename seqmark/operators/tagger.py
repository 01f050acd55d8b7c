"""The trained segment tagger: an ONNX model with its tokenizer file.

Both files are small; they are read once and sent to the tasks, where each
worker process loads them once. Windows are scored a few at a time, so scores of
few pieces are in memory at any moment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqmark.constants import PAD_TOKEN, SPECIAL_TOKENS

WINDOWS_AT_ONCE = 32


@dataclass(frozen=True)
class TaggerFiles:
    model: bytes
    tokenizer: str


def tagger_files(files: DataFrame) -> TaggerFiles:
    """The two files of a table with one row per file (file_name, content)."""
    found = {r["file_name"]: bytes(r["content"]) for r in
             files.where(F.col("file_name").isin("tagger.onnx", "tokenizer.json")).collect()}
    return TaggerFiles(found["tagger.onnx"], found["tokenizer.json"].decode())


class Tagger:
    """Scores windows of word pieces: one row of scores per piece."""

    def __init__(self, files: TaggerFiles):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1  # Spark's tasks fill the cores
        self.session = onnxruntime.InferenceSession(files.model, options)
        self.tokenizer = Tokenizer.from_str(files.tokenizer)
        self.piece_id = lru_cache(maxsize=100_000)(self._piece_id)

    def _piece_id(self, piece: str) -> int:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids[0]

    def __call__(self, tokens: Sequence[Sequence[str]], masks: Sequence | None = None) -> list[np.ndarray]:
        out = []
        for at in range(0, len(tokens), WINDOWS_AT_ONCE):
            part = tokens[at:at + WINDOWS_AT_ONCE]
            ids = np.full((len(part), max(map(len, part))), self.piece_id(PAD_TOKEN), np.int64)
            for row, window in zip(ids, part):
                row[:len(window)] = [self.piece_id(p) for p in window]
            scores = self.session.run(["logits"], {"input_ids": ids})[0]
            out += [s[:len(window)] for s, window in zip(scores, part)]
        return out


@lru_cache(maxsize=1)
def load_tagger(files: TaggerFiles) -> Tagger:
    """Loaded once per worker process."""
    return Tagger(files)


def few_windows(batches: Iterator) -> Iterator:
    """Arrow batches or arrays of windows in slices of a few windows. Only a
    slice becomes Python objects at a time, however many windows a batch holds."""
    for batch in batches:
        for at in range(0, len(batch), WINDOWS_AT_ONCE):
            yield batch.slice(at, WINDOWS_AT_ONCE)


def scored_windows(token_logits: DataFrame) -> DataFrame:
    """The windows that pieces were scored in: (contract_id, window, tokens,
    attention). A window holds at most 512 pieces, which bounds a group."""
    grouped = token_logits.groupBy("contract_id", F.col("window_idx").alias("window")).agg(
        F.array_sort(F.collect_list(F.struct("token_pos", "token"))).alias("items"))
    return grouped.select("contract_id", "window", F.col("items.token").alias("tokens"),
                          F.array_repeat(F.lit(1), F.size("items")).alias("attention"))


def best_labels(pieces: Column, files: TaggerFiles) -> Column:
    """The label id with the largest score for each of a window's pieces, the
    smallest of equal ones. The window's special pieces are added here."""

    @F.arrow_udf("array<int>")
    def predict(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger, (opening, closing) = load_tagger(files), SPECIAL_TOKENS
        for part in few_windows(parts):
            windows = [[opening, *w, closing] for w in part.to_pylist()]
            yield pa.array([s[1:-1].argmax(1).astype(np.int32) for s in tagger(windows)], pa.list_(pa.int32()))

    return predict(pieces)
