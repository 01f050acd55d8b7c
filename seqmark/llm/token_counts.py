"""Token counts of texts of any length.

A tokenizer keeps some hundred bytes per token, so a huge text is never encoded
in one go. It is encoded in chunks that overlap, and two neighbours are joined
at a place in their overlap where both begin a word. A tokenizer finds words
from left to right and encodes each by itself, so from such a place on the later
chunk gives the tokens of the whole text. Where an overlap holds no such place
(one long run of letters, say) it is widened, if need be to the text's start.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqmark.llm.text import free_name, other_columns

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
CHARS_AT_ONCE = 1_000_000  # of short texts that are encoded together
WORD_LOOKAHEAD = 8  # a word's end depends on fewer characters behind it than this


class TokenCounter:
    """Counts the tokens of texts as the tokenizer gives them for whole texts,
    without tokens it would add around them."""

    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A special token cut by a chunk's end looks like ordinary words there.
        special = [len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsure = max([WORD_LOOKAHEAD, *special])
        self.chunk, self.overlap = max(chunk, 2 * self.unsure), overlap

    def count(self, texts: list[str]) -> list[int]:
        out, group, chars = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            if len(text) > self.chunk:
                out[i] = self.count_long(text)
                continue
            group.append(i)
            chars += len(text)
            if chars > CHARS_AT_ONCE:
                self._count_short(texts, group, out)
                group, chars = [], 0
        self._count_short(texts, group, out)
        return out

    def _count_short(self, texts: list[str], group: list[int], out: list[int]) -> None:
        found = self.tokenizer.encode_batch_fast([texts[i] for i in group], add_special_tokens=False)
        for i, encoding in zip(group, found):
            out[i] = len(encoding)

    def _words(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Places where words of a chunk begin, the tokens before each, all tokens."""
        encoding = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        first = np.flatnonzero(np.diff(np.array(encoding.word_ids, np.int64), prepend=-1))
        offsets = encoding.offsets
        return np.array([offsets[i][0] + begin for i in first], np.int64), first, len(encoding)

    def count_long(self, text: str) -> int:
        end = min(self.chunk, len(text))
        words, before, tokens = self._words(text, 0, end)
        joint = total = used = 0  # ``used``: tokens of this chunk that an earlier one gave
        while end < len(text):
            width, common = self.overlap, []
            while not len(common):
                begin, stop = max(0, end - width), min(len(text), end + max(self.chunk, width))
                later = self._words(text, begin, stop)
                if not begin:
                    break
                sure = words[(words >= joint) & (words <= end - self.unsure)]
                common = np.intersect1d(sure, later[0][later[0] > begin], assume_unique=True)
                width *= 2
            if len(common):
                joint = common[-1]
                total += before[np.searchsorted(words, joint)] - used
                used = later[1][np.searchsorted(later[0], joint)]
            else:  # the later chunk begins with the text
                joint = total = used = 0
            words, before, tokens = later
            end = stop
        return int(total + tokens - used)


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    """Built once per worker process; Spark's tasks are the only parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """The documents with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens). Null texts count as empty. Input columns named
    like a result column are replaced.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library, read here
    and sent to the tasks. It must cut texts into words from left to right, as
    byte-level BPE does. Special strings inside a text count as the library's
    default has it: one token each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("long")
    def tokens(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(definition)
        for part in parts:
            yield pd.Series(counter.count(part.tolist()), dtype="int64")

    kept, whole, found = other_columns(docs, "n_bytes", "n_tokens", "over_limit"), free_name(docs, "whole"), free_name(docs, "found")
    rows = docs.select(*kept, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(whole))
    return rows.withColumn(found, tokens(whole)).select(
        *kept, F.octet_length(whole).cast("long").alias("n_bytes"), F.col(found).alias("n_tokens"),
        (F.col(found) > limit).alias("over_limit"))
