"""Language of a text by cross-parsing against labelled samples.

For every language a suffix automaton is built over a sample of its texts. A
text is cut from left to right into the longest phrases that occur in the
sample; the better the language fits, the longer the phrases and the fewer of
them. Phrase counts are weighed by the bits it takes to point into a sample
(the logarithm of its length), and the language with the lowest sum wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqmark.llm.text import free_name, other_columns

UNDETERMINED = "und"
BLOCK = 1024  # characters parsed in one go; a phrase does not cross two blocks
BLOCKS_AT_ONCE = 4096
CHARS_AT_ONCE = BLOCKS_AT_ONCE * BLOCK  # of texts that are encoded together


@dataclass(frozen=True)
class LanguageSamples:
    """Sample text per language, the language with most labelled rows first."""

    languages: tuple[str, ...]
    texts: tuple[str, ...]


def letters_only(text: Column) -> Column:
    """Lower-case letters, with one space for everything between them; empty
    for a text without a letter, even if it holds accents."""
    letters = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(text.rlike(r"\p{L}"), letters).otherwise("")


def fit_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  sample_rows: int = 150, row_chars: int = 1_000, sample_chars: int = 25_000) -> LanguageSamples:
    """Samples from rows with a language and letters.

    The sample is bounded: about ``sample_rows`` rows per language, chosen by a
    hash of the id, at most ``row_chars`` letters of each, and ``sample_chars``
    per language. Only these reach the driver.
    """
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).filter(
        F.col("lang").isNotNull())
    counts = dict(rows.groupBy("lang").count().collect())
    if not counts:
        return LanguageSamples((), ())
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items()
                                        for x in (k, min(1.0, 2 * sample_rows / n))]), F.col("lang"))
    chosen = (rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)
              .select("lang", "id", F.substring(letters_only(F.col("text")), 1, row_chars).alias("letters"))
              .filter(F.length("letters") > 0).toPandas())
    found = {}
    for language, group in chosen.groupby("lang"):
        found[language] = " ".join(group.sort_values("id").letters)[:sample_chars]
    order = sorted(found, key=lambda k: (-counts[k], k))
    return LanguageSamples(tuple(order), tuple(found[k] for k in order))


def suffix_automaton(codes: list[int], n_codes: int) -> np.ndarray:
    """Transitions ``[state, code]`` of the automaton of all substrings, -1
    where there is none; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and code not in steps[state]:
            steps[state][code] = new
            state = link[state]
        if state >= 0:
            target = steps[state][code]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and steps[state].get(code) == target:
                    steps[state][code] = copy
                    state = link[state]
        last = new
    table = np.full((len(steps), n_codes), -1, np.int64)
    for state, found in enumerate(steps):
        table[state, list(found)] = list(found.values())
    return table


class PhraseCounter:
    """Counts phrases of many texts against all samples, character by
    character but for thousands of blocks of text at once."""

    def __init__(self, samples: LanguageSamples):
        letters = sorted(set("".join(samples.texts)))
        self.code_of = np.zeros(0x110000, np.uint8 if len(letters) < 255 else np.uint16)
        self.code_of[[ord(c) for c in letters]] = range(1, len(letters) + 1)
        self.n_codes = len(letters) + 1  # code 0: in no sample
        self.starts, tables, first = [], [], 0
        for text in samples.texts:
            table = suffix_automaton(self.codes(text).tolist(), self.n_codes)
            # Where no transition goes on, the character opens the next phrase.
            fresh = np.where(table[0] < 0, 0, table[0])
            opens = table < 0
            opens[0] = True
            table = np.where(table < 0, fresh[None, :], table) + first
            tables.append((table * self.n_codes << 1) | opens)
            self.starts.append(first * self.n_codes << 1)
            first += len(table)
        wide = np.int32 if first * self.n_codes < 2**30 else np.int64
        self.table = np.concatenate(tables).ravel().astype(wide)
        self.bits = np.array([math.log2(len(t) + 1) for t in samples.texts])

    def codes(self, text: str) -> np.ndarray:
        return self.code_of[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]

    def count(self, texts: list[str]) -> np.ndarray:
        """Phrases ``[text, language]``."""
        found, part, size = [], [], 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size >= CHARS_AT_ONCE:
                found.append(self._count_part(part))
                part, size = [], 0
        return np.concatenate([*found, self._count_part(part)])

    def _count_part(self, texts: list[str]) -> np.ndarray:
        codes = self.codes("".join(texts))
        sizes = np.array([len(t) for t in texts], np.int64)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begin = np.repeat(np.cumsum(sizes) - sizes, blocks) + nth * BLOCK
        length = np.minimum(BLOCK, np.repeat(sizes, blocks) - nth * BLOCK)
        order = np.argsort(-length, kind="stable")
        total = np.zeros((len(texts), len(self.starts)), np.int64)
        for at in range(0, len(order), BLOCKS_AT_ONCE):
            part = order[at:at + BLOCKS_AT_ONCE]
            state = np.repeat(np.array(self.starts, self.table.dtype)[:, None], len(part), 1)
            phrases = np.zeros(state.shape, np.int32)
            lengths, begins = length[part], begin[part]
            open_blocks = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
            for step, n in enumerate(open_blocks):
                now = self.table.take((state[:, :n] >> 1) + codes[begins[:n] + step])
                phrases[:, :n] += now & 1
                state[:, :n] = now
            np.add.at(total, owner[part], phrases.T)
        return total


@lru_cache(maxsize=1)
def _counter(samples: LanguageSamples) -> PhraseCounter:
    """Built once per worker process."""
    return PhraseCounter(samples)


def predict_languages(docs: DataFrame, samples: LanguageSamples, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``.

    The score is the winner's share when every language is weighed by 2 to the
    power of minus its bits per phrase and text: 1 when no other language comes
    near. Whole texts are parsed. Null texts, texts without a letter, and all
    texts when no language was learned get ``und`` with score 0. Input columns
    named like a result column are replaced.
    """
    kept, letters, guessed = other_columns(docs, "lang_pred", "score"), free_name(docs, "letters"), free_name(docs, "guessed")
    rows = docs.select(*kept, letters_only(F.col(f"`{text}`")).alias(letters))

    @F.pandas_udf("lang_pred string, score double")
    def guess(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            names, scores = np.full(len(part), UNDETERMINED, object), np.zeros(len(part))
            texts = part.tolist()
            if samples.languages:
                counter = _counter(samples)
                bits = counter.count(texts) * counter.bits
                best = bits.argmin(1)
                share = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -60)).sum(1)
                known = np.array([bool(t) for t in texts], bool)
                names[known] = np.array(samples.languages, object)[best[known]]
                scores[known] = share[known]
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return (rows.withColumn(guessed, guess(letters))
            .select(*kept, f"{guessed}.lang_pred", f"{guessed}.score"))
