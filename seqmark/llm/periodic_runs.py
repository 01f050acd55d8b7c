"""Stretches of a text that repeat themselves word for word.

A run is a stretch of words with some smallest period q (words q apart are
equal) that holds the period at least twice and that no neighbouring word
extends. To find all of them, places a multiple of p apart are compared for
every possible period p: how far do the words from i and from i + p on agree,
and how far those before them? The answer comes from a sorted list of suffixes.
Only suffixes that begin at a difference cover are sorted, about one in three.
From any two places a few steps lead to two such suffixes; the steps' words are
compared one by one, and the rest is the least common length between the two
suffixes in the sorted list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmark.llm.text import free_name, other_columns

CYCLE = 13
COVER = (0, 1, 3, 9)  # any two places are both in it, modulo CYCLE, after the same few steps
STEPS = np.array([[next(s for s in range(CYCLE) if (a + s) % CYCLE in COVER and (b + s) % CYCLE in COVER)
                   for b in range(CYCLE)] for a in range(CYCLE)])
CHARS_AT_ONCE = 250_000  # searched together; their arrays stay in the processor's cache
PAIRS_AT_ONCE = 1_000_000
RESULTS = ("n_words", "runs", "collapsed")


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, and for each the number of smaller different ones."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return order, number


class CommonLengths:
    """How many words agree from two places on. ``words`` are positive numbers,
    the last of which occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.zeros(2 * CYCLE, words.dtype)])
        # Places of one residue lie side by side, so a suffix's neighbour here is the one a cycle later.
        places = np.concatenate([np.arange(r, len(words), CYCLE) for r in COVER])
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, CYCLE)[places].astype(">i4")
        order, number = _numbered(np.ascontiguousarray(blocks).view(f"S{4 * CYCLE}").ravel())
        doubled, reach = [number], 1  # numbers of suffixes by their first 1, 2, 4... cycles
        while len(places) and number.max() < len(places) - 1:
            after = np.minimum(np.arange(len(places)) + reach, len(places) - 1)
            order, number = _numbered(number * len(places) + number[after])
            doubled.append(number)
            reach *= 2
        self.rank = np.zeros(len(self.words), np.int64)
        self.rank[places] = number
        one, two = order[:-1].copy(), order[1:].copy()
        cycles = np.zeros(len(one), np.int64)
        for level in reversed(range(len(doubled))):
            same = np.flatnonzero(doubled[level][one] == doubled[level][two])
            for side in (one, two, cycles):
                side[same] += 1 << level
        rest, _ = self._compared(places[one], places[two], np.full(len(one), CYCLE))
        self.least = [(cycles * CYCLE + rest).astype(np.int32)]  # over 1, 2, 4... neighbours in the order
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _compared(self, one: np.ndarray, two: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that agree among the first ``steps``, and which pairs agree in all of them."""
        found, live = steps.copy(), np.arange(len(one))
        for step in range(CYCLE):
            live = live[steps[live] > step]
            same = self.words[one[live] + step] == self.words[two[live] + step]
            found[live[~same]] = step
            live = live[same]
        return found, found == steps

    def __call__(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        steps = STEPS[one % CYCLE, two % CYCLE]
        found, whole = self._compared(one, two, steps)
        whole = np.flatnonzero(whole)
        ranks = self.rank[one[whole] + steps[whole]], self.rank[two[whole] + steps[whole]]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at, least = level == k, self.least[k]
            found[whole[at]] += np.minimum(least[low[at]], least[high[at] - (1 << k)])
        return found


def find_runs(sizes: np.ndarray, words: np.ndarray, min_words: int = 12) -> np.ndarray:
    """(text, start, length, period) of every run of at least ``min_words``
    words, by text, start and period. ``words`` are the texts' words as positive
    numbers, one text after the other."""
    total = len(words) + len(sizes) + 1
    begin = np.cumsum(sizes) - sizes + np.arange(len(sizes)) + 1
    apart = np.concatenate([[0], begin + sizes])  # between two texts: a number that occurs once
    line = np.zeros(total, np.int32)
    line[apart] = words.max(initial=0) + 1 + np.arange(len(apart))
    line[np.delete(np.arange(total), apart)] = words
    long = np.flatnonzero(sizes >= min_words)
    halves = sizes[long] // 2
    text = np.repeat(long, halves)
    period = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves) + 1
    pairs = (sizes[text] - 1) // period
    found = [np.zeros((0, 3), np.int64)]
    if len(text):
        ahead, behind = CommonLengths(line), CommonLengths(line[::-1])
    cuts = np.searchsorted(np.cumsum(pairs), np.arange(0, pairs.sum(), PAIRS_AT_ONCE), side="right")
    for a, b in zip(cuts, [*cuts[1:], len(text)]):
        if a == b:
            continue
        n, gap = pairs[a:b], np.repeat(period[a:b], pairs[a:b])
        nth = np.arange(len(gap)) - np.repeat(np.cumsum(n) - n, n)
        one = np.repeat(begin[text[a:b]], n) + nth * gap
        same = np.flatnonzero(line[one] == line[one + gap])
        one, gap = one[same], gap[same]
        start = one - behind(total - one, total - one - gap)
        stop = one + gap + ahead(one, one + gap)
        good = (stop - start >= 2 * gap) & (stop - start >= min_words)
        found.append(np.unique(np.column_stack([start, stop, gap])[good], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also shows at the multiples of its period, with the same ends.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]
    owner = np.searchsorted(begin, runs[:, 0], side="right") - 1
    runs = np.column_stack([owner, runs[:, 0] - begin[owner], runs[:, 1] - runs[:, 0], runs[:, 2]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _searched(texts: list[str], min_words: int) -> list[tuple[int, list[dict], str]]:
    """Words, runs and text without repeats, per text."""
    split = [t.encode("utf-8", "replace").split() for t in texts]
    sizes = np.array([len(s) for s in split], np.int64)
    known: dict[bytes, int] = {}
    words = np.array([known.setdefault(w, len(known) + 1) for s in split for w in s], np.int32)
    runs = find_runs(sizes, words, min_words)
    bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    out = []
    for part, a, b in zip(split, bounds[:-1], bounds[1:]):
        n, own = len(part), runs[a:b, 1:].tolist()
        if own:
            edge = np.zeros(n + 1, np.int64)
            np.add.at(edge, runs[a:b, 1] + runs[a:b, 3], 1)
            np.add.at(edge, runs[a:b, 1] + runs[a:b, 2], -1)
            part = [part[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
        out.append((n, [{"start": s, "length": k, "period": p} for s, k, p in own], b" ".join(part).decode()))
    return out


def periodic_runs(docs: DataFrame, text: str = "text", min_words: int = 12) -> DataFrame:
    """The documents with ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` holds start (a word's number, from 0), length and smallest period
    of every run of at least ``min_words`` words, by start, then period.
    ``collapsed`` is the text's words joined by one space, without those that
    only repeat: of each run its first period stays, unless another run drops
    it. A null text has no words. Input columns named like a result column are
    replaced.
    """
    kept, found = other_columns(docs, *RESULTS), free_name(docs, "found")

    @F.pandas_udf("n_words long, runs array<struct<start long, length long, period long>>, collapsed string")
    def search(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows: list[tuple] = []
            groups = part.str.len().cumsum() // CHARS_AT_ONCE
            for _, group in part.groupby(groups.to_numpy(), sort=False):
                rows += _searched(group.tolist(), min_words)
            yield pd.DataFrame(rows, columns=list(RESULTS))

    return docs.select(*kept, search(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias(found)).select(*kept, *(f"{found}.{n}" for n in RESULTS))
