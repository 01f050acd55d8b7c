"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two unit borders (lines, sentences or words) into prefix,
middle and suffix, and the middle is moved to the end behind markers. Borders
are found in a wavelet matrix over classes of characters: how many units end
before a place is a sum of ranks, one per class that ends a unit, and the place
of a cut is found by bisection on that sum. One matrix serves many texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqmark.llm.text import free_name, other_columns

OTHER, LINE_FEED, BLANK, STOP = range(4)
CLASS_BITS = 2
# Classes of characters behind which a unit ends; what follows the last end is a unit too.
UNIT_ENDS = {"line": (LINE_FEED,), "sentence": (LINE_FEED, STOP), "word": (LINE_FEED, BLANK)}
MARKERS = ("<P>", "<S>", "<M>")
CHARS_AT_ONCE = 4_000_000
RESULTS = ("n_units", "form", "prefix_chars", "middle_chars", "output")

CLASS_OF = np.full(0x110000, OTHER, np.uint8)
CLASS_OF[[ord(c) for c in " \t\v\f\r"]] = BLANK
CLASS_OF[[ord(c) for c in ".!?。"]] = STOP
CLASS_OF[ord("\n")] = LINE_FEED


class WaveletMatrix:
    """A sequence of small numbers that tells how often one occurs before any
    place, in two bits per element and bit of the numbers."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            ones = (codes >> shift & 1).astype(bool)
            packed = np.zeros(len(codes) // 64 + 1, np.uint64)
            raw = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[:len(raw)] = raw
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((shift, packed, before, len(codes) - int(ones.sum())))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank(self, code: int, places: np.ndarray) -> np.ndarray:
        """Occurrences of ``code`` before each of ``places``."""
        first = np.zeros(1, np.int64)
        for shift, packed, before, zeros in self.levels:
            def ones(at: np.ndarray) -> np.ndarray:
                low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                return before[at >> 6] + np.bitwise_count(packed[at >> 6] & low)

            if code >> shift & 1:
                first, places = zeros + ones(first), zeros + ones(places)
            else:
                first, places = first - ones(first), places - ones(places)
        return places - first


def cut_places(texts: list[str], draws: np.ndarray, unit: str = "line") -> np.ndarray:
    """(units, first cut, second cut) per text, cuts as numbers of characters.

    ``draws`` holds two whole numbers per text; each, modulo one more than the
    text's units, says behind how many units to cut.
    """
    data = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    matrix, ends = WaveletMatrix(CLASS_OF[data], CLASS_BITS), UNIT_ENDS[unit]

    def ended(places: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(code, places) for code in ends)

    stop = np.cumsum([len(t) for t in texts], dtype=np.int64)
    start = np.concatenate([[0], stop[:-1]]).astype(np.int64)
    before = ended(start)
    units = ended(stop) - before
    units += (stop > start) & (ended(np.maximum(stop - 1, 0)) == ended(stop))
    low, high = np.repeat(start[:, None], 2, 1), np.repeat(stop[:, None], 2, 1)
    wanted = before[:, None] + np.sort(draws % (units + 1)[:, None], 1)
    while (low < high).any():
        middle = (low + high) >> 1
        enough = ended(middle) >= wanted
        high, low = np.where(enough, middle, high), np.where(enough, low, np.minimum(middle + 1, high))
    return np.column_stack([units, low - start[:, None]])


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``output`` was made from."""
    prefix, suffix, middle = markers
    last = F.substring_index(output, middle, -1)
    front = F.substring_index(output, middle, 1)
    psm = F.concat(F.substring_index(F.substring_index(front, suffix, 1), prefix, -1), last,
                   F.substring_index(front, suffix, -1))
    spm = F.concat(F.substring_index(front, prefix, -1), last,
                   F.substring_index(F.substring_index(front, prefix, 1), suffix, -1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", unit: str = "line", seed: int = 7,
                   percent: int = 100, suffix_first_percent: int = 50,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """The documents with ``n_units``, ``form``, ``prefix_chars``,
    ``middle_chars`` and the rearranged text, ``output``.

    ``percent`` of the texts are cut; of these, ``suffix_first_percent`` get the
    form ``spm`` (suffix, prefix, middle), the others ``psm``. Empty and null
    texts, and texts that hold a marker, stay ``plain``, without cuts. All
    choices come from a hash of seed and id, so reruns agree; rows without an id
    all draw alike. Input columns named like a result column are replaced.
    """
    if any(a[0] in b[1:] for a in markers for b in markers):
        raise ValueError("a marker's first character must not occur later in a marker")
    key = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(f"`{doc_id}`").cast("string")), 256)
    draw = [F.conv(F.substring(key, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    kept, whole, draws, cuts = other_columns(docs, *RESULTS), *(free_name(docs, n) for n in ("whole", "draws", "cuts"))
    rows = docs.select(*kept, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(whole), F.array(*draw).alias(draws))

    @F.pandas_udf("units long, first long, second long")
    def cut(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, one, two in parts:
            numbers, found = np.column_stack([one, two]).astype(np.int64), [np.zeros((0, 3), np.int64)]
            groups = texts.str.len().cumsum() // CHARS_AT_ONCE
            for _, group in texts.groupby(groups.to_numpy(), sort=False):
                found.append(cut_places(group.tolist(), numbers[group.index], unit))
            yield pd.DataFrame(np.concatenate(found), columns=["units", "first", "second"])

    rows = rows.withColumn(cuts, cut(whole, F.get(draws, 0), F.get(draws, 1)))
    prefix, suffix, middle = markers
    body, first, second = F.col(whole), F.col(f"{cuts}.first"), F.col(f"{cuts}.second")
    plain = (body == "") | (F.get(draws, 2) % 100 >= percent)
    for marker in markers:
        plain |= body.contains(marker)
    form = F.when(plain, "plain").when(F.get(draws, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    parts = (F.substring(body, F.lit(1), first.cast("int")),
             F.substring(body, (first + 1).cast("int"), (second - first).cast("int")),
             F.substring(body, (second + 1).cast("int"), F.length(body)))
    return rows.select(
        *kept, F.col(f"{cuts}.units").alias("n_units"), form.alias("form"),
        F.when(~plain, first).alias("prefix_chars"), F.when(~plain, second - first).alias("middle_chars"),
        F.when(plain, body).when(form == "psm", F.concat(F.lit(prefix), parts[0], F.lit(suffix), parts[2], F.lit(middle), parts[1]))
        .otherwise(F.concat(F.lit(suffix), parts[2], F.lit(prefix), parts[0], F.lit(middle), parts[1])).alias("output"))
