"""Pack documents into training sequences of a fixed number of words.

Best fit under conflicts: documents go, largest first, into the open sequence
with the least room that still holds them and that they may join. A sequence
carries two bitmaps, one of the sources and one of the groups of equal texts
it already holds; a document that meets its own bit moves on to the sequence
with the next larger room, until one fits or a new sequence is opened.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmark.llm.text import WORD_PATTERN, word_count

RESULT = ("sequence_id string, slot int, start long, doc_id long, piece int, n_words long, "
          "source string, text string")


def best_fit(sizes: Sequence[int], sources: Sequence, groups: Sequence, capacity: int) -> list[tuple[int, int]]:
    """(sequence, start) per document; sizes are from 1 to ``capacity``.

    A source with more documents than there will be sequences gets several
    bits, dealt out in turn, so that a sequence takes a few of its documents
    instead of leaving most of them without company.
    """
    expected = max(1, -(-sum(sizes) // capacity))
    lanes, bits = {s: -(-n // expected) for s, n in Counter(sources).items()}, {}
    repeated = {g: 1 << i for i, (g, n) in
                enumerate((g, n) for g, n in Counter(groups).items() if n > 1 and g is not None)}
    turn: dict = defaultdict(int)
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while a sequence has room r
    source_bits: list[int] = []
    group_bits: list[int] = []
    out: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source = sizes[i], sources[i]
        lane = (source, turn[source] % lanes[source])
        turn[source] += 1
        s_bit, g_bit = bits.setdefault(lane, 1 << len(bits)), repeated.get(groups[i], 0)
        found, room, larger = -1, 0, rooms >> size
        while larger and found < 0:
            step = (larger & -larger).bit_length() - 1
            room = size + step if not room else room + step
            found = next((b for b in by_room[room]
                          if not (source_bits[b] & s_bit or group_bits[b] & g_bit)), -1)
            if found < 0:
                larger >>= step + 1
                room += 1
        if found < 0:
            found, room = len(source_bits), capacity
            source_bits.append(0)
            group_bits.append(0)
        else:
            by_room[room].remove(found)
            if not by_room[room]:
                rooms &= ~(1 << room)
        source_bits[found] |= s_bit
        group_bits[found] |= g_bit
        out[i] = (found, capacity - room)
        if room > size:
            by_room[room - size].append(found)
            rooms |= 1 << (room - size)
    return out


def _pieces(text: str | None, n_words: int, capacity: int) -> list[tuple[int, str | None]]:
    """A document as pieces of ``capacity`` words and a rest, cut before words."""
    if n_words <= capacity:
        return [(n_words, text)]
    starts = [m.start() for i, m in enumerate(re.finditer(WORD_PATTERN, text)) if i % capacity == 0]
    starts[0] = 0
    sizes = [capacity] * (len(starts) - 1) + [n_words - capacity * (len(starts) - 1)]
    return [(n, text[a:b]) for n, a, b in zip(sizes, starts, [*starts[1:], len(text)])]


def pack_documents(docs: DataFrame, capacity: int = 2048, shard_rows: int = 5000) -> DataFrame:
    """One row per document piece: its sequence, slot and first word there,
    and its text. Joined by slot, a sequence's texts are one training example.

    Documents longer than ``capacity`` words are cut into full pieces, which
    fill a sequence each, and a rest that is packed like a document; no word is
    lost. Equal texts never share a sequence. Documents are dealt by id into
    shards of about ``shard_rows``, packed side by side, so large sources and
    groups spread over all tasks. A document without words (null text too)
    has a null ``sequence_id``. Other columns of the input are ignored.
    """
    shards = max(1, -(-docs.count() // shard_rows))
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), F.col("doc_id").cast("long"),
        "source", "text", word_count(F.col("text")).alias("n_words"),
        F.xxhash64("text").alias("text_key"))

    def pack(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["n_words", "doc_id"], ascending=[False, True])
        pieces = [(d, s, k, i, n, t)
                  for d, s, text, words, k in zip(shard.doc_id, shard.source, shard.text, shard.n_words,
                                                  shard.text_key)
                  for i, (n, t) in enumerate(_pieces(text, words, capacity))]
        filled = [p for p in pieces if p[4]]
        # A full piece fills its sequence alone, so only the last piece can meet its equal.
        places = best_fit([p[4] for p in filled], [p[1] for p in filled],
                          [p[2] if p[4] < capacity else None for p in filled], capacity)
        found = [(f"{key[0]}-{b}", start, d, i, n, s, t)
                 for (b, start), (d, s, _, i, n, t) in zip(places, filled)]
        found += [(None, None, d, i, n, s, t) for d, s, _, i, n, t in pieces if not n]
        out = pd.DataFrame(found, columns=["sequence_id", "start", "doc_id", "piece", "n_words", "source", "text"])
        out["start"] = out["start"].astype("Int64")
        slot = out.sort_values("start").groupby("sequence_id").cumcount()
        out["slot"] = slot.where(out["sequence_id"].notna()).astype("Int64")
        return out[["sequence_id", "slot", "start", "doc_id", "piece", "n_words", "source", "text"]]

    return rows.groupBy("shard").applyInPandas(pack, RESULT)
