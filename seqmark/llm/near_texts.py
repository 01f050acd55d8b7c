"""Near-duplicate texts by fast similarity sketching.

A text's set holds its distinct shingles of a few words. A sketch has a fixed
number of places. In each round every shingle is thrown at one place, and a
place keeps the smallest hash of the first round that reaches it; the last
rounds go through the places one by one, so that none stays empty. Two sets
agree at a place with a chance equal to their Jaccard similarity.

Sketches are cut into bands. Texts that share a band form groups; within a
group, links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqmark.llm.components import connected_components
from seqmark.session import job_folder

PLACES = 256
MISSED = 5e-5  # at most this chance that a pair at the least similarity shares no band
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
CHARS_AT_ONCE = 4_000_000  # of texts that are sketched together
EMPTY = np.uint64(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of every text's distinct shingles of ``width``
    words, with A-Z in lower case. A shorter text is one shingle; a null text
    and one without words have none."""
    out, part, size = [], [], 0
    for text in texts:  # in parts whose arrays stay in the processor's cache
        part.append((text or "").encode("utf-8", "replace").lower())
        size += len(part[-1])
        if size > 200_000:
            out += _hashed_shingles(part, width)
            part, size = [], 0
    return out + _hashed_shingles(part, width) if part else out


def _hashed_shingles(raw: list[bytes], width: int) -> list[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    filled = ~BLANK[data]
    start = np.flatnonzero(filled[1:] & ~filled[:-1]) + 1
    stop = np.flatnonzero(filled[:-1] & ~filled[1:]) + 1
    if not len(start):
        return [np.zeros(0, np.uint64) for _ in raw]
    size = stop - start
    offset = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(offset, size)
    power = np.cumprod(np.full(size.max(), 0x9E3779B97F4A7C15, np.uint64))
    words = _mix(np.add.reduceat((data[filled].astype(np.uint64) + np.uint64(1)) * power[place], offset))
    begins = np.cumsum([1] + [len(r) + 1 for r in raw])
    first = np.searchsorted(start, begins)
    rolled = words[:max(0, len(words) - width + 1)].copy()
    for i in range(1, width):
        rolled = _mix(rolled * np.uint64(3) + words[i:i + len(rolled)])
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            found = np.sort(rolled[a:b - width + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for word in words[a:b]:
                whole = _mix(whole * np.uint64(5) + word)
            out.append(whole)
        else:
            out.append(words[:0])
    return out


def sketches(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """Sketch of every set, one row each; rows of empty sets mean nothing."""
    out = np.full((len(sets), places), EMPTY)
    rows = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
    if not len(rows):
        return out
    items = np.concatenate([sets[i] for i in rows])
    owner = np.repeat(np.arange(len(rows)), [len(sets[i]) for i in rows])
    work = np.full((len(rows), places), EMPTY)
    for turn in range(2 * places):
        hashed = _mix(items + np.uint64((turn + 1) * 0xD1B54A32D192ED03 % 2**64))
        place = ((hashed >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        if turn >= places:
            place[:] = turn - places
        # The round leads the value, so an earlier round always keeps its place.
        np.minimum.at(work.reshape(-1), owner * places + place,
                      np.uint64(turn) << np.uint64(48) | (hashed & np.uint64(2**48 - 1)))
        unfilled = (work == EMPTY).any(1)
        if not unfilled.all():
            out[rows[~unfilled]] = work[~unfilled]
            stay = unfilled[owner]
            items, owner = items[stay], (np.cumsum(unfilled) - 1)[owner[stay]]
            rows, work = rows[unfilled], work[unfilled]
            if not len(rows):
                break
    return out


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and rows in each: as many rows as possible while a pair
    with ``percent`` percent similarity shares a band almost surely."""
    rows = max((r for r in range(1, PLACES + 1) if (1 - (percent / 100) ** r) ** (PLACES // r) <= MISSED), default=1)
    return PLACES // rows, rows


def band_keys(sketch: np.ndarray, percent: int) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    bands, rows = band_shape(percent)
    parts = sketch[:, :bands * rows].reshape(len(sketch), bands, rows)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        key = _mix(key * np.uint64(3) + parts[:, :, i])
    return key.view(np.int64)


def _chunks(texts: pd.Series) -> Iterator[slice]:
    """Stretches of rows with a few megabytes of text each."""
    size = np.cumsum([len(t or "") for t in texts])
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(size, (size[begin - 1] if begin else 0) + CHARS_AT_ONCE)))
        yield slice(begin, end)
        begin = end


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the first set of its component, where sets link when their
    similarity is at least ``percent`` percent.

    Components are walked one by one. A set is compared with those not reached
    yet, all at once, so large groups of copies cost little more than reading
    them; no link is missed.
    """
    root = np.arange(len(sets))
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    begin = np.cumsum(sizes) - sizes
    mark = np.zeros(int(ids.max(initial=0)) + 1, np.int32)
    left = np.arange(len(sets))
    items, offset = ids, begin
    while len(left):
        queue, first = [left[0]], left[0]
        keep = np.ones(len(left), bool)
        keep[0] = False
        while queue:
            if not keep.all():
                items = items[np.repeat(keep, sizes[left])]
                left = left[keep]
                offset = np.cumsum(sizes[left]) - sizes[left]
            if not len(left):
                break
            one = queue.pop()
            own = ids[begin[one]:begin[one] + sizes[one]]
            mark[own] = 1
            common = np.add.reduceat(mark[items], offset)
            mark[own] = 0
            near = 100 * common >= percent * (sizes[one] + sizes[left] - common)
            root[left[near]] = first
            queue += left[near].tolist()
            keep = ~near
        if not keep.all() and len(left) == len(keep):
            items = items[np.repeat(keep, sizes[left])]
            left = left[keep]
            offset = np.cumsum(sizes[left]) - sizes[left]
    return root


def _visits(home: list[np.ndarray], roots: np.ndarray, guest: np.ndarray, percent: int) -> list[int]:
    """Places in ``home`` that the guest links with, one for each root."""
    sizes = np.array([len(s) for s in home])
    common = np.add.reduceat(np.isin(np.concatenate(home), guest), np.cumsum(sizes) - sizes)
    near = np.flatnonzero(100 * common >= percent * (sizes + len(guest) - common))
    return near[np.unique(roots[near], return_index=True)[1]].tolist()


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80,
                    block_shingles: int = 1_000_000) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents link when their shingle sets have a similarity of at least
    ``percent`` percent; a component is all that can be reached by links, named
    after its smallest id, which is the document that is kept. Documents
    without words link with nothing. A row follows the smallest id with
    an equal set; different texts under that id link as one document. Rows
    without an id are compared with nothing: they are kept, their component is
    null.

    Equal sets are one text from the start, so copies cost nothing further. A
    pair at exactly ``percent`` percent is missed by all bands with a chance of
    at most 5 in 100,000; a chain of other links usually still joins it. Groups are checked in blocks of
    about ``block_shingles``. Of a group that fills several blocks, each is
    checked by itself first; then one text per block, and after that every
    text still outside the group's largest component, is compared with all
    other blocks. So no link between components is lost at any size. These
    visitors come in parts of about ``block_shingles`` too, so that a task holds
    one block and one part, however few links a group has.
    """
    folder = job_folder(spark, "near-texts")

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for rows in _chunks(part["text"]):
                sets = shingle_sets(part["text"].iloc[rows].tolist(), width)
                sums = [(int(s.sum(dtype=np.uint64)), int(_mix(s).sum(dtype=np.uint64))) for s in sets]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].iloc[rows].to_numpy(), "n_shingles": [len(s) for s in sets],
                    "set_key": [f"{a:016x}{b:016x}" if len(s) else None for s, (a, b) in zip(sets, sums)],
                    "bands": list(band_keys(sketches(sets), percent))})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts.mapInPandas(measure, "doc_id long, n_shingles long, set_key string, bands array<long>").write.parquet(
        f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # One text per distinct set, named after its smallest id.
    (sets.filter("set_key is not null and doc_id is not null").groupBy("set_key")
     .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("r"))
     .select("set_key", "r.*").write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    keys = distinct.select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    edges = keys.join(shared.select("key", "b"), "key").select(F.col("doc_id").alias("a"), "b")
    groups = connected_components(spark, edges)

    members = groups.join(distinct.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("total"))
    placed = (members.join(sizes, "root")
              .withColumn("blocks", F.ceil(F.col("total") / block_shingles))
              .select(F.col("node").alias("doc_id"), F.col("root").alias("group"), "blocks",
                      F.pmod(F.xxhash64("node"), "blocks").alias("block")).checkpoint())
    # Small groups share a task, large ones have one for each block.
    tasks = max(1, members.agg(F.sum("n_shingles")).first()[0] or 0) // block_shingles + 1
    task = F.when(F.col("blocks") > 1, F.xxhash64("group", "block")).otherwise(F.pmod(F.xxhash64("group"), F.lit(tasks)))
    grouped = placed.join(texts, "doc_id").withColumn("task", task)

    def check(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["group", "doc_id"]).drop_duplicates(["doc_id", "text"]).reset_index(drop=True)
        part["set"] = shingle_sets(part["text"].tolist(), width)
        part = part[part["set"].map(len) > 0]
        part["root"] = part["doc_id"]
        for _, rows in part.groupby("group"):
            part.loc[rows.index, "root"] = rows["doc_id"].to_numpy()[linked(rows["set"].tolist(), percent)]
        part["size"] = part["set"].map(len)
        return part[["doc_id", "group", "blocks", "block", "root", "size"]]

    local = grouped.groupBy("task").applyInPandas(
        check, "doc_id long, group long, blocks long, block long, root long, size long").checkpoint()
    found = local.select(F.col("doc_id").alias("node"), "root")
    split = local.filter("blocks > 1")
    if not split.isEmpty():
        found = _join_blocks(spark, split, texts, found, width, percent, block_shingles)

    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "rep", "doc_id"))
    return (sets.join(distinct.select("set_key", F.col("doc_id").alias("rep")), "set_key", "left")
            .join(found.groupBy(F.col("node").alias("rep")).agg(F.min("root").alias("root")), "rep", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def _meetings(members: DataFrame, guests: DataFrame, block_shingles: int) -> DataFrame:
    """Who meets in which task, named by ``group``, ``block`` and ``part``: a
    block's members, and a part of the group's guests from other blocks. Every
    guest meets all members of the other blocks once."""
    parts = guests.groupBy("group").agg(F.ceil(F.sum("size") / block_shingles).alias("parts"))
    numbers = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    home = members.join(parts, "group").withColumn("part", F.explode(numbers)).withColumn("guest", F.lit(False))
    visits = (guests.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), "parts"))
              .withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .filter("to != block").withColumn("block", F.col("to")).withColumn("guest", F.lit(True)))
    columns = ["doc_id", "group", "block", "part", "root", "size", "guest"]
    return home.select(*columns).union(visits.select(*columns))


def _join_blocks(spark: SparkSession, split: DataFrame, texts: DataFrame, found: DataFrame, width: int,
                 percent: int, block_shingles: int) -> DataFrame:
    """Links between the blocks of large groups, added to ``found``."""

    def meet(part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(set=shingle_sets(part["text"].tolist(), width))
        part = part[part["set"].map(len) > 0]
        home, guests = part[~part["guest"]], part[part["guest"]]
        pairs = []
        if len(home):
            own, roots, ids = home["set"].tolist(), home["root"].to_numpy(), home["doc_id"].to_numpy()
            pairs = [(g, ids[i]) for g, s in zip(guests["doc_id"], guests["set"])
                     for i in _visits(own, roots, s, percent)]
        return pd.DataFrame(pairs, columns=["a", "b"]).astype("int64")

    links = found.select(F.col("node").alias("a"), F.col("root").alias("b"))
    for first_round in (True, False):
        scope = ["group", "block"] if first_round else ["group"]
        # A text without any link is a component of its own.
        now = (split.drop("root").join(found, F.col("doc_id") == F.col("node"), "left")
               .withColumn("root", F.coalesce("root", "doc_id")).drop("node"))
        largest = (now.groupBy(*scope, "root").count().groupBy(*scope)
                   .agg(F.max_by("root", F.struct("count", "root")).alias("largest")))
        marked = now.join(largest, scope)
        guests = marked.filter("doc_id = largest" if first_round else "root != largest")
        met = (_meetings(now, guests, block_shingles).join(texts, "doc_id").groupBy("group", "block", "part")
               .applyInPandas(meet, "a long, b long").checkpoint())
        links = links.union(met)
        found = connected_components(spark, links)
    return found
