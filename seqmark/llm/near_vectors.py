"""Near-duplicate embeddings by search in a robust-pruned graph.

Vectors are dealt to the shards of their nearest centroids, so shards overlap.
In each shard a vector is joined to near ones that lie in different directions
(a neighbour is skipped when a chosen one is much nearer to it). The lists of
all shards are united per vector. Every vector then searches the graph: from
the medoids nearest to it, it walks greedily towards itself, and from there it
spreads through all vectors in range. A part of the searches is repeated by
comparing with everything; where too many links were missed, all are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqmark.llm.components import connected_components
from seqmark.session import job_folder

NEIGHBOURS, CANDIDATES, SPREAD = 24, 64, 1.2
BEAM, STARTS, SLACK = 16, 4, 0.05
AUDITED, LEAST_RECALL = 128, 0.99


def unit_rows(vectors: pd.Series, kind: type = np.float64) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(kind)


def pruned_neighbours(rows: np.ndarray) -> np.ndarray:
    """Neighbour lists of a shard, padded with the row itself; reverse links
    fill up what room is left."""
    n = len(rows)
    near = rows @ rows.T
    np.fill_diagonal(near, -2)
    width = min(CANDIDATES, n - 1)
    out = np.repeat(np.arange(n)[:, None], 2 * NEIGHBOURS, 1)
    if width < 1:
        return out
    candidates = np.argpartition(-near, width - 1, 1)[:, :width]
    own = np.take_along_axis(near, candidates, 1)
    alive, all_rows = np.ones_like(own, bool), np.arange(n)
    for turn in range(min(NEIGHBOURS, width)):
        best = np.where(alive, own, -3).argmax(1)
        left = alive[all_rows, best]
        chosen = candidates[all_rows, best]
        out[left, turn] = chosen[left]
        alive[all_rows, best] = False
        alive &= SPREAD * (1 - near[chosen[:, None], candidates]) > 1 - own
    source, turn = np.nonzero(out[:, :NEIGHBOURS] != all_rows[:, None])
    target = out[source, turn]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < NEIGHBOURS
    out[target[fits], NEIGHBOURS + place[fits]] = source[fits]
    return out


def greedy_search(queries: np.ndarray, rows: np.ndarray, links: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The nearest rows that each query reaches by always going on from the
    best row not yet looked at."""
    at = np.arange(len(queries))
    beam = np.concatenate([starts, np.full((len(queries), BEAM), -1)], 1)[:, :BEAM]
    score = np.where(beam >= 0, np.einsum("qd,qbd->qb", queries, rows[beam]), -3)
    seen = beam < 0
    for _ in range(4 * BEAM):
        best = np.where(seen, -4, score).argmax(1)
        open_ = ~seen[at, best]
        if not open_.any():
            break
        seen[at, best] = True
        new = links[beam[at, best]]
        known = (new[:, :, None] == beam[:, None, :]).any(2) | ~open_[:, None]
        new_score = np.where(known, -3, np.einsum("qd,qbd->qb", queries, rows[new]))
        beam, score = np.concatenate([beam, new], 1), np.concatenate([score, new_score], 1)
        seen = np.concatenate([seen, known], 1)
        top = np.argpartition(-score, BEAM - 1, 1)[:, :BEAM]
        beam, score, seen = (np.take_along_axis(a, top, 1) for a in (beam, score, seen))
    return np.where(score > -3, beam, -1)


def in_range(queries: np.ndarray, rows: np.ndarray, links: np.ndarray, seeds: np.ndarray, least: float) -> np.ndarray:
    """Spread from the seeds through all rows in range; (query, row) pairs."""
    known = np.zeros((len(queries), len(rows)), bool)
    query, row = np.nonzero(seeds >= 0)
    row = seeds[query, row]
    found = []
    while len(query):
        key = np.unique(query * len(rows) + row)
        query, row = key // len(rows), key % len(rows)
        fresh = ~known[query, row]
        query, row = query[fresh], row[fresh]
        known[query, row] = True
        near = np.einsum("pd,pd->p", queries[query], rows[row]) >= least
        query, row = query[near], row[near]
        found.append(np.stack([query, row], 1))
        width = links.shape[1]
        query, row = np.repeat(query, width), links[row].ravel()
        fresh = ~known[query, row]
        query, row = query[fresh], row[fresh]
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def near_vectors(spark: SparkSession, vectors: DataFrame, least: float = 0.9, block_rows: int = 60_000,
                 slice_rows: int = 10_000, shard_rows: int = 1_000, sample_rows: int = 20_000) -> DataFrame:
    """Per vector ``vec_id``, ``n_links`` (other vectors with a cosine of at
    least ``least``), ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether it is that one).

    Null and zero vectors, and those that hold a null or a number that is not
    finite, link with nothing. All vectors must have one length; those of
    another length than most link with nothing either, nor do rows without an
    id, whose component is null and which are kept. Equal vectors are searched
    for once; rows that repeat an id are vectors of their own.

    Centroids come from a sample of at most ``sample_rows``. The graph is kept
    in blocks of about ``block_rows`` vectors, and every vector is looked up in
    all blocks, in slices of about ``slice_rows``; a task holds one block and
    one slice. Cosines of reported links are computed in double precision.
    """
    folder = job_folder(spark, "near-vectors")
    ids = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    usable = F.coalesce((F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                        & F.exists("v", lambda x: x != 0), F.lit(False))
    keyed = ids.withColumn("key", F.when(usable & F.col("vec_id").isNotNull(), F.concat_ws(":", F.xxhash64("v"), F.hash("v"), F.size("v"))))
    common = keyed.filter("key is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = common.n if common else 0
    keyed = keyed.withColumn("key", F.when(F.size("v") == width, F.col("key")))
    (keyed.filter("key is not null").groupBy("key")
     .agg(F.min(F.struct("vec_id", "v")).alias("r"), F.count("*").alias("copies"))
     .select("key", "r.vec_id", "r.v", "copies").write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    total = distinct.count()

    sample = (distinct.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < min(1.0, sample_rows / max(1, total))
                              * 1_000_003).orderBy("vec_id").select("v").toPandas())
    centres = _apart(unit_rows(sample["v"]), -(-total // shard_rows)) if len(sample) else np.zeros((1, width))

    def shards(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            near = np.argsort(-(unit_rows(part["v"]) @ centres.T), 1)[:, :3]
            for rank in range(near.shape[1]):
                yield part.assign(shard=near[:, rank], rank=rank)

    blocks, slices = max(1, -(-total // block_rows)), max(1, -(-total // slice_rows))
    placed = distinct.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    dealt = placed.mapInPandas(shards, "vec_id long, v array<double>, block long, shard int, rank int")
    # A shard of many near copies is cut into parts, another way for each rank.
    counts = dealt.groupBy("block", "shard").agg(F.ceil(F.count("*") / (4 * shard_rows)).alias("parts"))
    dealt = dealt.join(counts, ["block", "shard"]).withColumn(
        "part", F.pmod(F.xxhash64("vec_id", "rank"), "parts"))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("vec_id")
        rows, names = unit_rows(part["v"], np.float32), part["vec_id"].to_numpy()
        out = pd.DataFrame({"vec_id": names, "links": list(names[pruned_neighbours(rows)])})
        out["medoid"] = np.arange(len(rows)) == (rows @ rows.mean(0)).argmax()
        return out

    united = (dealt.groupBy("block", "shard", "part")
              .applyInPandas(build, "vec_id long, links array<long>, medoid boolean").groupBy("vec_id")
              .agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"), F.max("medoid").alias("medoid")))
    nodes = (distinct.join(united, "vec_id")
             .select("vec_id", "v", "copies", "links", "medoid", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                     F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")))
    queries = distinct.select(
        "vec_id", "v", F.lit(None).cast("long").alias("copies"), F.lit(None).cast("array<long>").alias("links"),
        F.lit(False).alias("medoid"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(slices)).cast("int").alias("slice"))

    found = (nodes.union(queries).groupBy("block", "slice")
             .applyInPandas(lambda part: _search(part, least), "vec_id long, n_links long, root long").checkpoint())
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(spark, found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    named = (distinct.select("key", "copies", F.col("vec_id").alias("rep")).join(links.withColumnRenamed("vec_id", "rep"), "rep", "left")
             .join(roots.withColumnRenamed("node", "rep"), "rep", "left"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("root", "rep", "vec_id"))
    return (keyed.select("vec_id", "key").join(named, "key", "left")
            .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("n_links", F.lit(0)), F.lit(0)).alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def _apart(rows: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` rows, no two of them near each other, so that a large
    group of copies gets one centroid."""
    free, chosen = np.ones(len(rows), bool), []
    for i, row in enumerate(rows):
        if free[i]:
            chosen.append(i)
            free &= rows @ row < 0.8
            if len(chosen) == most:
                break
    return rows[chosen]


def _search(part: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of a slice of vectors within a block: their number, with copies,
    and for every vector touched the smallest id joined to it here."""
    is_node = part["links"].notna()
    nodes, asked = part[is_node].sort_values("vec_id"), part[~is_node].sort_values("vec_id")
    empty = pd.DataFrame({"vec_id": [], "n_links": [], "root": []}, dtype="int64")
    if not len(nodes) or not len(asked):
        return empty
    names, copies, ids = nodes["vec_id"].to_numpy(), nodes["copies"].to_numpy(np.int64), asked["vec_id"].to_numpy()
    exact, exact_asked = unit_rows(nodes["v"]), unit_rows(asked["v"])
    rows, queries = exact.astype(np.float32), exact_asked.astype(np.float32)
    sizes = nodes["links"].map(len).to_numpy()
    links = np.repeat(np.arange(len(nodes))[:, None], sizes.max(), 1)
    places = np.searchsorted(names, np.concatenate(nodes["links"].to_list())).clip(0, len(names) - 1)
    links[np.arange(sizes.max()) < sizes[:, None]] = places
    medoids = np.flatnonzero(nodes["medoid"].to_numpy(bool))
    self_at = np.searchsorted(names, ids).clip(0, len(names) - 1)
    self_at = np.where(names[self_at] == ids, self_at, -1)

    def by_graph(some: np.ndarray) -> np.ndarray:
        near = np.argsort(-(queries[some] @ rows[medoids].T), 1)[:, :STARTS]
        reached = greedy_search(queries[some], rows, links, medoids[near])
        seeds = np.concatenate([reached, self_at[some][:, None]], 1)
        return in_range(queries[some], rows, links, seeds, least - SLACK)

    def by_all(some: np.ndarray) -> np.ndarray:
        return np.argwhere(queries[some] @ rows.T >= least - 1e-4)

    def confirmed(some: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        pairs = pairs[self_at[some][pairs[:, 0]] != pairs[:, 1]]
        parts = np.array_split(pairs, len(pairs) // 100_000 + 1)
        cosine = [np.einsum("pd,pd->p", exact_asked[some][p[:, 0]], exact[p[:, 1]]) for p in parts]
        return pairs[np.concatenate(cosine) >= least]

    audited = np.arange(len(ids))[::max(1, len(ids) // AUDITED)]
    wanted, got = confirmed(audited, by_all(audited)), confirmed(audited, by_graph(audited))
    search = by_graph if len(got) >= LEAST_RECALL * len(wanted) else by_all
    label = np.concatenate([names, ids])  # of a vector outside this block, its own place behind the block
    own = np.where(self_at >= 0, self_at, len(names) + np.arange(len(ids)))
    n_links = np.zeros(len(ids), np.int64)
    for some in np.array_split(np.arange(len(ids)), len(ids) // 256 + 1):
        pairs = confirmed(some, search(some))
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        np.add.at(n_links, some[pairs[:, 0]], copies[pairs[:, 1]])
        for one, row in zip(*_split(pairs)):
            joined = np.unique(np.append(label[row], label[own[some[one]]]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    touched = pd.DataFrame({"vec_id": np.concatenate([names, ids]), "n_links": 0, "root": label})
    touched = touched[touched["vec_id"] != touched["root"]]
    counted = pd.DataFrame({"vec_id": ids, "n_links": n_links, "root": ids})[n_links > 0]
    return pd.concat([touched, counted])


def _split(pairs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Queries with links, and the rows that each is linked with."""
    queries, begin = np.unique(pairs[:, 0], return_index=True)
    return queries, np.split(pairs[:, 1], begin[1:]) if len(queries) else []
