"""Approximate nearest neighbours by inner product, over robust-pruned graphs of vector shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affectflow.llm.staging import staged

SHARD_VECTORS = 8192
# Queries that one task puts to a shard; the shard's graph travels once for all of them.
TASK_QUERIES = 16384
DEGREE, BEAM, SLACK = 32, 96, 1.2


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that gives all of them the same length, so that the
    nearest one to a query is the one with the largest inner product.

    That component is moved by its median, which changes no distance between the vectors and
    keeps single precision enough when a few vectors are much longer than the others."""
    squares = (vectors ** 2).sum(axis=1)
    height = np.sqrt(np.maximum(squares.max() - squares, 0))
    return np.concatenate((vectors, (height - np.median(height))[:, None]), axis=1).astype(np.float32)


def beam_search(vectors: np.ndarray, links: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int,
                spread: int = 4, inner: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The nodes and squared distances that greedy search reaches from ``entries``, nearest first.

    With ``inner``, the negative inner product takes the place of the distance.

    All queries advance together; each step opens the ``spread`` nearest unopened nodes of every
    beam.  A row of ``links`` that is short of neighbours is filled up with -1.
    """
    n, q = len(vectors), len(queries)
    rows = np.arange(q)[:, None]
    norms = (vectors ** 2).sum(axis=1)
    own = (queries ** 2).sum(axis=1)[:, None]

    def distances(nodes: np.ndarray) -> np.ndarray:
        products = np.einsum("qkd,qd->qk", vectors[nodes], queries)
        return -products if inner else norms[nodes] - 2 * products + own

    nodes = np.full((q, beam), n)
    nodes[:, :len(entries)] = entries
    space = np.full((q, beam), np.inf, np.float32)
    space[:, :len(entries)] = distances(nodes[:, :len(entries)])
    opened = nodes == n
    seen = np.zeros((q, n + 1), bool)
    seen[:, n] = True
    seen[rows, nodes] = True
    mark = np.zeros((q, n + 1), np.int16)
    while not opened.all():
        order = np.argsort(np.where(opened, np.inf, space), axis=1)[:, :spread]
        chosen = np.where(opened[rows, order], n, nodes[rows, order])
        opened[rows, order] = True
        near = np.where(chosen[:, :, None] < n, links[np.minimum(chosen, n - 1)], -1).reshape(q, -1)
        near = np.where(near < 0, n, near)
        places = np.arange(near.shape[1], dtype=np.int16)
        mark[rows, near] = places
        fresh = ~seen[rows, near] & (mark[rows, near] == places)
        seen[rows, near] = True
        reach = np.where(fresh, distances(np.minimum(near, n - 1)), np.inf)
        nodes = np.concatenate((nodes, near), axis=1)
        space = np.concatenate((space, reach), axis=1)
        opened = np.concatenate((opened, ~fresh), axis=1)
        best = np.argpartition(space, beam - 1, axis=1)[:, :beam]
        nodes, space, opened = nodes[rows, best], space[rows, best], opened[rows, best]
    order = np.argsort(space, axis=1)
    return np.where(np.isinf(space), n, nodes)[rows, order], space[rows, order]


def robust_prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of every point.

    From the nearest candidate on, each one stays unless a neighbour already chosen is nearer to
    it, by the factor ``slack``, than the point is.  Unused places hold -1.
    """
    n = len(vectors)
    rows = np.arange(len(points))[:, None]
    candidates = np.sort(candidates, axis=1)
    valid = (candidates >= 0) & (candidates < n) & (candidates != points[:, None])
    valid[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    nodes = np.where(valid, candidates, 0)
    found = vectors[nodes]
    space = ((found - vectors[points][:, None]) ** 2).sum(axis=2)
    order = np.argsort(np.where(valid, space, np.inf), axis=1)
    nodes, valid, space, found = nodes[rows, order], valid[rows, order], space[rows, order], found[rows, order]
    squares = (found ** 2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None, :] - 2 * found @ found.transpose(0, 2, 1)
    out = np.full((len(points), degree), -1)
    count = np.zeros(len(points), int)
    for k in range(nodes.shape[1]):
        taken = np.flatnonzero(valid[:, k] & (count < degree))
        out[taken, count[taken]] = nodes[taken, k]
        count[taken] += 1
        valid[taken] &= slack * between[taken, k] > space[taken]
    return out


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = 64, slack: float = SLACK, seed: int = 0,
                batch: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists of all vectors, and the nodes where searches enter."""
    n = len(vectors)
    draw = np.random.default_rng(seed)
    links = np.where(np.arange(degree) < min(degree, n - 1), draw.integers(0, n, (n, degree)), -1)
    middle = ((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin()
    entries = np.unique(np.append(draw.choice(n, min(n, 7), replace=False), middle))
    for tightness in (1.0, slack):
        for points in np.array_split(draw.permutation(n), max(1, n // batch)):
            near, _ = beam_search(vectors, links, entries, vectors[points], beam)
            links[points] = robust_prune(vectors, points, np.concatenate((near, links[points]), axis=1), degree, tightness)
            ends = links[points]
            a, b = np.repeat(points, degree)[ends.reshape(-1) >= 0], ends[ends >= 0]
            order = np.argsort(b, kind="stable")
            a, b = a[order], b[order]
            targets, first, sizes = np.unique(b, return_index=True, return_counts=True)
            place = np.arange(len(b)) - np.repeat(first, sizes)
            back = np.full((len(targets), int(sizes.max(initial=1))), -1)
            back[np.repeat(np.arange(len(targets)), sizes), place] = a
            for part in np.array_split(np.arange(len(targets)), max(1, len(targets) // batch)):
                rows = targets[part]
                links[rows] = robust_prune(vectors, rows, np.concatenate((links[rows], back[part]), axis=1), degree, tightness)
    return links, entries


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", query_block: int = 512) -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` nearest rows found for every query, itself excluded.

    ``queries`` are rows of the same form.  The score is the inner product in double precision;
    ties go to smaller ids.  Rows with a null id, and vectors that are null, zero, of another
    length than most, or hold null or infinite components take no part.  Equal vectors share one node of the
    graph, which carries their ``k + 1`` smallest ids, as no more can be among the nearest.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.where(F.col(id_col).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)).select(
            F.col(id_col).cast("long").alias("id"), vector.alias("v"))

    rows = usable(vectors)
    lengths = rows.groupBy(F.size("v").alias("length")).count()
    length, count = lengths.orderBy(F.desc("count"), F.desc("length")).first() or (0, 0)
    shards = max(1, -(-count // SHARD_VECTORS))
    same = Window.partitionBy("v").orderBy("id")
    nodes = (rows.where(F.size("v") == length).distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
             .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))

    def index(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.assign(first=shard["ids"].str[0]).sort_values("first")
        own = np.stack(shard["v"].to_list())
        links, entries = build_graph(_lifted(own))
        # The longest vectors lie far from the others but have the largest inner products.
        entries = np.union1d(entries, np.argsort((own ** 2).sum(axis=1))[-8:])
        return pd.DataFrame({"shard": shard["shard"].iloc[:1], "vectors": [own.tobytes()], "links": [links.astype(np.int32).tobytes()],
                             "entries": [entries.tolist()], "ids": [np.concatenate(shard["ids"].to_list()).tolist()],
                             "sizes": [shard["ids"].str.len().tolist()]})

    graphs = staged(nodes.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int")).groupBy("shard").applyInPandas(
        index, "shard int, vectors binary, links binary, entries array<int>, ids array<long>, sizes array<int>"), "graphs")

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), query_block):
                part = frame.iloc[start:start + query_block]
                yield pd.DataFrame({"query_ids": [part["id"].tolist()], "queries": [np.stack(part["v"].to_list()).tobytes()]})

    rounds = max(1, -(-queries.count() // TASK_QUERIES))
    blocks = (usable(queries).where(F.size("v") == length).distinct().mapInPandas(packed, "query_ids array<long>, queries binary")
              .withColumn("part", F.pmod(F.xxhash64("queries"), F.lit(rounds)).cast("int"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    copies = graphs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))

    def search(asked: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for row in graph.itertuples() if len(asked) else ():
            own = np.frombuffer(row.vectors).reshape(-1, length)
            single = own.astype(np.float32)
            links = np.frombuffer(row.links, np.int32).reshape(len(own), -1)
            ids, sizes = np.asarray(row.ids), np.asarray(row.sizes)
            starts = np.cumsum(sizes) - sizes
            query_ids = np.concatenate(asked["query_ids"].to_list())
            wanted = np.frombuffer(b"".join(asked["queries"])).reshape(-1, length)
            for at in range(0, len(wanted), query_block):
                near, _ = beam_search(single, links, np.asarray(row.entries), wanted[at:at + query_block].astype(np.float32),
                                      BEAM, inner=True)
                for query_id, vector, found in zip(query_ids[at:at + query_block], wanted[at:at + query_block], near):
                    found = found[found < len(own)]
                    scores = np.repeat([float(np.dot(own[i], vector)) for i in found], sizes[found])
                    named = np.concatenate([ids[starts[i]:starts[i] + sizes[i]] for i in found])
                    order = np.lexsort((named, -scores))
                    order = order[named[order] != query_id][:k]
                    out.append((np.full(len(order), query_id), named[order], scores[order]))
        return pd.DataFrame(dict(zip(["query_id", "id", "score"], map(np.concatenate, zip(*out)))))

    found = (blocks.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part"))
             .applyInPandas(search, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
