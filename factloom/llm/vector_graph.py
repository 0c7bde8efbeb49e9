"""Nearest neighbours by a robust-pruned directed graph in every shard.

Vectors are spread over shards by hash.  In a shard, every vector is a node
with edges to a few others.  Nodes join the graph in growing batches: a greedy
search from the entry node proposes neighbours, and pruning keeps the nearest
one, drops those that lie clearly nearer to it than to the new node, and goes
on with the next.  So edges lead in different directions, and some of them
far.  A query is answered by a beam search in each shard; the best answers of
all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factloom.llm.shared import saved

#: Edges that a node keeps when it is pruned, and those at which it is.
DEGREE = 24
MOST_EDGES = 48
#: An edge is dropped if an earlier one's end is nearer to the proposed node by this factor.
RELAX = 1.1
#: Candidates that a search keeps while the graph is built, and while it answers queries.
BUILD_BEAM = 24
QUERY_BEAM = 128
#: Nodes that join the graph together, at most.
BATCH = 512
#: A shard holds about so many vectors, and a search task answers about so many queries.
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 20_000


def _distances(points: np.ndarray, norms: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distance of each query to its own row of nodes, less the query's own norm."""
    return norms[nodes] - 2 * np.matmul(points[nodes], queries[:, :, None])[:, :, 0]


def beam_search(points: np.ndarray, norms: np.ndarray, edges: np.ndarray, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes in each query's final beam, nearest first, and their distances.

    ``edges`` holds -1 where a node has fewer edges.  All queries advance
    together; each step follows every query's nearest node not yet followed.
    Places without a node hold -1 at infinite distance.
    """
    n = len(queries)
    nodes, near = np.full((n, beam), -1, dtype=np.int32), np.full((n, beam), np.inf, dtype=np.float32)
    nodes[:, 0] = 0
    near[:, 0] = _distances(points, norms, nodes[:, :1], queries)[:, 0]
    followed = nodes < 0
    seen = np.zeros((n, len(edges)), dtype=bool)
    seen[:, 0] = True
    active = np.arange(n)
    while len(active):
        row = np.arange(len(active))
        at = followed[active].argmin(axis=1)
        followed[active, at] = True
        ends = edges[nodes[active, at]]
        fresh = (ends >= 0) & ~seen[active[:, None], ends]
        seen[active[:, None], ends] |= fresh
        away = np.where(fresh, _distances(points, norms, ends, queries[active]), np.inf)
        all_near = np.concatenate([near[active], away], axis=1)
        best = np.argsort(all_near, axis=1, kind="stable")[:, :beam]
        row = row[:, None]
        near[active] = all_near[row, best]
        nodes[active] = np.where(np.isinf(near[active]), -1, np.concatenate([nodes[active], ends], axis=1)[row, best])
        followed[active] = np.concatenate([followed[active], ~fresh], axis=1)[row, best] | (nodes[active] < 0)
        active = active[~followed[active].all(axis=1)]
    return nodes, near


def prune(points: np.ndarray, norms: np.ndarray, owners: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` edges for each owner out of the nodes proposed to it (-1: none)."""
    at = points[proposed]
    away = norms[proposed] - 2 * np.matmul(at, points[owners][:, :, None])[:, :, 0] + norms[owners][:, None]
    apart = norms[proposed][:, :, None] + norms[proposed][:, None, :] - 2 * np.matmul(at, at.transpose(0, 2, 1))
    left = np.where((proposed < 0) | (proposed == owners[:, None]), np.inf, away)
    edges, row = np.full((len(owners), MOST_EDGES), -1, dtype=np.int32), np.arange(len(owners))
    for place in range(DEGREE):
        nearest = left.argmin(axis=1)
        found = np.isfinite(left[row, nearest])
        if not found.any():
            break
        edges[found, place] = proposed[row, nearest][found]
        left[row, nearest] = np.inf
        left[RELAX ** 2 * apart[row, nearest] <= away] = np.inf
    return edges


def build_graph(points: np.ndarray) -> np.ndarray:
    """The edges of every vector's node, ``MOST_EDGES`` places each, -1 where there is none."""
    norms = np.einsum("ij,ij->i", points, points)
    edges, done = np.full((len(points), MOST_EDGES), -1, dtype=np.int32), 1
    while done < len(points):
        new = np.arange(done, min(len(points), done + min(done, BATCH)))
        near, _ = beam_search(points, norms, edges[:done], points[new], BUILD_BEAM)
        edges[new] = prune(points, norms, new, near)
        # Every edge is offered to its end as well, a few new ones at a time.
        starts, places = np.nonzero(edges[new] >= 0)
        ends, starts = edges[new][starts, places], new[starts]
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        rank = np.arange(len(ends)) - np.searchsorted(ends, ends)
        for turn in range(0, int(rank.max()) + 1, DEGREE):
            now = (rank >= turn) & (rank < turn + DEGREE)
            owners, row = np.unique(ends[now], return_inverse=True)
            offered = np.full((len(owners), DEGREE), -1, dtype=np.int32)
            offered[row, rank[now] - turn] = starts[now]
            offered = np.concatenate([edges[owners], offered], axis=1)
            offered = np.take_along_axis(offered, np.argsort(offered < 0, axis=1, kind="stable"), axis=1)
            edges[owners] = offered[:, :MOST_EDGES]
            full = offered[:, MOST_EDGES] >= 0
            edges[owners[full]] = prune(points, norms, owners[full], offered[full])
        done = int(new[-1]) + 1
    return edges


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """A column of lists of equal length as one matrix."""
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(rows, -1)


def comparable(vector: Column) -> Column:
    """Whether a vector takes part: it has components, all finite and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, copies: int, vector_col: str = "embedding", id_col: str = "vec_id",
                shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The graphs of all shards: ``dims, shard, place, ids, vector, edges``, one row per node.

    A node stands for all rows with its vector and holds the smallest of their
    ids, at most ``copies``.  ``edges`` are places of nodes in the same shard.
    Vectors of different lengths are never in one graph.
    """
    shards = -(-vectors.count() // shard_vectors) or 1
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (rows.where(F.col("id").isNotNull() & comparable(F.col("vector"))).withColumn("rank", rank)
             .where(F.col("rank") <= copies).groupBy("vector").agg(F.collect_list("id").alias("ids"))
             .select(F.size("vector").alias("dims"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"),
                     "ids", "vector"))

    def build(shard: pa.Table) -> pa.Table:
        points = _matrix(shard["vector"], len(shard))
        edges = build_graph((points / np.abs(points).max()).astype(np.float32))
        offsets = np.arange(len(shard) + 1, dtype=np.int32)
        return pa.table({
            "dims": shard["dims"], "shard": shard["shard"], "place": offsets[:-1],
            "ids": shard["ids"].cast(pa.list_(pa.int64())), "vector": shard["vector"],
            "edges": pa.ListArray.from_arrays(offsets * MOST_EDGES, edges.ravel())})

    component = dict(nodes.dtypes)["vector"]
    return nodes.groupBy("dims", "shard").applyInArrow(
        build, f"dims int, shard bigint, place int, ids array<bigint>, vector {component}, edges array<int>")


def search(index: DataFrame, queries: DataFrame, k: int, vector_col: str = "embedding",
           id_col: str = "vec_id") -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, vec_id, score``.

    Every shard answers every query, in blocks of queries, so a task holds one
    shard and one block.  ``score`` is the Euclidean distance in double
    precision, ties go to the smaller id, and a query is no answer to itself.
    Rows that share an id count as one, at the nearest of their vectors.
    """
    shards, blocks = (index.agg(F.max("shard")).first()[0] or 0) + 1, -(-queries.count() // BLOCK_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    asked = queries.where(F.col(id_col).isNotNull() & comparable(F.col(vector_col))).select(
        F.size(vector_col).alias("dims"), F.pmod(F.xxhash64(id_col), F.lit(blocks)).alias("block"),
        F.col(id_col).cast("bigint").alias("query_id"), F.col(vector_col).alias("vector"))
    answers = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def answer(nodes: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(nodes) or not len(asked):
            return answers.empty_table()
        nodes = nodes.sort_by("place")
        points, queries = _matrix(nodes["vector"], len(nodes)), _matrix(asked["vector"], len(asked))
        scale = max(np.abs(points).max(), np.abs(queries).max())
        scaled = (points / scale).astype(np.float32)
        edges = nodes["edges"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        ids, query_ids, rows = nodes["ids"].to_pylist(), asked["query_id"].to_pylist(), []
        for at in range(0, len(queries), BATCH):
            found, _ = beam_search(scaled, np.einsum("ij,ij->i", scaled, scaled), edges,
                                   (queries[at:at + BATCH] / scale).astype(np.float32), QUERY_BEAM)
            for query, query_id, places in zip(queries[at:at + BATCH], query_ids[at:at + BATCH], found):
                places = places[places >= 0]
                scores = np.sqrt(((points[places] - query) ** 2).sum(axis=1))
                best: dict[int, float] = {}
                for i in np.argsort(scores, kind="stable"):
                    if len(best) >= k and scores[i] > max(best.values()):
                        break
                    for other in ids[places[i]]:
                        if other != query_id:
                            best.setdefault(other, float(scores[i]))
                rows += [(query_id, other, score) for other, score in
                         sorted(best.items(), key=lambda item: (item[1], item[0]))[:k]]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), answers.types)],
                                    schema=answers) if rows else answers.empty_table()

    keys = ["dims", "shard", "block"]
    found = (index.withColumn("block", every(blocks)).groupBy(*keys)
             .cogroup(asked.withColumn("shard", every(shards)).groupBy(*keys))
             .applyInArrow(answer, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vector_col: str = "embedding",
            id_col: str = "vec_id") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by a graph built for them."""
    index = saved(build_index(vectors, k + 1, vector_col, id_col), "vector-graph")
    return search(index, queries, k, vector_col, id_col)
