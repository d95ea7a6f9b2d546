"""Approximate nearest neighbours with a hierarchical navigable small-world graph per shard.

Vectors are dealt to shards by hash. Each shard's graph is a few layers of neighbour arrays: the top
layer holds few vectors, each lower one more, and the lowest all. A search walks down the layers and
then widens a beam on the lowest. Blocks of queries visit every shard, and results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import use_checkpoints

LINKS = 16  # neighbours that a vector chooses in each layer; as many again may link back
SEARCHED_AT_ONCE = 512  # queries that walk a graph side by side


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _closest(vectors: np.ndarray, k: int, block: int = 1024) -> np.ndarray:
    """The ``k`` nearest others of every vector, nearest first."""
    squares, out = _squares(vectors), np.empty((len(vectors), k), dtype=np.int32)
    for a in range(0, len(vectors), block):
        far = squares - 2 * (vectors[a:a + block] @ vectors.T)
        far[np.arange(len(far)), np.arange(a, a + len(far))] = np.inf
        near = np.argpartition(far, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(far, near, axis=1), axis=1)
        out[a:a + block] = np.take_along_axis(near, order, axis=1)
    return out


def _links(vectors: np.ndarray) -> np.ndarray:
    """Neighbour array of one layer: ``2 * LINKS`` places per vector, -1 where free.

    Of its nearest candidates a vector links to those nearer to it than to any linked before, which
    spreads links in all directions; the nearest of the rest fill up. Links also lead back.
    """
    n, k = len(vectors), min(2 * LINKS, len(vectors) - 1)
    out = np.full((n, 2 * LINKS), -1, dtype=np.int32)
    if k < 1:
        return out
    near, chosen = _closest(vectors, k), np.zeros((n, k), dtype=bool)
    for a in range(0, n, 1024):
        own, others = vectors[a:a + 1024], vectors[near[a:a + 1024]]
        squares = np.einsum("ijk,ijk->ij", others, others)
        apart = squares[:, :, None] + squares[:, None, :] - 2 * others @ others.transpose(0, 2, 1)
        away = squares + _squares(own)[:, None] - 2 * np.einsum("ijk,ik->ij", others, own)
        pick = chosen[a:a + 1024]
        for j in range(k):
            hidden = (pick[:, :j] & (apart[:, :j, j] < away[:, j, None])).any(axis=1)
            pick[:, j] = ~hidden & (pick.sum(axis=1) < LINKS)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
    picked = np.take_along_axis(near, order, axis=1)
    out[:, :picked.shape[1]] = picked
    # Links back go to the free half, those of the nearest first.
    target, source = picked.ravel(), np.repeat(np.arange(n), picked.shape[1])
    rank = np.tile(np.arange(picked.shape[1]), n)
    order = np.lexsort((rank, target))
    target, source = target[order], source[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    room = place < 2 * LINKS - picked.shape[1]
    out[target[room], picked.shape[1] + place[room]] = source[room]
    return out


def build_graph(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the lowest up: places in ``vectors``, and neighbours as places in the layer.

    A layer holds the first ``1 / LINKS`` of the one below; the order of vectors must be random.
    """
    layers, n = [], len(vectors)
    while True:
        layers.append((np.arange(n), _links(vectors[:n])))
        if n <= 4 * LINKS:
            return layers
        n //= LINKS


def search_graph(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray,
                 k: int, beam: int) -> np.ndarray:
    """Places of about the ``k`` nearest vectors of each query, nearest first, -1 where none is left."""
    squares, rows = _squares(vectors), np.arange(len(queries))[:, None]
    found = np.zeros((len(queries), 1), dtype=np.int64)
    for level in range(len(layers) - 1, -1, -1):
        members, neighbours = layers[level]
        width = min(beam if level == 0 else 8, len(members))
        seen = np.zeros((len(queries), len(members) + 1), dtype=bool)
        seen[:, -1] = True  # -1 stands for no neighbour
        seen[rows, found] = True
        far = lambda places: squares[places] - 2 * np.einsum("ijk,ik->ij", vectors[places], queries)
        distance, done = far(found), np.zeros(found.shape, dtype=bool)
        while True:
            waiting = np.where(done, np.inf, distance)
            step = np.argsort(waiting, axis=1)[:, :4]
            active = np.take_along_axis(waiting, step, axis=1) < np.inf
            if not active.any():
                break
            np.put_along_axis(done, step, True, axis=1)
            new = np.where(active[:, :, None], neighbours[np.take_along_axis(found, step, axis=1)], -1).reshape(len(queries), -1)
            new = np.sort(new, axis=1)
            fresh = ~seen[rows, new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[rows, new] = True
            found = np.concatenate([found, np.where(fresh, new, 0)], axis=1)
            distance = np.concatenate([distance, np.where(fresh, far(new), np.inf)], axis=1)
            done = np.concatenate([done, ~fresh], axis=1)
            keep = np.argsort(distance, axis=1)[:, :width]
            found, distance, done = (np.take_along_axis(v, keep, axis=1) for v in (found, distance, done))
    found = np.where(distance < np.inf, found, -1)[:, :k]
    return np.pad(found, ((0, 0), (0, k - found.shape[1])), constant_values=-1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                    shard_rows: int = 16384, beam: int = 96, query_block: int = 4096) -> DataFrame:
    """The ``k`` nearest other vectors, by Euclidean distance, of every row that ``is_query`` marks.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, the distance in double precision
    between the original vectors. Ties go to the smaller id. Vectors that are NULL, zero, or hold NULL
    or non-finite components take no part; vectors of different length are never compared. Equal
    vectors enter the graph once, with the ``k + 1`` smallest of their ids, which is all that an
    answer can hold. Ids must be unique.

    A shard holds about ``shard_rows`` vectors, so the graph's cost grows in proportion to the input
    and that of searching with queries times shards. A graph is sent to a worker once for every
    ``query_block`` queries.
    """
    use_checkpoints(vectors.sparkSession)
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(_usable(F.col("vector")))
    first = Window.partitionBy("vector").orderBy("id")
    distinct = (rows.select("id", "vector").withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
                    .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-rows.count() // shard_rows))
    place = F.xxhash64("vector")
    dealt = distinct.select(F.size("vector").alias("size"), F.pmod(place, F.lit(shards)).cast("int").alias("shard"), place.alias("place"), "vector", "ids")

    def index(part: pa.Table) -> pa.Table:
        part = part.sort_by("place")  # random, and the same in every run
        data = np.array(part["vector"].combine_chunks().flatten()).reshape(len(part), -1)
        layers = build_graph(data.astype(np.float32))
        ids = part["ids"].combine_chunks()
        return pa.table({
            "size": part["size"][:1], "shard": part["shard"][:1],
            "vectors": pa.array([data.tobytes()], pa.binary()),
            "links": pa.array([[links.tobytes() for _, links in layers]], pa.list_(pa.binary())),
            "ids": pa.array([np.array(ids.flatten()).tobytes()], pa.binary()),
            "ends": pa.array([np.array(ids.offsets).astype(np.int64).tobytes()], pa.binary())})

    graphs = dealt.groupBy("size", "shard").applyInArrow(
        index, "size int, shard int, vectors binary, links array<binary>, ids binary, ends binary").checkpoint()
    asking = rows.where("asks")
    blocks = max(1, -(-asking.count() // query_block))
    asking = (asking.groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
                    .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
                    .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size, stored, links, ids, ends, queries = (batch.column(j)[i] for j in range(6))
                data = np.frombuffer(stored.as_buffer(), dtype=np.float64).reshape(-1, size.as_py())
                layers = []
                for links_here in links:
                    found = np.frombuffer(links_here.as_buffer(), dtype=np.int32).reshape(-1, 2 * LINKS)
                    layers.append((np.arange(len(found)), found))
                ends_here, ids_here = np.frombuffer(ends.as_buffer(), dtype=np.int64), np.frombuffer(ids.as_buffer(), dtype=np.int64)
                single = data.astype(np.float32)
                for first in range(0, len(queries.values), SEARCHED_AT_ONCE):
                    asked = queries.values[first:first + SEARCHED_AT_ONCE]
                    wanted = np.array(pc.struct_field(asked, "vector").flatten()).reshape(len(asked), -1)
                    near = search_graph(single, layers, wanted.astype(np.float32), k + 1, beam)
                    query, slot = np.nonzero(near >= 0)
                    place = near[query, slot]
                    score = np.sqrt(((data[place] - wanted[query]) ** 2).sum(axis=1))
                    counts = ends_here[place + 1] - ends_here[place]
                    at = np.repeat(ends_here[place] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
                    asker = np.array(pc.struct_field(asked, "id"))[query]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(asker, counts)), pa.array(ids_here[at]), pa.array(np.repeat(score, counts))],
                        names=["query_id", "id", "score"])

    found = (graphs.join(asking, ["size", "shard"]).select("size", "vectors", "links", "ids", "ends", "queries")
                   .mapInArrow(search, "query_id long, id long, score double").where("query_id <> id"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
