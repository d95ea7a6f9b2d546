"""Exact search for the largest inner products with M-trees.

One more coordinate lifts all vectors to the same length; then the largest inner product is the
smallest distance, and the triangle inequality holds. Vectors are dealt to the nearest of some root
objects, and each shard builds a tree of pages. An entry of an inner page names an object, a page and
the radius that covers everything below it; every entry keeps its distance to the page's own object.
So most entries can be left out without computing their distance to the query. Searches go through the
pages nearest first, for many queries at once, and end when no page can hold anything better. A query
visits its home shard first; what it finds there rules out shards that are too far away.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import use_checkpoints

PAGE = 256  # most entries of a page
MOST_ROOTS = 1024  # root objects sent to all tasks
SLACK = 1e-6  # distances are rounded; bounds give way by this share of the common length


def _exact(vectors: np.ndarray, squares: float) -> np.ndarray:
    """Floating-point numbers multiply faster and are exact for products below 2**53."""
    return vectors.astype(np.float64) if squares < 2 ** 52 else vectors


@dataclass
class MetricTree:
    """Pages as flat arrays: page ``i`` has the entries ``ends[i - 1]`` to ``ends[i]``."""

    vectors: np.ndarray  # whole numbers, one row for each object
    squares: float  # the common squared length that all vectors are lifted to
    ends: np.ndarray
    objects: np.ndarray  # place in ``vectors`` of each entry
    apart: np.ndarray  # distance of each entry to the object of its page
    radius: np.ndarray  # covers all below the entry; 0 in a leaf
    pages: np.ndarray  # page below the entry; -1 in a leaf

    @classmethod
    def build(cls, vectors: np.ndarray, squares: float) -> MetricTree:
        """Bulk load: the objects of a page are spread over its entries by which is nearest."""
        data = _exact(vectors, squares)
        lift = np.sqrt(np.maximum(squares - (vectors.astype(np.float64) ** 2).sum(axis=1), 0))

        def far(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            product = (data[a] @ data[b].T).astype(np.float64) + lift[a][:, None] * lift[b]
            return np.sqrt(np.maximum(2 * (squares - product), 0))

        pages: list[list[np.ndarray]] = []
        waiting = [(np.arange(len(data)), 0)]  # members of a page, and the page's own object
        for members, own in waiting:
            if len(members) <= PAGE:
                zero = np.zeros(len(members))
                pages.append([members, far(members, np.array([own]))[:, 0], zero, zero.astype(np.int64) - 1])
                continue
            n = min(PAGE, -(-len(members) // (PAGE // 2)))
            chosen = members[np.linspace(0, len(members) - 1, n).astype(np.int64)]
            away = np.concatenate([far(members[a:a + 4096], chosen) for a in range(0, len(members), 4096)])
            nearest = away.argmin(axis=1)
            if np.bincount(nearest).max() == len(members):  # all alike: any even split does
                nearest = np.arange(len(members)) % n
            groups = [np.flatnonzero(nearest == i) for i in range(n)]
            taken = [i for i, g in enumerate(groups) if len(g)]
            pages.append([chosen[taken], far(chosen[taken], np.array([own]))[:, 0],
                          np.array([away[groups[i], i].max() for i in taken]), np.arange(len(taken)) + len(waiting)])
            waiting.extend((members[groups[i]], int(chosen[i])) for i in taken)
        objects, apart, radius, below = (np.concatenate([p[i] for p in pages]) for i in range(4))
        return cls(vectors, squares, np.cumsum([len(p[0]) for p in pages]), objects, apart, radius, below)

    def search(self, queries: np.ndarray, first_ids: np.ndarray, k: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` objects of largest product with each query; -1 where there are fewer.

        Equal products go to the smaller of ``first_ids``. Objects below a query's ``known`` product
        are not wanted and may be missing.
        """
        data, asked = _exact(self.vectors, self.squares), _exact(queries, self.squares)
        own = (queries.astype(np.float64) ** 2).sum(axis=1)
        base, slack = own + self.squares, SLACK * np.sqrt(max(self.squares, 1.0))
        score = np.full((len(queries), k), -np.inf)
        place = np.full((len(queries), k), -1, dtype=np.int64)
        last = np.full((len(queries), k), np.iinfo(np.int64).max)

        def reach(who: np.ndarray) -> np.ndarray:
            """How far away an object may be and still be wanted."""
            least = np.maximum(score[who, -1], known[who])
            return np.sqrt(np.maximum(base[who] - 2 * least, 0)) + slack

        everyone = np.arange(len(queries))
        root = np.sqrt(np.maximum(base - 2 * (asked @ data[0]), 0))
        # Nearest page first; the number in the middle only settles ties.
        waiting = [(0.0, 0, 0, everyone, np.zeros(len(queries)), root)]
        pushed = 0
        while waiting:
            _, _, page, who, bound, to_own = heapq.heappop(waiting)
            still = bound <= reach(who)
            who, to_own = who[still], to_own[still]
            if not len(who):
                continue
            entries = slice(self.ends[page - 1] if page else 0, self.ends[page])
            wanted = np.abs(to_own[:, None] - self.apart[entries]) - self.radius[entries] <= reach(who)[:, None]
            columns = np.flatnonzero(wanted.any(axis=0))
            objects, below = self.objects[entries][columns], self.pages[entries][columns]
            product = asked[who] @ data[objects].T
            if len(below) and below[0] >= 0:
                far = np.sqrt(np.maximum(base[who][:, None] - 2 * product.astype(np.float64), 0))
                bounds, limit = far - self.radius[entries][columns], reach(who)
                for i, child in enumerate(below.tolist()):
                    on = np.flatnonzero(wanted[:, columns[i]] & (bounds[:, i] <= limit))
                    if len(on):
                        pushed += 1
                        heapq.heappush(waiting, (float(bounds[on, i].min()), pushed, child, who[on], bounds[on, i], far[on, i]))
                continue
            better = np.flatnonzero((product >= np.maximum(score[who, -1], known[who])[:, None]).any(axis=1))
            at = who[better]
            scores = np.concatenate([score[at], product[better]], axis=1)
            ids = np.concatenate([last[at], np.broadcast_to(first_ids[objects], (len(at), len(objects)))], axis=1)
            places = np.concatenate([place[at], np.broadcast_to(objects, (len(at), len(objects)))], axis=1)
            order = np.lexsort((ids, -scores), axis=1)[:, :k]
            score[at], last[at], place[at] = (np.take_along_axis(v, order, axis=1) for v in (scores, ids, places))
        return place, score


def _finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.array(vectors.flatten(), dtype=np.int64).reshape(len(vectors), size)


def _by_size(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """The places and vectors of a batch for each length of vector in it."""
    sizes = np.array(pc.list_value_length(batch[column]))
    for size in np.unique(sizes).tolist():
        rows = pa.array(np.flatnonzero(sizes == size))
        yield size, rows, _matrix(batch[column].take(rows), size)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, steps: int = 256, id_col: str = "vec_id",
                     vector_col: str = "embedding", shard_rows: int = 16384, block_queries: int = 32768) -> DataFrame:
    """The ``k`` other vectors with the largest inner product, for every row that ``is_query`` marks.

    Components become whole numbers of ``1 / steps``, rounded down, so products are whole and exact.
    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``. Ties go to the smaller id.
    Vectors that are NULL or hold NULL or non-finite components take no part; zero vectors do. Vectors of
    different length are never compared. Products must fit in 64 bits, and ids must be unique.

    Equal vectors enter a tree once, with the ``k + 1`` smallest of their ids, which is all that an
    answer can hold. A root object's vectors are divided into shards of about ``shard_rows``, however
    many there are, and a shard meets its queries in blocks of ``block_queries``.
    """
    use_checkpoints(vectors.sparkSession)
    exact = F.transform(vectors[vector_col].cast("array<double>"), lambda x: F.floor(x * steps))
    rows = (vectors.where(vectors[vector_col].isNotNull() & _finite(vectors[vector_col].cast("array<double>")))
                   .select(vectors[id_col].cast("long").alias("id"), exact.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    first = Window.partitionBy("vector").orderBy("id")
    distinct = (rows.select("id", "vector").withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
                    .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, squares = distinct.agg(F.count("*"), F.coalesce(F.max(length), F.lit(0.0))).first()
    picked = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(min(MOST_ROOTS, -(-count // shard_rows) or 1))
    roots: dict[int, list] = {}
    for row in picked.collect():
        roots.setdefault(len(row.vector), []).append(row.vector)
    shared = vectors.sparkSession.sparkContext.broadcast({n: np.array(v, dtype=np.int64).reshape(-1, n) for n, v in roots.items()})

    def to_roots(data: np.ndarray, lifted: bool) -> np.ndarray:
        """Distance to each root object of the same length; queries are not lifted themselves."""
        near = shared.value.get(data.shape[1], np.zeros((1, data.shape[1]), dtype=np.int64))
        own, other = ((v.astype(np.float64) ** 2).sum(axis=1) for v in (data, near))
        lift = np.sqrt(np.maximum(squares - own, 0))[:, None] * np.sqrt(np.maximum(squares - other, 0)) if lifted else 0
        product = data.astype(np.float64) @ near.T.astype(np.float64) + lift
        return np.sqrt(np.maximum((2 * squares if lifted else squares + own[:, None]) - 2 * product, 0))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, data in _by_size(batch, "vector"):
                far = to_roots(data, lifted=True)
                part = batch.take(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size] * len(data), pa.int32()), pa.array(far.argmin(axis=1), pa.int32()), pa.array(far.min(axis=1)), *part.columns],
                    names=["size", "root", "away", *part.schema.names])

    placed = distinct.mapInArrow(deal, "size int, root int, away double, vector array<long>, ids array<long>")
    # Shards of each root object: one row per root, so this stays small.
    cells = placed.groupBy("size", "root").agg(
        F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"), F.max("away").alias("radius")).checkpoint()
    shard = F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int").alias("shard")

    def build(part: pa.Table) -> pa.Table:
        tree, ids = MetricTree.build(_matrix(part["vector"], part["size"][0].as_py()), squares), part["ids"].combine_chunks()
        columns = {n: pa.array([np.ascontiguousarray(getattr(tree, n)).tobytes()], pa.binary()) for n in _STORED}
        return pa.table({"size": part["size"][:1], "root": part["root"][:1], "shard": part["shard"][:1], **columns,
                         "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)})

    stored = ", ".join(f"{n} binary" for n in _STORED)
    trees = (placed.join(cells, ["size", "root"]).select("size", "root", shard, "vector", "ids").groupBy("size", "root", "shard")
                   .applyInArrow(build, f"size int, root int, shard int, {stored}, ids array<array<long>>").checkpoint())

    asking = rows.where("asks").select("id", "vector")
    blocks = max(1, -(-asking.count() // block_queries))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    keys = ["size", "root", "shard", "block"]

    def ask(tree: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(tree) or not len(asked):
            return _FOUND.empty_table()
        size = tree["size"][0].as_py()
        parts = {n: np.frombuffer(tree[n][0].as_buffer(), dtype=t) for n, t in _STORED.items()}
        ids = tree["ids"].combine_chunks().flatten()
        borders, ids = np.array(ids.offsets).astype(np.int64), np.array(ids.flatten())
        parts["vectors"] = parts["vectors"].reshape(len(borders) - 1, size)
        found = MetricTree(squares=squares, **parts)
        queries, names, known = _matrix(asked["vector"], size), np.array(asked["id"]), np.array(asked["known"], dtype=np.float64)
        out = []
        for a in range(0, len(queries), 1024):
            place, score = found.search(queries[a:a + 1024], ids[borders[:-1]], k + 1, known[a:a + 1024])
            query, slot = np.nonzero(place >= 0)
            place, score = place[query, slot], score[query, slot]
            copies = borders[place + 1] - borders[place]
            at = np.repeat(borders[place] - np.append(0, np.cumsum(copies)[:-1])[:len(copies)], copies) + np.arange(copies.sum())
            out.append(pa.table([np.repeat(names[a:a + 1024][query], copies), ids[at], np.repeat(score.astype(np.int64), copies)], schema=_FOUND))
        return pa.concat_tables(out)

    def visit(asked: DataFrame) -> DataFrame:
        """``asked`` names the shard that each query visits and the product ``known`` to be reached."""
        several = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        found = several.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(ask, "query_id long, id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.where("query_id <> id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The home of each query, and its distance to all root objects."""
        for batch in batches:
            for size, at, data in _by_size(batch, "vector"):
                far, part = to_roots(data, lifted=False), batch.take(at)
                home = to_roots(data, lifted=True).argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size] * len(data), pa.int32()), pa.array(home, pa.int32()), pa.array(list(far), pa.list_(pa.float64())), *part.columns],
                    names=["size", "home", "far", *part.schema.names])

    routed = asking.mapInArrow(route, "size int, home int, far array<double>, id long, vector array<long>")
    at_home = routed.withColumn("root", F.col("home")).join(cells, ["size", "root"]).select(
        "size", "root", shard, block, "id", "vector", F.lit(float("-inf")).alias("known"))
    near = visit(at_home).checkpoint()
    # With k answers in hand, only what is at least as good as the last of them is still wanted.
    known = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("known"))
    reach = F.sqrt(F.greatest(F.lit(squares) + length - 2 * F.col("known"), F.lit(0.0))) + 2 * SLACK * max(squares, 1.0) ** 0.5
    others = (routed.join(known, "id", "left").select("size", "home", block, "id", "vector", F.coalesce("known", F.lit(float("-inf"))).alias("known"),
                                                      F.coalesce(reach, F.lit(float("inf"))).alias("reach"), F.posexplode("far").alias("root", "away"))
                    .join(cells, ["size", "root"]).where(F.col("away") - F.col("radius") <= F.col("reach"))
                    .withColumn("own", shard).withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
                    .where((F.col("root") != F.col("home")) | (F.col("shard") != F.col("own"))))
    found = near.drop("rank").unionByName(visit(others.select(*keys, "id", "vector", "known")).drop("rank"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


_STORED = {"vectors": np.int64, "ends": np.int64, "objects": np.int64, "apart": np.float64, "radius": np.float64, "pages": np.int64}
_FOUND = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
