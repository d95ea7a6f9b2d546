"""Near-duplicate join: MinHash bands find candidates, whole n-gram sets decide.

Documents whose MinHash signatures agree in one whole band are candidates. Chains of candidates form
clusters, and every pair within a cluster is checked by the exact Jaccard similarity of its word
n-gram sets. Copies with equal n-grams are collapsed first. Pairs never become rows: a task counts
each document's links and reports which documents hang together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.text_arrays import mix, pieces, rolling_hashes, text_buffer, word_hashes
from marquee.sources.storage import use_checkpoints


def choose_bands(similarity: float, recall: float, max_hashes: int = 160) -> tuple[int, int]:
    """Bands and rows per band: the most rows, so fewest false candidates, that reach ``recall``.

    Two sets of the given similarity agree in a band of ``r`` rows with probability
    ``similarity ** r``; ``recall`` is the chance that they agree in at least one band.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no banding within max_hashes reaches this recall")
    return best


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word windows in order, with offsets by text.

    A text of fewer words has one: all its words. A text without words has none.
    """
    words, at = word_hashes(*text_buffer(texts))
    sizes = np.diff(at)
    count = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    offsets = np.append(0, np.cumsum(count))
    place = np.repeat(at[:-1] - offsets[:-1], count) + np.arange(offsets[-1])
    windows = rolling_hashes(words, width)
    out = windows[np.minimum(place, len(windows) - 1)] if len(windows) else np.zeros(len(place), dtype=np.uint64)
    for i in np.flatnonzero((sizes > 0) & (sizes < width)):
        out[offsets[i]] = rolling_hashes(words[at[i]:at[i + 1]], int(sizes[i]))[0]
    return out, offsets


def _signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Per document: n-grams, two sums that identify their multiset, and a hash of every band."""
    rng = np.random.default_rng(20240229)
    factors = rng.integers(1 << 31, size=bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(1 << 32, size=bands * rows, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                grams, offsets = shingles(part.column(1), width)
                n = np.diff(offsets)
                some, start = n > 0, offsets[:-1][n > 0]
                sums = np.zeros((2, len(n)), dtype=np.uint64)
                keys = np.zeros((len(n), bands), dtype=np.uint64)
                if len(start):
                    sums[0, some] = np.add.reduceat(grams, start)
                    sums[1, some] = np.add.reduceat(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), start)
                    low = (grams >> np.uint64(32)).astype(np.uint32)
                    for band in range(bands):
                        key = np.zeros(len(start), dtype=np.uint64)
                        for i in range(band * rows, (band + 1) * rows):
                            key = mix(key + np.minimum.reduceat(low * factors[i] + shifts[i], start))
                        keys[some, band] = key
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, len(n) * bands + 1, bands, dtype=np.int32), keys.ravel().view(np.int64))],
                    names=["id", "n", "sum1", "sum2", "bands"])

    return docs.mapInArrow(sign, "id long, n long, sum1 long, sum2 long, bands array<long>")


def _links(grams: np.ndarray, owner: np.ndarray, size: np.ndarray, similarity: float, block: np.ndarray, across: bool) -> np.ndarray:
    """Which texts are similar: a square of truth values. ``grams`` are distinct for each owner.

    ``across`` compares texts only with those of another ``block``, of which there may be none.
    """
    shared, column, count = np.unique(grams, return_inverse=True, return_counts=True)
    often = count > 1
    column, owner = (np.cumsum(often) - 1)[column[often[column]]], owner[often[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(size), len(size)), dtype=np.float32)
    for first in range(0, int(often.sum()), 2048):
        a, b = np.searchsorted(column, (first, first + 2048))
        holds = np.zeros((len(size), 2048), dtype=np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    similar = common * (1 + similarity) >= similarity * (size[:, None] + size[None, :]) - 1e-6
    np.fill_diagonal(similar, False)
    if across:
        similar &= block[:, None] != block[None, :]
    return similar


def ngram_jaccard_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                       similarity: float = 0.8, recall: float = 0.999, block_grams: int = 1_000_000,
                       block_docs: int = 1000) -> DataFrame:
    """Groups of near-duplicates, and how many documents each one is similar to.

    Returns ``id_col``, ``class_id`` and ``n_links`` for every document. Two documents are linked
    when their sets of ``width``-word n-grams have a Jaccard similarity of at least ``similarity``;
    ``class_id`` is the smallest id that a chain of links leads to, and ``n_links`` the number of
    other documents linked to this one, copies included. NULL texts and texts without words are
    linked to nothing. Texts shorter than ``width`` words are linked to equal ones. Repeated rows
    count as copies of each other. Ids are whole numbers and should be unique.

    A cluster of candidates larger than ``block_docs`` or ``block_grams`` is divided into blocks,
    and every two blocks meet in a task of their own, so no task holds a whole large group.
    """
    use_checkpoints(docs.sparkSession)
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    signed = _signatures(texts, width, *choose_bands(similarity, recall)).checkpoint()
    key = ["sum1", "sum2", "n"]
    classes = signed.where("n > 0").groupBy(*key).agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    single = signed.where("n > 0").join(classes, key)
    bands = (single.where("id = rep").dropDuplicates(["rep"])
                   .select("rep", "n", "copies", F.posexplode("bands").alias("band", "hash")))
    leads = bands.groupBy("band", "hash").agg(F.min("rep").alias("lead"), F.count("*").alias("held")).where("held > 1")
    clusters = connected_components(bands.join(leads, ["band", "hash"]).select(F.col("rep").alias("a"), F.col("lead").alias("b")))

    sized = (clusters.join(single.where("id = rep").dropDuplicates(["rep"]).select("rep", "n", "copies"), F.col("node") == F.col("rep"))
                     .select("rep", "n", "copies", F.col("component").alias("cluster")))
    wide = sized.groupBy("cluster").agg(F.greatest(F.ceil(F.sum("n") / block_grams), F.ceil(F.count("*") / block_docs)).alias("blocks"),
                                        F.sum("n").alias("grams")).checkpoint()
    bins = int((wide.where("blocks = 1").agg(F.sum("grams")).first()[0] or 0) // block_grams + 1)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = (sized.join(wide, "cluster").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks"))).withColumn("other", other)
                  .select("rep", "copies", "cluster", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                          F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins)))
                           .otherwise(F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))).alias("task")))

    def verify(part: pa.Table) -> pa.Table:
        part = part.combine_chunks().sort_by([("cluster", "ascending"), ("i", "ascending"), ("j", "ascending"), ("rep", "ascending")])
        cluster, i, j, block, rep, copies = (np.array(part[c]) for c in ("cluster", "i", "j", "block", "rep", "copies"))
        grams, offsets = shingles(part["text"].combine_chunks(), width)
        cuts = np.flatnonzero((np.diff(cluster) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0)) + 1
        out: list[tuple[np.ndarray, ...]] = []
        for a, b in zip([0, *cuts], [*cuts, len(rep)]):
            if b - a < 2:
                continue
            sets = [np.unique(grams[offsets[d]:offsets[d + 1]]) for d in range(a, b)]
            size = np.array([len(s) for s in sets])
            similar = _links(np.concatenate(sets), np.repeat(np.arange(b - a), size), size, similarity, block[a:b], i[a] != j[a])
            label, before = np.arange(b - a), None
            while before is None or (label != before).any():
                before = label
                label = np.minimum(label, np.where(similar, label[None, :], b - a).min(axis=1))
            linked = similar.any(axis=1)
            out.append((rep[a:b][linked], (similar @ copies[a:b])[linked], rep[a:b][label][linked]))
        columns = [np.concatenate([o[c] for o in out]) if out else np.zeros(0, dtype=np.int64) for c in range(3)]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("rep", "links", "label"), columns)})

    wanted = texts.join(dealt, texts["id"] == dealt["rep"]).dropDuplicates(["rep", "i", "j"])
    links = wanted.select("task", "cluster", "i", "j", "block", "rep", "copies", "text").groupBy("task").applyInArrow(
        verify, "rep long, links long, label long").checkpoint()
    groups = connected_components(links.select(F.col("rep").alias("a"), F.col("label").alias("b")))
    totals = links.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = totals.join(groups, F.col("rep") == F.col("node")).select("rep", "links", "component")
    rest = signed.where("n = 0").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    found = single.join(groups, "rep", "left").select(
        "id", F.coalesce("component", "rep").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return found.unionByName(rest).withColumnRenamed("id", id_col)
