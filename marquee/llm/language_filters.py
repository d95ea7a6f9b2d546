"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each position of one shared filter holds a bitmask with one bit per language. ANDing the masks at an
n-gram's positions gives all languages that contain it in one step. A text's language is the one
that contains most of its n-grams, after taking out what false positives would give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.text_arrays import ASCII_LOWER, pieces, rolling_hashes, text_buffer

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageFilters:
    """``masks`` has a row of 2**bits positions for every 64 languages; bit ``i`` of row ``r`` stands for ``languages[64 * r + i]``."""

    languages: list[str]
    masks: np.ndarray
    width: int

    def positions(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = self.masks.shape[1].bit_length() - 1
        return ((hashes >> np.uint64(64 - bits)).astype(np.int64),
                (hashes & np.uint64(self.masks.shape[1] - 1)).astype(np.int64))

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, the share of n-grams that the language contains."""
        grams = rolling_hashes(ASCII_LOWER[data], self.width)
        first, second = self.positions(grams)
        found = self.masks[:, first] & self.masks[:, second]
        # Windows that reach into the next text don't count.
        ends = np.maximum(offsets[1:] - self.width + 1, offsets[:-1])
        out = np.zeros((len(ends), len(self.languages)))
        for i in range(len(self.languages)):
            row, bit = i // 64, np.uint64(i % 64)
            hits = np.append(0, np.cumsum((found[row] >> bit) & np.uint64(1), dtype=np.int64))
            chance = np.mean((self.masks[row] >> bit) & np.uint64(1)) ** 2
            last = np.minimum(ends, len(grams))
            start = np.minimum(offsets[:-1], last)
            share = (hits[last] - hits[start]) / np.maximum(last - start, 1)
            out[:, i] = np.clip((share - chance) / (1 - chance), 0, 1)
        return out


def fit_language_filters(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", width: int = 4,
                         min_share: float = 2e-5, bits: int = 20) -> LanguageFilters:
    """Build the filters from all labelled texts of ``docs``; rows with a NULL language are left out.

    A language's filter takes the n-grams that make up at least ``min_share`` of its n-grams, so it
    holds at most ``1 / min_share`` of them whatever the corpus holds. Every 64 languages take 8 MB.
    """
    labelled = docs.where(docs[lang_col].isNotNull()).select(docs[lang_col].alias("lang"), docs[text_col].alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 8 << 20):
                langs = part.column(0).dictionary_encode()
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    mine = part.column(1).filter(pa.compute.equal(langs.indices, i))
                    data, offsets = text_buffer(mine)
                    grams = rolling_hashes(ASCII_LOWER[data], width)
                    inner = np.ones(len(grams), dtype=bool)
                    for back in range(1, width):
                        inner[offsets[(offsets >= back) & (offsets - back < len(grams))] - back] = False
                    found, n = np.unique(grams[inner], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"])

    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    try:
        totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        languages = sorted(totals)
        masks = np.zeros((-(-len(languages) // 64), 1 << bits), dtype=np.uint64)
        filters = LanguageFilters(languages, masks, width)
        for i, lang in enumerate(languages):
            common = counts.where((F.col("lang") == lang) & (F.col("n") >= min_share * totals[lang])).select("gram").toPandas()
            for at in filters.positions(common["gram"].to_numpy().view(np.uint64)):
                masks[i // 64, at] |= np.uint64(1 << i % 64)
    finally:
        counts.unpersist()
    return filters


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Returns ``id_col``, ``lang_pred`` and ``score`` for every document.

    ``score`` is the best language's share of the two best shares: 1 is certain, 0.5 a tie, which
    the first language by name wins. NULL texts, texts without a letter and all texts when no
    language was learned are ``und`` with score 0. Repeated rows are judged each on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"),
                         F.coalesce(docs[text_col].rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in pieces(batch, "text"):
                letters = part.column(2).to_numpy(zero_copy_only=False) & bool(model.languages)
                names, score = np.full(part.num_rows, UNKNOWN, dtype=object), np.zeros(part.num_rows)
                if model.languages:
                    shares = np.pad(model.shares(*text_buffer(part.column(1))), ((0, 0), (0, 1)))
                    best, top = shares.argmax(axis=1), np.sort(shares, axis=1)[:, -2:]
                    best = np.minimum(best, len(model.languages) - 1)
                    both = top.sum(axis=1)
                    score = np.where(letters, np.where(both > 0, top[:, 1] / np.maximum(both, 1e-12), 0.5), 0.0)
                    names[letters] = np.array(model.languages, dtype=object)[best[letters]]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(score)],
                                                 names=[id_col, "lang_pred", "score"])

    return source.mapInArrow(judge, T.StructType([
        T.StructField(id_col, source.schema["id"].dataType), T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType())]))
