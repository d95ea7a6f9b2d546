"""How much the sources of each language differ in their words.

Texts are dealt to shards. A shard counts the white-space chunks of its documents and sends each
distinct chunk once to the task that owns it. There every chunk that any shard has is split into terms
once, and the terms go back to the shards that asked, which join them to their counts. So the work of
finding terms grows with the vocabulary, and a word that all documents share costs one message per
shard. Texts of one source lie together, so a shard has each term in one or few groups only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shard_exchange import pack_numbers, ranges, unpack_numbers
from marquee.llm.text_arrays import ASCII_LOWER, cut_strings, text_buffer, word_hashes, word_spans
from marquee.sources.storage import use_checkpoints

# What ends a term: every ASCII character but letters.
_BETWEEN_TERMS = np.zeros(256, dtype=bool)
_BETWEEN_TERMS[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

SCALE = 10 ** 9  # shares are whole numbers of billionths
MOST_GROUPS = 100_000  # groups of language and source whose places are sent to all tasks
_MESSAGE = "bucket int, shard int, data binary, numbers binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), ("data", pa.binary()), ("numbers", pa.binary())])


def _chunks(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct chunks of all texts; then the number of each chunk in order, and its text."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets)
    coded = cut_strings(data, starts, ends).dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False)
    return coded.dictionary, numbers, np.repeat(np.arange(len(texts)), np.diff(first))


def _by_owner(chunks: pa.Array, shards: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order of distinct chunks that depends on them alone, and each owner's stretch of it."""
    hashes = word_hashes(*text_buffer(chunks))[0]
    order = pc.sort_indices(pa.table({"hash": hashes, "chunk": chunks}), [("hash", "ascending"), ("chunk", "ascending")]).to_numpy().astype(np.int64)
    return order, list(ranges(hashes[order], shards))


def _joined(strings: pa.Array) -> bytes:
    """Strings that hold no line feed, as lines."""
    return pc.binary_join(pa.LargeListArray.from_arrays([0, len(strings)], strings), pa.scalar(b"\n", strings.type))[0].as_py()


def _lines(data: pa.Scalar, n: int) -> pa.Array:
    """The ``n`` lines that :func:`_joined` wrote; any may be empty."""
    raw = np.frombuffer(data.as_buffer(), dtype=np.uint8)
    ends = np.append(np.flatnonzero(raw == 10), len(raw))[:n]
    return cut_strings(raw, np.append(0, ends[:-1] + 1)[:n], ends)


def _terms(chunks: pa.Array) -> pa.Array:
    """The terms of each chunk, joined by spaces."""
    data, offsets = text_buffer(chunks)
    data = ASCII_LOWER[data]
    starts, ends, first = word_spans(data, offsets, _BETWEEN_TERMS)
    terms = cut_strings(data, starts, ends)
    return pc.binary_join(pa.LargeListArray.from_arrays(first, terms), pa.scalar(b" ", terms.type))


class _Occurrences:
    """All terms of a shard: the distinct ones, and for each occurrence its ``term`` and ``text``."""

    def __init__(self, part: pa.Table, replies: pa.Table, shards: int):
        chunks, numbers, text = _chunks(part["text"])
        order, owners = _by_owner(chunks, shards)
        places = dict(owners)
        changed, terms = [np.zeros(0, dtype=np.int64)], [chunks[:0]]
        for bucket, data, marks in zip(*(replies[c] for c in ("bucket", "data", "numbers"))):
            mine = order[places[bucket.as_py()]]
            differs = np.unpackbits(np.frombuffer(marks.as_buffer(), dtype=np.uint8), count=len(mine)).astype(bool)
            changed.append(mine[differs])
            terms.append(_lines(data, int(differs.sum())))
        # A chunk that nothing was sent for is its own single term.
        source = np.arange(len(chunks))
        source[np.concatenate(changed)] = len(chunks) + np.arange(sum(map(len, changed)))
        data, offsets = text_buffer(pa.concat_arrays([chunks, *terms]).take(pa.array(source)))
        starts, ends, first = word_spans(data, offsets)
        coded = cut_strings(data, starts, ends).dictionary_encode()
        # Each chunk in a text gives all of its terms.
        sizes = np.diff(first)[numbers]
        place = np.repeat(first[numbers] - np.append(0, np.cumsum(sizes)[:-1])[:len(sizes)], sizes) + np.arange(sizes.sum())
        self.terms = coded.dictionary
        self.term = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)[place]
        self.text = np.repeat(text, sizes)


def _deal(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str, shard_bytes: int) -> tuple[DataFrame, int]:
    """``lang``, ``source``, ``text`` and ``shard`` of every document, and how many shards there are.

    Groups follow one another on a line as long as all texts, and a hash of the id places a document
    within its group. The line is cut into equal shards, so a large group is divided and small ones share.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.coalesce(docs[lang_col], F.lit("")).alias("lang"),
                        F.coalesce(docs[source_col], F.lit("")).alias("source"))
    sizes = texts.groupBy("lang", "source").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes"))
    groups, total = sizes.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    shards = int(total // shard_bytes + 1)
    chance = F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5
    if groups <= MOST_GROUPS:
        before = F.sum("bytes").over(Window.orderBy("lang", "source")) - F.col("bytes")
        texts = texts.join(F.broadcast(sizes.withColumn("before", before)), ["lang", "source"])
        chance = (F.col("before") + chance * F.col("bytes")) / F.lit(max(total, 1))
    shard = F.least(F.floor(chance * shards), F.lit(shards - 1)).cast("int")
    return texts.select("lang", "source", "text", shard.alias("shard")).repartition(shards, "shard"), shards


def count_terms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                shard_bytes: int = 8 << 20) -> DataFrame:
    """``lang``, ``source``, ``term``, ``documents`` and ``occurrences`` of every term in every group.

    A term is a run of letters and characters beyond ASCII, with A-Z in lower case.
    """
    texts, shards = _deal(docs, id_col, text_col, lang_col, source_col, shard_bytes)

    def ask(part: pa.Table) -> pa.Table:
        chunks, _, _ = _chunks(part["text"])
        order, owners = _by_owner(chunks, shards)
        chunks, shard = chunks.take(pa.array(order)), part["shard"][0].as_py()
        return pa.Table.from_pylist([{"bucket": b, "shard": shard, "data": _joined(chunks[at]), "numbers": pack_numbers(np.array([at.stop - at.start]))}
                                     for b, at in owners], schema=_ARROW)

    def answer(part: pa.Table) -> pa.Table:
        """Reply with the terms of all chunks that are not just one term as they stand."""
        asked = [_lines(data, int(unpack_numbers(n)[0])) for data, n in zip(part["data"], part["numbers"])]
        coded = pa.concat_arrays(asked).dictionary_encode()
        terms = _terms(coded.dictionary)
        differs = pc.not_equal(terms, coded.dictionary).to_numpy(zero_copy_only=False)
        numbers, rows, at = coded.indices.to_numpy(zero_copy_only=False), [], 0
        for bucket, shard, mine in zip(part["bucket"].to_pylist(), part["shard"].to_pylist(), asked):
            number, at = numbers[at:at + len(mine)], at + len(mine)
            marks = differs[number]
            rows.append({"bucket": bucket, "shard": shard, "data": _joined(terms.take(pa.array(number[marks]))), "numbers": np.packbits(marks).tobytes()})
        return pa.Table.from_pylist(rows, schema=_ARROW)

    def count(part: pa.Table, replies: pa.Table) -> pa.Table:
        found = _Occurrences(part, replies, shards)
        n = max(len(found.terms), 1)
        by_text, times = np.unique(found.text * n + found.term, return_counts=True)
        groups = pa.table({"lang": part["lang"], "source": part["source"]})
        names = groups.group_by(["lang", "source"]).aggregate([])
        group = pc.index_in(_keys(groups), value_set=_keys(names)).to_numpy(zero_copy_only=False)
        key, at = np.unique(group[by_text // n].astype(np.int64) * n + by_text % n, return_inverse=True)
        return pa.table({"lang": names["lang"].take(pa.array(key // n)), "source": names["source"].take(pa.array(key // n)),
                         "term": found.terms.take(pa.array(key % n)).cast(pa.large_string()).cast(pa.string()),
                         "documents": pa.array(np.bincount(at, minlength=len(key)).astype(np.int64)),
                         "occurrences": pa.array(np.bincount(at, times, minlength=len(key)).astype(np.int64))})

    by_shard = texts.groupBy("shard")
    terms = by_shard.applyInArrow(ask, _MESSAGE).groupBy("bucket").applyInArrow(answer, _MESSAGE)
    counts = by_shard.cogroup(terms.groupBy("shard")).applyInArrow(
        count, "lang string, source string, term string, documents long, occurrences long")
    # Dealt by language and term, the rows need not move again to sum up a language's sources.
    return counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def _keys(groups: pa.Table) -> pa.Array:
    """One string for each pair of language and source; the length in front keeps different pairs apart."""
    lang = groups["lang"].combine_chunks()
    size = pc.binary_length(lang).cast(pa.string())
    return pc.binary_join_element_wise(size, lang, groups["source"].combine_chunks(), ":")


def source_divergence(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_documents: int = 30, smoothing: int = 5, most_terms: int = 50, shard_bytes: int = 8 << 20) -> DataFrame:
    """Distance of every pair of sources of a language, and the terms that mark each source.

    A language keeps the terms that at least ``min_documents`` of its documents have. A group's share
    of a kept term is counted in billionths, after adding ``smoothing`` to every count, and rounded
    up to the next whole number. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``. Where ``part`` is ``pair``, ``item`` is another source and ``value`` the sum of the
    differences of all shares. Where it is ``term``, ``item`` is one of the ``most_terms`` terms whose
    share in the source exceeds the whole language's most, and ``value`` that excess. Ties go to the
    item that sorts first. All numbers are exact.

    NULL texts, languages and sources count as empty ones. A source without terms still has its
    pairs. Ids should be unique; repeated rows count as separate documents.
    """
    use_checkpoints(docs.sparkSession)
    counts = count_terms(docs, id_col, text_col, lang_col, source_col, shard_bytes)
    # One row per kept term of a language, with a count for each source that has it.
    kept = (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("total"),
                                               F.map_from_entries(F.collect_list(F.struct("source", "occurrences"))).alias("counts"))
                  .where(F.col("documents") >= min_documents).drop("documents").checkpoint())
    sums = kept.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select(F.coalesce(docs[lang_col], F.lit("")).alias("lang"), F.coalesce(docs[source_col], F.lit("")).alias("source")).distinct()
    langs = (groups.join(sums, ["lang", "source"], "left").na.fill(0, ["n"])
                   .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("groups"), F.sum("n").alias("all"))
                   .join(terms, "lang", "left").na.fill(0, ["terms"]).checkpoint())

    def share(count, total):
        wide = lambda x: x.cast("decimal(28,0)")
        above = wide(count + smoothing) * F.lit(SCALE).cast("decimal(10,0)")
        return 1 + F.call_function("div", above, wide(total + smoothing * F.col("terms")))

    # AQE broadcasts the languages when they turn out small, and splits a large language otherwise.
    shares = kept.join(langs, "lang").select(
        "lang", "term", "counts", F.transform("groups", lambda g: share(F.coalesce(F.col("counts")[g.source], F.lit(0)), g.n)).alias("shares"),
        share(F.col("total"), F.col("all")).alias("whole"), F.col("groups.source").alias("sources"))

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of absolute differences between all sources of a language, over the terms of a task."""
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs_here = batch.column(0).dictionary_encode()
            for number, lang in enumerate(langs_here.dictionary.to_pylist()):
                mine = batch.column(1).filter(pc.equal(langs_here.indices, number))
                values = np.array(mine.flatten()).reshape(len(mine), -1)
                apart = np.stack([np.abs(values - values[:, i:i + 1]).sum(axis=0) for i in range(values.shape[1])])
                sums[lang] = sums.get(lang, 0) + apart
        for lang, apart in sums.items():
            for i, row in enumerate(apart):
                n = len(row)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * n), pa.array([i] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(row)],
                                                 names=["lang", "i", "j", "value"])

    apart = (shares.select("lang", "shares").mapInArrow(differ, "lang string, i int, j int, value long")
                   .groupBy("lang", "i", "j").agg(F.sum("value").alias("value")))
    named = langs.select("lang", F.posexplode("groups.source").alias("i", "source"), F.col("groups.source").alias("sources"))
    pairs = (named.select("lang", "i", "source", F.posexplode("sources").alias("j", "item")).where("i <> j")
                  .join(apart, ["lang", "i", "j"], "left")
                  .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    marks = (shares.select("lang", "term", "counts", "whole", F.explode(F.arrays_zip("sources", "shares")).alias("own"))
                   .where((F.col("own.shares") > F.col("whole")) & F.col("counts")[F.col("own.sources")].isNotNull())
                   .select("lang", F.col("own.sources").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
                           (F.col("own.shares") - F.col("whole")).alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(best)) for part in (pairs, marks)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= most_terms))
