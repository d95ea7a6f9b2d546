"""Removing repeated passages with suffix arrays.

A passage is repeated when ``length`` of its bytes also start in a document with a smaller id. Shards
merge from long strings to short ones. First they compare a few long strings, which settle the inside
of long repeats. Of what is left, they ask each other which short samples recur at all; only stretches
around those go on. Each shard sorts the suffixes of its stretches by Larsson-Sadakane refinement, so that equal
strings stand side by side, and settles what repeats within it. Sorted arrays of the strings left are
merged across shards by range, and every shard learns which of its strings an earlier document has.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.shard_exchange import deal_texts, pack, pack_numbers, ranges, unpack, unpack_numbers
from marquee.llm.text_arrays import lookup, mix, rolling_hashes, text_buffer

LONG = 4  # how many times ``length`` the long strings are
SPACING = 32  # one start in so many begins a long string, chosen by its content

_MESSAGE = "bucket int, shard int, kind string, keys binary, numbers binary"


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Suffixes sorted by at least their first ``depth`` bytes, and the ranks that the steps gave.

    Ranks start from eight bytes at once. Each step doubles what they cover, by sorting on a
    suffix's rank and that of the suffix half way on. Only suffixes that still share a rank with
    another are sorted again. ``ranks[n]`` are equal where the first ``n`` bytes are.
    """
    padded = np.append(text, np.zeros(8, dtype=np.uint8))
    first = np.zeros(len(text), dtype=np.uint64)
    for i in range(8):
        first <<= np.uint64(8)
        first |= padded[i:i + len(text)]
    order = np.argsort(first)
    first = first[order]
    new = np.append(True, first[1:] != first[:-1])
    del first
    # Places fit in 32 bits, which halves what a shard needs in memory.
    order, places = order.astype(np.int32), np.arange(len(text), dtype=np.int32)
    rank = np.empty(len(text), dtype=np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, places, 0))
    size, ranks = 8, {8: rank}
    while size < depth:
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        at = order[open_]
        beyond = at + size
        after = np.where(beyond < len(text), rank[np.minimum(beyond, len(text) - 1)], -1)
        key = rank[at].astype(np.int64) * (len(text) + 1) + after + 1
        by = np.argsort(key)
        order[open_], key = at[by], key[by]
        new[open_] = np.append(True, key[1:] != key[:-1]) if len(key) else new[open_]
        rank = rank.copy()
        rank[order[open_]] = np.maximum.accumulate(np.where(new, places, 0))[open_]
        size *= 2
        ranks[size] = rank
    return order, ranks


def _equal_neighbours(order: np.ndarray, ranks: dict[int, np.ndarray], length: int) -> np.ndarray:
    """Whether each sorted suffix shares its first ``length`` bytes with the one before it.

    The common prefix is read off the ranks, whose sizes are added up like the bits of ``length``;
    what is left over overlaps the part before.
    """
    a, b = order[1:], order[:-1]
    size = max(s for s in ranks if s <= length)
    same = ranks[size][a] == ranks[size][b]
    last, rank = length - size, ranks[size]
    inside = np.maximum(a, b) + last < len(rank)
    same[~inside] = False
    same[inside] &= rank[a[inside] + last] == rank[b[inside] + last]
    return np.append(False, same)


def _starts(size: int, offsets: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` bytes from each place on stay inside one text."""
    steps = np.zeros(size + 1, dtype=np.int32)
    fits = np.diff(offsets) >= length
    np.add.at(steps, offsets[:-1][fits], 1)
    np.add.at(steps, offsets[1:][fits] - length + 1, -1)
    return np.cumsum(steps[:size]) > 0


def _long_strings(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of some ``width``-byte strings; equal strings are chosen everywhere or nowhere."""
    hashes = rolling_hashes(data, width, spread=False)
    at = np.flatnonzero((hashes < np.uint64(2**64 // SPACING)) & _starts(len(data), offsets, width)[:len(hashes)])
    return at, mix(hashes[at])


def _least_owners(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the smallest owner of each."""
    order = np.argsort(keys, kind="stable")
    keys, begin = np.unique(keys[order], return_index=True)
    return keys, np.minimum.reduceat(owner[order], begin) if len(keys) else owner[:0]


def _bits(marks: np.ndarray) -> bytes:
    return np.packbits(marks).tobytes()


def _marks(bits: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=size).astype(bool)


def _window_samples(data: np.ndarray, offsets: np.ndarray, length: int,
                    settled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Samples of the unsettled ``length``-byte windows that lie inside one text.

    A window's sample is its smallest short hash, so equal windows have equal samples, and neighbours
    mostly share theirs. Returns the starts of all windows, where each run of neighbours with one
    sample begins among them, and the sample of each run. A run stays inside one text.
    """
    width = length // 2
    low = rolling_hashes(data, width, spread=False)
    span, size = length - width + 1, 1
    while 2 * size <= span:
        low = np.minimum(low[:-size], low[size:]) if len(low) > size else low[:0]
        size *= 2
    if span > size:
        low = np.minimum(low[:-(span - size)], low[span - size:]) if len(low) > span - size else low[:0]
    start = np.flatnonzero((_starts(len(data), offsets, length) & ~settled)[:len(low)])
    low = low[start]
    new = np.append(True, low[1:] != low[:-1])[:len(low)]
    texts = np.searchsorted(start, offsets[:-1])
    new[texts[texts < len(start)]] = True
    run = np.flatnonzero(new)
    # The smallest hashes are all small; mixed again, they spread over all ranges.
    return start, run, mix(low[run])


def _spread(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Marks every byte that a window at one of ``starts`` covers; no start comes twice."""
    steps = np.zeros(size + 1, dtype=np.int32)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.cumsum(steps[:size]) > 0


def _messages(shard: int, kind: str, keys: np.ndarray, numbers: np.ndarray, n: int) -> list[dict]:
    return [{"bucket": i, "shard": shard, "kind": kind, "keys": pack(keys[at]), "numbers": pack_numbers(numbers[at])}
            for i, at in ranges(keys, n)]


def _keys(replies: pa.Table, kind: str) -> np.ndarray:
    """All keys of one kind that a shard was sent, sorted."""
    keys = [unpack(k) for k in replies.filter(pc.equal(replies["kind"], kind))["keys"]]
    return np.sort(np.concatenate(keys)) if keys else np.zeros(0, dtype=np.uint64)


def _earlier(replies: pa.Table, wanted: np.ndarray) -> np.ndarray:
    """Whether an earlier document of another shard has each string."""
    return lookup(_keys(replies, "earlier"), wanted)[1]


def _in_order(part: pa.Table) -> pa.Table:
    """A shard's rows by id and text: what is settled is marked by place, and every pass may get them in another order."""
    return part.sort_by([("id", "ascending"), ("text", "ascending")])


_ARROW = pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), ("kind", pa.string()), ("keys", pa.binary()), ("numbers", pa.binary())])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   shard_bytes: int = 4 << 20, carry: Sequence[str] = ()) -> DataFrame:
    """Cut every passage that a document with a smaller id also has.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left, and
    the columns named in ``carry`` as the struct ``carried``, if there are any. Texts
    are judged as UTF-8, as they come in; a byte goes when any ``length``-byte string over it also
    starts in a text with a smaller id. NULL texts are empty. Repeats within one document stay.
    Ids are whole numbers and should be unique: rows that share an id never cut each other. Across
    shards, strings are compared by 64-bit hash.
    """
    extra = {"carried": F.struct(*[docs[c] for c in carry])} if carry else {}
    texts, shards = deal_texts(docs, id_col, text_col, shard_bytes, **extra)

    def send_long(part: pa.Table) -> pa.Table:
        part = _in_order(part)
        shard, ids = part["shard"][0].as_py(), np.array(part["id"])
        data, offsets = text_buffer(part["text"])
        at, keys = _long_strings(data, offsets, LONG * length)
        keys, least = _least_owners(keys, ids[np.searchsorted(offsets, at, side="right") - 1])
        return pa.Table.from_pylist(_messages(shard, "string", keys, least, shards), schema=_ARROW)

    def sample(part: pa.Table, replies: pa.Table) -> pa.Table:
        part = _in_order(part)
        shard, ids = part["shard"][0].as_py(), np.array(part["id"])
        data, offsets = text_buffer(part["text"])
        # Every window inside a long string that an earlier document has is settled.
        at, long = _long_strings(data, offsets, LONG * length)
        owner = ids[np.searchsorted(offsets, at, side="right") - 1]
        keys, least = _least_owners(long, owner)
        gone = _earlier(replies, long) | (least[lookup(keys, long)[0]] < owner)
        settled = _spread(at[gone], len(data), (LONG - 1) * length + 1)
        message = {"bucket": shard, "shard": shard, "kind": "settled", "keys": _bits(settled), "numbers": b""}
        start, run, samples = _window_samples(data, offsets, length, settled)
        owner = ids[np.searchsorted(offsets, start[run], side="right") - 1]
        order = np.lexsort((owner, samples))
        samples, owner = samples[order], owner[order]
        keys, first = np.unique(samples, return_index=True)
        # Found in several documents here, or only in one.
        several = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first) if len(keys) else first.astype(bool)
        return pa.Table.from_pylist([message, *_messages(shard, "sample", keys, several, shards)], schema=_ARROW)

    def find_shared(part: pa.Table) -> pa.Table:
        settled = part.filter(pc.equal(part["kind"], "settled"))
        part = part.filter(pc.equal(part["kind"], "sample"))
        if not len(part):
            return settled
        asked = [unpack(k) for k in part["keys"]]
        several = np.concatenate([unpack_numbers(n) for n in part["numbers"]])
        keys, at, count = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
        shared = (count > 1) | (np.bincount(at, several) > 0)
        replies = [{"bucket": b, "shard": s, "kind": "shared", "keys": pack(k[shared[lookup(keys, k)[0]]]), "numbers": b""}
                   for b, s, k in zip(part["bucket"].to_pylist(), part["shard"].to_pylist(), asked)]
        return pa.concat_tables([settled.cast(_ARROW), pa.Table.from_pylist(replies, schema=_ARROW)])

    def sort_shard(part: pa.Table, replies: pa.Table) -> pa.Table:
        part = _in_order(part)
        shard, ids = part["shard"][0].as_py(), np.array(part["id"])
        data, offsets = text_buffer(part["text"])
        gone = _marks(replies.filter(pc.equal(replies["kind"], "settled"))["keys"][0].as_py(), len(data))
        start, run, samples = _window_samples(data, offsets, length, gone)
        recurs = lookup(_keys(replies, "shared"), samples)[1]
        start = start[np.repeat(recurs, np.diff(np.append(run, len(start))))]
        settled = {"bucket": shard, "shard": shard, "kind": "settled", "keys": _bits(gone), "numbers": _bits(np.zeros_like(gone))}
        if not len(start):
            return pa.Table.from_pylist([settled], schema=_ARROW)
        # Only the stretches that candidate windows cover are sorted, in one text.
        covered = np.flatnonzero(_spread(start, len(data), length)).astype(np.int32)
        order, ranks = sort_suffixes(data[covered], length)
        order_at = covered[order]
        window = np.zeros(len(data), dtype=bool)
        window[start] = True
        same = _equal_neighbours(order, ranks, length)
        # Suffixes that begin no candidate window can only stand between different strings.
        inner = window[order_at]
        group = np.cumsum(~same)[inner]
        at = order_at[inner]
        owner = ids[np.searchsorted(offsets, at, side="right") - 1]
        begin = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least = np.minimum.reduceat(owner, begin)
        repeats = owner > np.repeat(least, np.diff(np.append(begin, len(group))))
        keys = rolling_hashes(data, length)[at[begin]]
        by = np.argsort(keys)
        # What is settled here travels along, so that the sorting happens once.
        gone[at[repeats]] = True
        open_ = np.zeros_like(gone)
        open_[at[~repeats]] = True
        settled |= {"keys": _bits(gone), "numbers": _bits(open_)}
        return pa.Table.from_pylist([settled, *_messages(shard, "string", keys[by], least[by], shards)], schema=_ARROW)

    def find_earlier(part: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        asked = [(r["shard"], unpack(r["keys"]), unpack_numbers(pa.scalar(r["numbers"]))) for r in rows if r["kind"] == "string"]
        out = [r for r in rows if r["kind"] == "settled"]
        if asked:
            every, owner = (np.concatenate([a[i] for a in asked]) for i in (1, 2))
            keys, least = _least_owners(every, owner)
            for shard, mine, own in asked:
                gone = mine[least[lookup(keys, mine)[0]] < own]
                out.append({"bucket": 0, "shard": shard, "kind": "earlier", "keys": pack(gone), "numbers": b""})
        return pa.Table.from_pylist(out, schema=_ARROW)

    def cut(part: pa.Table, replies: pa.Table) -> pa.Table:
        part = _in_order(part)
        data, offsets = text_buffer(part["text"])
        gone = np.zeros(len(data), dtype=bool)
        settled = replies.filter(pc.equal(replies["kind"], "settled"))
        if len(data):
            here, open_ = (np.flatnonzero(_marks(settled[c][0].as_py(), len(data))) for c in ("keys", "numbers"))
            there = open_[_earlier(replies, rolling_hashes(data, length)[open_])]
            gone = _spread(np.concatenate([here, there]), len(data), length)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edge = offsets[:-1][offsets[:-1] < len(data)]
        begins[edge] = gone[edge]
        count = lambda marks: np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[offsets])
        removed = count(gone)
        ends = np.append(0, np.cumsum(np.diff(offsets) - removed))
        kept = data[~gone].tobytes()
        carried = {"carried": part["carried"]} if carry else {}
        return pa.table({id_col: part["id"], "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(removed), "n_spans": pa.array(count(begins)),
                         "kept": pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary()), **carried})

    by_shard = texts.groupBy("shard")
    long = by_shard.applyInArrow(send_long, _MESSAGE).groupBy("bucket").applyInArrow(find_earlier, _MESSAGE)
    samples = by_shard.cogroup(long.groupBy("shard")).applyInArrow(sample, _MESSAGE)
    shared = samples.groupBy("bucket").applyInArrow(find_shared, _MESSAGE)
    strings = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(sort_shard, _MESSAGE)
    earlier = strings.groupBy("bucket").applyInArrow(find_earlier, _MESSAGE)
    schema = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")
    schema = StructType([StructField(id_col, LongType()), *schema, *[texts.schema[c] for c in extra]])
    return by_shard.cogroup(earlier.groupBy("shard")).applyInArrow(cut, schema)
