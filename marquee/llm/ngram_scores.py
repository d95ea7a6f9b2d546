"""Scoring texts with an interpolated, modified Kneser-Ney bigram model of the corpus itself.

The model grows with the corpus, so no worker holds all of it. It is counted and kept as sorted hash
arrays, one per range of hashes. Every shard of texts sends the distinct words and pairs it has, with
their counts in learning texts, and gets back what the whole corpus says about just these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shard_exchange import deal_texts, pack, pack_numbers, ranges, unpack, unpack_numbers
from marquee.llm.text_arrays import ASCII_LOWER, mix, text_buffer, word_hashes

START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
_MESSAGE = "bucket int, shard int, kind string, keys binary, numbers binary, sums array<long>"
_ARROW = pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), ("kind", pa.string()), ("keys", pa.binary()),
                    ("numbers", pa.binary()), ("sums", pa.list_(pa.int64()))])


class _Tokens:
    """A shard's tokens: each text's words, lower-cased in A-Z, and one end.

    ``words`` and ``pairs`` are sorted and distinct; ``word``, ``before`` and ``pair`` are each
    token's place in them. ``words`` also holds the start that stands before a text's first token.
    """

    def __init__(self, part: pa.Table):
        data, offsets = text_buffer(part["text"])
        found, at = word_hashes(ASCII_LOWER[data], offsets)
        n = len(at) - 1
        self.offsets = at + np.arange(n + 1)
        tokens = np.full(len(found) + n, END)
        tokens[np.arange(len(found)) + np.repeat(np.arange(n), np.diff(at))] = found
        before = np.append(START, tokens[:-1])
        before[self.offsets[:-1]] = START
        self.words, place = np.unique(np.append(tokens, START), return_inverse=True)
        self.word, self.start = place[:-1], place[-1]
        self.before = np.append(self.start, self.word[:-1])
        self.before[self.offsets[:-1]] = self.start
        # 56 bits tell pairs apart well enough for a model, and shorter keys are cheaper to send.
        pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) & ~np.uint64(0xFF)
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)
        self.learns = np.repeat(np.array(part["learns"]), np.diff(self.offsets))

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])


def _merge(asked: list[np.ndarray], numbers: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Sums of ``numbers`` per distinct key, the keys' places for each asker, and who asked first."""
    keys, first, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    width = numbers[0].shape[0]
    total = np.stack([np.bincount(place, np.concatenate([n[i] for n in numbers]), len(keys)) for i in range(width)]).astype(np.int64)
    cuts = np.cumsum([len(a) for a in asked])[:-1]
    owner = np.zeros(len(place), dtype=np.int64)
    owner[first] = 1
    return total, np.split(place, cuts), np.split(owner, cuts)


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


def _discounts(once: int, twice: int, thrice: int, four: int) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more."""
    if min(once, twice, thrice) == 0:
        return np.array([0, 0.5, 0.75, 0.9])
    y = once / (once + 2 * twice)
    found = np.array([0, 1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text",
                shard_bytes: int = 8 << 20) -> DataFrame:
    """The log10 probability of every text under a model of the texts that ``learns`` marks.

    Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens that a learning text has), ``train_tokens``,
    ``base_score`` (single words, half a count added to each) and ``score``. A NULL or blank text is
    one token, the end. Repeated rows count each time. Ids are whole numbers. Words are told apart
    by 64-bit hash, pairs by 56 bits.
    """
    texts, shards = deal_texts(docs, id_col, text_col, shard_bytes, learns=F.coalesce(learns, F.lit(False)))

    def messages(shard: int, kind: str, keys: np.ndarray, numbers: np.ndarray) -> list[dict]:
        return [{"bucket": i, "shard": shard, "kind": kind, "keys": pack(keys[at]), "numbers": pack_numbers(numbers[:, at])}
                for i, at in ranges(keys, shards)]

    def count(part: pa.Table) -> pa.Table:
        tokens, shard = _Tokens(part), part["shard"][0].as_py()
        words = np.bincount(tokens.word, tokens.learns, len(tokens.words)).astype(np.int64)
        pairs = np.bincount(tokens.pair, tokens.learns, len(tokens.pairs)).astype(np.int64)
        return pa.Table.from_pylist(messages(shard, "word", tokens.words, words[None]) + messages(shard, "pair", tokens.pairs, pairs[None]), schema=_ARROW)

    def answer(part: pa.Table, kind: str, width: int, summary) -> list[dict]:
        # By shard number, so that the same shard owns a key however the rows arrive.
        rows = sorted((r for r in part.to_pylist() if r["kind"] == kind), key=lambda r: r["shard"])
        if not rows:
            return []
        asked = [unpack(r["keys"]) for r in rows]
        numbers = [unpack_numbers(pa.scalar(r["numbers"])).reshape(width, -1) for r in rows]
        total, places, owners = _merge(asked, numbers)
        out = [{"bucket": r["bucket"], "shard": r["shard"], "kind": kind, "numbers": pack_numbers(np.vstack([total[:, p], o]))}
               for r, p, o in zip(rows, places, owners)]
        return [*out, {"bucket": rows[0]["bucket"], "shard": -1, "kind": "sums", "sums": summary(total)}]

    def merge_counts(part: pa.Table) -> pa.Table:
        rows = answer(part, "word", 1, lambda n: [int(n.sum()), int((n > 0).sum()), 0, 0, 0, 0])
        rows += answer(part, "pair", 1, lambda n: [0, 0, *_counts_of_counts(n[0])])
        return pa.Table.from_pylist(rows, schema=_ARROW)

    def replied(replies: pa.Table, kind: str, width: int) -> np.ndarray:
        """Answers in the order of the shard's own sorted keys."""
        rows = sorted((r["bucket"], r["numbers"]) for r in replies.select(["bucket", "kind", "numbers"]).to_pylist() if r["kind"] == kind)
        return np.concatenate([unpack_numbers(pa.scalar(n)).reshape(width, -1) for _, n in rows], axis=1)

    def describe(part: pa.Table, replies: pa.Table) -> pa.Table:
        """Per word: different words that follow it once, twice or more, how often any does, and how many it follows."""
        tokens, shard = _Tokens(part), part["shard"][0].as_py()
        total, first = replied(replies, "pair", 2)
        before, word = np.zeros((2, len(tokens.pairs)), dtype=np.int64)
        before[tokens.pair], word[tokens.pair] = tokens.before, tokens.word
        own = (first > 0) & (total > 0)  # every pair is counted by one shard only
        total, before, word = total[own], before[own], word[own]
        by = lambda place, values: np.bincount(place, values, len(tokens.words)).astype(np.int64)
        numbers = np.stack([by(before, total == 1), by(before, total == 2), by(before, total > 2), by(before, total), by(word, total > 0)])
        return pa.Table.from_pylist(messages(shard, "context", tokens.words, numbers), schema=_ARROW)

    def merge_contexts(part: pa.Table) -> pa.Table:
        summary = lambda n: [int(n[4].sum()), int((n[4] > 0).sum()), *_counts_of_counts(n[4])]
        return pa.Table.from_pylist(answer(part, "context", 5, summary), schema=_ARROW)

    def score(part: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = _Tokens(part)
        learned, kinds, *pair_counts = replies["word_sums"][0].as_py()
        pairs, followers, *follow_counts = replies["context_sums"][0].as_py()
        count = replied(replies, "word", 2)[0][tokens.word]
        base = np.log10((count + 0.5) / (learned + 0.5 * (kinds + 1)))
        once, twice, more, total, follows = replied(replies, "context", 6)[:5].astype(float)
        off = _discounts(*follow_counts)
        spare = off[1] * follow_counts[0] + off[2] * follow_counts[1] + off[3] * (followers - sum(follow_counts[:2]))
        lower = np.full(len(tokens.words), 1 / (kinds + 1))
        if pairs:
            lower = (follows - off[np.minimum(follows, 3).astype(int)] + spare * lower) / pairs
        off = _discounts(*pair_counts)
        together = replied(replies, "pair", 2)[0][tokens.pair]
        context = total[tokens.before]
        rest = (off[1] * once + off[2] * twice + off[3] * more)[tokens.before]
        prob = lower[tokens.word]
        prob = np.where(context > 0, (together - off[np.minimum(together, 3)] + rest * prob) / np.maximum(context, 1), prob)
        return pa.table({id_col: part["id"], "n_tokens": pa.array(np.diff(tokens.offsets)), "n_known": pa.array(tokens.sums((count > 0).astype(np.int64))),
                         "train_tokens": pa.array([learned] * len(part), pa.int64()), "base_score": pa.array(tokens.sums(base)),
                         "score": pa.array(tokens.sums(np.log10(prob)))})

    def summed(merged: DataFrame) -> Column:
        return merged.where("kind = 'sums'").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(6)])).scalar()

    by_shard = texts.groupBy("shard")
    counts = by_shard.applyInArrow(count, _MESSAGE).groupBy("bucket").applyInArrow(merge_counts, _MESSAGE)
    replies = counts.where("shard >= 0").select("bucket", "shard", "kind", "numbers")
    contexts = by_shard.cogroup(replies.where("kind = 'pair'").groupBy("shard")).applyInArrow(describe, _MESSAGE)
    contexts = contexts.groupBy("bucket").applyInArrow(merge_contexts, _MESSAGE)
    replies = replies.unionByName(contexts.where("shard >= 0").select("bucket", "shard", "kind", "numbers"))
    replies = replies.withColumns({"word_sums": summed(counts), "context_sums": summed(contexts)})
    return by_shard.cogroup(replies.groupBy("shard")).applyInArrow(
        score, f"{id_col} long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
