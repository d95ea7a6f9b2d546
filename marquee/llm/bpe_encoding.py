"""BPE encoding and decoding by proposing tokens and checking them.

For every word, greedy longest match proposes tokens. The proposal is what byte-pair merging would
give exactly if no merge could have joined the two sides of any boundary between two tokens. That
test needs only the two tokens, so one array operation checks every adjacent pair of all words at
once. Words with a failing pair are merged step by step.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.llm.text_arrays import cut_strings, pieces, text_buffer, word_spans

_END = ""  # stands for the suffix that marks the end of a word, as one character
_FOREVER = np.int64(1 << 61)


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one visible letter: itself, or one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


class BpeEncoder:
    """Encodes texts with a vocabulary file of the ``tokenizers`` format.

    ``vocabulary`` is the file's JSON text. The model must be BPE with a word-end suffix and drop
    white space; the file's own normaliser and word splitting are used as they are.
    """

    def __init__(self, vocabulary: str, cache_entries: int = 300_000):
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("a BPE vocabulary with a word-end suffix is needed")
        self._library = Tokenizer.from_str(vocabulary)
        self._suffix = model["end_of_word_suffix"]
        steps = spec["pre_tokenizer"]["pretokenizers"]
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or not steps[0]["invert"]:
            raise ValueError("words must be what one pattern finds, in byte-level letters")
        self._pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self.tokens = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self._special.items()}
        self._ids = {self._marked(t): i for t, i in model["vocab"].items()}
        self._matches = ahocorasick.Automaton()
        for token, number in self._ids.items():
            self._matches.add_word(token, number)
        self._matches.make_automaton()
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, result = np.array([[model["vocab"][x] for x in (a, b, a + b)] for a, b in merges]).T
        self._result, self._size = result, max(self.tokens) + 1
        # For each token: the rank of the merge that made it, and its halves; -1 for characters.
        self._made, self._left, self._right = np.full((3, self._size), -1, dtype=np.int64)
        self._made[result], self._left[result], self._right[result] = np.arange(len(merges)), left, right
        self._length = np.zeros(self._size, dtype=np.int64)
        self._length[list(self._ids.values())] = [len(t) for t in self._ids]
        keys = left * self._size + right
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        # Ids and decoded text of chunks between white space, and of the words that these consist of.
        self._cache: dict[str, tuple[bytes, str]] = {}
        self._specials = {t: (array("I", [i]).tobytes(), t) for t, i in self._special.items()}
        self._word_cache = dict(self._specials)
        self._cache_entries = cache_entries

    def _marked(self, token: str) -> str:
        return token[:-len(self._suffix)] + _END if token.endswith(self._suffix) else token

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self._size + b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _FOREVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the boundary between tokens ``a`` and ``b`` alone.

        The growth of both tokens is undone, latest merge first. At each step, ``until`` is the
        moment when one side grew on. A merge across the boundary that ranks before it would have
        come first. Of equal merges the left one is applied first, hence the doubled ranks.
        """
        good = np.ones(len(a), dtype=bool)
        open_, x, y = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        until = np.full(len(a), 2 * _FOREVER, dtype=np.int64)
        while len(open_):
            rank = self._merge_rank(x, y)
            joined = 2 * rank < until
            good[open_[joined]] = False
            made_x, made_y = self._made[x], self._made[y]
            go_on = ~joined & ((made_x >= 0) | (made_y >= 0))
            open_, x, y, made_x, made_y = (v[go_on] for v in (open_, x, y, made_x, made_y))
            undo_left = made_x > made_y
            until = np.where(undo_left, 2 * made_x, 2 * made_y + 1)
            x, y = np.where(undo_left, self._right[x], x), np.where(undo_left, y, self._left[y])
        return good

    def _propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all ``words`` by greedy longest match, and the number of the word that each is in.

        Words end with the word-end mark, which only tokens at the end of a word hold. So one pass over
        all words in a row finds the tokens of each. The mark alone is no token: where a match stops
        just before it, the word's single characters are proposed instead.
        """
        found = [token for _, token in self._matches.iter_long("".join(words))]
        tokens = np.array(found, dtype=np.int64)
        covered = np.append(0, np.cumsum(self._length[tokens]))
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        if covered[-1] == ends[-1]:
            return tokens, np.searchsorted(ends, covered[:-1], side="right")
        # Matches that miss a mark: go by the tokens that hold one, or the gap it left.
        at = np.array([end for end, _ in self._matches.iter_long("".join(words))], dtype=np.int64) + 1
        owner = np.searchsorted(ends, at - 1, side="right")
        short = np.bincount(owner, self._length[tokens], len(words)).astype(np.int64) != np.diff(ends, prepend=0)
        again = np.flatnonzero(short).tolist()
        spelled = [self._spell(words[i]) for i in again]
        tokens = np.concatenate([tokens[~short[owner]], np.array([t for s in spelled for t in s], dtype=np.int64)])
        owner = np.concatenate([owner[~short[owner]], np.repeat(again, [len(s) for s in spelled]).astype(np.int64)])
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def _spell(self, word: str) -> list[int]:
        """The single characters of a word; the last one keeps the mark."""
        return [*[self._ids[c] for c in word[:-2]], self._ids[word[-2:]]]

    def _merge(self, words: list[str]) -> list[list[int]]:
        """Tokens by merging from single characters, for all ``words`` side by side.

        Each round applies, within every word, the lowest-ranked merge there is, at all its places
        from the left. A merge's result only takes part in merges of higher rank, so this is the
        order in which one merge at a time would go.
        """
        symbols = [self._spell(w) for w in words]
        owner = np.repeat(np.arange(len(words)), [len(s) for s in symbols])
        tokens = np.fromiter((t for s in symbols for t in s), dtype=np.int64, count=len(owner))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens) > 1:
            rank = np.full(len(tokens), _FOREVER)
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            rank[inner] = self._merge_rank(tokens[inner], tokens[inner + 1])
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(first, len(tokens)))
            least = np.minimum.reduceat(rank, first)
            rank_here = np.repeat(least, sizes)
            ended = rank_here == _FOREVER
            if ended.any():
                done.append((owner[ended], tokens[ended]))
                owner, tokens, rank, rank_here = (v[~ended] for v in (owner, tokens, rank, rank_here))
            at = np.flatnonzero(rank == rank_here)
            if len(at) > 1:  # of places that overlap in a row, every other one counts
                run = np.flatnonzero(np.append(True, np.diff(at) != 1))
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            tokens[at] = self._result[rank[at]]
            keep = np.ones(len(tokens), dtype=bool)
            keep[at + 1] = False
            owner, tokens = owner[keep], tokens[keep]
        done.append((owner, tokens))
        owner, tokens = (np.concatenate([d[i] for d in done]) for i in (0, 1))
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(len(words) + 1)).tolist()
        tokens = tokens[order].tolist()
        return [tokens[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, which are runs of characters as the word splitting gives them."""
        marked = [w + _END for w in words]
        flat, owner = self._propose(marked)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = inner[~self.compatible(flat[inner], flat[inner + 1])]
        cuts, tokens = np.searchsorted(owner, np.arange(len(words) + 1)).tolist(), flat.tolist()
        proposed = [tokens[a:b] for a, b in zip(cuts, cuts[1:])]
        again = np.unique(owner[failed]).tolist()
        for i, merged in zip(again, self._merge([marked[i] for i in again]) if again else []):
            proposed[i] = merged
        return proposed

    def _split(self, text: str) -> list[str]:
        """Runs of characters between white space, as the vocabulary's patterns define it."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split, not to the patterns
            return [c for c in re.split(r"[^\S\x1c-\x1f]+", text) if c]
        return text.split()

    def _words(self, chunk: str) -> list[str]:
        """The words of a normalised chunk, in the vocabulary's alphabet of one letter per byte."""
        words = [chunk] if chunk.isalpha() else self._pattern.findall(chunk)
        if chunk.isascii() and chunk.isprintable():
            return words
        return [w.encode().decode("latin-1").translate(_BYTE_LETTERS) for w in words]

    def _parts(self, chunk: str) -> list[str]:
        """Special tokens and what stands between them, none with white space."""
        found = [chunk] if chunk.isascii() else self._split(chunk)
        if self._special and "<" in chunk:
            found = [p for f in found for p in self._special_split.split(f) if p]
        return found

    def _learn(self, chunks: list[str]) -> None:
        """Add the ids and decoded text of chunks that no earlier text had."""
        parts = [self._parts(c) for c in chunks]
        # One call normalises all; white space divides what cannot influence each other.
        clean = iter(self._library.normalizer.normalize_str(" ".join([p for ps in parts for p in ps if p not in self._special])).split(" "))
        known = self._word_cache
        words = [[w for p in ps for w in ([p] if p in self._special else self._words(next(clean)))] for ps in parts]
        new = list({w: None for ws in words for w in ws if w not in known})
        tokens = self.tokens
        for word, ids in zip(new, self.encode_words(new) if new else []):
            known[word] = array("I", ids).tobytes(), " ".join([tokens[i] for i in ids])
        for chunk, ws in zip(chunks, words):
            self._cache[chunk] = known[ws[0]] if len(ws) == 1 else (b"".join([known[w][0] for w in ws]), " ".join([known[w][1] for w in ws]))

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts joined by spaces, as the vocabulary file, which names no decoder, asks."""
        return " ".join([self.tokens[i] for i in ids])

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Number of tokens, ids as little-endian unsigned 32-bit integers, and decoded text of every text.

        Words are looked up once for all their places; arrays then put the texts together.
        """
        data, offsets = text_buffer(texts)
        starts, ends, first = word_spans(data, offsets)
        coded = cut_strings(data, starts, ends).dictionary_encode()
        words, place = coded.dictionary.cast(pa.large_string()).to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        if len(self._cache) > self._cache_entries:
            self._cache.clear()
            self._word_cache = dict(self._specials)
        cache = self._cache
        new = [w for w in words if w not in cache]
        if new:
            self._learn(new)
        found = [cache[w] for w in words]
        ids, decoded = pa.array([f[0] for f in found], pa.large_binary()), pa.array([f[1] for f in found], pa.large_string())
        sizes = pc.binary_length(ids).to_numpy(zero_copy_only=False) // 4
        # Words without tokens leave no gap in the decoded text.
        counted = sizes[place] > 0
        place, borders = pa.array(place[counted]), np.append(0, np.cumsum(counted))[first]
        joined = [pc.binary_join(pa.LargeListArray.from_arrays(borders, v.take(place)), pa.scalar(by, v.type)) for v, by in ((ids, b""), (decoded, " "))]
        return pa.array(pc.binary_length(joined[0]).to_numpy(zero_copy_only=False) // 4), *joined


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> BpeEncoder:
    return BpeEncoder(vocabulary)


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns ``id_col``, ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``. NULL and empty texts, and texts of white space only, have no tokens. Repeated
    rows are encoded each on its own; other columns are not carried. ``vocabulary_path`` is read
    once, on the driver, and must hold a vocabulary of fixed size.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            for part in pieces(batch, "text"):
                n_tokens, token_ids, decoded = encoder.encode(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), n_tokens, token_ids.cast(pa.binary()), decoded.cast(pa.string())],
                    names=[id_col, "n_tokens", "token_ids", "decoded"])

    schema = T.StructType([T.StructField(id_col, source.schema["id"].dataType),
                           T.StructField("n_tokens", T.LongType()),
                           T.StructField("token_ids", T.BinaryType()),
                           T.StructField("decoded", T.StringType())])
    return source.mapInArrow(encode, schema)
