"""Finding stretches of words that repeat with a period, by catching squares as texts grow.

A square is a string written twice in a row. Whenever a text has grown by another block of a power of
two, a catcher is set over that block and waits for it to come again. Each word appended later is
compared with one catcher per power: the one whose block began between one and two block lengths
before. A hit is a square whose period is that distance. Hits of one period on adjoining blocks
belong to the same run, which then only grows by less than a block on either side.

Strings whose length is a power of two are compared by names: equal strings in a text have equal
names, made from the names of their halves. So every comparison is exact and takes one step. Nothing a
catcher sees depends on other texts or later words, so one array operation stands for all words of a
batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.llm.text_arrays import cut_strings, pieces, text_buffer, word_spans

LEAST_WORDS = 6
LEAST_PERIODS = 4  # catchers find every run of at least four periods


def _rename(keys: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Names by place for equal ``keys`` found at several ``places``; -1 for all else."""
    _, name, count = np.unique(keys, return_inverse=True, return_counts=True)
    names = np.full(size, -1, dtype=np.int32)
    again = count[name] > 1
    names[places[again]] = name[again]
    return names


def find_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, sorted by start and period.

    ``words`` has a number for each distinct word, ``offsets`` the ``len(texts) + 1`` borders of the
    texts in it. A run is a longest stretch with one smallest period that has at least
    :data:`LEAST_WORDS` words and :data:`LEAST_PERIODS` periods.
    """
    size = len(words)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    begin, end = offsets[:-1][text], offsets[1:][text]
    # Only strings that a text has twice get a name, so ordinary prose drops out after a step or two.
    names = [_rename(text * (int(words.max(initial=0)) + 1) + words, np.arange(size), size)]
    hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    block = 1
    while True:
        half = names[-1]
        at = np.flatnonzero(half[:-block] >= 0) if block < size else np.zeros(0, dtype=np.int64)
        at = at[(half[at + block] >= 0) & (at + 2 * block <= end[at])]
        if not len(at):
            break
        pairs = _rename(half[at].astype(np.int64) * size + half[at + block], at, size)
        names.append(pairs)
        # Each word meets the catcher set over the block before its own, with the block after that.
        at = at[pairs[at] >= 0]
        caught = begin[at] + ((at - begin[at]) // block - 1) * block
        at, caught = at[caught >= begin[at]], caught[caught >= begin[at]]
        same = pairs[at] == pairs[caught]
        hits.append(_grow(caught[same], at[same] - caught[same], block, names, begin, end))
        block *= 2
    if not hits:
        return (np.zeros(0, dtype=np.int64),) * 3
    start, stop, period = (np.concatenate([h[i] for h in hits]) for i in range(3))
    long = stop - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, stop, period = start[long], stop[long], period[long]
    # Multiples of a run's period cover the same stretch.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    first = np.append(True, (start[1:] != start[:-1]) | (stop[1:] != stop[:-1]))[:len(start)]
    start, stop, period = start[first], stop[first], period[first]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def _grow(caught: np.ndarray, period: np.ndarray, block: int, names: list[np.ndarray], begin: np.ndarray,
          end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge hits on adjoining blocks and extend what they cover to the longest stretch of that period."""
    order = np.lexsort((caught, period))
    caught, period = caught[order], period[order]
    new = np.append(True, (period[1:] != period[:-1]) | (caught[1:] != caught[:-1] + block))[:len(caught)]
    last = np.append(new[1:], True)[:len(caught)]
    left, right, period = caught[new], caught[last] + 2 * block, period[new]
    low, high = begin[left], end[left]
    for power in range(len(names) - 3, -1, -1):
        step, name = 1 << power, names[power]
        on = np.flatnonzero(right + period + step <= high)
        on = on[(name[right[on]] >= 0) & (name[right[on]] == name[right[on] + period[on]])]
        right[on] += step
        on = np.flatnonzero(left - step >= low)
        on = on[(name[left[on] - step] >= 0) & (name[left[on] - step] == name[left[on] - step + period[on]])]
        left[on] -= step
    return left, right + period, period


def _marked(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Marks everything from each start to before its end; stretches may overlap."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def _judge(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of every text."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets)
    numbers = cut_strings(data, starts, ends).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    start, stop, period = find_runs(numbers, first)
    kept = np.flatnonzero(~_marked(start + period, stop, len(starts)))
    # One separator stays behind every word that is kept, except a text's last.
    owner = np.searchsorted(first, kept, side="right") - 1
    followed = np.append(owner[1:] == owner[:-1], False)[:len(kept)]
    data = data.copy()
    data[ends[kept[followed]]] = 32
    left = cut_strings(data, starts[kept], ends[kept] + followed)
    text_ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    borders = np.frombuffer(left.buffers()[1], dtype=np.int64)[text_ends]
    collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(borders), left.buffers()[2]])
    of = np.searchsorted(first, start, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(v) for v in (start - first[of], stop - start, period)], names=["start", "length", "period"])
    return pa.array(np.diff(first)), pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32), runs), collapsed


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all runs of repeating words in every text, and drop all of each run but its first period.

    Words are what stands between spaces and the control characters 0x09 to 0x0D. Returns ``id_col``,
    ``n_words``, ``runs`` (``start`` and ``length`` in words, and ``period``, sorted by start and
    period) and ``collapsed``, the words left, joined by one space. NULL and blank texts have no words
    and no runs. Repeated rows are judged each on its own; other columns are not carried. One task holds
    a text as a whole, with about 60 bytes for each of its words.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                n_words, runs, collapsed = _judge(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), n_words, runs, collapsed.cast(pa.string())],
                                                 names=[id_col, "n_words", "runs", "collapsed"])

    schema = T.StructType.fromDDL("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return source.mapInArrow(judge, T.StructType([T.StructField(id_col, source.schema["id"].dataType), *schema]))
