"""Asking all shards of a corpus about hashed strings, in a few compact messages.

Texts are dealt to shards that one task can hold. A shard sends its distinct hashes as sorted arrays,
one per range of hashes. All arrays of a range meet in one task, which answers every shard. Messages
hold thousands of hashes each, so Spark moves far fewer rows and bytes than with a row per string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(values: np.ndarray) -> bytes:
    """Sorted unsigned numbers as differences, with bytes of equal weight side by side.

    Spark compresses what it shuffles; in this order the many zero bytes cost next to nothing.
    """
    return np.diff(values.astype(np.uint64), prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: pa.Scalar | bytes) -> np.ndarray:
    raw = data.as_buffer() if isinstance(data, pa.Scalar) else data
    return np.cumsum(np.frombuffer(raw, dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def pack_numbers(values: np.ndarray) -> bytes:
    """Numbers in any order, with bytes of equal weight side by side."""
    return np.ascontiguousarray(values, dtype=np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_numbers(data: pa.Scalar) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def ranges(hashes: np.ndarray, n: int) -> Iterator[tuple[int, slice]]:
    """Number and place of each non-empty range when sorted ``hashes`` are cut into ``n`` equal ones.

    ``n`` is below 2**32. The work depends on the hashes alone, however many ranges there are.
    """
    number = ((hashes >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, number[1:] != number[:-1])[:len(number)])
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(hashes)]):
        yield int(number[a]), slice(a, b)


def deal_texts(docs: DataFrame, id_col: str, text_col: str, shard_bytes: int,
               **extra: Column) -> tuple[DataFrame, int]:
    """``id``, ``text``, ``shard`` and any ``extra`` of every document, and how many shards there are.

    Several steps that read the result within one query share a single shuffle of the texts.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"),
                        *[c.alias(name) for name, c in extra.items()])
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(total // shard_bytes + 1)
    return texts.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).repartition(shards, "shard"), shards
