"""Toxicity scores from two Kneser-Ney language models, one per class.

The models predict each letter from up to seven before it in the word, so they also know insults that are
compounds or inflections of a known stem. Each class has its own counts of whole sequences, and both
fall back on the same counts of shorter ones, taken over both classes. A sequence whose counts do not
tell the classes apart, such as any rare expression, is left to the shared counts alone and so says
nothing either way. A text's score compares the two log-likelihoods, normalised for its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.text_arrays import ASCII_LOWER, lookup, pieces, sums_by_text, text_buffer
from marquee.sources.storage import use_checkpoints

WIDTH = 8  # letters in a sequence; they are packed into one 64-bit number, the newest lowest

# Letters, digits and bytes beyond ASCII stand for themselves in lower case, all else for a space.
_LETTERS = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]
FOLDED = np.full(256, 32, dtype=np.uint64)
FOLDED[_LETTERS] = ASCII_LOWER[_LETTERS]


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every run of :data:`WIDTH` letters as a number, and offsets by text.

    What stands before a word counts as spaces, so a word is judged alike wherever it stands.
    """
    data, offsets = text_buffer(texts)
    letters = FOLDED[data]
    place = np.arange(len(data))
    begins = np.zeros(len(data), dtype=np.int64)
    after_space = np.flatnonzero(letters[:-1] == 32) + 1
    begins[after_space] = after_space
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = first
    place -= np.maximum.accumulate(begins)
    out = letters.copy()
    for back in range(1, WIDTH):
        earlier = np.full(len(data), 32, dtype=np.uint64)
        earlier[back:] = letters[:-back]
        earlier[place < back] = 32
        out |= earlier << np.uint64(8 * back)
    return out, offsets


@dataclass(frozen=True)
class ToxicityModel:
    """Log probability ratios, toxic over ordinary, of the sorted sequences that tell them apart."""

    sequences: np.ndarray
    ratios: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def difference(self, texts: pa.Array) -> np.ndarray:
        """Toxic minus ordinary log-likelihood over the root of the length; 0 for an empty text.

        Chance differences grow with the root of the length, so this is comparable between texts.
        """
        sequences, offsets = _sequences(texts)
        ratio = np.zeros(len(sequences))
        at, known = lookup(self.sequences, sequences)
        ratio[known] = self.ratios[at[known]]
        return sums_by_text(ratio, offsets) / np.sqrt(np.maximum(np.diff(offsets), 1))

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(texts) + self.intercept, -50, 50)))


def _discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


def _shared_probabilities(sequences: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of each sequence's last letter from the letters before, but the first.

    Shorter sequences count by how many different letters they follow, from single letters up.
    """
    lower = None
    for size in range(1, WIDTH):
        longer = np.unique(sequences & np.uint64((1 << 8 * (size + 1)) - 1))
        found, follows = np.unique(longer & np.uint64((1 << 8 * size) - 1), return_counts=True)
        _, context = np.unique(found >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(context, follows), np.bincount(context)
        cut = _discount(follows)
        if lower is None:
            below = np.full(len(found), 1 / 256)
        else:
            below = lower[1][lookup(lower[0], found & np.uint64((1 << 8 * (size - 1)) - 1))[0]]
        lower = found, (np.maximum(follows - cut, 0) + cut * kinds[context] * below) / total[context]
    return lower[1][lookup(lower[0], sequences & np.uint64((1 << 8 * (WIDTH - 1)) - 1))[0]]


def _fit_counts(sequences: np.ndarray, n: np.ndarray, clear: float = 4.0) -> ToxicityModel:
    """``n`` has a row for each of the sorted ``sequences`` with its ordinary and its toxic count.

    A sequence tells the classes apart when its toxic count is over ``clear`` standard deviations
    from what the class's share of the letters before it lets expect.
    """
    if not len(sequences):
        return ToxicityModel(sequences, np.zeros(0))
    _, context = np.unique(sequences >> np.uint64(8), return_inverse=True)
    shared, prob = _shared_probabilities(sequences), np.zeros(n.shape)
    total = np.stack([np.bincount(context, n[:, c]) for c in (0, 1)], axis=1)
    for c in (0, 1):
        cut = _discount(n[:, c])
        known = np.maximum(total[:, c], 1)
        rest = np.where(total[:, c] > 0, cut * np.bincount(context, n[:, c] > 0) / known, 1)
        prob[:, c] = np.maximum(n[:, c] - cut, 0) / known[context] + rest[context] * shared
    share = (total[:, 1] / total.sum(axis=1))[context]
    expected, both = share * n.sum(axis=1), n.sum(axis=1)
    apart = np.abs(n[:, 1] - expected) > clear * np.sqrt(both * share * (1 - share)) + 0.5
    return ToxicityModel(sequences[apart], np.log(prob[apart, 1] / prob[apart, 0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 max_documents: int = 4000) -> ToxicityModel:
    """Fit both class models and the score's scale on a bounded sample of labelled documents.

    ``labels`` has ``id_col`` and ``label_col``. The sample takes about ``max_documents`` of each class, or
    all if there are fewer. A hash of the id decides, before any text is read, and no text outside the
    sample is moved. Three quarters give the counts; the others, which the counts don't know, set the
    scale. There each class weighs as much as it has among all labelled rows, so a score means the same
    whatever part of them the sample holds. Rows without a label are left out. Equal texts count once, as toxic if
    any of them is. If a class is missing, all scores lean to the other one.
    """
    use_checkpoints(docs.sparkSession)
    labels = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label"))
    totals = labels.agg(*[F.count_if(F.col("label") == c) for c in (0, 1)]).first()
    # A number that is evenly spread from 0 to 1.
    place, shares = F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5, [min(1.0, max_documents / max(n, 1)) for n in totals]
    chosen = labels.where(F.when(F.col("label") == 0, place <= shares[0]).when(F.col("label") == 1, place <= shares[1]))
    sample = (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(chosen), "id")
                  .groupBy("text").agg(F.max("label").alias("label"), F.min("id").alias("id"))
                  .withColumn("fold", F.pmod(F.shiftright(F.xxhash64("id"), 8), F.lit(4))).checkpoint())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                for label in (0, 1):
                    mine = part.column(1).filter(pa.compute.equal(part.column(0), label))
                    sequences, offsets = _sequences(mine)
                    # A text counts each sequence once, however often it repeats it.
                    each = [np.unique(sequences[a:b]) for a, b in zip(offsets, offsets[1:])]
                    found, n = np.unique(np.concatenate([sequences[:0], *each]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(n * (1 - label)), pa.array(n * label)], names=["sequence", "n0", "n1"])

    counts = (sample.where("fold > 0").select("label", "text").mapInArrow(count, "sequence long, n0 long, n1 long")
                    .groupBy("sequence").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow())
    sequences = np.array(counts["sequence"]).view(np.uint64)
    order = np.argsort(sequences)
    model = _fit_counts(sequences[order], np.stack([np.array(counts[c], dtype=float) for c in ("n0", "n1")], axis=1)[order])
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(shared.value.difference(part.column(1)))], names=["label", "x"])

    held = sample.where("fold = 0").select("label", "text").mapInArrow(compare, "label long, x double").toArrow()
    slope, intercept = _fit_scale(np.array(held["x"], dtype=float), np.array(held["label"], dtype=int), np.array(totals, dtype=float))
    return replace(model, slope=slope, intercept=intercept)


def _fit_scale(x: np.ndarray, label: np.ndarray, totals: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Logistic regression on one value by Newton's method, slightly drawn to a flat line.

    The classes weigh as ``totals``, and all rows together as many as there are.
    """
    if not len(x):
        return 1.0, 0.0
    share = (totals / np.maximum(np.bincount(label, minlength=2), 1))[label]
    share *= len(x) / share.sum()
    size = x.std() or 1.0
    features = np.stack([x / size, np.ones(len(x))], axis=1)
    weights = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (label - p)) - 0.05 * weights
        curve = (features * (share * p * (1 - p))[:, None]).T @ features + 0.05 * np.eye(2)
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(weights[0] / size), float(weights[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns ``id_col`` and ``score`` (0 to 1, higher means likelier toxic) for every document.

    NULL texts and texts without words get the score of an even comparison. Repeated rows are
    scored each on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.score(part.column(1)))],
                                                 names=[id_col, "score"])

    return source.mapInArrow(judge, T.StructType([
        T.StructField(id_col, source.schema["id"].dataType), T.StructField("score", T.DoubleType())]))
