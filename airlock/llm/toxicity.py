"""A toxicity score from character n-grams, trained on labelled texts.

The classifier is a logistic regression over the n-grams that a text
contains, each scaled by its naive Bayes log-count ratio: the logarithm of how
much more frequent it is among toxic texts.  N-grams are hashed, and only
those that tell the classes apart most clearly take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlock.llm.tables import remainder, share, table
from airlock.llm.textbytes import LOWER, blocks

#: Bytes of the n-grams.
GRAMS = (4, 5, 6, 7)
SLOT_BITS = 20
#: N-grams that the model keeps.
FEATURES = 800
#: Labelled texts that the model is fitted on, about; more are left out by a hash of their id.
MOST_TRAINING_TEXTS = 16_000
#: Longer texts, in bytes, are not trained on.
LONGEST_TRAINING_TEXT = 1 << 20
THRESHOLD = 0.3


@dataclass
class Model:
    """``feature`` holds the number of the n-gram in each slot, -1 if none; ``weight`` the n-grams' weights."""

    feature: np.ndarray
    weight: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic; of a null or empty text, that of a text without any n-gram."""
        found = np.full(len(texts), self.bias)
        for first, last, data, bounds in blocks(texts):
            row, feature = _present(data, bounds, self.feature)
            found[first:last] += np.bincount(row, self.weight[feature], last - first)
        return 1 / (1 + np.exp(-found))


def _slots(data: np.ndarray, n: int, eights: np.ndarray) -> np.ndarray:
    """The slot of the n-gram from each byte on."""
    values = eights & np.uint64((1 << 8 * n) - 1)
    values *= np.uint64(0x9E3779B97F4A7C15 + 2 * n)
    values >>= np.uint64(64 - SLOT_BITS)
    return values


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each byte on, lower-cased, as one number."""
    n = len(data)
    padded = np.zeros(n + 16, np.uint8)
    np.take(LOWER, data, out=padded[:n])
    found = np.empty(n + 8, np.uint64)
    for k in range(8):
        part = padded[k : k + (n - k + 7) // 8 * 8].view(np.uint64)
        found[k : k + 8 * len(part) : 8] = part
    return found[:n]


def _present(data: np.ndarray, bounds: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of each n-gram with a feature, once per text."""
    eights = _eights(data)
    found = []
    for n in GRAMS:
        at = feature[_slots(data, n, eights)]
        place = np.flatnonzero(at >= 0)
        row = np.searchsorted(bounds, place, "right") - 1
        inside = place + n <= bounds[row + 1]
        found.append(row[inside] * len(feature) + at[place[inside]])
    found = np.unique(np.concatenate(found))
    return found // len(feature), found % len(feature)


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Fit the classifier on texts with labels 0 or 1.

    With labels of one class only, every score is near that class.
    """
    toxic = np.asarray(toxic, bool)
    counts = np.zeros((2, 1 << SLOT_BITS), np.int32)
    for first, last, data, bounds in blocks(texts):
        eights = _eights(data)
        for i in range(last - first):
            own = eights[bounds[i] : bounds[i + 1]]
            seen = [_slots(own[: len(own) - n + 1], n, own[: len(own) - n + 1]) for n in GRAMS if len(own) >= n]
            if seen:
                counts[int(toxic[first + i]), np.unique(np.concatenate(seen))] += 1
    sizes = np.array([(~toxic).sum(), toxic.sum()]) + 2.0
    clean, bad = (counts[0] + 1) / sizes[0], (counts[1] + 1) / sizes[1]
    pooled = (counts.sum(0) + 2) / sizes.sum()
    clear = np.abs(bad - clean) / np.sqrt(pooled * (1 - np.minimum(pooled, 0.999)) * (1 / sizes).sum())
    chosen = np.argsort(-clear, kind="stable")[:FEATURES]
    feature = np.full(1 << SLOT_BITS, -1, np.int32)
    feature[chosen] = np.arange(len(chosen))
    ratio = np.log(bad / clean)[chosen]

    x = np.zeros((len(texts), len(chosen)), np.float32)
    for first, _, data, bounds in blocks(texts):
        row, column = _present(data, bounds, feature)
        x[first + row, column] = ratio[column]
    weight, bias = _logistic(x, toxic)
    return Model(feature, weight * ratio, bias)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 3.0, steps: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression with squared penalty, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.zeros(x.shape[1])
    ridge = np.full(len(weight), penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        curve = (p * (1 - p) + 1e-6).astype(np.float32)
        step = np.linalg.solve(
            (x * curve[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * weight
        )
        weight += step
        if np.abs(step).max() < 1e-4:
            break
    return weight[:-1], float(weight[-1])


def train(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> Model:
    """Fit in one task on the labelled rows of ``docs``, or on about ``MOST_TRAINING_TEXTS`` of them.

    Rows with a null id, text or label are left out; repeated rows count each
    time.  Without any row left, every score is one half.
    """
    labels = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull()).select(id, label)
    chosen = labels.where(share(id, min(1.0, MOST_TRAINING_TEXTS / max(1, labels.count())), 11))
    rows = (
        docs.where(F.octet_length(text) <= LONGEST_TRAINING_TEXT).select(id, text)
        .join(F.broadcast(chosen), id).select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(label).alias("label"))
    )

    def fitted(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        model = fit(rows["text"].combine_chunks(), rows["label"].to_numpy())
        slots = np.flatnonzero(model.feature >= 0)
        weights = model.weight[model.feature[slots]]
        return pa.table({"slots": [slots.tolist()], "weights": [weights.tolist()], "bias": [model.bias]})

    found = rows.groupBy().applyInArrow(fitted, "slots array<long>, weights array<double>, bias double").first()
    feature = np.full(1 << SLOT_BITS, -1, np.int32)
    if found is None:
        return Model(feature, np.zeros(1), 0.0)
    feature[found.slots] = np.arange(len(found.slots))
    return Model(feature, np.array(found.weights), found.bias)


def with_toxicity(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add the score of every row's whole text; a column of that name is replaced."""
    docs = docs.drop(score)
    place = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.array(model.scores(batch.column(place)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], schema.names)

    return docs.mapInArrow(scored, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, by a model that never sees the labels of a fixed quarter of ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 4) == 2
    model = train(docs, table(spark, folder, "labels").where(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
