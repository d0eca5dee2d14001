"""A quality score from how well texts compress with dictionaries of good and of bad text.

One zstandard dictionary is built from texts labelled good and one from texts
labelled bad.  A text that the good dictionary makes smaller resembles good
texts.  Texts are compressed in short pieces, since a compressor soon knows a
long text better than any dictionary.  The difference of the two sizes, for
each byte of text, becomes a probability by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlock.llm.tables import remainder, share, table

#: Bytes of a dictionary, and of the pieces that are compressed with it.
DICTIONARY = 1 << 16
PIECE = 1000
LEVEL = 3
#: Labelled text that the model is fitted on, about, in bytes: more is left out by a hash of the id.
MOST_TRAINING_BYTES = 1 << 26
#: Longer texts, in bytes, are not trained on.
LONGEST_TRAINING_TEXT = 1 << 20
#: Every text counts as if it had this many more bytes of average text, so a few words prove little.
AVERAGE_BYTES = 60
THRESHOLD = 0.7


@dataclass
class Model:
    """Both dictionaries, the usual difference for each byte, and the logistic curve.  No dictionaries: every score is the same."""

    good: bytes | None = None
    bad: bytes | None = None
    usual: float = 0.0
    slope: float = 0.0
    bias: float = 0.0

    def differences(self, texts: pa.Array) -> np.ndarray:
        """How many bytes the good dictionary saves on each text, for each byte of it."""
        good, bad = _compressor(self.good), _compressor(self.bad)
        found = np.empty(len(texts))
        for i, text in enumerate(texts):
            data = (text.as_py() or "").encode()
            pieces = [data[k : k + PIECE] for k in range(0, len(data), PIECE)]
            saved = sum(len(bad.compress(piece)) - len(good.compress(piece)) for piece in pieces)
            found[i] = (saved + self.usual * AVERAGE_BYTES) / (len(data) + AVERAGE_BYTES)
        return found

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is good; a null or empty text gets that of an average one."""
        at = self.slope * self.differences(texts) if self.good else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(at + self.bias, -30, 30)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False, write_dict_id=False
    )


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [text[k : k + PIECE] for text in texts for k in range(0, len(text), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        return b"".join(pieces)[-DICTIONARY:]


def fit(texts: pa.Array, good: np.ndarray) -> Model:
    """Fit on texts with labels 0 or 1: half of each class fills the dictionaries, the others set the curve."""
    good = np.asarray(good, bool)
    rate = (good.sum() + 1) / (len(good) + 2)
    second = np.zeros(len(good), bool)
    for of_class in (good, ~good):
        second[np.flatnonzero(of_class)[1::2]] = True
    if not (second & good).any() or not (second & ~good).any():
        return Model(bias=float(np.log(rate / (1 - rate))))
    sides = [
        _dictionary([text.as_py().encode() for text in texts.filter(pa.array(~second & of_class))]) for of_class in (good, ~good)
    ]
    model = Model(*sides)
    rest = texts.filter(pa.array(second))
    model.usual = float(model.differences(rest).mean())
    model.slope, model.bias = _curve(model.differences(rest), good[second])
    return model


def _curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> tuple[float, float]:
    """Slope and bias of a logistic curve, by Newton's method on scaled values."""
    scale = float(x.std()) or 1.0
    x = np.column_stack([x / scale, np.ones(len(x))])
    weight = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty * len(x) * np.eye(2)
        weight += np.linalg.solve(curve, x.T @ (y - p) - penalty * len(x) * weight)
    return float(weight[0] / scale), float(weight[1])


def train(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality"
) -> Model:
    """Fit in one task on the labelled rows of ``docs``, or on about ``MOST_TRAINING_BYTES`` of them.

    Rows with a null id, text or label are left out; repeated rows count each time.
    Without rows of both classes every score is near the share of good texts.
    """
    chosen = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull()).select(id, F.col(label).alias("_label"))
    texts = docs.select(id, F.col(text).alias("_text"), F.octet_length(text).cast("long").alias("_bytes"))
    rows = texts.where(F.col("_bytes") <= LONGEST_TRAINING_TEXT).join(chosen, id)
    size = rows.agg(F.sum("_bytes")).first()[0] or 0
    if not size:
        return Model()
    sample = rows.where(share(id, min(1.0, MOST_TRAINING_BYTES / size), 13)).withColumnRenamed(id, "_id")

    def fitted(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("_id", "ascending"), ("_label", "ascending")])
        model = fit(sample["_text"].combine_chunks(), sample["_label"].to_numpy())
        return pa.Table.from_pylist([vars(model)], kinds)

    kinds = pa.schema([("good", pa.binary()), ("bad", pa.binary()), *[(n, pa.float64()) for n in ("usual", "slope", "bias")]])
    row = sample.groupBy().applyInArrow(fitted, "good binary, bad binary, usual double, slope double, bias double").first()
    return Model(*[bytes(v) if isinstance(v, bytearray) else v for v in row]) if row else Model()


def with_quality(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add the score of every row's whole text; a column of that name is replaced."""
    docs = docs.drop(score)
    place = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.array(model.scores(batch.column(place)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], schema.names)

    return docs.mapInArrow(scored, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, by a model that never sees the labels of a fixed quarter of ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 4) == 2
    model = train(docs, table(spark, folder, "labels").where(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
