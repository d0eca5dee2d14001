"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in both directions, gives every byte a probability
for each language, and pools these over the text.  It is trained here, by
backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.llm.tables import remainder, share, table
from airlock.llm.textbytes import blocks

UNKNOWN = "und"
#: Units in each direction.
UNITS = 8
#: Bytes that the network reads at a stretch; longer texts are read in several stretches.
STRETCH = 64
#: Stretches that go through the network side by side.
SIDE_BY_SIDE = 2048
#: Texts of each language that the network is trained on, about.
TEXTS_PER_LANGUAGE = 600
STEPS = 260
BATCH = 192
STEP_BYTES = 32


@dataclass
class Network:
    """Weights; the first axis of ``table``, ``turn`` and ``out`` is the direction of reading.

    ``table`` holds what a byte adds to the update gate, the reset gate and
    the new state, ``turn`` what the last state adds, and ``out`` and ``bias``
    give the languages' logits.
    """

    languages: list[str]
    table: np.ndarray
    turn: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 3) -> Network:
        rng, h = np.random.default_rng(seed), UNITS

        def normal(scale: float, *shape: int) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        return cls(
            languages, normal(0.3, 2, 256, 3 * h), normal(h**-0.5, 2, h, 3 * h),
            normal(0.3, 2, h, len(languages)), np.zeros(len(languages), np.float32),
        )

    def states(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, (bytes, direction, text, unit), for texts in rows of ``data``."""
        n, length, h = len(data), data.shape[1], UNITS
        both = np.stack([data.T, data.T[::-1]], 1)
        state = np.zeros((2, n, h), np.float32)
        found = np.empty((length, 2, n, h), np.float32)
        for t in range(length):
            added = np.stack([self.table[0][both[t, 0]], self.table[1][both[t, 1]]])
            turned = state @ self.turn
            gates = 0.5 * np.tanh(0.5 * (added[..., : 2 * h] + turned[..., : 2 * h])) + 0.5
            update, reset = gates[..., :h], gates[..., h:]
            new = np.tanh(added[..., 2 * h :] + reset * turned[..., 2 * h :])
            if keep is not None:
                keep.append((both[t], state, update, reset, new, turned[..., 2 * h :]))
            state = new + update * (state - new)
            found[t] = state
        found[:, 1] = found[::-1, 1].copy()
        return found

    def labels(self, data: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language at each byte, (bytes, text, language), and the states."""
        states = self.states(data, keep)
        logits = states[:, 0] @ self.out[0] + states[:, 1] @ self.out[1] + self.bias
        logits = np.exp(logits - logits.max(-1, keepdims=True))
        return logits / logits.sum(-1, keepdims=True), states

    def gradients(self, data: np.ndarray, language: np.ndarray, real: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over the bytes that are ``real``, and its gradients."""
        keep: list = []
        found, states = self.labels(data, keep)
        length, n, h = len(found), len(data), UNITS
        mask = (real.T / max(1, real.sum())).astype(np.float32)
        loss = -(np.log(found[:, np.arange(n), language] + 1e-9) * mask).sum()
        wrong = found
        wrong[:, np.arange(n), language] -= 1
        wrong *= mask[..., None]
        out = np.einsum("tdnh,tnl->dhl", states, wrong)
        to_state = np.stack([wrong @ self.out[0].T, (wrong @ self.out[1].T)[::-1]], 1)
        table, turn = np.zeros_like(self.table), np.zeros_like(self.turn)
        carried = np.zeros((2, n, h), np.float32)
        for t in reversed(range(length)):
            read, before, update, reset, new, turned = keep[t]
            d = carried + to_state[t]
            d_new = d * (1 - update) * (1 - new * new)
            d_gates = np.concatenate(
                [d * (before - new) * update * (1 - update), d_new * turned * reset * (1 - reset)], -1
            )
            added = np.concatenate([d_gates, d_new], -1)
            through = np.concatenate([d_gates, d_new * reset], -1)
            turn += before.transpose(0, 2, 1) @ through
            carried = d * update + through @ self.turn.transpose(0, 2, 1)
            for k in range(2):
                np.add.at(table[k], read[k], added[k])
        return float(loss), [table, turn, out, wrong.sum((0, 1))]

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Each text's mean of its bytes' probabilities; zeros for empty texts."""
        total = np.zeros((len(texts), len(self.languages)))
        for first, _, data, bounds in blocks(texts):
            sizes = np.diff(bounds)
            parts = -(-sizes // STRETCH)
            row = np.repeat(np.arange(len(sizes)), parts)
            start = bounds[row] + STRETCH * (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts))
            length = np.minimum(STRETCH, bounds[row + 1] - start)
            padded = np.concatenate([data, np.zeros(STRETCH, np.uint8)])
            for k in range(0, len(row), SIDE_BY_SIDE):
                some = slice(k, k + SIDE_BY_SIDE)
                real = np.arange(STRETCH) < length[some, None]
                found, _ = self.labels(padded[start[some, None] + np.arange(STRETCH)] * real)
                np.add.at(total, first + row[some], np.einsum("tnl,nt->nl", found, real.astype(np.float32)))
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def fit(texts: list[bytes], languages: list[str], seed: int = 5) -> Network:
    """Train on stretches from anywhere in the texts, each language as often as any other."""
    names = sorted(set(languages))
    network, rng = Network.new(names), np.random.default_rng(seed)
    by_name = {name: [t for t, own in zip(texts, languages, strict=True) if own == name and t] for name in names}
    usable = [k for k, name in enumerate(names) if by_name[name]]
    weights = [network.table, network.turn, network.out, network.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1 if len(usable) > 1 else 1):
        language = rng.choice(usable, BATCH)
        data, real = np.zeros((BATCH, STEP_BYTES), np.uint8), np.zeros((BATCH, STEP_BYTES), bool)
        for i, k in enumerate(language):
            text = by_name[names[k]][rng.integers(len(by_name[names[k]]))]
            at = rng.integers(max(1, len(text) - STEP_BYTES + 1))
            part = np.frombuffer(text[at : at + STEP_BYTES], np.uint8)
            data[i, : len(part)], real[i, : len(part)] = part, True
        _, gradients = network.gradients(data, language, real)
        rate = 0.02 * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for w, g, m, v in zip(weights, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def train(docs: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang") -> Network:
    """Train on about ``TEXTS_PER_LANGUAGE`` rows of each language; rows with a null in any of the columns are left out."""
    docs = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(id, text, language)
    counts = docs.groupBy(language).count().collect()
    chosen = F.lit(False)
    for name, count in counts:
        chosen |= (F.col(language) == name) & share(id, min(1.0, TEXTS_PER_LANGUAGE / count), 5)
    rows = docs.where(chosen).toArrow().sort_by(id)
    texts = rows[text].cast(pa.binary()).to_pylist()
    return fit(texts, rows[language].to_pylist())


def with_language(docs: DataFrame, network: Network, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (its pooled probability) of each row's whole text.

    Texts that are null or have no letter get ``und`` with score 0, and so do
    all texts if the network has seen no language.
    """
    rows = docs.select(F.col(id), F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, UNKNOWN], object)
        for batch in batches:
            found = np.hstack([network.pooled(batch.column(1)), np.full((batch.num_rows, 1), 1e-12)])
            best = found.argmax(1)
            score = np.where(best < len(names) - 1, np.minimum(found.max(1), 1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], [id, "lang_pred", "score"]
            )

    return rows.mapInArrow(predicted, f"`{id}` {rows.schema[id].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that never sees a fixed fifth of ids."""
    docs = table(spark, folder, "documents")
    held_out = remainder("doc_id", 5) == 0
    found = with_language(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
