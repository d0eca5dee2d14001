"""Removal of word sequences that an earlier document already has.

Sequences are found level by level.  The first level is about half the length
asked for, or a quarter, and so on; only what repeats there is extended to
twice its length and counted again, until the length asked for is reached or
nothing is left.  On the first level a document sends one window for several
overlapping ones: of the short windows within each longer one, that with the
smallest hash.  Equal long windows choose equal short ones, so none is missed.

Before the first level, texts are cut into runs of windows at places that the
words themselves set.  A run that an earlier document has as a whole is settled:
its words go, and its windows stay out of all levels.  The earliest document
with a window always keeps it open, so the other windows still find it.  Copies
and common passages thus cost a row for each run, not for each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.llm.tables import table
from airlock.llm.textbytes import (
    blocks,
    byte_values,
    mixed,
    span_hashes,
    window_minima,
    words,
)

SHORTEST_LEVEL = 8
#: Windows in a run, on average.
RUN_WINDOWS = 24


def levels(length: int) -> list[int]:
    """The lengths to go through, each at most twice the one before."""
    found = [length]
    while found[0] > SHORTEST_LEVEL:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each word."""
    starts, ends, row = words(data, bounds)
    return span_hashes(byte_values(data), starts, ends), row


def _windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, also of those that cross into the next text."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return span_hashes(hashes, starts, starts + length)


def _within(row: np.ndarray, length: int) -> np.ndarray:
    """Whether the run of ``length`` words from each word on stays in one text."""
    n = max(0, len(row) - length + 1)
    return row[:n] == row[length - 1 :]


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows: the hash of their words, and their place as ``_span``."""
    for batch in batches:
        for first, _, data, bounds in blocks(batch.column(1)):
            hashes, row = _word_hashes(data, bounds)
            at = np.flatnonzero(_within(row, length))
            if not len(at):
                continue
            new = _windows(hashes, length)[at] % np.uint64(RUN_WINDOWS) == 0
            new[0] = True
            new[1:] |= row[at[1:]] != row[at[:-1]]
            begins = np.flatnonzero(new)
            count = np.diff(begins, append=len(at))
            at = at[begins]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(span_hashes(hashes, at, at + count + length - 1).view(np.int64)),
                    batch.column(0).take(pa.array(first + row[at])),
                    pa.array(_span(at - np.searchsorted(row, row[at]), count)),
                ],
                ["hash", "id", "span"],
            )


def _span(position: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """The first window and the number of windows, in one integer."""
    return position.astype(np.int64) << 32 | count


def _covered(spans: np.ndarray, begin: np.ndarray | int, size: int, more: int = 0) -> np.ndarray:
    """Which of ``size`` places the spans cover, each with ``more`` places after it."""
    steps = np.zeros(size + 1, np.int64)
    at = begin + (spans >> 32)
    np.add.at(steps, at, 1)
    np.subtract.at(steps, at + (spans & 0xFFFFFFFF) + more, 1)
    return np.cumsum(steps)[:-1] > 0


def _listed(column: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """The values in lists ``first`` to ``last``, and the number of the list of each."""
    lists = column.slice(first, last - first)
    sizes = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
    return np.asarray(lists.flatten()), np.repeat(np.arange(last - first), sizes)


def _open(row: np.ndarray, spans: np.ndarray, owner: np.ndarray, length: int, part: int) -> np.ndarray:
    """Whether the ``part`` words from each word on lie in a window that no run settled."""
    left = _within(row, length)
    left &= ~_covered(spans, np.searchsorted(row, owner), len(left))
    before = np.concatenate([[0], np.cumsum(left)])
    at = np.arange(len(row) - part + 1)
    return before[np.minimum(at + 1, len(left))] > before[np.maximum(at - (length - part), 0).clip(max=len(left))]


def _first_level(batches: Iterator[pa.RecordBatch], lengths: list[int]) -> Iterator[pa.RecordBatch]:
    short, long = lengths[:2]
    for batch in batches:
        for first, last, data, bounds in blocks(batch.column(1)):
            hashes, row = _word_hashes(data, bounds)
            if len(hashes) < lengths[-1]:
                continue
            chosen = window_minima(_windows(hashes, short), long - short + 1)
            wanted = _open(row, *_listed(batch.column(2), first, last), lengths[-1], long)
            chosen, row = chosen[wanted], row[: len(wanted)][wanted]
            new = np.ones(len(chosen), bool)
            new[1:] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])
            ids = batch.column(0).take(pa.array(first + row[new]))
            yield pa.RecordBatch.from_arrays([pa.array(chosen[new].view(np.int64)), ids], ["hash", "id"])


def _extended(
    batches: Iterator[pa.RecordBatch], lengths: list[int], level: int
) -> Iterator[pa.RecordBatch]:
    """Windows of one level, in texts that come with what repeated on the level below."""
    short, long = lengths[level - 1], lengths[level]
    for batch in batches:
        batch = batch.filter(pc.is_valid(batch.column(3)))
        for first, last, data, bounds in blocks(batch.column(1)):
            hashes, row = _word_hashes(data, bounds)
            if len(hashes) < lengths[-1]:
                continue
            known, known_row = _listed(batch.column(3), first, last)
            known = known.view(np.uint64)
            wanted = _open(row, *_listed(batch.column(2), first, last), lengths[-1], long)
            shorter = _windows(hashes, short)
            if level == 1:
                shorter = window_minima(shorter, long - short + 1)
            own = row[: len(shorter)].astype(np.uint64)
            hit = np.isin(mixed(shorter + own), mixed(known + known_row.astype(np.uint64)))
            if level > 1:
                hit = hit[: len(wanted)] & hit[long - short :]
            at = np.flatnonzero(hit & wanted)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(span_hashes(hashes, at, at + long).view(np.int64)),
                    batch.column(0).take(pa.array(first + row[at])),
                    pa.array(_span(at - np.searchsorted(row, row[at]), 1)),
                ],
                ["hash", "id", "span"],
            )


def _without(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, *found in zip(*batch.columns[1:], strict=True):
            text = text.as_buffer().to_pybytes().split() if text.is_valid else []
            total.append(len(text))
            spans = [np.asarray(part.values) for part in found if part.is_valid]
            if spans:
                gone = _covered(np.concatenate(spans), 0, len(text), length - 1)
                text = list(compress(text, ~gone))
            removed.append(total[-1] - len(text))
            kept.append(b" ".join(text))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            ["id", "n_words", "n_removed", "kept"],
        )


def without_repeated_sequences(
    docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 13
) -> DataFrame:
    """Remove words covered by ``length`` consecutive words that a smaller id also has.

    Words are runs of bytes other than ASCII white space, compared as they
    are.  Sequences are judged on the texts as given, not on what is left of
    them.  Returns one row per input row: the id, ``n_words``, ``n_removed``
    and ``kept``, the remaining words joined by one space, as UTF-8 bytes.

    A null text has no words.  Rows with a null id are returned whole and
    take nothing from others; rows that share an id lose nothing to each
    other.  Other columns are ignored.
    """
    if length <= SHORTEST_LEVEL:
        raise ValueError(f"length must be over {SHORTEST_LEVEL}")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    lengths = levels(length)

    runs = texts.where("id is not null").mapInArrow(
        lambda batches: _runs(batches, length), f"hash long, id {id_type}, span long"
    )
    # Left joins throughout, also where texts without a match are of no use:
    # so all levels share one shuffle of the texts.
    texts = texts.join(_later(runs, "settled"), "id", "left")
    found = texts.mapInArrow(
        lambda batches: _first_level(batches, lengths), f"hash long, id {id_type}"
    )
    for level in range(1, len(lengths)):
        known = _shared(found).groupBy("id").agg(F.collect_set("hash").alias("known"))
        found = texts.join(known, "id", "left").mapInArrow(
            lambda batches, level=level: _extended(batches, lengths, level),
            f"hash long, id {id_type}, span long",
        )
    return (
        texts.join(_later(found, "found"), "id", "left")
        .mapInArrow(
            lambda batches: _without(batches, length),
            f"id {id_type}, n_words long, n_removed long, kept binary",
        )
        .withColumnRenamed("id", id)
    )


def _shared(found: DataFrame) -> DataFrame:
    """The rows whose hash two ids or more have, with the first of these ids."""
    owners = (
        found.groupBy("hash")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .select("hash", "first")
    )
    return found.join(owners, "hash")


def _later(found: DataFrame, name: str) -> DataFrame:
    """For each id, the spans whose hash a smaller id has too."""
    return _shared(found).where("id > first").groupBy("id").agg(F.collect_list("span").alias(name))


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word sequences of earlier ones."""
    left = without_repeated_sequences(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
