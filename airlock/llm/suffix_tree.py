"""Log-probabilities of texts from a probabilistic suffix tree over bytes.

A text is read as its lower-cased words with one space between them and an
end mark.  The next byte's distribution depends on the longest context, up to
``DEPTH`` bytes, that the tree has a state for.  A context gets a state if it
is frequent enough and its next bytes are clearly distributed otherwise than
after the next shorter context; that shorter one also smooths it.

All contexts that end alike are in one subtree.  The top of the tree, whose
size is bounded by the bytes in use, is known everywhere.  The subtrees below
are dealt out: each is grown where its counts come together, and scores the
byte runs that portions of the texts ask for.

A unigram model of words is scored beside it, for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.llm.tables import remainder, table
from airlock.llm.textbytes import blocks, byte_values, mixed, span_hashes, words

#: With the next byte, a context fills one 64-bit number.
DEPTH = 7
#: Contexts up to this length are the top of the tree.
TOP = 3
END = 0x0A
#: How often a context with a state occurs at least, at any corpus size.
LEAST_COUNT = 8
#: The least evidence, in nats, that a context's distribution is its own.
LEAST_DIVERGENCE = 12.0
#: Weight of the shorter context's distribution, in observations.
SMOOTHING = 4.0
#: Words of at least this share of all words are scored where the text is read.
COMMON_WORD = 5e-7
#: Bytes of text that are worked on at a time; each takes about 80 bytes of memory.
BLOCK_BYTES = 1 << 20
#: Bytes of text in a portion at least.
LEAST_PORTION_BYTES = 1 << 22
#: Bytes of text that ask the subtrees together.
PORTION_BYTES = 3 << 23

#: Grams that are hashed at a time.
GRAMS_AT_ONCE = 1 << 19
#: Grams that are sorted together before they are merged with earlier ones.
GRAMS_SORTED = 1 << 22

_BYTE = np.uint64(8)
_TOP_GRAM = np.uint64((1 << 8 * (TOP + 1)) - 1)


def canonical(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts as the model reads them: lower-cased words, each followed by a space, the last by the end mark."""
    for first, last, data, bounds in blocks(column, BLOCK_BYTES):
        raw = data.tobytes()
        texts = [
            b" ".join(raw[a:b].lower().split()) + b"\n"
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
        ]
        ends = np.cumsum([0, *map(len, texts)])
        yield first, last, np.frombuffer(b"".join(texts), np.uint8), ends


def grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte with the ``DEPTH`` before it, as one number; before a text stand end marks."""
    padded = np.concatenate([np.full(DEPTH, END, np.uint8), data])
    found = np.zeros(len(data), np.uint64)
    for k in range(DEPTH + 1):
        found = (found << _BYTE) | padded[k : k + len(data)]
    # The bytes of the text before don't belong to a context.
    for k in range(DEPTH):
        at = bounds[:-1][bounds[:-1] + k < bounds[1:]] + k
        own = np.uint64((1 << 8 * (k + 1)) - 1)
        marks = np.uint64(int.from_bytes(bytes([END] * (DEPTH + 1)), "big")) & ~own
        found[at] = (found[at] & own) | marks
    return found


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def _tally(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys.  Empties both lists, so that their arrays don't stay in memory."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    key, count = np.concatenate(keys), np.concatenate(counts)
    keys.clear(), counts.clear()
    order = np.argsort(key)
    key, count = key[order], count[order]
    del order
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
    return key[new], np.add.reduceat(count, new, dtype=count.dtype) if len(new) else count


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each word, the end mark left out."""
    starts, ends, row = words(data, bounds)
    return span_hashes(byte_values(data), starts, ends), row


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (gram false) and of the tree's top (gram true), summed over a few blocks at a time."""
    held: dict[bool, tuple[list, list]] = {False: ([], []), True: ([], [])}

    def given(least: int) -> Iterator[pa.RecordBatch]:
        for gram, (keys, counts) in held.items():
            if sum(map(len, keys)) >= least:
                key, count = _tally(keys, counts)
                keys[:], counts[:] = [key], [count]
                if len(key) >= least:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), gram)), pa.array(key.view(np.int64)), pa.array(count)],
                        ["gram", "key", "count"],
                    )
                    keys.clear(), counts.clear()

    for batch in batches:
        for _, _, data, bounds in canonical(batch.column(0)):
            # The top's grams have four bytes, which sort faster.
            for gram, found in ((True, (grams(data, bounds) & _TOP_GRAM).astype(np.uint32)), (False, word_hashes(data, bounds)[0])):
                found.sort()
                first = _firsts(found)
                held[gram][0].append(found[first].astype(np.uint64))
                held[gram][1].append(np.diff(first, append=len(found)))
            yield from given(3_000_000)
    yield from given(1)


@dataclass
class Tree:
    """For each depth, sorted: the states' contexts with the weight passed on to the next
    shorter context, and the contexts with a next byte and its log10 probability."""

    contexts: list[np.ndarray] = field(default_factory=list)
    passed_on: list[np.ndarray] = field(default_factory=list)
    edges: list[np.ndarray] = field(default_factory=list)
    chance: list[np.ndarray] = field(default_factory=list)

    def log10(self, gram: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each gram, given those before it."""
        found, left = np.zeros(len(gram)), np.arange(len(gram))
        for depth in reversed(range(len(self.edges))):
            own = gram[left] & np.uint64((1 << 8 * (depth + 1)) - 1)
            at, known = _places(self.edges[depth], own)
            found[left[known]] += self.chance[depth][at[known]]
            left, own = left[~known], own[~known]
            at, known = _places(self.contexts[depth], own >> _BYTE)
            found[left[known]] += self.passed_on[depth][at[known]]
        found[left] -= np.log10(256)
        return found

    def add(self, edges: np.ndarray, counts: np.ndarray) -> None:
        """Add the states of the next depth, given counts of contexts with a next byte."""
        order = np.argsort(edges)
        edges, counts = edges[order], counts[order].astype(float)
        contexts, own = np.unique(edges >> _BYTE, return_inverse=True)
        total = np.bincount(own, counts, len(contexts))
        shorter = 10 ** self.log10(edges)
        evidence = np.bincount(own, counts * np.log(counts / total[own] / shorter), len(contexts))
        kept = (evidence >= LEAST_DIVERGENCE) & (total >= LEAST_COUNT) if self.edges else np.ones(len(contexts), bool)
        chance = np.log10((counts + SMOOTHING * shorter) / (total[own] + SMOOTHING))
        self.edges.append(edges[kept[own]])
        self.chance.append(chance[kept[own]].astype(np.float32))
        self.contexts.append(contexts[kept])
        self.passed_on.append(np.log10(SMOOTHING / (total[kept] + SMOOTHING)).astype(np.float32))


def _places(among: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(among):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return at, among[at] == keys


def top(counted: DataFrame) -> Tree:
    """The top of the tree for counted grams.  Counts are summed by depth on the executors."""
    masks = F.array(*[F.struct(F.lit(d).alias("depth"), F.lit((1 << 8 * (d + 1)) - 1).alias("mask")) for d in range(TOP + 1)])
    edges = (
        counted.select("key", "count", F.explode(masks).alias("at"))
        .groupBy("at.depth", F.col("key").bitwiseAND(F.col("at.mask")).alias("edge"))
        .agg(F.sum("count").alias("count"))
        .withColumn("context", F.shiftright("edge", 8))
    )
    contexts = edges.groupBy("depth", "context").agg(F.sum("count").alias("all"))
    contexts = contexts.where((F.col("all") >= LEAST_COUNT) | (F.col("depth") == 0))
    rows = edges.join(contexts, ["depth", "context"]).select("depth", "edge", "count").toArrow()
    depth, tree = rows["depth"].to_numpy(), Tree()
    edge, count = rows["edge"].to_numpy().astype(np.uint64), rows["count"].to_numpy()
    for d in range(TOP + 1):
        tree.add(edge[depth == d], count[depth == d])
    return tree


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes first."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def distinct_grams(column: pa.ChunkedArray, counted: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
    """The distinct grams of texts, sorted by the next byte, then by the context from its end, and their counts if wanted."""
    keys: list[np.ndarray] = []
    counts: list[np.ndarray] = []
    fresh: list[np.ndarray] = []

    def sort() -> None:
        # Sorting numbers alone is much faster than finding the order of numbers with counts.
        found = np.concatenate(fresh)
        fresh.clear()
        found.sort()
        first = _firsts(found)
        keys.append(found[first])
        counts.append(np.diff(first, append=len(found)).astype(np.uint32))

    def merge() -> None:
        if counted:
            key, count = _tally(keys, counts)
            keys[:], counts[:] = [key], [count]
        else:
            key = np.concatenate(keys)
            keys.clear(), counts.clear()
            key.sort()
            keys.append(key[_firsts(key)])

    for chunk in column.chunks:
        for _, _, data, bounds in canonical(chunk):
            fresh.append(grams(data, bounds).byteswap(inplace=True))
            if sum(map(len, fresh)) >= GRAMS_SORTED:
                sort()
                if sum(map(len, keys[1:])) > len(keys[0]) // 2:
                    merge()
    if fresh:
        sort()
    if len(keys) > 1:
        merge()
    return keys[0], counts[0] if counted else None


def by_subtree(key: np.ndarray, subtrees: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings the grams of each group of subtrees together, and where each group begins."""
    group = np.empty(len(key), np.min_scalar_type(subtrees))
    for at in range(0, len(key), GRAMS_AT_ONCE):
        part = key[at : at + GRAMS_AT_ONCE].byteswap()
        group[at : at + GRAMS_AT_ONCE] = mixed((part & _TOP_GRAM << _BYTE) >> _BYTE) % np.uint64(subtrees)
    return np.argsort(group, kind="stable"), np.cumsum([0, *np.bincount(group, minlength=subtrees)])


def looked_up(found: np.ndarray, key: np.ndarray, score: np.ndarray) -> np.ndarray:
    """The score of each gram found, all of which are among the sorted keys."""
    order = np.argsort(found)
    found = found[order]
    first = _firsts(found)
    result = np.empty(len(found), score.dtype)
    result[order] = np.repeat(score[np.searchsorted(key, found[first])], np.diff(first, append=len(found)))
    return result


def gram_scores(portions: DataFrame, tree: Tree, subtrees: int) -> DataFrame:
    """For each portion of the texts and group of subtrees, the log10 probabilities of its grams, in the order of ``by_subtree``."""

    def ask(group: pa.Table) -> pa.Table:
        portion, trained = group["portion"][0].as_py(), group["trained"][0].as_py()
        key, count = distinct_grams(group["text"], trained)
        order, begins = by_subtree(key, subtrees)
        spans = [(k, order[begins[k] : begins[k + 1]]) for k in range(subtrees) if begins[k] < begins[k + 1]]
        return pa.table(
            {
                "subtree": pa.array([k for k, _ in spans], pa.int32()),
                "portion": pa.array([portion] * len(spans), pa.int64()),
                "trained": pa.array([trained] * len(spans), pa.bool_()),
                "grams": pa.array([packed(np.diff(key[at], prepend=np.uint64(0))) for _, at in spans], pa.binary()),
                "counts": pa.array([packed(count[at]) if trained else None for _, at in spans], pa.binary()),
            }
        )

    def answer(group: pa.Table) -> pa.Table:
        def read(row: int) -> np.ndarray:
            return np.cumsum(unpacked(group["grams"][row].as_py(), np.uint64), dtype=np.uint64)

        keys: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        for row in range(len(group)):
            own = group["counts"][row].as_py()
            key = read(row)
            keys.append(key)
            counts.append(np.zeros(len(key), np.int64) if own is None else unpacked(own, np.uint32).astype(np.int64))
            if sum(map(len, keys[1:])) > max(1_000_000, len(keys[0]) // 2):
                key, count = _tally(keys, counts)
                keys, counts = [key], [count]
        key, count = _tally(keys, counts)
        gram, seen = key.byteswap(), count > 0
        whole = Tree(*(list(part) for part in (tree.contexts, tree.passed_on, tree.edges, tree.chance)))
        for depth in range(TOP + 1, DEPTH + 1):
            whole.add(*_tally([gram[seen] & np.uint64((1 << 8 * (depth + 1)) - 1)], [count[seen]]))
        score = whole.log10(gram).astype(np.float32)
        scores = [packed(score[np.searchsorted(key, read(row))]) for row in range(len(group))]
        return group.select(["portion", "trained", "subtree"]).append_column("scores", pa.array(scores, pa.binary()))

    return (
        portions.groupBy("portion", "trained")
        .applyInArrow(ask, "subtree int, portion long, trained boolean, grams binary, counts binary")
        .groupBy("subtree").applyInArrow(answer, "portion long, trained boolean, subtree int, scores binary")
    )


def scored(docs: DataFrame, training: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score each row's whole text by a model of the rows for which ``training`` holds.

    Returns per id ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (unigram, additive smoothing
    of 0.1) and ``score`` (suffix tree), both log10.  A null text is empty:
    an end alone.  Rows that share an id, or have none, are summed up.
    Without training rows every byte and every word is equally likely.
    """
    trained = docs.where(training)
    counted = (
        trained.select(text).mapInArrow(_counts, "gram boolean, key long, count long")
        .groupBy("gram", "key").agg(F.sum("count").alias("count")).checkpoint()
    )
    of_words = counted.where("not gram")
    seen, distinct = of_words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ends = trained.count()
    total, distinct = seen + ends, distinct + (ends > 0)
    common = of_words.where(F.col("count") >= max(2, total * COMMON_WORD)).toArrow().sort_by("key")
    common_key, common_count = (common[c].to_numpy() for c in ("key", "count"))
    everything = 0.1 * (distinct + 1) + total
    common_score = np.log10((common_count + 0.1) / everything)
    end_score = float(np.log10((ends + 0.1) / everything))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_portions = max(size // PORTION_BYTES + 1, min(2 * docs.sparkSession.sparkContext.defaultParallelism, size // LEAST_PORTION_BYTES + 1))

    def read(texts: pa.Table, scores: pa.Table) -> pa.Table:
        """One row with ``own`` per text, and one for each of its words that isn't common."""
        gram, _ = distinct_grams(texts["text"], counted=False)
        order, begins = by_subtree(gram, n_portions)
        gram_score = np.zeros(len(gram), np.float32)
        for k, found in zip(scores["subtree"].to_pylist(), scores["scores"], strict=True):
            gram_score[order[begins[k] : begins[k + 1]]] = unpacked(found.as_py(), np.float32)
        del order
        return pa.Table.from_batches(rows_of(texts, gram, gram_score))

    def rows_of(texts: pa.Table, asked_gram: np.ndarray, asked_score: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch in texts.select(["id", "text"]).to_batches():
            for first, last, data, bounds in canonical(batch.column(1)):
                n = last - first
                row = np.repeat(np.arange(n), np.diff(bounds))
                score = np.bincount(row, looked_up(grams(data, bounds).byteswap(inplace=True), asked_gram, asked_score), n)
                key, row = word_hashes(data, bounds)
                key = key.view(np.int64)
                at, known = _places(common_key, key)
                base = np.bincount(row[known], common_score[at[known]], n) + end_score
                own = pa.StructArray.from_arrays(
                    [
                        pa.array(np.bincount(row, minlength=n) + 1),
                        pa.array(np.bincount(row[known], minlength=n) + (ends > 0)),
                        pa.array(base),
                        pa.array(score),
                    ],
                    ["n_tokens", "n_known", "base", "score"],
                )
                ids = batch.column(0).slice(first, n)
                # Each text's own row gets a key of its own, to spread them.
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.zeros(n, bool)), pa.array(np.arange(n) * 0x9E3779B97F4A7 + first), own],
                    ["id", "rare", "key", "own"],
                )
                key, row = key[~known], row[~known]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), pa.array(np.ones(len(key), bool)), pa.array(key), pa.nulls(len(key), own.type)],
                    ["id", "rare", "key", "own"],
                )

    rows = docs.select(
        F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("trained"),
        F.pmod(F.xxhash64(id, text), F.lit(n_portions)).alias("portion"),
    )
    scores = gram_scores(rows, top(counted.where("gram")), n_portions)
    parts = rows.groupBy("portion", "trained").cogroup(scores.groupBy("portion", "trained")).applyInArrow(
        read,
        f"id {rows.schema['id'].dataType.simpleString()}, rare boolean, key long, "
        "own struct<n_tokens: long, n_known: long, base: double, score: double>",
    )
    rare = of_words.select((~F.col("gram")).alias("rare"), "key", "count")
    count = F.coalesce("count", F.lit(0))
    word = F.when(F.col("rare"), F.log10((count + 0.1) / F.lit(float(everything))))
    return (
        parts.join(rare, ["rare", "key"], "left").groupBy("id")
        .agg(
            F.sum("own.n_tokens").alias("n_tokens"),
            F.sum(F.coalesce("own.n_known", (count > 0).cast("long"))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.sum(F.coalesce("own.base", word)).alias("base_score"),
            F.sum("own.score").alias("score"),
        )
        .withColumnRenamed("id", id)
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, by a model that never sees a fixed tenth of ids."""
    held_out = remainder("doc_id", 10) == 0
    return scored(table(spark, folder, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
