"""Near-duplicate texts: a join on the Jaccard similarity of word shingles.

Similar sets are bound to share some of their first shingles, in any order
that all sets follow.  Shingles that no other text has come first here, so few
sets share any.  Small sets enumerate subsets, the pairs among their first
shingles, which tell texts apart better than single shingles.  Large sets would
need too many of these and go to inverted lists of their first shingles.  The
size that parts small from large is where the subsets begin to cost more.

Each list is first compared with one of its sets, then each part of it with one of
the part's, which joins most of a group of copies.  After that only sets of different groups are compared.  Parity
sketches rule most pairs out before any text is moved.  Equal sets count as one
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.llm.links import joined
from airlock.llm.tables import stored, table
from airlock.llm.textbytes import LOWER, blocks, byte_values, mixed, span_hashes, words

#: How much more an inverted list costs than a subset, as single shingles are shared more often.
LIST_COST = 2.5
#: Shingles are counted if their hash is in this part of the range, as a multiple of the part that sets are compared by.
COUNTED = 2
#: Numbers of texts from which on a shingle moves further back in the order.
LEVELS = (2, 32, 1024)
#: Bits, as a power of two, that note for each level which shingles reached it.  They are sent to all tasks.
#: Shingles that share a bit only change the order.
LEVEL_BITS = 25
#: Comparisons with single sets before all others.
PIVOT_ROUNDS = 2
#: Sets of a list that are compared with the same one, on average, from the second comparison on.
PART = 8
#: Columns of 64 slots each of a sketch of fixed size, which rules out pairs while lists are joined.
SLOTS = [f"slots_{i}" for i in range(8)]
#: Slots of the sieve that picks the texts to compare; it is broadcast.
SIEVE_SLOTS = 1 << 20
#: Pairs of texts that are compared at a time.
PAIRS_AT_ONCE = 128


def shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct shingles of each text, in this order."""
    starts, ends, row = words(data, bounds)
    hashes = span_hashes(byte_values(LOWER[data]), starts, ends)
    count = np.bincount(row, minlength=len(bounds) - 1)
    first = np.cumsum(count) - count
    at = np.arange(len(row))
    length = np.minimum(size, count[row])
    whole = at + length <= first[row] + count[row]
    found = span_hashes(hashes, at[whole], (at + length)[whole])
    row = row[whole]
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[new], found[new]


class Order:
    """The order of shingles: those of one text only, those not counted, then by level."""

    def __init__(self, percent: int, levels: np.ndarray | None = None):
        self.counted = np.uint64(min(1.0, COUNTED * (100 - percent) / 100) * (2**64 - 2**12))
        self.levels = levels

    def places(self, found: np.ndarray) -> np.ndarray:
        slot = found & np.uint64((1 << LEVEL_BITS) - 1)
        word, bit = (slot >> np.uint64(6)).astype(np.int64), slot & np.uint64(63)
        place = np.zeros(len(found), np.uint8)
        for level in self.levels:
            place += (level[word] >> bit & np.uint64(1)).astype(np.uint8)
        return np.where(found < self.counted, place + (place > 0), 1)


class Keys:
    """The keys of sets, for a least similarity in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        self.small = 2
        while self.subsets(self.small + 1) <= LIST_COST * self.first(self.small + 1):
            self.small += 1

    def first(self, size: np.ndarray | int) -> np.ndarray | int:
        """Shingles, from the first in order on, among which a similar set has one as well."""
        return size - -(-self.percent * size // 100) + 1

    def subsets(self, size: int) -> int:
        """Pairs among one shingle more, as a similar set has two of these."""
        return self.first(size) * (self.first(size) + 1) // 2

    def of(self, row: np.ndarray, found: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Set number and key, given set number, hash and place of the shingles of ``n`` sets."""
        order = np.lexsort((found, places, row))
        row, found = row[order], found[order]
        size = np.bincount(row, minlength=n)
        cuts = np.cumsum(size) - size
        large = 100 * size > self.percent * self.small
        listed = large[row] & (np.arange(len(row)) - cuts[row] < self.first(size)[row])
        rows, keys = [row[listed]], [found[listed]]
        for i in np.flatnonzero((size >= 2) & (size <= self.small)):
            head = found[cuts[i] : cuts[i] + min(size[i], self.first(size[i]) + 1)]
            a, b = np.triu_indices(len(head), 1)
            low, high = np.minimum(head[a], head[b]), np.maximum(head[a], head[b])
            keys.append(mixed(low * np.uint64(3) + mixed(high)))
            rows.append(np.full(len(a), i))
        return np.concatenate(rows), np.concatenate(keys)


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: first and last row, row and hash of all shingles, where each text's begin, and a hash of each set."""
    for first, last, data, bounds in blocks(column):
        row, found = shingles(data, bounds, size)
        cuts = np.searchsorted(row, np.arange(last - first + 1))
        yield first, last, row, found, cuts, span_hashes(mixed(found), cuts[:-1], cuts[1:])


def sketch(found: np.ndarray) -> bytes:
    """For each of some slots, at least one a shingle, whether an odd number of shingles falls in it."""
    slots = 1 << max(6, (len(found) - 1).bit_length())
    odd = np.bincount((found >> np.uint64(32)).astype(np.int64) & (slots - 1), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def fixed_sketches(row: np.ndarray, found: np.ndarray, n: int) -> np.ndarray:
    """The same for ``n`` sets at once and a fixed number of slots: a line for each column of ``SLOTS``."""
    slots = 64 * len(SLOTS)
    at = row * slots + ((found >> np.uint64(32)).astype(np.int64) & (slots - 1))
    odd = (np.bincount(at, minlength=n * slots) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64).reshape(n, len(SLOTS)).T


def may_be_similar(a: bytes, n_a: int, b: bytes, n_b: int, percent: int) -> bool:
    """False only if two sets, given by sketch and size, can't be similar: each slot that differs is a shingle that differs."""
    if 100 * min(n_a, n_b) < percent * max(n_a, n_b):
        return False
    x, y = (a, b) if len(a) <= len(b) else (b, a)
    short, long, bits = int.from_bytes(x, "little"), int.from_bytes(y, "little"), 8 * len(y)
    while bits > 8 * len(x):
        bits //= 2
        long = (long ^ long >> bits) & ((1 << bits) - 1)
    shared = -(-percent * (n_a + n_b) // (100 + percent))
    return (short ^ long).bit_count() <= n_a + n_b - 2 * shared


def near_copies(
    docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts whose sets of ``size``-word shingles are similar, directly or through others.

    Two texts are linked if they share at least ``percent`` percent of the
    shingles that either has.  A-Z count as a-z.  Returns one row per input
    row: the id, ``n_shingles`` and ``component_id``, the smallest id of the
    group.  A text of fewer words is one shingle as a whole.  Null and blank
    texts are linked with nothing, and neither are rows with a null id.
    Repeated rows are equal texts like others.
    """
    if not 50 < percent < 100:
        raise ValueError("percent must be between 50 and 100")
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    known = rows.where("id is not null")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, row, found, cuts, node in _sets(batch.column(1), size):
                fixed = fixed_sketches(row, found, last - first)
                sketches = [sketch(found[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(node.view(np.int64)), pa.array(np.diff(cuts)), pa.array(sketches, pa.binary()),
                        *[pa.array(np.ascontiguousarray(column)) for column in fixed],
                    ],
                    ["id", "node", "n", "sketch", *SLOTS],
                )

    schema = ", ".join([f"id {id_type}, node long, n long, sketch binary", *[f"{c} long" for c in SLOTS]])
    members = stored(rows.mapInArrow(described, schema))
    lists = _lists(known, size, percent)
    nodes = stored(
        members.where("id is not null").join(lists.select("node").distinct(), "node", "left_semi")
        .groupBy("node").agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n", "sketch", *SLOTS)])
    )

    labels = nodes.select("node", F.col("node").alias("label"))
    for turn in range(PIVOT_ROUNDS + 1):
        labelled = lists.join(labels, "node")
        candidates = _with_pivots(labelled, turn) if turn < PIVOT_ROUNDS else _across(labelled, nodes, percent)
        labels = joined(labels, _similar(candidates, nodes.drop(*SLOTS), known, size, percent))

    linked = members.where("id is not null and n > 0").join(labels, "node", "left")
    linked = linked.select("id", F.coalesce("label", "node").alias("label"), "n")
    smallest = linked.groupBy("label").agg(F.min("id").alias("component_id"))
    alone = members.where("id is null or n = 0").select("id", F.col("n").alias("n_shingles"), F.col("id").alias("component_id"))
    return (
        linked.join(smallest, "label").select("id", F.col("n").alias("n_shingles"), "component_id")
        .union(alone).withColumnRenamed("id", id)
    )


def _levels(rows: DataFrame, size: int, percent: int) -> np.ndarray:
    """For each level, one bit for each slot of shingles: whether one of them is in so many texts."""
    counted = Order(percent).counted

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, found, _, _ in _sets(batch.column(0), size):
                yield pa.RecordBatch.from_arrays([pa.array(found[found < counted].view(np.int64))], ["shingle"])

    counts = rows.select("text").mapInArrow(hashes, "shingle long").groupBy("shingle").count().where(f"count >= {LEVELS[0]}")
    bit = F.expr("shiftleft(1L, cast(shingle & 63 as int))")
    word = F.expr(f"shiftright(shingle & {(1 << LEVEL_BITS) - 1}L, 6)")
    found = (
        counts.groupBy(word.alias("word"))
        .agg(*[F.bit_or(F.when(F.col("count") >= n, bit).otherwise(F.lit(0).cast("long"))).alias(f"from {n}") for n in LEVELS])
        .toArrow()
    )
    levels = np.zeros((len(LEVELS), 1 << LEVEL_BITS - 6), np.uint64)
    for level, column in zip(levels, found.columns[1:], strict=True):
        level[found["word"].to_numpy()] = column.to_numpy().view(np.uint64)
    return levels


def _lists(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The sets, as ``node``, of every ``key`` that different sets have."""
    keys, order = Keys(percent), Order(percent, _levels(rows, size, percent))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, row, found, _, node in _sets(batch.column(0), size):
                owner, own = keys.of(row, found, order.places(found), last - first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.view(np.int64)), pa.array(node.view(np.int64)[owner])], ["key", "node"]
                )

    found = stored(rows.select("text").mapInArrow(keyed, "key long, node long"))
    shared = found.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z").select("key")
    return stored(found.join(shared, "key").distinct())


def _with_pivots(lists: DataFrame, turn: int) -> DataFrame:
    """Pairs of one set of each list with the sets of other groups in it.

    After the first turn, lists are cut into parts with a set of their own to
    compare with.  A text's lists are cut differently, so it meets many others.
    This joins groups whose texts are similar to some of the others only.
    """
    part = F.lit(0)
    if turn:
        parts = F.ceil(F.count("*") / PART).alias("parts")
        several = lists.groupBy("key").agg(parts, F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        lists = lists.join(several, "key")
        part = F.pmod(F.xxhash64("node", "key", F.lit(turn)), "parts")
    lists = lists.select("key", part.alias("part"), "node", "label")
    pivot = F.min_by(F.struct("node", "label"), F.xxhash64("node", F.lit(turn)))
    pivots = lists.groupBy("key", "part").agg(pivot.alias("pivot"))
    return _pairs(lists.join(pivots, ["key", "part"]).where("label <> pivot.label"), "pivot.node")


def _across(lists: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a list but no group, found from the sets outside each list's largest group.

    Pairs whose sizes or fixed sketches differ too much are left out, which loses no similar pair.
    """
    groups = lists.groupBy("key", "label").count().groupBy("key")
    largest = groups.agg(F.max_by("label", "count").alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    several = lists.join(largest, "key").join(nodes.select("node", "n", *SLOTS), "node")
    outside = several.where("label <> largest").select("key", *[F.col(c).alias(f"other_{c}") for c in ("node", "label", "n", *SLOTS)])
    both = F.col("n") + F.col("other_n")
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in SLOTS), F.lit(0))
    found = several.join(outside, "key").where(
        (F.col("label") != F.col("other_label"))
        & (100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n"))
        & ((100 + percent) * differ <= (100 - percent) * both)
    )
    return _pairs(found, "other_node")


def _pairs(found: DataFrame, other: str) -> DataFrame:
    return found.select(F.least("node", other).alias("a"), F.greatest("node", other).alias("b")).distinct()


def _similar(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``-``b`` whose sets are similar."""

    def sifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("sketch_a", "n_a", "sketch_b", "n_b")]
            keep = [may_be_similar(*pair, percent) for pair in zip(*columns, strict=True)]
            yield batch.select(["a", "b", "id_a", "id_b"]).filter(pa.array(keep, pa.bool_()))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, _, _, _, node in _sets(batch.column(0), size):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.view(np.int64)), batch.column(0).slice(first, last - first)], ["node", "text"]
                )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAIRS_AT_ONCE):
                part = batch.slice(start, PAIRS_AT_ONCE)
                sides = [
                    [found[a:b] for _, _, _, found, cuts, _ in _sets(part[c], size) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                    for c in ("text_a", "text_b")
                ]
                keep = []
                for x, y in zip(*sides, strict=True):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(of: DataFrame, name: str) -> DataFrame:
        return of.select(*[F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in of.columns])

    likely = stored(
        pairs.join(side(nodes, "a"), "a").join(side(nodes, "b"), "b")
        .mapInArrow(sifted, "a long, b long, id_a {0}, id_b {0}".format(nodes.schema["id"].dataType.simpleString()))
    )
    slot = F.pmod(F.xxhash64("id"), F.lit(SIEVE_SLOTS)).alias("slot")
    wanted = likely.select(F.explode(F.array("id_a", "id_b")).alias("id")).select(slot).distinct()
    contents = (
        rows.withColumn("slot", slot).join(F.broadcast(wanted), "slot", "left_semi").select("text")
        .mapInArrow(texts, "node long, text string").dropDuplicates(["node"])
    )
    return stored(
        likely.select("a", "b").join(side(contents, "a"), "a").join(side(contents, "b"), "b")
        .mapInArrow(compared, "a long, b long")
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return near_copies(table(spark, folder, "documents"), size=4, percent=85)
