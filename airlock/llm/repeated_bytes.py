"""Removal of long byte strings that occur more than once in a corpus.

Every string of the length asked for is known by the smallest hash among the
short strings in it, so equal strings have the same.  Neighbouring strings
that have it at the same place form a stretch.  Stretches that are equal as a
whole repeat as a whole.  Others that share a smallest hash are compared by a
suffix array: for each suffix, the nearest ones in suffix order that start
earlier in the text, before and after it, give its longest previous factor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.llm.tables import stored, table
from airlock.llm.textbytes import blocks, byte_values, span_hashes, window_minima

#: Bytes of the short strings.
SHORT = 64
#: Bits for a place in a block of texts; a text has at most 2 GB.
PLACE_BITS = 31
#: Bytes that one suffix array covers, about.
ARRAY_BYTES = 2_000_000
#: Stretches that share a smallest hash and have more bytes than this together are
#: told apart by hashes of all their strings, which spread over tasks.
MOST_BYTES = 8_000_000
#: Places of a text that are worked on at a time where whole arrays would need much memory.
AT_ONCE = 1 << 19
#: Bytes of texts that are cut into stretches at a time.
BLOCK_BYTES = 1 << 20


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Smallest hash, text number, start and number of strings of each stretch."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none
    at = np.arange(len(data) - SHORT + 1)
    hashes = span_hashes(byte_values(data), at, at + SHORT)
    # The place in the low bits makes the first of equal hashes the smallest.
    # So no string occurs twice in one stretch, also where a text repeats itself.
    low = np.uint64((1 << PLACE_BITS) - 1)
    smallest = window_minima(hashes & ~low | at.astype(np.uint64), length - SHORT + 1) & low
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(smallest)]
    inside = at[: len(smallest)] + length <= bounds[row + 1]
    at, row, smallest = at[: len(smallest)][inside], row[inside], smallest[inside]
    new = np.ones(len(at), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (row[1:] != row[:-1])
    begins = np.flatnonzero(new)
    return hashes[smallest[begins]], row[begins], at[begins], np.diff(np.append(begins, len(at)))


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the place of the nearest smaller one before it, -1 if there is none."""
    found = np.arange(-1, len(values) - 1, dtype=np.int32)
    for at in range(1, len(values), AT_ONCE):
        own = values[at - 1 : at + AT_ONCE]
        left = np.flatnonzero(own[:-1] >= own[1:]) + at
        while len(left):
            found[left] = found[found[left]]
            left = left[found[left] >= 0]
            left = left[values[found[left]] >= values[left]]
    return found


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct ones, in 32 bits."""
    order = np.argsort(keys)
    rank = np.zeros(len(keys), np.uint32)
    last = 0
    # A part at a time, so that no sorted copy of all keys is needed.
    for at in range(0, len(keys), AT_ONCE):
        part = order[max(at - 1, 0) : at + AT_ONCE]
        own = keys[part]
        steps = np.cumsum(own[1:] != own[:-1], dtype=np.uint32) + np.uint32(last)
        rank[part[1:]] = steps
        if len(steps):
            last = int(steps[-1])
    return rank


def string_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of the ``length`` bytes from each place on, by doubling; equal strings have equal ranks."""
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    keys = np.zeros(len(data) + length, np.uint64)
    for k in range(8):
        keys <<= np.uint64(8)
        keys |= padded[k : k + len(keys)]
    done, rank = 8, dense_ranks(keys)
    while done < length:
        step = min(done, length - done)
        keys = keys[: len(rank) - step]
        keys[:] = rank[: len(keys)]
        keys <<= np.uint64(32)
        keys |= rank[step:]
        del rank
        rank, done = dense_ranks(keys), done + step
    return rank


def has_factor(rank: np.ndarray) -> np.ndarray:
    """Whether the longest previous factor at each start is as long as the strings ranked, or longer.

    ``rank`` has the ranks of the strings in text order.  A previous factor
    is a string that also begins at an earlier start.
    """
    suffixes = np.argsort(rank, kind="stable").astype(np.int32)
    rank = rank[suffixes]
    found = np.zeros(len(rank), bool)
    for step in (1, -1):
        # Backwards, the nearest one after a suffix comes before it.
        ranks, flags = rank[::step], found[::step]
        near = nearest_smaller(suffixes[::step])
        for at in range(0, len(rank), AT_ONCE):
            own = near[at : at + AT_ONCE]
            flags[at : at + AT_ONCE] |= (own >= 0) & (ranks[own] == ranks[at : at + AT_ONCE])
        del near
    result = np.zeros(len(rank), bool)
    result[suffixes] = found
    return result


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true flags."""
    steps = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def without_repeated_bytes(
    docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 400, keep_first: bool = True
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that occurs elsewhere.

    With ``keep_first`` the first occurrence, by id and position, stays;
    otherwise all go.  Occurrences may overlap and lie in one text, but don't
    run across texts.  Strings are judged on the texts as given.  Returns one
    row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept``, the remaining bytes.

    A null text is empty.  Rows with a null id are returned whole and take
    nothing from others.  Rows that share an id are not supported together
    with different texts: each loses what any of them would.
    """
    if length < 2 * SHORT:
        raise ValueError(f"length must be at least {2 * SHORT}")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in blocks(batch.column(1), BLOCK_BYTES):
                smallest, row, start, n = stretches(data, bounds, length)
                whole = span_hashes(byte_values(data), start, start + n + length - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(smallest.view(np.int64)), pa.array(whole.view(np.int64)),
                        batch.column(0).take(pa.array(first + row)),
                        pa.array((start - bounds[row]).astype(np.int32)), pa.array(n.astype(np.int32)),
                    ],
                    ["smallest", "whole", "id", "start", "n"],
                )

    # Read three times below, but the texts are cut only once.
    found = stored(texts.where("id is not null").mapInArrow(
        cut, f"smallest long, whole long, id {id_type}, start int, n int"
    ))
    kinds = found.groupBy("smallest", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start")).alias("first"), F.first("n").alias("n")
    )
    groups = (
        kinds.groupBy("smallest").agg(F.count("*").alias("kinds"), F.sum(F.col("n") + length).alias("bytes"), F.max("copies").alias("most"))
        .where("kinds > 1 or most > 1").drop("most")
    )
    kinds = kinds.join(groups, "smallest").checkpoint()
    mixed_kinds = kinds.where("kinds > 1")
    total = mixed_kinds.agg(F.sum(F.col("n") + length)).first()[0] or 0
    wanted = mixed_kinds.select(
        F.col("first.id").alias("id"),
        F.struct(
            "smallest", "whole", F.col("first.start").alias("start"), "n", (F.col("bytes") > MOST_BYTES).alias("many")
        ).alias("stretch"),
    ).groupBy("id").agg(F.collect_list("stretch").alias("stretches"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(2)))
            for i in range(batch.num_rows):
                own, content = batch.column(2)[i].values, batch.column(1)[i].as_buffer()
                start, n = (own.field(k).to_numpy() for k in (2, 3))
                parts = [content[int(a) : int(a + m) + length - 1].to_pybytes() for a, m in zip(start, n, strict=True)]
                ids = pa.array([i]).take(pa.array(np.zeros(len(parts), np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [own.field(0), own.field(1), batch.column(0).take(ids), own.field(2), own.field(4), pa.array(parts, pa.binary())],
                    ["smallest", "whole", "id", "start", "many", "content"],
                )

    # Left joins here and below, so that the texts are shuffled once for both.
    stretched = texts.join(wanted, "id", "left").mapInArrow(
        contents, f"smallest long, whole long, id {id_type}, start int, many boolean, content binary"
    )

    def compared(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("start", "ascending")])
        parts = group["content"].to_pylist()
        ends = np.cumsum([0, *map(len, parts)])
        counts = np.diff(ends) - length + 1
        data = np.frombuffer(b"".join(parts), np.uint8)
        del parts
        # Strings that would run across stretches are left out.
        whole = np.ones(len(data), bool)
        for end in ends[1:]:
            whole[end - length + 1 : end] = False
        rank = string_ranks(data, length)[: len(data)][whole]
        del data, whole
        repeated = has_factor(rank)
        if not keep_first:
            repeated |= has_factor(rank[::-1])[::-1]
        # A run ends where its stretch does.
        spread = np.insert(repeated, np.cumsum(counts), False)
        begin, end = _runs(spread)
        own = np.searchsorted(np.cumsum(counts + 1), begin, "right")
        base = (np.cumsum(counts + 1) - counts - 1)[own]
        return pa.table(
            {
                "smallest": group["smallest"].take(pa.array(own)), "whole": group["whole"].take(pa.array(own)),
                "begin": pa.array((begin - base).astype(np.int32)), "end": pa.array((end - base).astype(np.int32)),
            }
        )

    span = "smallest long, whole long, begin int, end int"
    by_array = (
        stretched.where("not many").withColumn("array", F.pmod(F.xxhash64("smallest"), F.lit(total // ARRAY_BYTES + 1)))
        .groupBy("array").applyInArrow(compared, span)
    )

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = np.frombuffer(batch.column(5)[i].as_buffer(), np.uint8)
                at = np.arange(len(data) - length + 1)
                same = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(span_hashes(byte_values(data), at, at + length).view(np.int64)),
                        *[batch.column(k).take(same) for k in range(4)], pa.array(at.astype(np.int32)),
                    ],
                    ["string", "smallest", "whole", "id", "start", "begin"],
                )

    one_by_one = stretched.where("many").mapInArrow(
        strings, f"string long, smallest long, whole long, id {id_type}, start int, begin int"
    )
    place = F.struct("id", F.col("start") + F.col("begin"))
    owners = one_by_one.groupBy("string").agg(F.min(place).alias("owner"), F.count("*").alias("n")).where("n > 1")
    by_hash = one_by_one.join(owners, "string")
    if keep_first:
        by_hash = by_hash.where(place > F.col("owner"))
    by_hash = by_hash.select("smallest", "whole", "begin", (F.col("begin") + 1).alias("end"))

    spans = by_array.union(by_hash).groupBy("smallest", "whole").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    judged = kinds.select("smallest", "whole", "copies", "first").join(spans, ["smallest", "whole"], "left")
    everything = F.array(F.struct(F.lit(0).alias("begin"), F.col("n").alias("end")))
    later = F.struct("id", "start") > F.col("first") if keep_first else F.lit(True)
    removed = (
        found.join(judged.where("copies > 1 or spans is not null"), ["smallest", "whole"])
        .select("id", "start", F.explode(F.when((F.col("copies") > 1) & later, everything).otherwise(F.col("spans"))).alias("span"))
        .groupBy("id").agg(
            F.collect_list(F.struct((F.col("start") + F.col("span.begin")).alias("a"), (F.col("start") + F.col("span.end")).alias("b"))).alias("cuts")
        )
    )

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for content, cuts in zip(batch.column(1), batch.column(2), strict=True):
                content = content.as_buffer().to_pybytes() if content.is_valid else b""
                if not cuts.is_valid:
                    out.append((len(content), 0, 0, content))
                    continue
                steps = np.zeros(len(content) + 1, np.int64)
                np.add.at(steps, cuts.values.field(0).to_numpy(), 1)
                np.subtract.at(steps, np.minimum(cuts.values.field(1).to_numpy() + length - 1, len(content)), 1)
                gone = np.cumsum(steps)[:-1] > 0
                left = np.frombuffer(content, np.uint8)[~gone].tobytes()
                out.append((len(content), int(gone.sum()), len(_runs(gone)[0]), left))
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return (
        texts.join(removed, "id", "left")
        .mapInArrow(rest, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", id)
    )


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without any 400-byte string that occurs twice."""
    left = without_repeated_bytes(table(spark, folder, "documents"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
