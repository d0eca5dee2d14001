"""Finding benchmark items in documents, with a budget of edits.

An item that may differ in ``k`` edits is cut into ``k + 1`` pieces: at least
one of them must stand in the document unchanged.  All pieces are searched at
once, and where one is found, the item is compared with the text around it by
Myers' bit-parallel edit distance.  Short items may not differ at all, and
must not begin or end within a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.llm.tables import table

#: Characters of an item for each edit allowed.
CHARS_PER_EDIT = 20
#: Shorter items are searched without edits, as whole words.
EDITED_CHARS = 25
#: Characters of items that one pass over the documents searches.
PASS_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """Lower-case, with one space for any white space."""
    return " ".join((text or "").lower().split())


def distance(item: str, text: str) -> int:
    """The fewest edits that turn ``item`` into any part of ``text``."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    all_, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now = all_, 0, len(item)
    best = now
    for c in text:
        match = places.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | (~(diagonal | up) & all_), up & diagonal
        now += bool(right & last) - bool(left & last)
        best = min(best, now)
        right, left = right << 1 & all_, left << 1 & all_
        up, down = left | (~(diagonal | right) & all_), right & diagonal
    return best


def allowed(item: str) -> int:
    """The edits that an item may have."""
    return len(item) // CHARS_PER_EDIT if len(item) >= EDITED_CHARS else 0


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on before ``start`` or after ``end``."""
    return not any(0 < cut < len(text) and text[cut - 1].isalnum() and text[cut].isalnum() for cut in (start, end))


class Search:
    """Searches texts for a set of items at once."""

    def __init__(self, items: list[str]):
        self.items = items
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            parts = allowed(item) + 1
            cuts = [len(item) * k // parts for k in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(item[a:b], []).append((number, a))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, (len(piece), owners))
        self.pieces.make_automaton()

    def found(self, text: str | None) -> dict[int, int]:
        """The items within their budget of edits, and the fewest edits seen for each."""
        text, best = plain(text), {}
        tried: dict[int, int] = {}
        for end, (length, owners) in self.pieces.iter(text):
            for number, offset in owners:
                start, item = end + 1 - length - offset, self.items[number]
                edits = allowed(item)
                # Pieces of one unedited stretch all point to the same start.
                if best.get(number) == 0 or tried.get(number) == start:
                    continue
                tried[number] = start
                if len(item) < EDITED_CHARS and not whole_words(text, start, end + 1):
                    continue
                around = text[max(0, start - edits) : start + len(item) + edits]
                edited = 0 if item in around else distance(item, around)
                if edited <= min(edits, best.get(number, edits)):
                    best[number] = edited
        return best


def _passes(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[pa.Array, list[str]]]:
    """The benchmark's items in lots that fit one search, equal ones included."""
    kind = pa.schema([pa.field("id", _arrow(benchmark, item))]).field("id").type
    ids, items, size = [], [], 0
    for row in benchmark.select(item, text).toLocalIterator():
        content = plain(row[1])
        if not content:
            continue
        ids.append(row[0])
        items.append(content)
        size += len(content)
        if size > PASS_CHARS:
            yield pa.array(ids, kind), items
            ids, items, size = [], [], 0
    if items:
        yield pa.array(ids, kind), items


def _arrow(rows: DataFrame, column: str) -> pa.DataType:
    return rows.select(column).limit(0).toArrow().schema.field(0).type


def matches(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """The documents that hold a benchmark item: one row per pair, with the ``edits`` between them.

    Case and white space don't count, and one edit in ``CHARS_PER_EDIT``
    characters is allowed, none in items under ``EDITED_CHARS`` characters.
    These match as whole words only, so an item of one common word matches
    every text that has it.  Null and blank texts and items match nothing.  Repeated documents and items are all reported.
    The documents are read once for each ``PASS_CHARS`` characters of items.
    """
    schema = f"`{id}` {docs.schema[id].dataType.simpleString()}, `{item}` {benchmark.schema[item].dataType.simpleString()}, edits int"
    rows = docs.select(F.col(id), F.col(text).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, items in _passes(benchmark, item, text):

        def searched(batches: Iterator[pa.RecordBatch], ids=ids, items=items) -> Iterator[pa.RecordBatch]:
            search = Search(items)
            for batch in batches:
                hits = [(i, *hit) for i, t in enumerate(batch.column(1)) for hit in search.found(t.as_py()).items()]
                row, number, edits = zip(*hits, strict=True) if hits else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row, pa.int64())),
                        ids.take(pa.array(number, pa.int64())),
                        pa.array(edits, pa.int32()),
                    ],
                    [id, item, "edits"],
                )

        found = found.unionByName(rows.mapInArrow(searched, schema))
    return found


def without_matches(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, by the rules of ``matches``."""
    place = docs.columns.index(text)
    for _, items in _passes(benchmark, item, text):

        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            search = Search(items)
            for batch in batches:
                yield batch.filter(pa.array([not search.found(t.as_py()) for t in batch.column(place)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
