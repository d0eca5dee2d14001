"""A dataset of related Parquet tables, loaded in all-or-nothing batches.

Layout below the dataset's location::

    gen=<stamp>/                   one generation per reset
        <table>/_load=<seq>/       the rows one accepted batch appended
        _violations/_load=<seq>/   the violations of the batch numbered seq
        _journal/<seq>.json        one entry per finished batch: counts, keys drawn
        _outcomes/, _quarantine/   per-line outcomes of quarantining loads
        _waiting/<table>/          lines of streams whose parents have not arrived yet

A batch first claims a number that no batch had before, finished or not.  Its
rows land in folders of that number, and its journal entry is written last.
Only folders with a journal entry are read, so what a stopped batch left
behind is never seen, and the same batch can simply be inserted again.  The
journal is also the key counter: the next key of a table is one past the keys
earlier accepted batches drew.

Reset starts a new generation and never deletes files: old generations stay
where they are until their owner removes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlock.operators.conflicts import flag_skipped, flag_skipped_any
from airlock.operators.conform import RULES, conform
from airlock.operators.keys import with_key
from airlock.operators.positions import written
from airlock.operators.validate import batch_violations, key_violations, orphan_violations
from airlock.spec import Model, Table

#: Column that keeps the line a stored row came from.
LINE = "_line_no"
#: Run name of journal entries that only draw keys.
KEYS_ONLY = "keys"
VIOLATION_SCHEMA = "table_name string, line_no bigint, rule string"
REPORT_SCHEMA = "table_name string, offered bigint, skipped bigint, stored bigint, refused boolean"


class BatchRefused(Exception):
    """A batch broke at least one rule and stored nothing."""

    def __init__(self, result: "LoadResult"):
        super().__init__(f"{result.table_name}: batch refused")
        self.result = result


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    offered: int
    skipped: int
    stored: int
    refused: bool
    seq: int
    violations: DataFrame | None = None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """A folder written by a finished Spark job (its _SUCCESS marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def _read_text(spark: SparkSession, jpath) -> str:
    jvm = spark.sparkContext._jvm
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file by name; it appears only once complete (write, then rename)."""
    fs, final = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not move {tmp} into place as {path}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class Dataset:
    """Typed target tables of one model, stored under ``location``."""

    def __init__(self, spark: SparkSession, model: Model, location: str, name: str | None = None, generation: str | None = None):
        self.spark = spark
        self.model = model
        self.location = location.rstrip("/")
        # Datasets of one model can share a session, so the catalog name depends on the place.
        self.name = f"{name or model.name}_{hashlib.sha256(self.location.encode()).hexdigest()[:10]}"
        gens = [g for g in list_dirs(spark, self.location) if g.startswith("gen=")]
        self.generation = generation or (gens[-1] if gens else None)
        if self.generation is None:
            self.generation = self._new_generation()
        self.root = f"{self.location}/{self.generation}"
        self._journal: list[dict] | None = None

    # ------------------------------------------------------------------ S1, S2
    @classmethod
    def reset(cls, spark: SparkSession, model: Model, location: str, name: str | None = None) -> "Dataset":
        """Full refresh: a new, empty generation becomes the load target.

        The catalog entries of the previous generation are dropped (they are
        external, so no file is removed) and the tables are created empty.
        """
        ds = cls(spark, model, location, name, generation=cls._stamp())
        for t in model.tables:
            spark.sql(f"DROP TABLE IF EXISTS `{ds.name}`.`{t.name}`")
        for t in model.tables:
            ds.ensure_table(t)
        return ds

    @staticmethod
    def _stamp() -> str:
        return "gen=" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def _new_generation(self) -> str:
        return self._stamp()

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def ensure_table(self, table: Table) -> None:
        """Create the typed, empty table unless it exists; existing rows stay."""
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION '{self.location}/_catalog'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{self.name}`.`{table.name}` ({cols}, `_load` bigint) "
            f"USING parquet PARTITIONED BY (`_load`) LOCATION '{self.table_path(table.name)}'"
        )

    # ---------------------------------------------------------------- reading
    def _claim(self) -> int:
        """Take the next batch number; a number claimed by a batch that stopped is not used again."""
        fs, p = _fs(self.spark, f"{self.root}/_journal")
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        seq = 1 + max((int(n.split(".")[0]) for n in names if n.split(".")[0].isdigit()), default=-1)
        _write_text(self.spark, f"{self.root}/_journal/{seq:08d}.claim", "")
        return seq

    def _finished(self, table: str | None = None) -> list[int]:
        """Numbers of the finished batches, of one table or all."""
        return [j["seq"] for j in self.journal() if table in (None, j["table_name"])]

    @staticmethod
    def _loaded(journal: list[dict]) -> set[str]:
        """Tables that a batch was inserted into; keys drawn by themselves don't count."""
        return {j["table_name"] for j in journal if j["run"] != KEYS_ONLY}

    def read(self, table: str, lines: bool = False) -> DataFrame:
        """Stored rows of ``table`` (target columns), of finished batches.

        With ``lines``, the column ``LINE`` names the input line of each row.
        """
        fields = [*self.model[table].schema.fields, T.StructField(LINE, T.LongType())]
        df = self._parts(self.table_path(table), fields, self._finished(table))
        return df if lines else df.drop(LINE)

    def _parts(self, path: str, fields: list[T.StructField], batches: list[int]) -> DataFrame:
        """What the given batches wrote to a folder."""
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], T.StructType(fields))
        schema = T.StructType([*fields, T.StructField("_load", T.LongType())])
        df = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        return df.where(F.col("_load").isin(batches)).drop("_load")

    def keys(self, table: str) -> DataFrame:
        """Primary key values of the stored rows (single-column keys)."""
        spec = self.model[table]
        return self.read(table).select(F.col(spec.primary_key[0]).cast("bigint").alias("key"))

    def journal(self) -> list[dict]:
        """Finished batches in order.  Each entry is one small JSON file, read on the driver."""
        if self._journal is None:
            fs, p = _fs(self.spark, f"{self.root}/_journal")
            entries = []
            if fs.exists(p):
                for st in fs.listStatus(p):
                    name = st.getPath().getName()
                    if name.endswith(".json"):
                        entries.append(json.loads(_read_text(self.spark, st.getPath())))
            self._journal = sorted(entries, key=lambda r: r["seq"])
        return list(self._journal)

    def next_key(self, table: str, journal: list[dict] | None = None) -> int:
        """The table's key counter: one past the last key drawn."""
        entries = [j for j in (journal if journal is not None else self.journal()) if j["table_name"] == table]
        return max([1] + [int(j["key_next"]) for j in entries])

    def violations(self, seq: int) -> DataFrame:
        return self.spark.read.schema(VIOLATION_SCHEMA).parquet(f"{self.root}/_violations/_load={seq}")

    # -------------------------------------------------------------------- S4
    def insert(
        self,
        table: str,
        feed: DataFrame,
        order: str = "line_no",
        now: dt.datetime | None = None,
        parents: dict[str, DataFrame] | None = None,
        unique_order: bool = False,
        run: str = "",
        raise_on_refusal: bool = False,
    ) -> LoadResult:
        """Validate one batch and append it only if it breaks no rule.

        Steps, in the order a database applies them: align and convert; fill
        defaults and draw a key for every row; test nulls and checks; skip
        rows whose conflict key an earlier row or a stored row holds; test the
        other unique keys and the foreign keys on the rows that remain.  Any
        violation refuses the batch: nothing is appended and no key is drawn.

        ``parents`` maps foreign-key columns to parent key DataFrames; by
        default each reference is tested against the parent's stored keys,
        and references to tables of the model that were never loaded into
        this dataset are not tested.
        """
        spec = self.model[table]
        journal = self.journal()
        seq = self._claim()
        self.ensure_table(spec)
        conformed = conform(feed, spec, order, now)
        gen = spec.generated_key
        start = self.next_key(table, journal)
        if gen is not None:
            numbered = with_key(conformed, gen.name, order, start, gen.kind == "identity", unique_order)
            batch, drawn, rank = numbered.df, numbered.rows, gen.name
            if drawn == 0:
                rank = order
        else:
            batch, drawn, rank = conformed, 0, order
        stored = self.read(table)
        supplied = gen is not None and drawn == 0
        fresh = not supplied and not any(j.get("supplied") for j in journal if j["table_name"] == table)
        skipping = spec.conflict_keys(fresh)
        flagged = self._flagged(batch, skipping, rank, self.read(table, lines=True))
        if parents is None:
            parents = self._parents(spec, journal)
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not skipping and drawn > 0:
                # Every row drew a key and nothing can be skipped: the counts are known.
                offered, skipped = drawn, 0
            else:
                offered, skipped = self._counts(flagged)
            violations = batch_violations(flagged, spec, rank, stored, parents, report=order, fresh_keys=fresh).select(
                F.lit(table).alias("table_name"), F.col(order).cast("bigint").alias("line_no"), "rule"
            )
            (violations if unique_order else violations.distinct()).write.parquet(f"{self.root}/_violations/_load={seq}")
            refused = not self.violations(seq).isEmpty()
            dpath = f"{self.table_path(table)}/_load={seq}"
            if not refused:
                flagged.where(~F.col("_skipped")).select(
                    *spec.names, F.col(order).cast("bigint").alias(LINE)
                ).write.parquet(dpath)
        finally:
            flagged.unpersist()
        result = LoadResult(
            table, offered, skipped, 0 if refused else offered - skipped, refused, seq, self.violations(seq)
        )
        self._record(result, run, start + (0 if refused else drawn), supplied and not refused)
        if not refused:
            self._publish(table, seq)
        if refused and raise_on_refusal:
            raise BatchRefused(result)
        return result

    @staticmethod
    def _flagged(batch: DataFrame, keys, rank: str, held: DataFrame) -> DataFrame:
        """Flag the rows that lose one of ``keys`` to an earlier row or one of ``held``."""
        if len(keys) < 2:
            key = keys[0] if keys else None
            return flag_skipped(batch, key, rank, held if key else None).withColumn("_blocked_by", F.lit(None).cast("bigint"))
        return flag_skipped_any(batch, keys, rank, held.withColumn(rank, F.col(LINE)))

    def _parents(self, spec: Table, journal: list[dict]) -> dict[str, DataFrame]:
        loaded = self._loaded(journal)
        return {fk.column: self.keys(fk.parent) for fk in spec.foreign_keys if fk.parent in loaded}

    @staticmethod
    def _counts(flagged: DataFrame) -> tuple[int, int]:
        r = flagged.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_skipped"), 1)).alias("s")).first()
        return int(r["n"]), int(r["s"])

    def _publish(self, table: str, seq: int) -> None:
        """Show a finished batch's rows in the catalog table."""
        self.spark.sql(
            f"ALTER TABLE `{self.name}`.`{table}` ADD IF NOT EXISTS PARTITION (`_load`={seq}) "
            f"LOCATION '{self.table_path(table)}/_load={seq}'"
        )

    def _record(self, r: LoadResult, run: str, key_next: int, supplied: bool = False, **more) -> None:
        """Append the batch's journal entry: written beside its name, then renamed into place."""
        entry = {"seq": r.seq, "run": run, "table_name": r.table_name, "offered": r.offered, "skipped": r.skipped,
                 "stored": r.stored, "refused": r.refused, "key_next": key_next, "supplied": supplied, **more}
        _write_text(self.spark, f"{self.root}/_journal/{r.seq:08d}.json", json.dumps(entry))
        self._journal = None

    # ------------------------------------------------------------ G3, G4
    def draw_keys(
        self, table: str, df: DataFrame, order: str = "line_no", start: int | None = None, unique_order: bool = False
    ) -> DataFrame:
        """Number ``df`` with the table's generated key and advance its counter.

        Keys are ``start`` (default: the counter) plus the row's position in
        ``order``.  The counter then stands one past the last key drawn.  A
        supplied identity key fails before anything is drawn.
        """
        gen = self.model[table].generated_key
        if gen is None:
            raise ValueError(f"{table} has no generated key")
        journal = self.journal()
        begin = self.next_key(table, journal) if start is None else start
        numbered = with_key(df, gen.name, order, begin, gen.kind == "identity", unique_order)
        self._record(LoadResult(table, numbered.rows, 0, 0, False, self._claim()), KEYS_ONLY, begin + numbered.rows)
        return numbered.df

    # ------------------------------------------------------------ quarantine
    def insert_valid(
        self,
        table: str,
        feed: DataFrame,
        order: str = "line_no",
        now: dt.datetime | None = None,
        parents: dict[str, DataFrame] | None = None,
        repeated_lines: bool = False,
        run: str = "",
        arriving: frozenset[str] | set[str] = frozenset(),
    ) -> LoadResult:
        """Store each valid row of a batch and quarantine the others.

        Per row: (1) a row breaking a conversion, not-null or check rule is
        quarantined with all of them; (2) among the other rows, one whose
        conflict key an earlier such row (or a stored row) holds is skipped;
        (3) an unskipped row repeating another unique key of an earlier
        unskipped row or a stored row, or referencing no stored parent key,
        is quarantined with every such reason.  The rest is appended, keyed by
        the key it supplies or else by line number, which is how rows of other
        feeds refer to it.  Identical copies of a line (``repeated_lines``)
        count once.  Outcomes go to ``_outcomes``, quarantined rows with their
        reasons and raw content to ``_quarantine``.

        Tables in ``arriving`` are streams that come in line order and have not
        ended.  Of a table among them, lines seen before are left out.  A row
        whose parent may still come from one of them waits, and each later call
        for its table, with an empty batch too, tries it again.
        """
        spec = self.model[table]
        journal = self.journal()
        seq = self._claim()
        self.ensure_table(spec)
        seen = self._seen(journal, table)
        lines = feed.dropDuplicates([order]) if repeated_lines else feed
        if table in arriving:
            lines = lines.where(F.col(order) > seen)
        first, last = lines.agg(F.min(order), F.max(order)).first()
        gen = spec.generated_key
        supplied = gen is not None and gen.name in lines.columns
        counter = self.next_key(table, journal)
        fresh = gen is None or (
            not supplied and not any(j.get("supplied") for j in journal if j["table_name"] == table)
            and (first is None or first >= counter)
        )
        batch = conform(lines, spec, order, now)
        if gen is not None and not supplied:
            batch = batch.withColumn(gen.name, F.col(order).cast(spec.schema[gen.name].dataType))

        state, stored = self.key_state(table), self.read(table, lines=True)
        names = [*dict.fromkeys(c for key in spec.keys for c in key), LINE]
        held = stored.select(*names).unionByName(state.select(*names, "_skipped"), allowMissingColumns=True)
        skipping = spec.conflict_keys(fresh)
        # Skipped rows hold a named target all the same, but none of several keys.
        holders = held if len(skipping) < 2 else held.where(~F.coalesce("_skipped", F.lit(False)))
        # Rows that broke a rule take no part: they lose their keys, and null keys never collide.
        taking = {c: F.when(F.size(RULES) == 0, F.col(c)) for key in skipping for c in key}
        every = written(self._flagged(batch.withColumns(taking), skipping, order, holders), "judged")

        valid = every.where(F.size(RULES) == 0)
        rows = valid.where(~F.col("_skipped")).drop("_skipped", "_blocked_by")
        kept = held.where(~F.coalesce("_skipped", F.lit(False)))
        repeats = [key_violations(rows, key, order, kept).select(order, "rule") for key in spec.checked_keys(fresh)]
        rows = self._with_reasons(rows, repeats, order).withColumn("_line", F.lit(None).cast("string"))
        waiting = self._waiting(table, order, rows.schema, journal)
        if waiting is not None:
            rows = rows.unionByName(waiting)
        rows, waits = self._with_orphans(rows, spec, order, parents, journal, arriving)

        nothing = F.array().cast("array<string>")
        done = every.where((F.size(RULES) > 0) | F.col("_skipped")).withColumns({
            "outcome": F.when(F.col("_skipped"), "skipped").otherwise("quarantined"),
            "reasons": F.array_sort(RULES), "_line": F.lit(None).cast("string"),
        })
        if waits:
            self._with_content(rows.where("_waits").drop("_waits"), lines, order).write.parquet(self._waiting_path(table, seq))
            rows = rows.where("not _waits")
        settled = rows.withColumns({
            "outcome": F.when(F.size(RULES) > 0, "quarantined").otherwise("stored"),
            "reasons": F.coalesce(F.array_sort(RULES), nothing),
        })
        judged = written(done.unionByName(settled.drop("_waits"), allowMissingColumns=True), "judged")
        line = F.col(order).cast("bigint").alias("line_no")
        named = F.lit(table).alias("table_name")
        judged.select(named, line, "outcome", "reasons", F.col("_blocked_by").alias("blocked_by")).write.parquet(
            f"{self.root}/_outcomes/_load={seq}"
        )
        if len(spec.keys) > 1 or gen is None or supplied:
            # Line numbers are keys of stored rows only: a quarantined line can be mended and sent again.
            keys = [F.lit(None).cast("int").alias(c) if gen is not None and c == gen.name and not supplied else F.col(c)
                    for c in names[:-1]]
            valid.select(*keys, "_skipped", F.col(order).cast("bigint").alias(LINE)).write.parquet(
                f"{self.root}/_keystate/{table}/_load={seq}"
            )
        self._with_content(judged.where("outcome = 'quarantined'"), lines, order).select(
            named, line, "reasons", "_line"
        ).write.parquet(f"{self.root}/_quarantine/_load={seq}")
        judged.where("outcome = 'stored'").select(*spec.names, F.col(order).cast("bigint").alias(LINE)).write.parquet(
            f"{self.table_path(table)}/_load={seq}"
        )
        n = {r["outcome"]: int(r["count"]) for r in self.outcomes(seq).groupBy("outcome").count().collect()}
        result = LoadResult(table, sum(n.values()), n.get("skipped", 0), n.get("stored", 0), False, seq)
        drawn = counter if gen is None or supplied or last is None else max(counter, int(last) + 1)
        self._record(result, run, drawn, supplied, seen=max(seen, int(last or 0)), waits=bool(waits))
        self._publish(table, seq)
        return result

    @staticmethod
    def _with_content(rows: DataFrame, lines: DataFrame, order: str) -> DataFrame:
        """Fill ``_line`` with the raw content, as JSON, where a row has none yet.

        Only the lines asked for are turned into text, and moved if the rows are many.
        """
        asked = lines.join(rows.where("_line is null").select(order), order, "left_semi")
        raw = asked.select(order, F.to_json(F.struct(*[c for c in lines.columns if c != order])).alias("_raw"))
        return rows.join(raw, order, "left").withColumn("_line", F.coalesce("_line", "_raw")).drop("_raw")

    @staticmethod
    def _with_reasons(rows: DataFrame, violations: list[DataFrame], order: str) -> DataFrame:
        """Add the rules of ``violations`` to the rows' own."""
        if not violations:
            return rows
        found = violations[0]
        for more in violations[1:]:
            found = found.unionByName(more)
        found = found.groupBy(order).agg(F.collect_set("rule").alias("_found"))
        return rows.join(found, order, "left").withColumn(
            RULES, F.coalesce(F.concat(RULES, "_found"), F.col(RULES))
        ).drop("_found")

    def _with_orphans(self, rows, spec, order, parents, journal, arriving) -> tuple[DataFrame, bool]:
        """Add broken references to the rows' rules, and ``_waits`` where a parent may still come."""
        given = parents is not None
        parents = parents if given else self._parents(spec, journal)
        if not given:
            # A stream that has not begun has no keys yet, but its table counts as loaded.
            parents |= {fk.column: self.keys(fk.parent) for fk in spec.foreign_keys if fk.parent in arriving}
        orphans, early = [], []
        for fk in spec.foreign_keys:
            if fk.column not in parents:
                continue
            found = orphan_violations(rows, fk.column, parents[fk.column], order, eager=True)
            orphans.append(found.drop("value"))
            if fk.parent in arriving and not given:
                early.append(found.where(F.col("value") > self._seen(journal, fk.parent)).select(order))
                waiting = self._waiting(fk.parent, order, None, journal)
                if waiting is not None:
                    early.append(found.join(waiting.select(F.col(order).alias("value")), "value").select(order))
        if not early:
            return self._with_reasons(rows, orphans, order), False
        lines = early[0]
        for more in early[1:]:
            lines = lines.unionByName(more)
        flagged = rows.join(lines.distinct().withColumn("_early", F.lit(True)), order, "left")
        flagged = written(flagged.withColumn("_waits", F.coalesce("_early", F.lit(False))).drop("_early"), "references")
        settled = self._with_reasons(flagged.where("not _waits"), orphans, order)
        return settled.unionByName(flagged.where("_waits")), True

    @staticmethod
    def _seen(journal: list[dict], table: str) -> int:
        """The last line of a table that any batch had."""
        return max((j.get("seen", 0) for j in journal if j["table_name"] == table), default=0)

    def _waiting_path(self, table: str, seq: int) -> str:
        return f"{self.root}/_waiting/{table}/_load={seq}"

    def _waiting(self, table: str, order: str, schema: T.StructType | None, journal: list[dict]) -> DataFrame | None:
        """Lines of a table that wait for a parent, as its last batch left them; without a schema, only their numbers."""
        last = [j for j in journal if j["table_name"] == table][-1:]
        if not last or not last[0].get("waits"):
            return None
        schema = schema or T.StructType([T.StructField(order, T.LongType())])
        return self.spark.read.schema(schema).parquet(self._waiting_path(table, last[0]["seq"]))

    def key_state(self, table: str) -> DataFrame:
        """Key values of the valid lines earlier quarantining batches judged, with their skip flag.

        A later batch skips a line whose conflict key any earlier valid line
        held, and tests its other unique keys against earlier unskipped valid
        lines, whether those were stored or quarantined.
        """
        spec = self.model[table]
        cols = dict.fromkeys(c for key in spec.keys for c in key)
        fields = [*[spec.schema[c] for c in cols], T.StructField("_skipped", T.BooleanType()), T.StructField(LINE, T.LongType())]
        return self._parts(f"{self.root}/_keystate/{table}", fields, self._finished(table))

    def outcomes(self, seq: int | None = None, blocked: bool = False) -> DataFrame:
        """Per-line outcomes of quarantining loads (one batch, or all).

        With ``blocked``, ``blocked_by`` names the kept line that a line lost to,
        where rows are skipped on any of several keys.
        """
        fields = T._parse_datatype_string(
            "table_name string, line_no bigint, outcome string, reasons array<string>, blocked_by bigint"
        ).fields
        df = self._parts(f"{self.root}/_outcomes", fields, self._finished() if seq is None else [seq])
        return df if blocked else df.drop("blocked_by")

    def quarantine(self) -> DataFrame:
        """Quarantined lines with their reasons and, as JSON, their raw content."""
        fields = T._parse_datatype_string("table_name string, line_no bigint, reasons array<string>, _line string").fields
        return self._parts(f"{self.root}/_quarantine", fields, self._finished())

    def load_valid(
        self,
        feeds: dict[str, DataFrame],
        order: str = "line_no",
        run: str | None = None,
        repeated_lines: frozenset[str] | set[str] = frozenset(),
        now: dt.datetime | None = None,
    ) -> str:
        """Quarantining load of several feeds, parents first; resumable by ``run``."""
        run = run or uuid.uuid4().hex
        done = {j["table_name"] for j in self.journal() if j["run"] == run}
        for name in self.model.order(feeds):
            if name not in done:
                self.insert_valid(name, feeds[name], order, now, repeated_lines=name in repeated_lines, run=run)
        return run

    # -------------------------------------------------------------------- L1
    def load(
        self,
        feeds: dict[str, DataFrame],
        order: str = "line_no",
        run: str | None = None,
        unique_order: frozenset[str] | set[str] = frozenset(),
        now: dt.datetime | None = None,
    ) -> tuple[str, DataFrame]:
        """Load several feeds, parents first, each as one all-or-nothing batch.

        Tables finished under the same ``run`` are not loaded again, so
        calling this again with the run of a load that stopped finishes it.
        Returns the run id and the report: one row per table with offered,
        skipped, stored and refused.
        """
        run = run or uuid.uuid4().hex
        done = {j["table_name"]: j for j in self.journal() if j["run"] == run}
        for name in self.model.order(feeds):
            if name in done:
                continue
            self.insert(name, feeds[name], order, now=now, run=run, unique_order=name in unique_order)
        return run, self.report(run)

    def report(self, run: str) -> DataFrame:
        rows = [
            (j["table_name"], j["offered"], j["skipped"], j["stored"], j["refused"])
            for j in self.journal()
            if j["run"] == run
        ]
        return self.spark.createDataFrame(rows, REPORT_SCHEMA)
