"""Table specifications: columns, defaults, keys, checks and references.

A :class:`Table` is everything the loader needs to conform a DataFrame and
decide whether a batch may be stored.  Checks are Spark SQL boolean
expressions over the converted target columns.  A :class:`Model` is a set of
tables whose foreign keys form no cycle, so they can be loaded parents first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ANY_KEY = "any"  # conflict clause without a target: skip on whichever unique key collides
NOW = object()  # default that takes the batch's load instant


@dataclass(frozen=True)
class Column:
    """A target column.

    ``kind`` is one of serial, identity, int, bigint, varchar, char, decimal,
    timestamp.  Every column is required (NOT NULL); serial and identity
    columns are generated 32-bit keys.
    """

    name: str
    kind: str
    length: int | None = None
    precision: int = 10
    scale: int = 2
    default: object = None

    @property
    def generated(self) -> bool:
        return self.kind in ("serial", "identity")

    @property
    def spark_type(self) -> T.DataType:
        return {
            "serial": T.IntegerType(),
            "identity": T.IntegerType(),
            "int": T.IntegerType(),
            "bigint": T.LongType(),
            "varchar": T.StringType(),
            "char": T.StringType(),
            "timestamp": T.TimestampType(),
        }.get(self.kind) or T.DecimalType(self.precision, self.scale)


@dataclass(frozen=True)
class Check:
    """A named CHECK rule; fails only when the expression is false."""

    name: str
    expr: str


@dataclass(frozen=True)
class ForeignKey:
    """A mandatory reference from ``column`` to the parent's primary key."""

    column: str
    parent: str


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    on_conflict: tuple[str, ...] | str | None = None

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name!r}")

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def generated_key(self) -> Column | None:
        gen = [c for c in self.columns if c.generated]
        return gen[0] if gen else None

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def ordered(self, cols) -> tuple[str, ...]:
        """Key columns in table order, as rule names spell them."""
        return tuple(n for n in self.names if n in set(cols))

    @property
    def keys(self) -> tuple[tuple[str, ...], ...]:
        """Primary key, then alternate unique keys."""
        return (self.primary_key,) + tuple(self.unique)

    def conflict_keys(self, fresh: bool = True) -> tuple[tuple[str, ...], ...]:
        """Keys whose collision skips a row.

        That is the named target, or, for an untargeted clause, every key that
        can collide.  A generated key cannot while it is ``fresh``: drawn for
        every row, into a table that holds no other keys.
        """
        if self.on_conflict is None:
            return ()
        if self.on_conflict == ANY_KEY:
            return tuple(self.ordered(k) for k in self.keys if not (fresh and self._is_generated(k)))
        target = self.ordered(self.on_conflict)
        if target not in {self.ordered(k) for k in self.keys} or len(target) != len(self.on_conflict):
            raise ValueError(f"{self.name}: conflict target {self.on_conflict} is not a declared key")
        return (target,)

    def conflict_target(self, fresh: bool = True) -> tuple[str, ...] | None:
        """The one key whose collision skips a row, or None when nothing is skipped."""
        keys = self.conflict_keys(fresh)
        if len(keys) > 1:
            raise ValueError(f"{self.name}: an untargeted conflict clause needs a single unique key; name a target")
        return keys[0] if keys else None

    def checked_keys(self, fresh: bool = True) -> tuple[tuple[str, ...], ...]:
        """Keys tested for repeats on unskipped rows: all that neither skip rows nor are ``fresh``."""
        skipping = self.conflict_keys(fresh)
        keys = [self.ordered(k) for k in self.keys if not (fresh and self._is_generated(k))]
        return tuple(k for k in keys if k not in skipping)

    def _is_generated(self, key) -> bool:
        gen = self.generated_key
        return gen is not None and tuple(key) == (gen.name,)


@dataclass(frozen=True)
class Model:
    """Related tables; ``order()`` sorts them parents first."""

    tables: tuple[Table, ...]
    name: str = "model"
    _by_name: dict = field(default_factory=dict, compare=False, repr=False)

    def __post_init__(self):
        self._by_name.update({t.name: t for t in self.tables})

    def __getitem__(self, name: str) -> Table:
        return self._by_name[name]

    def __contains__(self, name: str) -> bool:
        return name in self._by_name

    def order(self, names=None) -> list[str]:
        """Topological order over foreign keys, ties kept in declaration order."""
        wanted = [t.name for t in self.tables if names is None or t.name in set(names)]
        done: list[str] = []
        pending = list(wanted)
        while pending:
            progressed = False
            for n in list(pending):
                parents = {fk.parent for fk in self[n].foreign_keys if fk.parent in wanted}
                if parents <= set(done):
                    done.append(n)
                    pending.remove(n)
                    progressed = True
                    break
            if not progressed:
                raise ValueError(f"foreign keys form a cycle among {pending}")
        return done
