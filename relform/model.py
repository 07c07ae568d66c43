"""Declarative relational model: typed columns, keys and references.

A model lists its target tables in load order (parents before children).
Everything that depends on the target layout -- DDL, Spark schemas, the
constraint checks, type narrowing and load order -- is derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Inclusive value ranges of the integer column types a target may declare.
INTEGER_RANGES = {
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}

_SPARK_TYPES = {
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


@dataclass(frozen=True)
class Column:
    """One target column; ``max_length`` makes a text column VARCHAR(n)."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES["string" if self.max_length else self.type]

    @property
    def ddl_type(self) -> str:
        if self.max_length:
            return f"VARCHAR({self.max_length})"
        return self.type.upper()

    @property
    def int_range(self) -> tuple[int, int] | None:
        return INTEGER_RANGES.get(self.type)


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child refers to ``parent.parent_column``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: str
    natural_key: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type, True) for c in self.columns]
        )

    def ddl(self, qualified_name: str) -> str:
        cols = ", ".join(
            f"{c.name} {c.ddl_type}" + ("" if c.nullable else " NOT NULL")
            for c in self.columns
        )
        return f"CREATE TABLE IF NOT EXISTS {qualified_name} ({cols}) USING parquet"


@dataclass(frozen=True)
class Model:
    """Target tables in load order: every table follows the tables it refers to."""

    tables: tuple[Table, ...]
    names: dict[str, Table] = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "names", {t.name: t for t in self.tables})
        seen: set[str] = set()
        for t in self.tables:
            for ref in t.references:
                if ref.parent not in seen:
                    raise ValueError(f"{t.name} is listed before its parent {ref.parent}")
            seen.add(t.name)

    def table(self, name: str) -> Table:
        return self.names[name]

    @property
    def load_order(self) -> list[str]:
        return [t.name for t in self.tables]

    @property
    def empty_order(self) -> list[str]:
        """Children before parents, the order to empty tables in."""
        return list(reversed(self.load_order))
