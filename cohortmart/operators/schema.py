"""Declared table schemas and the changes made to them.

Parquet has no keys, defaults or length limits, so a ``TableSpec`` records
them and the writers enforce them before any data is stored. A table that
already exists is never overwritten in place: every change writes a new
folder, so a failed check leaves the old data readable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmart.operators.integrity import (
    IntegrityError,
    check_foreign_key,
    check_primary_key,
    check_unique,
    require_all_empty,
    require_empty,
)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str  # a Spark SQL type name, e.g. "bigint", "decimal(3,1)"
    max_length: int | None = None
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    name: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, T._parse_datatype_string(c.dtype), True) for c in self.columns]
        )


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """An empty DataFrame with the declared columns and types."""
    return spark.createDataFrame([], spec.struct())


def create_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Write an empty typed table; fails if ``path`` already exists."""
    empty_table(spark, spec).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def fill_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add declared columns that ``df`` lacks, with their default (else NULL).

    A column that is present keeps its values, NULLs included.
    """
    missing = {
        c.name: F.lit(c.default).cast(c.dtype) for c in spec.columns if c.name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def conform_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the declared types, in declared order; fail on values that do not fit.

    Decimal overflow and too-long text raise at run time. Trailing spaces do
    not count towards a text limit and are cut when the value fits without
    them.
    """
    out = []
    for c in spec.columns:
        col = F.col(c.name)
        if c.max_length is not None:
            trimmed = F.rtrim(col)
            col = F.when(
                col.isNull() | (F.length(col) <= c.max_length), col
            ).when(
                F.length(trimmed) <= c.max_length, trimmed
            ).otherwise(
                F.raise_error(F.concat(F.lit(f"{spec.name}.{c.name} longer than {c.max_length}: "), col))
            )
        out.append(col.cast(c.dtype).alias(c.name))
    return fill_defaults(df, spec).select(*out)


def add_column(df: DataFrame, spec: TableSpec, column: ColumnSpec) -> tuple[DataFrame, TableSpec]:
    """Add a typed last column, NULL in existing rows; fails if the name exists."""
    if column.name in df.columns or column.name in spec.column_names:
        raise IntegrityError(f"{spec.name} already has a column {column.name}")
    new_spec = replace(spec, columns=spec.columns + (column,))
    return df.withColumn(column.name, F.lit(None).cast(column.dtype)), new_spec


def drop_column(df: DataFrame, spec: TableSpec, name: str) -> tuple[DataFrame, TableSpec]:
    """Remove a column and every key or reference that uses it; fails if it is absent."""
    if name not in df.columns:
        raise IntegrityError(f"{spec.name} has no column {name}")
    new_spec = replace(
        spec,
        columns=tuple(c for c in spec.columns if c.name != name),
        unique=tuple(u for u in spec.unique if name not in u),
        foreign_keys=tuple(fk for fk in spec.foreign_keys if name not in fk.columns),
    )
    return df.drop(name), new_spec


def add_foreign_key(
    df: DataFrame, spec: TableSpec, fk: ForeignKey, parent: DataFrame
) -> TableSpec:
    """Declare ``fk`` once every existing row satisfies it."""
    require_empty(
        check_foreign_key(df, parent, dict(zip(fk.columns, fk.parent_columns))),
        f"{spec.name}: {fk.name} is violated",
    )
    return replace(spec, foreign_keys=spec.foreign_keys + (fk,))


def validate(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None) -> None:
    """Enforce the declared keys and references of ``spec`` on ``df`` (one Spark job)."""
    checks = []
    if spec.primary_key:
        checks.append((check_primary_key(df, spec.primary_key), f"{spec.name}: primary key"))
    for cols in spec.unique:
        checks.append((check_unique(df, cols), f"{spec.name}: unique {cols}"))
    for fk in spec.foreign_keys:
        if parents and fk.parent in parents:
            checks.append((
                check_foreign_key(df, parents[fk.parent], dict(zip(fk.columns, fk.parent_columns))),
                f"{spec.name}: {fk.name}",
            ))
    require_all_empty(checks)


def write_table(
    df: DataFrame,
    spec: TableSpec,
    path: str,
    parents: Mapping[str, DataFrame] | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Check ``df`` against ``spec`` and write it; returns the stored table.

    Checks run before anything is written, so a failed check leaves no table.
    """
    conformed = conform_schema(df, spec)
    validate(conformed, spec, parents)
    conformed.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, spec: TableSpec, path: str, parents=None) -> DataFrame:
    """Append rows to an existing table, or leave it as it is if a check fails.

    The new rows are checked among themselves, against ``parents`` and
    against the keys of stored rows. Stored rows are not checked again.
    """
    existing = df.sparkSession.read.parquet(path)
    new = conform_schema(df, spec)
    validate(new, spec, parents)
    require_all_empty([
        (new.join(existing.select(*key), list(key), "left_semi"), f"{spec.name}: {key} is stored already")
        for key in (spec.primary_key, *spec.unique) if key
    ])
    new.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)
