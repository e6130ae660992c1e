"""Checked reads of the source tables.

A source is read with its declared schema.  Columns whose stored type equals
the declared one pass straight through; a stored type that widens without
loss (``int`` to ``bigint``, ``decimal(10,2)`` to ``decimal(12,2)``) is cast;
anything else is rejected before a single row is read.  Extra stored columns
are carried through after the declared ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import join_path
from .schemas import SOURCE_SCHEMAS


class SourceSchemaError(ValueError):
    """A source lacks a declared column or stores it in a lossy type."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _integral_rank(dtype: T.DataType) -> int | None:
    for cls, rank in _INTEGRAL_RANK.items():
        if isinstance(dtype, cls):
            return rank
    return None


def widens_without_loss(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether every value of ``stored`` is exactly representable in ``declared``."""
    if stored == declared:
        return True
    s_rank, d_rank = _integral_rank(stored), _integral_rank(declared)
    if s_rank is not None and d_rank is not None:
        return s_rank <= d_rank
    if isinstance(declared, T.DecimalType):
        if isinstance(stored, T.DecimalType):
            return (stored.scale <= declared.scale and
                    stored.precision - stored.scale <= declared.precision - declared.scale)
        if s_rank is not None:
            digits = {1: 3, 2: 5, 3: 10, 4: 19}[s_rank]
            return digits <= declared.precision - declared.scale
        return False
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, (T.FloatType, T.ByteType, T.ShortType, T.IntegerType))
    return False


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns first, cast losslessly,
    then any extra columns unchanged.  Raises :class:`SourceSchemaError`."""
    stored = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        found = stored.get(field.name)
        if found is None:
            raise SourceSchemaError(f"{table}: declared column {field.name!r} is missing")
        if not widens_without_loss(found.dataType, field.dataType):
            raise SourceSchemaError(
                f"{table}.{field.name}: stored as {found.dataType.simpleString()}, "
                f"which does not fit {field.dataType.simpleString()} without loss")
        col = F.col(f"`{found.name}`")
        if found.dataType != field.dataType:
            col = col.cast(field.dataType)
        columns.append(col.alias(field.name))
    declared = {f.name for f in schema.fields}
    extras = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name.lower() not in declared]
    return df.select(*columns, *extras)


def source_path(source_dir: str, name: str) -> str:
    return join_path(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<source_dir>/<name>.parquet``, checked."""
    df = spark.read.parquet(source_path(source_dir, name))
    return conform(df, SOURCE_SCHEMAS[name], name)


def read_sources(spark: SparkSession, source_dir: str,
                 names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Read several sources; every schema is checked before any is used."""
    names = names or tuple(SOURCE_SCHEMAS)
    return {name: read_source(spark, source_dir, name) for name in names}
