"""Table changes expressed as new DataFrames.

Stored tables are never changed in place: a delete is a filter, an update is
a projection, an insert is a union.  SQL's three-valued logic is kept: a
delete removes only rows where its predicate is true, so rows where it is
NULL stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows of ``df`` for which ``predicate`` is not true (false or NULL)."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def update_where(df: DataFrame, column: str,
                 assignments: Sequence[tuple[Column, Column | object]]) -> DataFrame:
    """Apply ``SET column = value WHERE predicate`` statements in order.

    In a series the last matching statement wins, so the chain is built from
    the last assignment to the first; unmatched rows keep their value.
    """
    if not assignments:
        return df
    expr = None
    for predicate, value in reversed(list(assignments)):
        value = value if isinstance(value, Column) else F.lit(value)
        cond = F.coalesce(predicate, F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    dtype = df.schema[column].dataType
    return df.withColumn(column, expr.otherwise(F.col(column)).cast(dtype))


def add_column(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """Add an all-NULL column of the given type."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    return df.withColumnRenamed(old, new)


def append_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Append ``other`` matching columns by position, cast to ``df``'s types."""
    if len(other.columns) != len(df.columns):
        raise ValueError("appended rows must have as many columns as the table")
    aligned = other.select(*[F.col(f"`{o}`").cast(f.dataType).alias(f.name)
                             for o, f in zip(other.columns, df.schema.fields)])
    return df.union(aligned)


def literal_table(spark: SparkSession, rows: Sequence[tuple],
                  schema: T.StructType | str) -> DataFrame:
    """A typed table of constant rows, such as a code table.

    The rows are an inline expression over a one-row range rather than a
    scan of driver data, so the planner knows the table is tiny and
    broadcasts it into joins instead of shuffling the other side."""
    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in struct.fields])
    values = F.array(*[F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                                  for v, f in zip(row, struct.fields)]) for row in rows])
    return spark.range(1).select(F.inline(values))
