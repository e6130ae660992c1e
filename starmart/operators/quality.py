"""Data-quality checks.  Each returns the offending rows or groups and never
changes its input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outside_domain(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is known and not one of ``allowed`` (exact match)."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(allowed)))


def missing(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL; empty strings are values."""
    return df.where(F.col(column).isNull())


def negative(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is below zero."""
    return df.where(F.col(column) < 0)


def equal_to(df: DataFrame, column: str, value) -> DataFrame:
    """Rows where ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def orphans(child: DataFrame, foreign_key: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key is not among the parent keys.  A NULL child key
    refers to nothing and is not an orphan, unless the parent has no rows at
    all: then every child row is one."""
    keys = parent.select(F.col(key).alias("__key"))
    no_parent = keys.agg(F.count(F.lit(1)) == 0).scalar()
    return (child.join(keys, F.col(foreign_key) == F.col("__key"), "left_anti")
            .where(F.col(foreign_key).isNotNull() | no_parent))


def repeated_groups(df: DataFrame, keys: Sequence[str], counted: str,
                    count_name: str, minimum: int = 2) -> DataFrame:
    """Groups of ``keys`` holding at least ``minimum`` non-NULL ``counted``
    values; NULL is a group value."""
    grouped = df.groupBy(*keys).agg(F.count(counted).alias(count_name))
    return grouped.where(F.col(count_name) >= minimum)


def missing_per_column(df: DataFrame, columns: Sequence[str],
                       label: str = "missing_column") -> DataFrame:
    """One row per row and NULL column among ``columns``, labelled with the
    column name, followed by all columns of ``df``."""
    parts = [missing(df, c).select(F.lit(c).alias(label), *df.columns) for c in columns]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
