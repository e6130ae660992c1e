"""Join forms that Spark does not plan well on its own.

* ``not_in``: SQL ``NOT IN (subquery)`` with its NULL rules, planned as an
  ordinary anti join plus a scalar subquery over the parent, so a large parent
  is shuffled instead of broadcast.
* ``join_either_endpoint``: ``d.id = f.a OR d.id = f.b`` rewritten as an
  equi-join on the distinct endpoints, instead of a nested-loop join.
* ``union_by_key``: all rows of one table plus the other's rows with new keys.
* ``role_playing``: one dimension joined under a prefix per role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` where ``child_key NOT IN (SELECT parent_key FROM parent)``.

    Three-valued logic decides the edge cases: with an empty parent every
    child row qualifies, NULL keys included; otherwise a NULL child key never
    qualifies, and a NULL among the parent keys makes every comparison
    unknown, so nothing qualifies.  A scalar subquery tells which case holds
    when the query runs; nothing runs before.
    """
    keys = parent.select(F.col(parent_key).alias("__key"))
    all_known = keys.agg(F.min(F.col("__key").isNotNull())).scalar()  # NULL without parent rows
    unmatched = child.join(keys, F.col(child_key) == F.col("__key"), "left_anti")
    return unmatched.where(all_known.isNull() | (all_known & F.col(child_key).isNotNull()))


def semi_join(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose key equals some parent key; repeats kept."""
    keys = parent.select(F.col(parent_key).alias("__key"))
    return child.join(keys, F.col(child_key) == F.col("__key"), "left_semi")


def join_either_endpoint(fact: DataFrame, first: str, second: str, dim: DataFrame,
                         dim_key: str) -> DataFrame:
    """Pair each fact row with every distinct dimension row whose key equals
    either endpoint: two rows for an ordinary pair, one when both endpoints
    are equal.  The result carries the dimension columns; ``dim_key`` holds
    the matched endpoint."""
    endpoint = "__endpoint"
    exploded = fact.withColumn(endpoint, F.explode(F.array_distinct(F.array(first, second))))
    joined = exploded.join(dim, F.col(endpoint) == dim[dim_key], "inner")
    return joined.drop(endpoint)


def union_by_key(first: DataFrame, second: DataFrame, first_key: str, second_key: str,
                 key_name: str | None = None) -> DataFrame:
    """All rows of ``first`` plus the rows of ``second`` whose key is not a
    key of ``first`` (keys are non-NULL).  Columns match by position; the
    key column is named ``key_name`` (default ``first_key``)."""
    key_name = key_name or first_key
    a = first.withColumnRenamed(first_key, key_name)
    b = second.withColumnRenamed(second_key, key_name)
    new = b.join(a.select(F.col(key_name).alias("__key")), F.col(key_name) == F.col("__key"),
                 "left_anti")
    return a.union(new.select(*[F.col(f"`{c}`") for c in b.columns]).toDF(*a.columns))


def role_playing(dim: DataFrame, key: str, prefix: str, columns: list[str]) -> DataFrame:
    """A projection of ``dim`` for one role: the key renamed to
    ``<prefix>key`` and each attribute to ``<prefix><attribute>``."""
    return dim.select(F.col(key).alias(f"{prefix}key"),
                      *[F.col(c).alias(f"{prefix}{c}") for c in columns])
