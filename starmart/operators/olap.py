"""OLAP operators: labelled cubes and rollups, ratios, ranks and windows.

Cubes and rollups are computed in two steps.  The input is first aggregated
to the finest grain of the grouping sets, with additive partial measures
(sums and counts); only those rows are expanded into the grouping sets and
aggregated again.  Spark would otherwise expand every input row once per set
(16 times for a four-column cube) before its partial aggregation.  Grouping
flags are materialised as columns, so labels for rolled-up cells can be set
afterwards without ``grouping()`` outside the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Log2 of the registers of a sketch of different values; 13 keeps the
#: standard error near 1%.
SKETCH_SIZE = 13


@dataclass(frozen=True)
class Measure:
    """A measure whose partial values can be merged.  ``kind`` is ``sum``,
    ``count`` or ``distinct`` of ``expr``; the last gives a sketch, which
    ``hll_sketch_estimate`` turns into the number of different values."""

    name: str
    kind: str
    expr: Column | str

    def column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr

    def partial(self) -> Column:
        if self.kind == "distinct":
            return F.hll_sketch_agg(self.column(), SKETCH_SIZE).alias(self.name)
        agg = F.sum if self.kind == "sum" else F.count
        return agg(self.column()).alias(self.name)

    def final(self) -> Column:
        if self.kind == "distinct":
            return F.hll_union_agg(self.name).alias(self.name)
        if self.kind == "count":
            return F.sum(self.name).cast("bigint").alias(self.name)
        return F.sum(self.name).alias(self.name)


def cube_sets(fixed: Sequence[str], dims: Sequence[str]) -> list[list[str]]:
    """Every subset of ``dims``, each with all of ``fixed`` (2**n sets)."""
    sets = []
    for size in range(len(dims), -1, -1):
        for combo in combinations(dims, size):
            sets.append(list(fixed) + list(combo))
    return sets


def rollup_sets(fixed: Sequence[str], dims: Sequence[str]) -> list[list[str]]:
    """Prefixes of ``dims``, longest first, each with all of ``fixed``."""
    return [list(fixed) + list(dims[:size]) for size in range(len(dims), -1, -1)]


def grouping_flag(column: str) -> str:
    return f"__grouped_{column}"


def aggregate_grouping_sets(df: DataFrame, sets: Sequence[Sequence[str]],
                            measures: Sequence[Measure],
                            pre_aggregate: bool = True) -> DataFrame:
    """Aggregate ``measures`` over each grouping set.

    The result has every grouping column (NULL where rolled up), one flag
    column per grouping column (1 where rolled up, see :func:`grouping_flag`)
    and the measures.  NULL is an ordinary group value.
    """
    columns: list[str] = []
    for s in sets:
        for c in s:
            if c not in columns:
                columns.append(c)
    if pre_aggregate:
        base = df.groupBy(*columns).agg(*[m.partial() for m in measures])
        finals = [m.final() for m in measures]
    else:
        base = df
        finals = [m.partial() for m in measures]
    grouped = base.groupingSets([list(s) for s in sets], *columns)
    flags = [F.grouping(c).cast("int").alias(grouping_flag(c)) for c in columns]
    return grouped.agg(*finals, *flags)


def label(column: str, rolled_up_label: str, value: Column | None = None) -> Column:
    """The column's value as text, or ``rolled_up_label`` where rolled up.

    A real NULL stays NULL; pass ``value`` to label a derived expression."""
    value = F.col(column) if value is None else value
    return (F.when(F.col(grouping_flag(column)) == 1, F.lit(rolled_up_label))
            .otherwise(value.cast("string")))


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` in double precision; NULL when the
    denominator is zero or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def rank_desc(measure: str, partition_by: Sequence[str] = (), dense: bool = False) -> Column:
    """Rank by ``measure`` descending, NULLs last; ties share a rank.  With
    ``dense`` the next rank follows without a gap."""
    window = Window.orderBy(F.col(measure).desc_nulls_last())
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc_nulls_last())
    fn = F.dense_rank() if dense else F.rank()
    return fn.over(window)


def top_k_with_ties(df: DataFrame, measure: str, k: int, rank_name: str = "rank",
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows ranked 1 to ``k`` by ``measure`` descending; ties may give more
    than ``k`` rows.  Spark pushes the limit below the window."""
    ranked = df.withColumn(rank_name, rank_desc(measure, partition_by))
    return ranked.where(F.col(rank_name) <= k)


def running_total(value: str, order_by: str) -> Column:
    """Sum of ``value`` over this and all earlier rows in ``order_by`` order."""
    window = (Window.orderBy(F.col(order_by).asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(value).over(window)


def moving_average(value: str, order_by: str, rows: int) -> Column:
    """Mean of ``value`` over this row and up to ``rows - 1`` earlier rows.

    The frame counts rows, not periods: an absent period is skipped, and the
    first frames are shorter."""
    window = (Window.orderBy(F.col(order_by).asc_nulls_last())
              .rowsBetween(-(rows - 1), Window.currentRow))
    return F.avg(value).over(window)
