"""Classification expressions: age band, flight type and fare class.

Each is one ``CASE`` chain on built-in expressions, so it stays inside
whole-stage code generation.  A NULL input gives a NULL class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age categories: id and name, in id order.
AGE_CATEGORIES = [(1, "Child"), (2, "Teenager"), (3, "Adult"), (4, "Elder")]
# Flight types: id and name.
FLIGHT_TYPES = [(1, "Domestic"), (2, "International")]
# Fare classes: id and name.
FLIGHT_CLASSES = [(1, "First Class"), (2, "Business Class"), (3, "Economy Class")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_category(age) -> Column:
    """Under 11 is 1, 11 to 17 is 2, 18 to 60 is 3, over 60 is 4 (bounds
    inclusive as written); a value between 17 and 18, or NULL, gives NULL."""
    a = _col(age)
    return (F.when(a < 11, F.lit(1))
            .when(a.between(11, 17), F.lit(2))
            .when(a.between(18, 60), F.lit(3))
            .when(a > 60, F.lit(4))
            .cast("int"))


def flight_type(source_country, dest_country) -> Column:
    """1 (domestic) for equal countries, 2 (international) for different known
    ones, NULL when either is NULL.  Text compares exactly."""
    s, d = _col(source_country), _col(dest_country)
    return F.when(s == d, F.lit(1)).when(s != d, F.lit(2)).cast("int")


def fare_class(paid, fare) -> Column:
    """Class from what was paid against the fare, compared exactly in
    decimals: above twice the fare is 1 (first), from 1.5 times up to and
    including twice the fare is 2 (business), below 1.5 times is 3 (economy)."""
    p, f = _col(paid), _col(fare)
    return (F.when(p > f * 2, F.lit(1))
            .when(p.between(f * F.lit(1.5).cast("decimal(2,1)"), f * 2), F.lit(2))
            .when(p < f * F.lit(1.5).cast("decimal(2,1)"), F.lit(3))
            .cast("int"))


def fare_class_label(paid, fare, economy_label: str = "Economy Class") -> Column:
    """Per-ticket class label with twice the fare counted as first class:
    ``First Class`` from twice the fare up, ``Business Class`` from 1.5 times
    to below twice, ``economy_label`` below 1.5 times; NULL if either is NULL."""
    p, f = _col(paid), _col(fare)
    one_and_half = f * F.lit(1.5).cast("decimal(2,1)")
    return (F.when(p >= f * 2, F.lit("First Class"))
            .when((p >= one_and_half) & (p < f * 2), F.lit("Business Class"))
            .when(p < one_and_half, F.lit(economy_label)))


def flight_type_label(source_country, dest_country) -> Column:
    """``Domestic``, ``International`` or NULL, as :func:`flight_type`."""
    s, d = _col(source_country), _col(dest_country)
    return F.when(s == d, F.lit("Domestic")).when(s != d, F.lit("International"))


def code_label(code, labels: list[tuple[int, str]], otherwise=None) -> Column:
    """Map an integer code to its name; unmatched codes give ``otherwise``."""
    c = _col(code)
    expr = None
    for value, name in labels:
        expr = (F.when(c == value, F.lit(name)) if expr is None
                else expr.when(c == value, F.lit(name)))
    other = F.lit(otherwise) if otherwise is None or isinstance(otherwise, str) else otherwise
    return expr.otherwise(other.cast("string"))
