"""Small source folders built by the tests: every table exists, most are
empty, and each test fills in the rows its case needs.  All names, codes and
amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from starmart.sources.schemas import SOURCE_SCHEMAS

D = Decimal
DAY = dt.date

# A minimal consistent network: two airports in one country and one abroad,
# one active airline, membership types and promotions.
BASE = {
    "airports": [
        (1, "Alpha Field", "Aville", "Testland", "AAA", "AAAA", 1.0, 1.0, "E"),
        (2, "Beta Field", "Bville", "Testland", "BBB", "BBBB", 2.0, 2.0, "E"),
        (3, "Gamma Field", "Cville", "Otherland", "CCC", "CCCC", 3.0, 3.0, "A"),
    ],
    "airlines": [(10, "Test Air", "TA", "TAX", "TESTAIR", "Testland", "Y")],
    "aircrafts": [("T1", "Model One", "M")],
    "airline_services": [(9, "Wifi"), (10, "Meal")],
    "provides": [(10, 10), (10, 9)],
    "membershiptype": [("M1", "Blue", D("100.00")), ("M3", "Gold", D("599.00"))],
    "promotion": [("P1", D("0.10"), DAY(2005, 1, 1), DAY(2014, 12, 31))],
    "routes": [],
    "flights": [],
    "passengers": [],
    "tickets": [],
    "membershipjoinrecords": [],
}


def write_sources(spark, tables: dict[str, list[tuple]], base: bool = True) -> str:
    """Write a source folder; ``tables`` replaces or fills the base tables."""
    folder = tempfile.mkdtemp(prefix="starmart-mini-")
    content = dict(BASE) if base else {name: [] for name in SOURCE_SCHEMAS}
    content.update(tables)
    for name, schema in SOURCE_SCHEMAS.items():
        rows = content.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
