"""The airline warehouse over one source folder, built lazily.

:class:`Warehouse` reads each source once, with its declared schema, and
builds cleaned tables, dimensions and facts on first use.  Everything is a
lazy DataFrame: nothing runs until a caller writes or collects a result, and
Catalyst sees the whole plan, so filters reach the Parquet scans and unused
columns are never read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..sources import read_source
from . import cleaning, dimensions, facts


class Warehouse:
    """Raw, cleaned, dimension and fact tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str | None):
        self.spark = spark
        self.source_dir = source_dir
        self._raw: dict[str, DataFrame] = {}
        self._cleaned_tickets = False

    @classmethod
    def from_cleaned(cls, spark: SparkSession, cleaned: dict[str, DataFrame]) -> Warehouse:
        """A warehouse whose cleaned tables are given (for example read back
        from storage) instead of derived from raw sources."""
        wh = cls(spark, None)
        for name, df in cleaned.items():
            wh.__dict__[name] = df
        wh._cleaned_tickets = True
        return wh

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.source_dir is None:
                raise ValueError(f"no source folder to read raw table {name!r} from")
            self._raw[name] = read_source(self.spark, self.source_dir, name)
        return self._raw[name]

    def fact_tickets(self) -> DataFrame:
        """Tickets for the fact joins.  The join with cleaned flights applies
        the ticket cleaning rule itself, so raw tickets serve as well as
        cleaned ones and save a join."""
        return self.tickets_2 if self._cleaned_tickets else self.raw("tickets")

    # --- cleaned tables ---------------------------------------------------
    @cached_property
    def airports_2(self) -> DataFrame:
        return cleaning.clean_airports(self.raw("airports"))

    @cached_property
    def airlines_2(self) -> DataFrame:
        return cleaning.clean_airlines(self.raw("airlines"))

    @cached_property
    def routes_2(self) -> DataFrame:
        return cleaning.clean_routes(self.raw("routes"))

    @cached_property
    def aircrafts_2(self) -> DataFrame:
        return cleaning.clean_aircrafts(self.raw("aircrafts"))

    @cached_property
    def flights_2(self) -> DataFrame:
        return cleaning.clean_flights(self.raw("flights"))

    @cached_property
    def passengers_2(self) -> DataFrame:
        return cleaning.clean_passengers(self.raw("passengers"))

    @cached_property
    def tickets_2(self) -> DataFrame:
        return cleaning.clean_tickets(self.raw("tickets"), self.flights_2)

    @cached_property
    def airline_services_2(self) -> DataFrame:
        return self.raw("airline_services")

    @cached_property
    def provides_2(self) -> DataFrame:
        return self.raw("provides")

    @cached_property
    def promotion_2(self) -> DataFrame:
        return cleaning.clean_promotions(self.spark, self.raw("promotion"))

    @cached_property
    def membershiptype_2(self) -> DataFrame:
        return self.raw("membershiptype")

    @cached_property
    def membershipjoinrecords_2(self) -> DataFrame:
        return cleaning.clean_join_records(self.raw("membershipjoinrecords"))

    def cleaned(self, name: str) -> DataFrame:
        """A cleaned table by its name, such as ``flights_2``."""
        return getattr(self, name)

    # --- dimensions ---------------------------------------------------------
    @cached_property
    def source_airports(self) -> DataFrame:
        return dimensions.source_airports(self.routes_2, self.airports_2)

    @cached_property
    def dest_airports(self) -> DataFrame:
        return dimensions.dest_airports(self.routes_2, self.airports_2)

    @cached_property
    def any_airports(self) -> DataFrame:
        return dimensions.any_airports(self.source_airports, self.dest_airports)

    @cached_property
    def route_countries(self) -> DataFrame:
        return dimensions.route_countries(self.routes_2, self.airports_2)

    @cached_property
    def membership_scd(self) -> DataFrame:
        return dimensions.membership_scd(self.membershipjoinrecords_2, self.membershiptype_2,
                                         self.promotion_2)

    # --- facts --------------------------------------------------------------
    @cached_property
    def route_fact_l2(self) -> DataFrame:
        return facts.route_fact(self.airlines_2, self.routes_2, detail=False)

    @cached_property
    def route_fact_l0(self) -> DataFrame:
        return facts.route_fact(self.airlines_2, self.routes_2, detail=True)

    @cached_property
    def membership_fact_l0(self) -> DataFrame:
        return facts.membership_fact_l0(self.membershipjoinrecords_2, self.membershiptype_2,
                                        self.passengers_2, self.promotion_2)

    @cached_property
    def membership_fact_l2(self) -> DataFrame:
        return facts.membership_fact_l2(self.membership_fact_l0)

    @cached_property
    def flight_context(self) -> DataFrame:
        return facts.flight_context(self.flights_2, self.routes_2, self.airlines_2,
                                    self.airports_2)

    @cached_property
    def transaction_fact_l0(self) -> DataFrame:
        return facts.transaction_fact_l0(self.fact_tickets(), self.flight_context,
                                         self.passengers_2)

    @cached_property
    def transaction_fact_l2(self) -> DataFrame:
        return facts.transaction_fact_l2(self.fact_tickets(), self.flight_context,
                                         self.passengers_2)

    @cached_property
    def ticket_rows(self) -> DataFrame:
        """Tickets that survive the fact joins, one row per ticket."""
        return facts.ticket_rows(self.fact_tickets(), self.flight_context, self.passengers_2)
