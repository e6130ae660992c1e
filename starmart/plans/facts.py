"""Fact builders of both warehouse levels.

Facts hold keys and additive measures (sums and counts); averages are left
to the reports.  The ticket fact is the heavy one.  Its plan:

1. routes are narrowed to known airlines and given both endpoint countries
   (route grain, joined against the fixed-size airline and airport tables);
2. cleaned flights get their route context (flight grain);
3. tickets are shuffled twice, once by flight and once by passenger.  A
   flight has as many tickets as seats, so the flight shuffle serves both the
   grouping and the join with the flight context.  That join also applies the
   ticket cleaning rule, since only cleaned flights are present.  The join on
   ``passid`` has a shuffle of its own, so adaptive execution is free to split
   the guest account, which holds a large share of the tickets.

The detail fact (level 0) groups per flight and passenger, then meets the
passengers.  The summary fact (level 2) meets the passengers first and groups
per flight, age and nationality.  All measures are sums and counts, so both
levels hold the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import age_category, date_key, fare_class, flight_type
from ..operators import semi_join
from .dimensions import membership_records, route_countries, version_key

PAID = T.DecimalType(22, 2)
PROFIT = T.DecimalType(23, 2)
SALES = T.DecimalType(28, 4)
#: Tickets that a task groups at once, on average, in a large table.
GROUPED_ROWS = 500_000


def route_fact(airlines_2: DataFrame, routes_2: DataFrame, detail: bool) -> DataFrame:
    """Route counts, cost and distance per airline and airport pair; the
    detail level adds the route to the grain.  Routes of unknown airlines
    drop out; NULL keys are group values."""
    routes = semi_join(routes_2, "airlineid", airlines_2, "airlineid")
    keys = (["airlineid", "routeid", "sourceairportid", "destairportid"] if detail
            else ["airlineid", "sourceairportid", "destairportid"])
    return routes.groupBy(*keys).agg(
        F.count("destairportid").alias("total_incoming_routes"),
        F.count("sourceairportid").alias("total_outgoing_routes"),
        F.count("routeid").alias("total_number_of_routes"),
        F.sum("servicecost").alias("total_servicecost"),
        F.sum("distance").alias("total_distance"))


def route_month_fact(airlines_2: DataFrame, routes_2: DataFrame, flights_2: DataFrame,
                     tickets: DataFrame) -> DataFrame:
    """Flights, tickets and payments per airline, airport pair and flight
    month (the first day of the month; NULL for an undated flight).

    Tickets are counted per flight before they meet the flights, so that
    join has one row per flight on each side however crowded a flight is;
    it also keeps only tickets of cleaned flights.  A flight with no ticket
    counts with zero tickets.  Routes of unknown airlines drop out, as in
    the route fact, which this one refines by the month."""
    routes = semi_join(routes_2, "airlineid", airlines_2, "airlineid").select(
        "routeid", "airlineid", "sourceairportid", "destairportid")
    per_flight = tickets.groupBy("flightid").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("totalpaid").alias("paid"))
    flights = (flights_2.select("flightid", "routeid",
                                F.trunc("flightdate", "month").alias("flight_month"))
               .join(routes, "routeid")
               .join(per_flight, "flightid", "left"))
    return flights.groupBy("airlineid", "sourceairportid", "destairportid", "flight_month").agg(
        F.count("flightid").alias("flights"),
        F.coalesce(F.sum("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        F.sum("paid").cast(PAID).alias("total_paid"))


def membership_fact_l0(records_2: DataFrame, membershiptype: DataFrame,
                       passengers_2: DataFrame, promotion_2: DataFrame) -> DataFrame:
    """New members and discounted fees per type, passenger, age and join date.

    Records are summed per type, passenger and date before they meet the
    passenger table, which supplies the age.  They are dealt out by passenger once for
    both.  Nearly every record is a sum of its own, so sums made before that would
    only fill the memory of a task."""
    records = dealt_by(membership_records(records_2, membershiptype, promotion_2), records_2.count(), "passid")
    per_member = records.groupBy("membershiptypeid", "passid", "joindate").agg(
        F.count("membershiptypeid").alias("total_members"),
        F.sum("fee").alias("total_membershipsales"))
    ages = passengers_2.select("passid", "age")
    return (per_member.join(ages, "passid")
            .select("membershiptypeid", "passid", "age", "joindate", "total_members",
                    F.col("total_membershipsales").cast(SALES).alias("total_membershipsales")))


def membership_fact_versioned(fact_l0: DataFrame, versions: DataFrame) -> DataFrame:
    """The detail membership fact with the dimension's versioned key, such as
    ``M3_17``, in place of the plain type.

    ``versions`` is :func:`.dimensions.membership_versions` of the dimension's
    own records, so every fact row finds one version, and none is lost when
    the two are joined on the key.  It has a row per type and join date,
    however many records there are."""
    found = versions.select(F.col("membershiptypeid").alias("v_type"), F.col("joindate").alias("v_date"), "version")
    keyed = fact_l0.join(found, (F.col("membershiptypeid") == F.col("v_type")) &
                         F.col("joindate").eqNullSafe(F.col("v_date")))
    return keyed.select(version_key("membershiptypeid", "version").alias("membershiptypeid"),
                        *[name for name in fact_l0.columns if name != "membershiptypeid"])


def membership_fact_l2(fact_l0: DataFrame) -> DataFrame:
    """New members and fees per type, age and join date, with the age then
    replaced by its category without regrouping, so keys may repeat."""
    grouped = fact_l0.groupBy("membershiptypeid", "age", "joindate").agg(
        F.sum("total_members").cast("bigint").alias("total_members"),
        F.sum("total_membershipsales").cast(SALES).alias("total_membershipsales"))
    return grouped.select("membershiptypeid", age_category("age").alias("categoryid"),
                          "joindate", "total_members", "total_membershipsales")


def route_context(routes_2: DataFrame, airlines_2: DataFrame, airports_2: DataFrame) -> DataFrame:
    """Routes of known airlines whose two airports exist, with both countries.

    One pass over the routes: the airline filter and both airport lookups
    are joins against fixed-size reference tables."""
    routes = semi_join(routes_2, "airlineid", airlines_2, "airlineid")
    return route_countries(routes, airports_2, keep=["airlineid", "sourceairportid",
                                                     "destairportid"])


def flight_context(flights_2: DataFrame, routes_2: DataFrame, airlines_2: DataFrame,
                   airports_2: DataFrame) -> DataFrame:
    """Cleaned flights that reach the fact, with fare, date and route context."""
    return (flights_2.select("flightid", "routeid", "fare", "flightdate")
            .join(route_context(routes_2, airlines_2, airports_2), "routeid"))


FLIGHT_COLUMNS = ["flightid", "airlineid", "fare", "flightdate", "sourceairportid",
                  "destairportid", "source_country", "dest_country"]


def join_passengers(rows: DataFrame, passengers_2: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the given columns of their passengers; others drop out.

    Asked to hash the passengers, Spark does not sort the rows.  A sort keeps a task's
    rows in memory, and the guest account's tickets, a tenth of all, are in one task
    until there are enough of them to be split."""
    return rows.join(passengers_2.select("passid", *columns).hint("shuffle_hash"), "passid")


def ticket_rows(tickets: DataFrame, flights: DataFrame, passengers_2: DataFrame) -> DataFrame:
    """One row per ticket that survives the fact joins, with its flight
    context, fare and passenger; repeated tickets stay repeated.

    Tickets meet the passengers first.  The guest account's tickets, which lie
    together there, are then still narrow."""
    sold = tickets.select("flightid", "passid", "totalpaid")
    return (join_passengers(sold, passengers_2, "age", "nationality")
            .join(flights.select(*FLIGHT_COLUMNS), "flightid"))


def ticket_pair_totals(tickets: DataFrame) -> DataFrame:
    """Totals per flight and passenger: paid, tickets with a known payment,
    and tickets.  Spark combines rows map-side before the shuffle, so a
    passenger holding many tickets on one flight costs one row per task.
    Works on a batch or on a stream."""
    return tickets.groupBy("flightid", "passid").agg(
        F.sum("totalpaid").alias("paid"),
        F.count("totalpaid").alias("paid_tickets"),
        F.count("passid").alias("tickets"))


def _agent_profit(paid: str = "paid", paid_tickets: str = "paid_tickets"):
    """Sum of ``totalpaid - fare`` over tickets with a known payment, from
    totals: the fare is one per flight, so the sum is ``paid - fare * n``.
    NULL when no payment is known or the fare is NULL."""
    return F.when(F.col(paid_tickets) > 0, F.col(paid) - F.col("fare") * F.col(paid_tickets))


def ticket_fact_rows(pairs: DataFrame, flights: DataFrame, passengers_2: DataFrame,
                     tickets: DataFrame | None = None) -> DataFrame:
    """Detail fact rows from :func:`ticket_pair_totals`: each pair joins its
    passenger, then its flight context, whose many columns are thus never
    shuffled with the pairs.

    Given the ``tickets`` that the pairs come from, the pairs are dealt out to meet the
    flights, so that a task sorts a share of them that does not grow with the tickets."""
    sold = join_passengers(pairs, passengers_2, "age", "nationality")
    context = flights.select(*FLIGHT_COLUMNS)
    joined = sold.join(context, "flightid") if tickets is None else join_flights(sold, context, tickets)
    return joined.select(
        "flightid", "airlineid", "passid", "age", "fare", F.col("flightdate").alias("dateid"),
        "nationality", "sourceairportid", "destairportid",
        F.col("paid").cast(PAID).alias("total_paid_ticket"),
        _agent_profit().cast(PROFIT).alias("total_agent_profit"),
        F.col("tickets").cast("bigint").alias("total_passengers"),
        "source_country", "dest_country")


def transaction_fact_l0(tickets: DataFrame, flights: DataFrame,
                        passengers_2: DataFrame) -> DataFrame:
    """Paid, agent profit and tickets per flight and passenger, with raw age,
    fare, date and countries.  ``flights`` is :func:`flight_context`.

    Pairs are totalled first, which spreads a crowded flight over its
    passengers and a busy passenger over their flights.  Each of the two joins
    then has a shuffle of its own: adaptive execution can split a passenger with a
    large share of the pairs, and :func:`join_flights` such a flight.  Nearly every
    ticket is a pair of its own, so tickets are dealt out as they are, which are fewer
    bytes than their totals."""
    sold = dealt_by(tickets.select("flightid", "passid", "totalpaid"), tickets.count(), "flightid", "passid")
    return ticket_fact_rows(ticket_pair_totals(sold), flights, passengers_2, tickets)


def join_flights(pairs: DataFrame, flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """``pairs`` of flight and passenger with the columns of their flights, in
    the order of the flights within each file that is written.

    The more ``tickets``, the more tasks share the pairs.  The pairs of a flight with
    more tickets than a task should have are cut into slices, and each slice meets a
    copy of the flight.  There are few such flights, since each takes its
    part of all tickets."""
    per_flight = tickets.groupBy("flightid").agg(F.ceil(F.count(F.lit(1)) / GROUPED_ROWS).cast("int").alias("slices"))
    crowded = F.broadcast(per_flight.where("slices > 1"))
    slices = F.coalesce("slices", F.lit(1))
    sliced = pairs.join(crowded, "flightid", "left").withColumn(
        "slice", F.pmod(F.xxhash64("passid"), slices).cast("int")).drop("slices")
    copies = flights.join(crowded, "flightid", "left").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("slices")
    return dealt_by(sliced, tickets.count(), "flightid", "slice").join(copies, ["flightid", "slice"]).drop("slice")


def dealt_by(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows``, about ``count`` of them, dealt out by the keys that they are
    grouped or joined by next.

    Where nearly every row is a group of its own, summing them before the shuffle
    saves nothing and keeps all groups of a task in memory, as many as a file of
    tickets has.  Dealt out first, a task never groups more than its share."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // GROUPED_ROWS))
    return rows.repartition(tasks, *keys)


def transaction_fact_l2(tickets: DataFrame, flights: DataFrame,
                        passengers_2: DataFrame) -> DataFrame:
    """Totals per flight, passenger age and nationality, with the date as a
    ``DDMMYYYY`` key and age, class and flight-type codes.

    Tickets meet the passengers first; only the grouped rows meet the flight
    context.  However crowded a flight is, it has no more groups than there are
    ages and nationalities, so the groups can be dealt out by their flight for that
    join.  A task then sorts its share of them and not one that grows with the
    tickets.  The class compares the group's summed payment with the fare.  Age is
    dropped without regrouping, so rows may repeat.

    Tickets are counted when the fact is put together, which for stored ones reads
    no rows.
    """
    profile = ["flightid", "age", "nationality"]
    sold = join_passengers(tickets.select("flightid", "passid", "totalpaid"), passengers_2, "age", "nationality").select(
        *profile, "totalpaid")
    count = tickets.count()
    groups = dealt_by(sold, count, *profile).groupBy(*profile).agg(
        F.sum("totalpaid").alias("paid"), F.count("totalpaid").alias("paid_tickets"),
        F.count(F.lit(1)).alias("tickets"))
    joined = dealt_by(groups, count, "flightid").join(flights.select(*FLIGHT_COLUMNS), "flightid")
    paid = F.col("paid").cast(PAID)
    return joined.select(
        "flightid", "airlineid", date_key("flightdate").alias("dateid"),
        age_category("age").alias("categoryid"),
        fare_class(paid, "fare").alias("classid"),
        flight_type("source_country", "dest_country").alias("flighttypeid"),
        "sourceairportid", "destairportid", "nationality",
        paid.alias("total_paid_ticket"),
        _agent_profit().cast(PROFIT).alias("total_agent_profit"),
        (F.col("age").cast("bigint") * F.col("tickets")).alias("total_flight_ages"),
        F.col("tickets").cast("bigint").alias("total_passengers"))
