"""The eight business reports, at the summary level (``_l2``), the detail
level (``_l0``), and corrected forms that classify each ticket alone.

The level forms keep the warehouse's known quirks so that their results
stay comparable with reports already in use:

* the summary ticket fact classes a *group* of tickets by its summed payment;
* detail-level mean ages add each fact row's age once but divide by all its
  tickets;
* the detail agent-profit cube names economy tickets ``First Class``;
* the route cube labels the arrival country with the departure country.

The corrected forms (ticket class per ticket, ages weighted by tickets and
unknown ages ignored, true arrival country) give the same answer at both
levels, because they read the tickets themselves.

Cubes and rollups pre-aggregate to their finest grain before expanding into
grouping sets (see :mod:`starmart.operators.olap`).  Windows without a
partition only see a bounded input: one country's airports or one year's
months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import (AGE_CATEGORIES, FLIGHT_CLASSES, FLIGHT_TYPES, age_category,
                         code_label, fare_class_label, flight_type_label,
                         format_amount, in_year, year_from_key)
from ..operators import (Measure, aggregate_grouping_sets, cube_sets, grouping_flag,
                         join_either_endpoint, label, moving_average, rank_desc, ratio,
                         rollup_sets, running_total, top_k_with_ties)

# Report parameters.
TOP_AIRPORTS_COUNTRY = "Australia"
TOP_AIRPORTS_K = 3
NEW_MEMBERS_TYPE = "M3"
NEW_MEMBERS_YEAR = 2014
SALES_TREND_TYPE = "M3"
SALES_TREND_YEAR = 2009

# Labels of rolled-up cells.
ANY_TYPES = "Any Types"
ANY_TYPE = "Any Type"
ANY_CLASS = "Any Class"
ANY_COUNTRY = "Any Country"
ANY_CITY = "Any City"
ANY = "Any"
ALL_AIRPORTS = "All Airports"
ALL_AIRLINES = "All Airlines"
# Passenger-type names of the age rollup, by age category.
PASSENGER_TYPES = [(1, "Children"), (2, "Teenager"), (3, "Adult"), (4, "Elder")]


def _source_roles(source_dim: DataFrame) -> DataFrame:
    return source_dim.select("sourceairportid", F.col("name").alias("s_name"),
                             F.col("city").alias("s_city"), F.col("country").alias("s_country"))


def _dest_roles(dest_dim: DataFrame) -> DataFrame:
    return dest_dim.select("destairportid", F.col("city").alias("d_city"),
                           F.col("country").alias("d_country"))


# --- top airports by passenger age -------------------------------------------

def _top_airports(rows: DataFrame, source_dim: DataFrame, country: str, k: int,
                  ages: str, tickets: str) -> DataFrame:
    airports = _source_roles(source_dim).where(F.col("s_country") == country)
    per_name = (rows.join(airports, "sourceairportid")
                .groupBy("s_name")
                .agg(ratio(F.sum(ages), F.sum(tickets)).alias("average_age")))
    return top_k_with_ties(per_name, "average_age", k, "age_rank").select(
        F.col("s_name").alias("name"), "average_age", F.col("age_rank").cast("int").alias("age_rank"))


def top_airports_by_age_l2(fact_l2: DataFrame, source_dim: DataFrame,
                           country: str = TOP_AIRPORTS_COUNTRY, k: int = TOP_AIRPORTS_K) -> DataFrame:
    """Departure airports of one country ranked by mean age of business-class
    fact rows (class 2), oldest first; ties share a rank, so more than ``k``
    rows may return."""
    business = fact_l2.where(F.col("classid") == 2)
    return _top_airports(business, source_dim, country, k, "total_flight_ages", "total_passengers")


def top_airports_by_age_l0(fact_l0: DataFrame, source_dim: DataFrame,
                           country: str = TOP_AIRPORTS_COUNTRY, k: int = TOP_AIRPORTS_K) -> DataFrame:
    """As the summary form, keeping fact rows with 1.5 times the fare up to
    (not including) twice the fare; each row's age counts once."""
    p, f = F.col("total_paid_ticket"), F.col("fare")
    business = fact_l0.where((f * F.lit(1.5).cast("decimal(2,1)") <= p) & (p < f * 2))
    return _top_airports(business, source_dim, country, k, "age", "total_passengers")


def top_airports_by_age_corrected(tickets: DataFrame, source_dim: DataFrame,
                                  country: str = TOP_AIRPORTS_COUNTRY,
                                  k: int = TOP_AIRPORTS_K) -> DataFrame:
    """Mean age over business-class tickets, each ticket classed alone and
    counted once; unknown ages are left out of the mean.  ``tickets`` is
    :func:`starmart.plans.facts.ticket_rows`."""
    p, f = F.col("totalpaid"), F.col("fare")
    business = (tickets.where((f * F.lit(1.5).cast("decimal(2,1)") <= p) & (p < f * 2))
                .select("sourceairportid", F.col("age").alias("known_age"),
                        F.col("age").isNotNull().cast("bigint").alias("aged_ticket")))
    return _top_airports(business, source_dim, country, k, "known_age", "aged_ticket")


# --- new members by month -----------------------------------------------------

def _new_members(rows: DataFrame, membership_type: str, year: int) -> DataFrame:
    kept = rows.where((F.col("membershiptypeid") == membership_type) &
                      in_year("joindate", year))
    return (kept.groupBy(F.month("joindate").alias("month"))
            .agg(F.sum("total_members").cast("bigint").alias("new_members"))
            .select(F.col("month").cast("int").alias("month"), "new_members")
            .orderBy("month"))


def new_members_by_month_l2(fact_l2: DataFrame, membership_type: str = NEW_MEMBERS_TYPE,
                            year: int = NEW_MEMBERS_YEAR) -> DataFrame:
    """Adult (category 3) new members of one type per month of one year;
    months without members are absent."""
    return _new_members(fact_l2.where(F.col("categoryid") == 3), membership_type, year)


def new_members_by_month_l0(fact_l0: DataFrame, membership_type: str = NEW_MEMBERS_TYPE,
                            year: int = NEW_MEMBERS_YEAR) -> DataFrame:
    """Adult (age 18 to 60) new members of one type per month of one year."""
    return _new_members(fact_l0.where(F.col("age").between(18, 60)), membership_type, year)


# --- agent profit cube --------------------------------------------------------

_PROFIT_MEASURES = [Measure("number_of_transactions", "sum", "tickets"),
                    Measure("profit", "sum", "profit")]
_PROFIT_DIMS = ["flight_type", "flight_class", "source_country", "destination_country"]


def _profit_cube(rows: DataFrame, type_label: str, named: bool) -> DataFrame:
    """Cube of type, class and countries inside each flight year.

    With ``named`` the type and class are integer codes whose names replace
    them afterwards, rolled-up and NULL codes alike reading as subtotals;
    otherwise they are names already and only rolled-up cells are labelled."""
    cube = aggregate_grouping_sets(rows, cube_sets(["flight_year"], _PROFIT_DIMS), _PROFIT_MEASURES)
    if named:
        ftype = code_label("flight_type", FLIGHT_TYPES, type_label)
        fclass = code_label("flight_class", FLIGHT_CLASSES, ANY_CLASS)
    else:
        ftype = label("flight_type", type_label)
        fclass = label("flight_class", ANY_CLASS)
    return cube.select(
        F.col("flight_year").cast("int").alias("flight_year"),
        ftype.alias("flight_type"), fclass.alias("flight_class"),
        label("source_country", ANY_COUNTRY).alias("source_country"),
        label("destination_country", ANY_COUNTRY).alias("destination_country"),
        F.col("number_of_transactions").cast("bigint").alias("number_of_transactions"),
        ratio("profit", "number_of_transactions").alias("average_agent_profit"))


def agent_profit_cube_l2(fact_l2: DataFrame, source_dim: DataFrame, dest_dim: DataFrame) -> DataFrame:
    """Per flight year, tickets and mean agent profit cubed by type, class,
    departure and arrival country (16 sets per year); most tickets first."""
    # Grouped by airport first, so that few rows meet the airports.
    pairs = (fact_l2.groupBy(year_from_key("dateid").alias("flight_year"), "flighttypeid", "classid",
                             "sourceairportid", "destairportid")
             .agg(F.sum("total_passengers").alias("tickets"), F.sum("total_agent_profit").alias("profit")))
    rows = _with_countries(pairs, source_dim, dest_dim).select(
        "flight_year", F.col("flighttypeid").alias("flight_type"), F.col("classid").alias("flight_class"),
        F.col("s_country").alias("source_country"), F.col("d_country").alias("destination_country"),
        "tickets", "profit")
    out = _profit_cube(rows, ANY_TYPES, named=True)
    return out.orderBy(F.col("number_of_transactions").desc_nulls_last())


def agent_profit_cube_l0(fact_l0: DataFrame) -> DataFrame:
    """As the summary form over the detail fact and its own countries; the
    class puts tickets below 1.5 times the fare in ``First Class``.  Sorted
    by flight year."""
    rows = fact_l0.select(
        F.year("dateid").alias("flight_year"),
        flight_type_label("source_country", "dest_country").alias("flight_type"),
        fare_class_label("total_paid_ticket", "fare", "First Class").alias("flight_class"),
        "source_country", F.col("dest_country").alias("destination_country"),
        F.col("total_passengers").alias("tickets"),
        F.col("total_agent_profit").alias("profit"))
    out = _profit_cube(rows, ANY_TYPE, named=False)
    return out.orderBy(F.col("flight_year").asc_nulls_last())


def ticket_profit_rows(tickets: DataFrame) -> DataFrame:
    """Tickets as rows of the corrected profit cube: each classed alone
    (``First``, ``Business``, ``Economy``), with its profit."""
    return tickets.select(
        F.year("flightdate").alias("flight_year"),
        flight_type_label("source_country", "dest_country").alias("flight_type"),
        fare_class_label("totalpaid", "fare").alias("flight_class"),
        "source_country", F.col("dest_country").alias("destination_country"),
        F.lit(1).cast("bigint").alias("tickets"),
        (F.col("totalpaid") - F.col("fare")).alias("profit"))


def profit_sums(rows: DataFrame) -> DataFrame:
    """Rows of the profit cube summed to its finest cells.  Sums of separate
    tickets can be put together and summed again."""
    return rows.groupBy("flight_year", *_PROFIT_DIMS).agg(
        F.sum("tickets").cast("bigint").alias("tickets"), F.sum("profit").cast(T.DecimalType(38, 2)).alias("profit"))


def profit_cube_from_sums(sums: DataFrame) -> DataFrame:
    """The corrected profit cube from rows of :func:`profit_sums`."""
    return _profit_cube(sums, ANY_TYPE, named=False)


def agent_profit_cube_corrected(tickets: DataFrame) -> DataFrame:
    """The profit cube with each ticket classed alone; real NULLs stay NULL and
    rolled-up cells read ``Any ...``.  Most tickets first."""
    out = profit_cube_from_sums(ticket_profit_rows(tickets))
    return out.orderBy(F.col("number_of_transactions").desc_nulls_last())


# --- profit by airport and airline --------------------------------------------

def airport_airline_profit(fact: DataFrame, any_airport_dim: DataFrame) -> DataFrame:
    """Agent profit of flights leaving or reaching each airport, cubed by
    airport and airline.  A flight counts at both of its ends (once for a
    loop), so airline and grand totals count ordinary flights twice.  Sorted
    by airport id, rolled-up airport rows last."""
    per_pair = fact.groupBy("sourceairportid", "destairportid", "airlineid").agg(
        F.sum("total_agent_profit").alias("profit"))
    airports = any_airport_dim.select("airportid")
    paired = join_either_endpoint(per_pair, "sourceairportid", "destairportid",
                                  airports, "airportid")
    cube = aggregate_grouping_sets(paired, cube_sets([], ["airportid", "airlineid"]),
                                   [Measure("profit", "sum", "profit")])
    out = cube.select(
        label("airportid", ALL_AIRPORTS).alias("airportid"),
        label("airlineid", ALL_AIRLINES).alias("airlineid"),
        F.col("profit").cast(T.DecimalType(33, 2)).alias("total_agent_profit"),
        F.col("airportid").alias("__airport_order"),
        F.col(grouping_flag("airportid")).alias("__airport_rolled"),
        F.col(grouping_flag("airlineid")).alias("__airline_rolled"),
        F.col("airlineid").alias("__airline_order"))
    return (out.orderBy("__airport_rolled", F.col("__airport_order").asc_nulls_last(),
                        "__airline_rolled", F.col("__airline_order").asc_nulls_last())
            .select("airportid", "airlineid", "total_agent_profit"))


# --- membership sales trend ---------------------------------------------------

def membership_sales_trend(fact: DataFrame, moving_rows: int,
                           membership_type: str = SALES_TREND_TYPE,
                           year: int = SALES_TREND_YEAR) -> DataFrame:
    """Monthly sales of one type in one year with the running total and a
    moving mean over ``moving_rows`` output rows, all three as amount text.
    Months without sales are skipped, not zero."""
    monthly = (fact.where((F.col("membershiptypeid") == membership_type) &
                          in_year("joindate", year))
               .groupBy(F.month("joindate").cast("int").alias("month"))
               .agg(F.sum("total_membershipsales").alias("sales")))
    trended = (monthly.withColumn("cumulative", running_total("sales", "month"))
               .withColumn("moving", moving_average("sales", "month", moving_rows)))
    return (trended.select("month",
                           format_amount("sales").alias("total_membershipsales"),
                           format_amount("cumulative").alias("cumulative_sales"),
                           format_amount("moving").alias("moving_sales_avg"))
            .orderBy("month"))


def membership_sales_trend_l2(fact_l2: DataFrame, membership_type: str = SALES_TREND_TYPE,
                              year: int = SALES_TREND_YEAR) -> DataFrame:
    return membership_sales_trend(fact_l2, 2, membership_type, year)


def membership_sales_trend_l0(fact_l0: DataFrame, membership_type: str = SALES_TREND_TYPE,
                              year: int = SALES_TREND_YEAR) -> DataFrame:
    return membership_sales_trend(fact_l0, 3, membership_type, year)


# --- city rank by incoming routes ---------------------------------------------

def city_route_rank(route_fact: DataFrame, dest_dim: DataFrame) -> DataFrame:
    """Incoming routes per arrival city, densely ranked within its country,
    most first."""
    per_city = (route_fact.join(_dest_roles(dest_dim), "destairportid")
                .groupBy(F.col("d_country").alias("country"), F.col("d_city").alias("city"))
                .agg(F.sum("total_incoming_routes").cast("bigint").alias("total_incoming_routes")))
    return per_city.withColumn(
        "city_rank", rank_desc("total_incoming_routes", ["country"], dense=True).cast("int"))


# --- route cube ---------------------------------------------------------------

_ROUTE_DIMS = ["departure_city", "departure_country", "arrival_city", "arrival_country"]


def route_cube(route_fact: DataFrame, source_dim: DataFrame, dest_dim: DataFrame,
               true_arrival_country: bool = False) -> DataFrame:
    """Routes and mean distance cubed by departure and arrival city and
    country (16 sets).  The mean divides the summed distance by the fact
    rows with a known distance.  Unless ``true_arrival_country``, the arrival
    country column repeats the departure country label, while grouping still
    uses the arrival country."""
    rows = (route_fact.join(_source_roles(source_dim), "sourceairportid")
            .join(_dest_roles(dest_dim), "destairportid")
            .select(F.col("s_city").alias("departure_city"),
                    F.col("s_country").alias("departure_country"),
                    F.col("d_city").alias("arrival_city"),
                    F.col("d_country").alias("arrival_country"),
                    "total_number_of_routes", "total_distance"))
    measures = [Measure("number_of_routes", "sum", "total_number_of_routes"),
                Measure("distance", "sum", "total_distance"),
                Measure("distance_rows", "count", "total_distance")]
    cube = aggregate_grouping_sets(rows, cube_sets([], _ROUTE_DIMS), measures)
    departure_country = label("departure_country", ANY_COUNTRY)
    arrival_country = (label("arrival_country", ANY_COUNTRY) if true_arrival_country
                       else departure_country)
    return cube.select(
        label("departure_city", ANY_CITY).alias("departure_city"),
        departure_country.alias("departure_country"),
        label("arrival_city", ANY_CITY).alias("arrival_city"),
        arrival_country.alias("arrival_country"),
        F.col("number_of_routes").cast("bigint").alias("number_of_routes"),
        ratio("distance", "distance_rows").alias("average_distance"))


# --- passenger age rollup -----------------------------------------------------

_AGE_DIMS = ["passenger_type", "source_country", "destination_country"]


def _age_rollup(rows: DataFrame, type_names: list[tuple[int, str]], null_type_any: bool) -> DataFrame:
    measures = [Measure("ages", "sum", "ages"), Measure("tickets", "sum", "tickets")]
    rolled = aggregate_grouping_sets(rows, rollup_sets(["nationality"], _AGE_DIMS), measures)
    if null_type_any:
        ptype = code_label("passenger_type", type_names, ANY)
    else:
        ptype = label("passenger_type", ANY, code_label("passenger_type", type_names))
    return (rolled.select(
        "nationality", ptype.alias("passenger_type"),
        label("source_country", ANY).alias("source_country"),
        label("destination_country", ANY).alias("destination_country"),
        ratio("ages", "tickets").alias("average_passenger_age"))
        .orderBy(F.col("nationality").asc_nulls_last()))


def _with_countries(fact: DataFrame, source_dim: DataFrame, dest_dim: DataFrame) -> DataFrame:
    return (fact.join(_source_roles(source_dim), "sourceairportid")
            .join(_dest_roles(dest_dim), "destairportid"))


def passenger_age_rollup_l2(fact_l2: DataFrame, source_dim: DataFrame,
                            dest_dim: DataFrame) -> DataFrame:
    """Mean age per nationality rolled up by passenger type, departure and
    arrival country; a NULL category reads ``Any`` like a subtotal."""
    rows = _with_countries(fact_l2, source_dim, dest_dim).select(
        "nationality", F.col("categoryid").alias("passenger_type"),
        F.col("s_country").alias("source_country"),
        F.col("d_country").alias("destination_country"),
        F.col("total_flight_ages").alias("ages"), F.col("total_passengers").alias("tickets"))
    return _age_rollup(rows, PASSENGER_TYPES, null_type_any=True)


def passenger_age_rollup_l0(fact_l0: DataFrame, source_dim: DataFrame,
                            dest_dim: DataFrame) -> DataFrame:
    """As the summary form over the detail fact, banding each row's age; each
    row's age counts once however many tickets it holds."""
    rows = _with_countries(fact_l0, source_dim, dest_dim).select(
        "nationality", age_category("age").alias("passenger_type"),
        F.col("s_country").alias("source_country"),
        F.col("d_country").alias("destination_country"),
        F.col("age").cast("bigint").alias("ages"), F.col("total_passengers").alias("tickets"))
    return _age_rollup(rows, PASSENGER_TYPES, null_type_any=True)


def passenger_age_rollup_corrected(tickets: DataFrame, source_dim: DataFrame,
                                   dest_dim: DataFrame) -> DataFrame:
    """Mean age over tickets of known age, each ticket once; categories are
    named ``Child`` to ``Elder`` and a NULL category stays NULL."""
    rows = _with_countries(tickets, source_dim, dest_dim).select(
        "nationality", age_category("age").alias("passenger_type"),
        F.col("s_country").alias("source_country"),
        F.col("d_country").alias("destination_country"),
        F.col("age").cast("bigint").alias("ages"),
        F.col("age").isNotNull().cast("bigint").alias("tickets"))
    return _age_rollup(rows, AGE_CATEGORIES, null_type_any=False)


# --- routes shared across services ------------------------------------------

def service_route_share(route_fact: DataFrame, airline_dim: DataFrame,
                        bridge: DataFrame, services: DataFrame) -> DataFrame:
    """Routes allocated to the services airlines offer, through the bridge.

    Each bridge row of an airline carries the airline's weight factor (one
    over its bridge rows), so an airline's routes are split evenly over its
    bridge rows and the service totals add up to the routes of the airlines
    in the dimension, without counting a route once per service.  A NULL or
    unknown service keeps its share as its own row.  Routes are summed per
    airline before they meet the bridge.
    """
    per_airline = route_fact.groupBy("airlineid").agg(
        F.sum("total_number_of_routes").alias("routes"))
    weighted = (bridge.select("airlineid", "serviceid")
                .join(airline_dim.select("airlineid", "weight_factor"), "airlineid")
                .join(per_airline, "airlineid")
                .groupBy("serviceid")
                .agg(F.sum(F.col("routes") * F.col("weight_factor")).alias("weighted_routes"),
                     F.countDistinct("airlineid").alias("airlines")))
    names = services.select("serviceid", F.col("name").alias("service_name"))
    return (weighted.join(names, weighted["serviceid"].eqNullSafe(names["serviceid"]), "left")
            .select(weighted["serviceid"], "service_name", "weighted_routes",
                    F.col("airlines").cast("bigint").alias("airlines"))
            .orderBy(F.col("weighted_routes").desc_nulls_last(),
                     weighted["serviceid"].asc_nulls_last()))


# --- current members ----------------------------------------------------------

def current_members_by_type(scd_dim: DataFrame) -> DataFrame:
    """Current members per membership type, from the versioned dimension.

    A version key is its type, ``_`` and a version number; the versions of
    a type are rolled up to the type.  Only current rows (flag ``Y``) count.
    Per type: its name, current member rows, distinct current passengers,
    the versions they hold and their discounted fees.  Most members first.
    """
    current = scd_dim.where(F.col("current_flag") == "Y").select(
        F.regexp_replace("membershiptypeid", "_[0-9]+$", "").alias("membershiptypeid"),
        F.col("membershiptypeid").alias("version_key"), "membershipname", "passid", "fee")
    per_type = current.groupBy("membershiptypeid", "membershipname").agg(
        F.count(F.lit(1)).alias("current_members"),
        F.countDistinct("passid").alias("current_passengers"),
        F.countDistinct("version_key").alias("versions"),
        F.sum("fee").cast(T.DecimalType(28, 4)).alias("current_fees"))
    return (per_type.select("membershiptypeid", "membershipname", "current_members",
                            F.col("current_passengers").cast("bigint").alias("current_passengers"),
                            F.col("versions").cast("bigint").alias("versions"), "current_fees")
            .orderBy(F.col("current_members").desc(), F.col("membershiptypeid").asc()))


def ticket_sales_by_membership(fact_l0: DataFrame, membership_scd: DataFrame) -> DataFrame:
    """Ticket sales by the membership type that the passenger held on the day
    of the flight; type NULL for passengers who held none.

    Overlapping records of one type are merged into periods that do not
    overlap, so a sale meets each type at most once.  Records are reduced to
    one per join date first, which bounds the window by the calendar.  Sales meet
    the hashed periods as they are: few passengers fly twice a day, so sums per day
    would be shuffled for nothing.  A passenger who holds two types counts under both.
    """
    kind = F.regexp_replace("membershiptypeid", "_[0-9]+$", "")
    records = (membership_scd.where(F.col("joindate") <= F.col("enddate"))
               .groupBy("passid", kind.alias("membershiptypeid"), "joindate")
               .agg(F.max("enddate").alias("enddate"), F.min("membershipname").alias("membershipname")))
    dates = Window.partitionBy("passid", "membershiptypeid").orderBy("joindate")
    before = F.max("enddate").over(dates.rowsBetween(Window.unboundedPreceding, -1))
    periods = (records.withColumn("opens", F.coalesce(F.col("joindate") > before, F.lit(True)).cast("int"))
               .withColumn("period", F.sum("opens").over(dates))
               .groupBy(F.col("passid").alias("holder"), "membershiptypeid", "period")
               .agg(F.min("joindate").alias("since"), F.max("enddate").alias("until"),
                    F.min("membershipname").alias("membershipname")))
    held = fact_l0.select("passid", "dateid", "total_passengers", "total_paid_ticket", "total_agent_profit").join(
        periods.hint("shuffle_hash"), (F.col("passid") == F.col("holder")) &
        F.col("dateid").between(F.col("since"), F.col("until")), "left")
    # Grouped by another expression than the join's key, the sums get a small shuffle of
    # their own, and adaptive execution is free to split the guest account in the join.
    per_passenger = held.groupBy("membershiptypeid", F.coalesce("holder", "passid").alias("passid")).agg(
        F.min("membershipname").alias("membershipname"), F.sum("total_passengers").alias("tickets"),
        F.sum("total_paid_ticket").alias("paid"), F.sum("total_agent_profit").alias("profit"))
    return per_passenger.groupBy("membershiptypeid").agg(
        F.min("membershipname").alias("membershipname"), F.count("passid").alias("passengers"),
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.sum("paid").cast("decimal(32,2)").alias("total_paid"),
        F.sum("profit").cast("decimal(33,2)").alias("total_agent_profit"))
