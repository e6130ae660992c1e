"""End-to-end jobs that publish tables.

Each job writes its tables under a root folder and returns one summary row
per table.  Tables are published whole: Spark writes ``_SUCCESS`` only after
all tasks commit, and a table without it counts as absent.  With
``resume=True`` a table that is already complete is kept, so a job stopped
at any point and started again finishes with the same tables and rows as an
uninterrupted run, without redoing finished tables.

Layout under the root::

    raw/<source>            load_sources
    audit/<check>           audit_sources
    clean/<table>_2         clean_sources
    warehouse/<table>       build_warehouse_l2 and build_warehouse_l0
    reports/<report>        run_reports
    yearly/<fact>           publish_facts_by_year
    dropped/tickets         trace_dropped_tickets

The ``*_run`` functions take a session and a source folder, use a fresh root
under the session's shared folder, and return the summary.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import join_path, new_run_dir
from ..operators import quality
from ..sources import SOURCE_TABLES, is_published, publish, read_source, read_table
from ..sources.reader import source_path
from ..sources.sink import list_files, published_at, write_table
from . import audits, dimensions, queries, reports, yearly
from .cleaning import CLEANED_TABLES, clean_tickets
from .warehouse import Warehouse

COUNT_SCHEMA = "table_name string, row_count bigint"


def _counts(spark: SparkSession, rows: list[tuple[str, int]], schema: str = COUNT_SCHEMA) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _publish_all(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], root: str,
                 resume: bool | int) -> list[tuple[str, int]]:
    """Publish each table in order; tables are built only when needed.

    Rows are counted by the job that writes them.  The count sits on the rows as
    they are written, after the last shuffle, where Spark counts a task that
    had to be repeated once."""
    out = []
    for name, build in tables.items():
        path = join_path(root, name)
        if resume:
            if is_published(spark, path, int(resume)):
                out.append((name, spark.read.parquet(path).count()))
                continue
        written = Observation()
        write_table(build().observe(written, F.count(F.lit(1)).alias("row_count")), path)
        out.append((name, written.get.get("row_count", 0)))
    return out


# --- load ------------------------------------------------------------------------

def load_sources(spark: SparkSession, source_dir: str, root: str,
                 resume: bool | int = False) -> DataFrame:
    """Read the twelve sources with their declared schemas and store them as
    raw tables.  Every schema is checked before anything is written; a
    missing column or a lossy type raises.  Rows are not changed."""
    raw = {name: read_source(spark, source_dir, name) for name in SOURCE_TABLES}
    rows = _publish_all(spark, {n: (lambda df=df: df) for n, df in raw.items()},
                        join_path(root, "raw"), resume)
    return _counts(spark, rows)


# --- audit -----------------------------------------------------------------------

AUDIT_CHECKS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "wake_category": queries.audit_wake_category,
    "aircraft_model_missing": queries.audit_missing_aircraft_model,
    "fare_negative": queries.audit_negative_fares,
    "aircraft_orphan": queries.audit_orphan_flight_aircraft,
    "flight_orphan": queries.audit_orphan_ticket_flights,
    "age_negative": queries.audit_negative_ages,
    "distance_negative": queries.audit_negative_distances,
    "airline_id_negative": queries.audit_negative_airline_ids,
    "airline_country_unknown": queries.audit_unknown_airline_country,
    "airport_duplicates": queries.audit_duplicate_airports,
    "airport_named": queries.audit_airport_by_name,
}

# Per-column checks of missing codes: check name, table and column.
MISSING_CODE_CHECKS = [
    ("airline_iatacode_missing", "airlines", "iatacode"),
    ("airline_icao_missing", "airlines", "icao"),
    ("airline_callsign_missing", "airlines", "callsign"),
    ("airport_iata_faacode_missing", "airports", "iata_faacode"),
    ("airport_icao_missing", "airports", "icao"),
]


def audit_tables(spark: SparkSession, source_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """The sixteen checks over the raw tables, each as a lazy builder."""
    tables: dict[str, Callable[[], DataFrame]] = {
        name: (lambda fn=fn: fn(spark, source_dir)) for name, fn in AUDIT_CHECKS.items()}
    for name, table, column in MISSING_CODE_CHECKS:
        tables[name] = (lambda t=table, c=column:
                        quality.missing(read_source(spark, source_dir, t), c))
    return tables


def audit_sources(spark: SparkSession, source_dir: str, root: str,
                  resume: bool | int = False) -> DataFrame:
    """Run the sixteen checks, store each check's offending rows as its own
    table, and return ``(check_name, offending)``.  The raw tables are only
    read."""
    rows = _publish_all(spark, audit_tables(spark, source_dir), join_path(root, "audit"), resume)
    return spark.createDataFrame(rows, "check_name string, offending bigint")


# --- clean -----------------------------------------------------------------------

def clean_sources(spark: SparkSession, source_dir: str, root: str,
                  resume: bool | int = False) -> DataFrame:
    """Store the twelve cleaned tables and return rows in and out per table.

    Tickets are cleaned against the *stored* cleaned flights, so flights are
    always published first.
    """
    wh = Warehouse(spark, source_dir)
    clean_root = join_path(root, "clean")
    builders: dict[str, Callable[[], DataFrame]] = {}
    for source, cleaned in CLEANED_TABLES.items():
        if source == "tickets":
            continue
        builders[cleaned] = (lambda c=cleaned: wh.cleaned(c))
    rows_out = dict(_publish_all(spark, builders, clean_root, resume))
    flights_2 = read_table(spark, join_path(clean_root, "flights_2"))
    rows_out.update(_publish_all(
        spark, {"tickets_2": lambda: clean_tickets(wh.raw("tickets"), flights_2)},
        clean_root, resume))
    rows = [(cleaned, wh.raw(source).count(), rows_out[cleaned])
            for source, cleaned in CLEANED_TABLES.items()]
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint")


def read_cleaned(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse over the cleaned tables stored under ``root``."""
    clean_root = join_path(root, "clean")
    return Warehouse.from_cleaned(spark, {name: read_table(spark, join_path(clean_root, name))
                                          for name in CLEANED_TABLES.values()})


# --- build -----------------------------------------------------------------------

def warehouse_l2_tables(wh: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """The seventeen summary-level tables, in publishing order."""
    spark = wh.spark
    return {
        "source_airports_dim_2": lambda: wh.source_airports,
        "destin_airports_dim_2": lambda: wh.dest_airports,
        "airline_services_dim_2": lambda: wh.airline_services_2,
        "airline_service_bridge_2": lambda: wh.provides_2,
        "airport_dim_2": lambda: dimensions.airport_dim(wh.airports_2),
        "airline_dim_2": lambda: dimensions.airline_dim(wh.airlines_2, wh.provides_2),
        "route_fact_2": lambda: wh.route_fact_l2,
        "membership_type_scd_dim_2": lambda: wh.membership_scd,
        "age_category_dim_2": lambda: dimensions.age_category_dim(spark),
        "flight_type_dim_2": lambda: dimensions.flight_type_dim(spark),
        "flight_class_dim_2": lambda: dimensions.flight_class_dim(spark),
        "membership_type_dim_2": lambda: wh.membershipjoinrecords_2,
        "passenger_nationality_dim_2": lambda: dimensions.nationality_dim(wh.passengers_2),
        "membership_sales_fact_2": lambda: wh.membership_fact_l2,
        "flight_dim_2": lambda: dimensions.flight_dim(wh.flights_2),
        "flight_date_dim_2": lambda: dimensions.flight_date_dim_l2(wh.flights_2),
        "transaction_fact_2": lambda: wh.transaction_fact_l2,
    }


def warehouse_l0_tables(wh: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """The sixteen detail-level tables, in publishing order."""
    return {
        "route_dim": lambda: dimensions.route_dim(wh.routes_2),
        "source_airports_dim": lambda: wh.source_airports,
        "destin_airports_dim": lambda: wh.dest_airports,
        "airline_services_dim": lambda: wh.airline_services_2,
        "airline_service_bridge": lambda: wh.provides_2,
        "airline_dim": lambda: dimensions.airline_dim(wh.airlines_2, wh.provides_2),
        "route_fact": lambda: wh.route_fact_l0,
        "membership_type_scd_dim": lambda: wh.membership_scd,
        "passenger_dim": lambda: wh.passengers_2,
        "membership_sales_fact": lambda: wh.membership_fact_l0,
        "flight_dim": lambda: dimensions.flight_dim(wh.flights_2),
        "passenger_nationality_dim": lambda: dimensions.nationality_dim(wh.passengers_2),
        "flight_date_dim": lambda: dimensions.flight_date_dim_l0(wh.flights_2),
        "source_country_dim": lambda: dimensions.source_country_dim(wh.source_airports),
        "destination_country_dim": lambda: dimensions.dest_country_dim(wh.dest_airports),
        "transaction_fact": lambda: wh.transaction_fact_l0,
    }


def build_warehouse_l2(spark: SparkSession, root: str, resume: bool | int = False) -> DataFrame:
    """Publish the summary star from the cleaned tables stored under ``root``."""
    wh = read_cleaned(spark, root)
    rows = _publish_all(spark, warehouse_l2_tables(wh), join_path(root, "warehouse"), resume)
    return _counts(spark, rows)


def build_warehouse_l0(spark: SparkSession, root: str, resume: bool | int = False) -> DataFrame:
    """Publish the detail star from the cleaned tables stored under ``root``."""
    wh = read_cleaned(spark, root)
    rows = _publish_all(spark, warehouse_l0_tables(wh), join_path(root, "warehouse"), resume)
    return _counts(spark, rows)


# --- reports ---------------------------------------------------------------------

def report_tables(spark: SparkSession, root: str) -> dict[str, Callable[[], DataFrame]]:
    """The sixteen reports over the published warehouse tables."""
    wroot = join_path(root, "warehouse")

    def t(name: str) -> DataFrame:
        return read_table(spark, join_path(wroot, name))

    def any_airports(suffix: str) -> DataFrame:
        return dimensions.any_airports(t(f"source_airports_dim{suffix}"),
                                       t(f"destin_airports_dim{suffix}"))

    return {
        "top_airports_by_age_l2": lambda: reports.top_airports_by_age_l2(
            t("transaction_fact_2"), t("source_airports_dim_2")),
        "new_members_by_month_l2": lambda: reports.new_members_by_month_l2(
            t("membership_sales_fact_2")),
        "agent_profit_cube_l2": lambda: reports.agent_profit_cube_l2(
            t("transaction_fact_2"), t("source_airports_dim_2"), t("destin_airports_dim_2")),
        "airport_airline_profit_l2": lambda: reports.airport_airline_profit(
            t("transaction_fact_2"), any_airports("_2")),
        "membership_sales_trend_l2": lambda: reports.membership_sales_trend_l2(
            t("membership_sales_fact_2")),
        "city_route_rank_l2": lambda: reports.city_route_rank(
            t("route_fact_2"), t("destin_airports_dim_2")),
        "route_cube_l2": lambda: reports.route_cube(
            t("route_fact_2"), t("source_airports_dim_2"), t("destin_airports_dim_2")),
        "passenger_age_rollup_l2": lambda: reports.passenger_age_rollup_l2(
            t("transaction_fact_2"), t("source_airports_dim_2"), t("destin_airports_dim_2")),
        "top_airports_by_age_l0": lambda: reports.top_airports_by_age_l0(
            t("transaction_fact"), t("source_airports_dim")),
        "new_members_by_month_l0": lambda: reports.new_members_by_month_l0(
            t("membership_sales_fact")),
        "agent_profit_cube_l0": lambda: reports.agent_profit_cube_l0(t("transaction_fact")),
        "airport_airline_profit_l0": lambda: reports.airport_airline_profit(
            t("transaction_fact"), any_airports("")),
        "membership_sales_trend_l0": lambda: reports.membership_sales_trend_l0(
            t("membership_sales_fact")),
        "city_route_rank_l0": lambda: reports.city_route_rank(
            t("route_fact"), t("destin_airports_dim")),
        "route_cube_l0": lambda: reports.route_cube(
            t("route_fact"), t("source_airports_dim"), t("destin_airports_dim")),
        "passenger_age_rollup_l0": lambda: reports.passenger_age_rollup_l0(
            t("transaction_fact"), t("source_airports_dim"), t("destin_airports_dim")),
    }


def run_reports(spark: SparkSession, root: str, resume: bool | int = False) -> DataFrame:
    """Run the sixteen reports over the published tables under ``root``, store
    each result in its stated row order, and return ``(report_name,
    row_count)``.

    A report's size is bounded by its labels, so each is one file: Spark reads
    several files back in any order."""
    def in_order(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: (build().withColumn("_place", F.monotonically_increasing_id()).repartition(1)
                        .sortWithinPartitions("_place").drop("_place"))

    tables = {name: in_order(build) for name, build in report_tables(spark, root).items()}
    rows = _publish_all(spark, tables, join_path(root, "reports"), resume)
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


# --- refresh ---------------------------------------------------------------------

def _resume_from(spark: SparkSession, source_dir: str, root: str) -> int:
    """Since when tables under ``root`` come from the present source files.

    The files' names, sizes and times are stored with the run.  When they have
    changed, the new state is recorded, and tables finished before are stale."""
    path = join_path(root, "sources")
    state = [file for name in SOURCE_TABLES for file in list_files(spark, source_path(source_dir, name))]
    if not is_published(spark, path) or sorted(map(tuple, spark.read.parquet(path).collect())) != sorted(state):
        write_table(spark.createDataFrame(state, "file string, size bigint, modified bigint"), path)
    return published_at(spark, path)


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str,
                      resume: bool = True) -> DataFrame:
    """Audit, clean, build both levels and run all reports under ``root``.

    Steps run in that order; each table is published only when complete, and
    a restarted run keeps those that were made from the present source files.
    After new data has arrived, every table is built again.  Returns one row
    per table: cleaned tables, both stars and the reports.
    """
    resume = _resume_from(spark, source_dir, root) if resume else False
    audit_sources(spark, source_dir, root, resume)
    cleaned = clean_sources(spark, source_dir, root, resume).select(
        "table_name", F.col("rows_out").alias("row_count"))
    l2 = build_warehouse_l2(spark, root, resume)
    l0 = build_warehouse_l0(spark, root, resume)
    reported = run_reports(spark, root, resume).withColumnRenamed("report_name", "table_name")
    return cleaned.unionByName(l2).unionByName(l0).unionByName(reported)


# --- reconcile -------------------------------------------------------------------

# Measures compared between the levels: name, summary table, detail table, column.
RECONCILED_MEASURES = [
    ("paid", "transaction", "total_paid_ticket"),
    ("profit", "transaction", "total_agent_profit"),
    ("tickets", "transaction", "total_passengers"),
    ("members", "membership", "total_members"),
    ("membership_sales", "membership", "total_membershipsales"),
    ("routes", "route", "total_number_of_routes"),
    ("distance", "route", "total_distance"),
]

_TOTAL = T.DecimalType(38, 4)


def reconcile_levels(l2: dict[str, DataFrame], l0: dict[str, DataFrame]) -> DataFrame:
    """Compare the additive totals of the summary and detail facts.

    ``l2`` and ``l0`` map ``transaction``, ``membership`` and ``route`` to
    the facts of each level.  One global aggregate per fact and level; each
    is a single row, so the comparison itself is tiny.
    """
    def totals(facts: dict[str, DataFrame], level: str) -> DataFrame:
        parts = []
        for fact in ("transaction", "membership", "route"):
            cols = [m for m in RECONCILED_MEASURES if m[1] == fact]
            agg = facts[fact].agg(*[F.coalesce(F.sum(c).cast(_TOTAL), F.lit(0).cast(_TOTAL))
                                    .alias(name) for name, _, c in cols])
            stacked = agg.select(F.explode(F.array(*[
                F.struct(F.lit(name).alias("measure"), F.col(name).alias(level))
                for name, _, _ in cols])).alias("m")).select("m.*")
            parts.append(stacked)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    joined = totals(l2, "l2_total").join(totals(l0, "l0_total"), "measure")
    order = F.array_position(F.array(*[F.lit(m[0]) for m in RECONCILED_MEASURES]), F.col("measure"))
    return (joined.select("measure", "l2_total", "l0_total",
                          (F.col("l2_total") == F.col("l0_total")).alias("agree"))
            .orderBy(order))


def reconcile_warehouse(wh: Warehouse) -> DataFrame:
    return reconcile_levels(
        {"transaction": wh.transaction_fact_l2, "membership": wh.membership_fact_l2,
         "route": wh.route_fact_l2},
        {"transaction": wh.transaction_fact_l0, "membership": wh.membership_fact_l0,
         "route": wh.route_fact_l0})


def publish_levels(spark: SparkSession, source_dir: str, root: str) -> None:
    """Publish the cleaned tables and both stars under ``root``."""
    clean_sources(spark, source_dir, root)
    build_warehouse_l2(spark, root)
    build_warehouse_l0(spark, root)


def reconcile_published(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Compare the six facts stored under ``root`` with what the present
    sources give, row by row; a stale or damaged table does not agree.  The
    stored tables are only read.  Without a stored warehouse both levels are
    published first."""
    paths = {fact + level: join_path(root, "warehouse", fact + level)
             for level in (audits.SUMMARY, "") for fact in audits.FACTS}
    if not any(is_published(spark, path) for path in paths.values()):
        publish_levels(spark, source_dir, root)
    return audits.compare_facts({name: read_table(spark, path) for name, path in paths.items()},
                                Warehouse(spark, source_dir))


def audit_star_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the facts stored under ``root`` whose key is not in the stored
    dimension, so that a join of the two loses them."""
    names = [*warehouse_l2_tables(Warehouse(spark, None)), *warehouse_l0_tables(Warehouse(spark, None))]
    return audits.unmatched_star_keys(spark, {
        name: read_table(spark, join_path(root, "warehouse", name)) for name in names})


def trace_dropped_tickets(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Store the tickets that never reach the transaction facts, each with its
    reason, and return tickets and payments per reason."""
    wh = Warehouse(spark, source_dir)
    dropped = publish(spark, audits.dropped_tickets(wh), join_path(root, "dropped"), "tickets")
    return audits.ticket_account(spark, wh.raw("tickets"), dropped)


# --- runs over a source folder ----------------------------------------------------

def load_sources_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_sources(spark, source_dir, new_run_dir(spark, "load"))


def audit_sources_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_sources(spark, source_dir, new_run_dir(spark, "audit"))


def clean_sources_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_sources(spark, source_dir, new_run_dir(spark, "clean"))


def build_warehouse_l2_run(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "build-l2")
    clean_sources(spark, source_dir, root)
    return build_warehouse_l2(spark, root)


def build_warehouse_l0_run(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "build-l0")
    clean_sources(spark, source_dir, root)
    return build_warehouse_l0(spark, root)


def run_reports_run(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "reports")
    publish_levels(spark, source_dir, root)
    return run_reports(spark, root)


def refresh_warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_warehouse(spark, source_dir, new_run_dir(spark, "refresh"))


def reconcile_levels_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_warehouse(Warehouse(spark, source_dir))


def reconcile_published_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_published(spark, source_dir, new_run_dir(spark, "reconcile"))


def audit_star_keys_run(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "star-keys")
    publish_levels(spark, source_dir, root)
    return audit_star_keys(spark, root)


def trace_dropped_tickets_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return trace_dropped_tickets(spark, source_dir, new_run_dir(spark, "dropped"))


def publish_facts_by_year_run(spark: SparkSession, source_dir: str) -> DataFrame:
    root = join_path(new_run_dir(spark, "by-year"), "yearly")
    return yearly.publish_facts_by_year(spark, Warehouse(spark, source_dir), root)
