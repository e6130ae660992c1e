"""Warehouse rules on hand-built edge rows: cleaning, bridge weights,
versions, classes, and the level differences of the reports."""

from __future__ import annotations

from decimal import Decimal

from minidata import DAY, D, write_sources

from starmart.plans import queries


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_keeps_nulls_and_cascades_to_tickets(spark):
    src = write_sources(spark, {
        "airlines": [(10, "A", None, None, None, "X", "Y"), (11, "B", None, None, None, "X", "N"),
                     (12, "C", None, None, None, "X", "n"), (13, "D", None, None, None, "X", None),
                     (-1, "Unknown", None, None, None, "Unknown", "Y")],
        "flights": [(1, 1, "T1", DAY(2010, 1, 1), D("100.00")),
                    (2, 1, "T1", DAY(2010, 1, 1), D("-1.00")),
                    (3, 1, "T1", DAY(2010, 1, 1), None)],
        "tickets": [(1, 5, D("100.00")), (1, 5, D("100.00")), (2, 5, D("1.00")), (9, 5, D("1.00"))],
        "membershipjoinrecords": [(5, "M3", DAY(2010, 1, 1), None, None),
                                  (5, "M3", DAY(2010, 1, 1), None, "")],
    })
    assert sorted(r.airlineid for r in queries.clean_airlines(spark, src).collect()) == [10, 11, 13]
    assert sorted(r.flightid for r in queries.clean_flights(spark, src).collect()) == [1, 3]
    # The ticket of the negative-fare flight passes the orphan audit but is cleaned away.
    assert sorted(r.flightid for r in queries.audit_orphan_ticket_flights(spark, src).collect()) == [9]
    assert sorted(r.flightid for r in queries.clean_tickets(spark, src).collect()) == [1, 1]
    promos = sorted(r.promotion for r in queries.clean_join_records(spark, src).collect())
    assert promos == ["", "P6"]
    p6 = [r for r in queries.clean_promotions(spark, src).collect() if r.promotionid == "P6"]
    assert p6 and p6[0].discount == Decimal("0.00") and p6[0].enddate == DAY(2014, 12, 31)


def test_airline_bridge_weight_and_ordered_services(spark):
    src = write_sources(spark, {
        "airlines": [(10, "Test Air", None, None, None, "X", "Y"),
                     (11, "No Service", None, None, None, "X", "Y")],
        "provides": [(10, 10), (10, 9)],
    })
    assert _rows(queries.dim_airline(spark, src)) == [(10, "Test Air", 0.5, "9_10")]


def test_membership_versions_share_a_day_and_flag_the_current_year(spark):
    src = write_sources(spark, {
        "membershipjoinrecords": [
            (1, "M1", DAY(2010, 1, 1), DAY(2014, 5, 1), "P1"),
            (2, "M1", DAY(2010, 1, 1), DAY(2015, 5, 1), "P1"),
            (3, "M1", DAY(2010, 2, 1), None, None),
            (4, "M1", None, None, None)],
    })
    got = sorted((r.passid, r.membershiptypeid, r.current_flag, r.fee)
                 for r in queries.dim_membership_scd(spark, src).collect())
    assert got == [(1, "M1_1", "Y", Decimal("90.0000")), (2, "M1_1", "N", Decimal("90.0000")),
                   (3, "M1_2", "N", Decimal("100.0000")), (4, "M1_3", "N", Decimal("100.0000"))]


def _one_flight_network(tickets, passengers, fare="100.00"):
    return {
        "routes": [(1, 10, 1, 2, D("500.00"), D("10.00"))],
        "flights": [(1, 1, "T1", DAY(2011, 3, 5), D(fare))],
        "passengers": passengers,
        "tickets": tickets,
    }


def test_summary_class_uses_the_grouped_payment(spark):
    src = write_sources(spark, _one_flight_network(
        tickets=[(1, 1, D("110.00")), (1, 2, D("110.00"))],
        passengers=[(1, 30, "Testland"), (2, 30, "Testland")]))
    l2 = queries.fact_transaction_l2(spark, src).collect()
    assert len(l2) == 1 and l2[0].total_paid_ticket == Decimal("220.00") and l2[0].classid == 1
    assert l2[0].dateid == "05032011" and l2[0].flighttypeid == 1 and l2[0].total_flight_ages == 60
    classes = sorted(r.classid for r in queries.band_fare_class(spark, src).collect())
    assert classes == [3, 3]


def test_repeat_tickets_weigh_ages_differently_by_level(spark):
    src = write_sources(spark, _one_flight_network(
        tickets=[(1, 1, D("100.00")), (1, 1, D("120.00"))],
        passengers=[(1, 40, "Testland")]))
    l2 = {r.passenger_type: r.average_passenger_age
          for r in queries.passenger_age_rollup_l2(spark, src).collect()
          if r.source_country == "Testland" and r.destination_country == "Testland"}
    l0 = {r.passenger_type: r.average_passenger_age
          for r in queries.passenger_age_rollup_l0(spark, src).collect()
          if r.source_country == "Testland" and r.destination_country == "Testland"}
    fixed = {r.passenger_type: r.average_passenger_age
             for r in queries.passenger_age_rollup_corrected(spark, src).collect()
             if r.source_country == "Testland" and r.destination_country == "Testland"}
    assert l2 == {"Adult": 40.0}
    assert l0 == {"Adult": 20.0}
    assert fixed == {"Adult": 40.0}
    l0_fact = queries.fact_transaction_l0(spark, src).collect()
    assert len(l0_fact) == 1 and l0_fact[0].total_passengers == 2
    assert l0_fact[0].total_agent_profit == Decimal("20.00")


def test_parallel_routes_average_distance_by_level(spark):
    src = write_sources(spark, {
        "routes": [(1, 10, 1, 2, D("100.00"), D("1.00")), (2, 10, 1, 2, D("300.00"), D("1.00"))],
    })

    def cell(df):
        return [r.average_distance for r in df.collect()
                if r.departure_city == "Aville" and r.arrival_city == "Bville"
                and r.departure_country == "Testland"][0]

    assert cell(queries.route_cube_l2(spark, src)) == 400.0
    assert cell(queries.route_cube_l0(spark, src)) == 200.0
    assert cell(queries.route_cube_corrected(spark, src)) == 200.0


def test_route_cube_arrival_country_label(spark):
    src = write_sources(spark, {"routes": [(1, 10, 1, 3, D("100.00"), D("1.00"))]})
    detail = [r for r in queries.route_cube_l2(spark, src).collect()
              if r.departure_city == "Aville" and r.arrival_city == "Cville"
              and r.departure_country == "Testland" and r.arrival_country != "Any Country"]
    assert {r.arrival_country for r in detail} == {"Testland"}
    fixed = [r for r in queries.route_cube_corrected(spark, src).collect()
             if r.departure_city == "Aville" and r.arrival_city == "Cville"
             and r.departure_country == "Testland" and r.arrival_country != "Any Country"]
    assert {r.arrival_country for r in fixed} == {"Otherland"}


def test_either_endpoint_profit_counts_both_ends(spark):
    src = write_sources(spark, {
        "routes": [(1, 10, 1, 2, D("1.00"), D("1.00")), (2, 10, 1, 1, D("1.00"), D("1.00"))],
        "flights": [(1, 1, "T1", DAY(2011, 1, 1), D("100.00")),
                    (2, 2, "T1", DAY(2011, 1, 1), D("100.00"))],
        "passengers": [(1, 30, "Testland")],
        "tickets": [(1, 1, D("110.00")), (2, 1, D("105.00"))],
    })
    for fn in (queries.airport_airline_profit_l2, queries.airport_airline_profit_l0):
        got = {(r.airportid, r.airlineid): r.total_agent_profit for r in fn(spark, src).collect()}
        assert got[("1", "All Airlines")] == Decimal("15.00")
        assert got[("2", "All Airlines")] == Decimal("10.00")
        assert got[("All Airports", "All Airlines")] == Decimal("25.00")
        order = [r.airportid for r in fn(spark, src).collect()]
        assert order[-1] == "All Airports"


def test_detail_profit_cube_calls_economy_first_class(spark):
    src = write_sources(spark, _one_flight_network(
        tickets=[(1, 1, D("110.00")), (1, 2, D("160.00"))],
        passengers=[(1, 30, "Testland"), (2, 31, "Testland")]))

    def classes(df):
        return {r.flight_class for r in df.collect()}

    assert classes(queries.agent_profit_cube_l0(spark, src)) == {"First Class", "Business Class",
                                                                  "Any Class"}
    assert classes(queries.agent_profit_cube_corrected(spark, src)) == {
        "Economy Class", "Business Class", "Any Class"}
    assert classes(queries.agent_profit_cube_l2(spark, src)) == {
        "Economy Class", "Business Class", "Any Class"}


def test_service_route_share_adds_up_to_routes(spark, sf001):
    shares = queries.service_route_share(spark, sf001).collect()
    routes = queries.fact_route_l2(spark, sf001)
    airlines = {r.airlineid for r in queries.dim_airline(spark, sf001).collect()}
    expected = sum(r.total_number_of_routes for r in routes.collect() if r.airlineid in airlines)
    assert abs(sum(r.weighted_routes for r in shares) - expected) < 1e-6
    src = write_sources(spark, {
        "airlines": [(10, "Two Services", None, None, None, "X", "Y"),
                     (11, "One Service", None, None, None, "X", "Y")],
        "provides": [(10, 9), (10, 10), (11, 10)],
        "routes": [(1, 10, 1, 2, D("1.00"), D("1.00")), (2, 10, 2, 1, D("1.00"), D("1.00")),
                   (3, 11, 1, 3, D("1.00"), D("1.00"))],
    })
    got = {r.serviceid: (r.weighted_routes, r.airlines)
           for r in queries.service_route_share(spark, src).collect()}
    assert got == {9: (1.0, 1), 10: (2.0, 2)}


def test_route_fact_by_month_counts_every_cleaned_flight(spark):
    src = write_sources(spark, {
        "airlines": [(10, "A", None, None, None, "X", "Y")],
        "routes": [(1, 10, 1, 2, D("1.00"), D("1.00")), (2, 99, 1, 3, D("1.00"), D("1.00"))],
        "flights": [(1, 1, "T1", DAY(2010, 1, 5), D("100.00")),
                    (2, 1, "T1", DAY(2010, 1, 20), D("100.00")),
                    (3, 1, "T1", DAY(2010, 2, 1), D("100.00")),
                    (4, 1, "T1", None, D("100.00")),
                    (5, 2, "T1", DAY(2010, 1, 1), D("100.00")),
                    (6, 1, "T1", DAY(2010, 1, 7), D("-1.00"))],
        "tickets": [(1, 5, D("100.00")), (1, 6, None), (2, None, D("50.00")),
                    (6, 5, D("10.00")), (5, 5, D("10.00")), (99, 5, D("10.00"))],
    })
    got = sorted(_rows(queries.route_fact_by_month(spark, src)),
                 key=lambda r: (r[3] is None, r[3] or DAY(1, 1, 1)))
    assert got == [(10, 1, 2, DAY(2010, 1, 1), 2, 3, D("150.00")),
                   (10, 1, 2, DAY(2010, 2, 1), 1, 0, None),
                   (10, 1, 2, None, 1, 0, None)]


def test_current_members_roll_versions_up_to_their_type(spark):
    src = write_sources(spark, {
        "membershipjoinrecords": [
            (5, "M3", DAY(2010, 1, 1), DAY(2014, 6, 1), "P1"),
            (6, "M3", DAY(2010, 1, 1), DAY(2014, 7, 1), None),
            (5, "M3", DAY(2011, 1, 1), DAY(2014, 1, 1), "P1"),
            (7, "M3", DAY(2012, 1, 1), DAY(2013, 1, 1), "P1"),
            (8, "M1", None, DAY(2014, 2, 2), "P1"),
            (9, "M9", DAY(2010, 1, 1), DAY(2014, 1, 1), "P1"),
            (10, "M1", DAY(2010, 1, 1), None, "P1")],
    })
    got = _rows(queries.current_members_by_type(spark, src))
    assert got == [("M3", "Gold", 3, 2, 2, D("1677.2000")),
                   ("M1", "Blue", 1, 1, 1, D("90.0000"))]
