"""Itinerary joins on a hand-worked example, and the summary-based reports
against plain computations over full itinerary rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchtrip import jobs
from matchtrip.functions.money import mean_price
from matchtrip.functions.teams import has_both_teams
from matchtrip.plans import itinerary, reports
from matchtrip.plans.data import TripData
from matchtrip.session import written
from matchtrip.sources import schemas
from matchtrip.sources.tables import RawTables

T = dt.datetime
D = dt.date


@pytest.fixture(scope="module")
def worked(spark):
    """One match in Munich at 2024-05-02 20:00 with flights on and around
    every bound of the travel bands (all values made up for the test)."""
    matches = spark.createDataFrame(
        [("m1", D(2024, 5, 2), T(2024, 5, 2, 20), ["a fc", "b fc"], "munich", "germany", "football", "arena", "cup")],
        schemas.MATCHES,
    )
    tickets = spark.createDataFrame(
        [("m1", D(2024, 4, 1), "x", "y", 120.0), ("m1", D(2024, 4, 2), "x", "y", 80.0)], schemas.TICKETS
    )
    f = [
        (1, "London", "Munich", "A", T(2024, 5, 1, 8), T(2024, 5, 1, 10), 100.0),
        (2, "London", "Munich", "A", T(2024, 5, 1, 8), T(2024, 5, 1, 10), 111.0),
        (3, "London", "Munich", "A", T(2024, 5, 2, 13), T(2024, 5, 2, 15), 50.0),
        (4, "London", "Munich", "A", T(2024, 4, 29, 18), T(2024, 4, 29, 20), 50.0),
        (5, "Paris", "Munich", "A", T(2024, 5, 1, 10), T(2024, 5, 1, 12), 70.0),
        (6, "Munich", "London", "B", T(2024, 5, 4, 9), T(2024, 5, 4, 11), 90.0),
        (7, "Munich", "Rome", "B", T(2024, 5, 4, 9, 30), T(2024, 5, 4, 11), 130.0),
        (8, "Munich", "London", "B", T(2024, 5, 5, 18), T(2024, 5, 5, 20), 50.0),
        (9, "Munich", "London", "B", T(2024, 5, 2, 23), T(2024, 5, 3, 1), 50.0),
    ]
    flights = spark.createDataFrame(
        [(i, dep, arr, al, 0, [], T(2024, 4, 1), "X", o, "Y", d, p) for i, o, d, al, dep, arr, p in f],
        schemas.FLIGHTS,
    )
    rentals = spark.createDataFrame(
        [
            (11, "r1", "d", 60.0, "munich", "DE", "2024-04-01", D(2024, 5, 1), D(2024, 5, 4)),
            (12, "r2", "d", 50.0, "munich", "DE", "2024-04-01", D(2024, 5, 1), D(2024, 5, 3)),
            (13, "r3", "d", 40.0, "munich", "DE", "2024-04-01", D(2024, 5, 2), D(2024, 5, 4)),
        ],
        schemas.RENTALS,
    )
    h = [(21, 150.0, D(2024, 5, 1), D(2024, 5, 4)), (22, 130.0, D(2024, 5, 2), D(2024, 5, 4)),
         (23, 100.0, D(2024, 5, 1), D(2024, 5, 3))]
    hotels = spark.createDataFrame(
        [(i, "h", "munich", "DE", "a", 8.0, 20.0, p, D(2024, 4, 1), ci, co, (co - ci).days) for i, p, ci, co in h],
        schemas.HOTELS,
    )
    priced = itinerary.lowest_ticket_per_match(matches, tickets)
    trips = itinerary.round_trips(priced, flights)
    return dict(priced=priced, flights=flights, trips=trips, rentals=rentals, hotels=hotels)


def test_legs_and_round_trip(worked):
    inbound = itinerary.inbound_legs(worked["priced"], worked["flights"])
    got = sorted((r.origin, r.price, r.arrival_flight_id) for r in inbound.collect())
    assert got == [("London", 105.5, 2), ("Paris", 70.0, 5)]
    outbound = itinerary.outbound_legs(worked["priced"], worked["flights"])
    got = sorted((r.return_city, r.price, r.departure_flight_id) for r in outbound.collect())
    assert got == [("London", 110.0, 6), ("Rome", 110.0, 7)]
    trips = worked["trips"].collect()
    assert [(t.origin, t.flight_price, t.arrival_date, t.departure_date) for t in trips] == [
        ("London", 215.5, D(2024, 5, 1), D(2024, 5, 4))
    ]
    assert trips[0].lowest_ticket_price == 80.0


def test_lodging_fits(worked):
    r = itinerary.rental_itineraries(worked["trips"], worked["rentals"])
    assert sorted((x.hotel_id, x.total_price) for x in r.collect()) == [(11, 355.5), (12, 345.5)]
    h = itinerary.hotel_itineraries(worked["trips"], worked["hotels"])
    assert sorted((x.hotel_id, x.total_price) for x in h.collect()) == [(21, 445.5), (22, 425.5)]


@pytest.mark.parametrize("build", ["rental", "hotel"])
def test_stays_are_not_gathered_in_one_place(worked, build):
    stays = written(worked[f"{build}s"], "stays")  # a file, whose size Spark takes for that of its rows
    made = getattr(itinerary, f"{build}_itineraries")(worked["trips"], stays)
    plan = made._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in next(line for line in plan.splitlines() if "Join" in line), plan


@pytest.mark.parametrize("build", ["rental", "hotel"])
def test_team_itineraries_clean_their_inputs_once(spark, sf_small, build):
    files = getattr(jobs, f"team_{build}_itineraries")(spark, sf_small).inputFiles()
    assert files and not any("fares.parquet" in x or "match_snapshots.parquet" in x for x in files)


def test_reports_on_worked_example(worked):
    rw = reports.trip_stay_windows(worked["trips"], reports.rental_summary(worked["rentals"]), "rental")
    hw = reports.trip_stay_windows(worked["trips"], reports.hotel_summary(worked["hotels"]), "hotel")
    assert reports.cheapest_cities_by_lodging(rw).collect()[0].avg_hotel_price == 55.0
    assert reports.cheapest_cities_by_lodging(hw).collect()[0].avg_hotel_price == 140.0
    assert reports.cheapest_cities_by_total(rw).collect()[0].avg_total_price == 350.5
    by_len = {r.days_after_arrival: r.avg_total_price for r in reports.cost_by_stay_length(rw, hw).collect()}
    assert by_len[2] == 345.5 and abs(by_len[3] - 408.8333333) < 1e-6
    best = reports.cheapest_itinerary_per_match(rw, hw).collect()
    assert [(b.kind, b.hotel_id, b.total_price) for b in best] == [("rental", 12, 345.5)]


def test_fare_deviation_example(spark):
    rows = [("c", D(2024, 5, 1), "o", 100.0), ("c", D(2024, 5, 1), "o", 200.0), ("c", D(2024, 5, 2), "o", 300.0)]
    one_way = spark.createDataFrame(rows, "city string, arrival_date date, origin string, flight_price double")
    got = [(r.origin_avg_price, r.percent_difference) for r in reports.fare_deviation(one_way).collect()]
    assert got == [(200.0, -25.0), (200.0, 50.0)]


# ---------------------------------------------------------------- equivalence at scale 0.01


@pytest.fixture(scope="module")
def medium(spark, sf_medium):
    return TripData(RawTables(spark, sf_medium))


def _bag(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_summary_reports_equal_plain_itineraries(medium):
    ri, hi = medium.rental_itineraries, medium.hotel_itineraries
    assert ri.count() > 0 and hi.count() > 0
    plain_rental = ri.groupBy("city").agg(mean_price("hotel_price").alias("avg_hotel_price"))
    plain_total = ri.groupBy("city").agg(mean_price("total_price").alias("avg_total_price"))
    top = lambda df, c: df.orderBy(F.col(c).asc_nulls_last(), "city").limit(10)
    assert _bag(reports.cheapest_cities_by_lodging(medium.rental_windows)) == _bag(top(plain_rental, "avg_hotel_price"))
    assert _bag(reports.cheapest_cities_by_total(medium.rental_windows)) == _bag(top(plain_total, "avg_total_price"))

    both = ri.unionByName(hi).withColumn("days_after_arrival", F.datediff("check_out_date", "arrival_date"))
    plain_len = both.groupBy("days_after_arrival").agg(mean_price("total_price").alias("avg_total_price"))
    assert _bag(reports.cost_by_stay_length(medium.rental_windows, medium.hotel_windows)) == _bag(plain_len)

    plain_home = ri.groupBy("match_id", "origin").agg(
        F.min("total_price").alias("min_total_price"), F.count(F.lit(1)).alias("itineraries")
    )
    assert _bag(reports.cheapest_trip_by_home_city(medium.rental_windows)) == _bag(plain_home)

    kinds = ri.withColumn("kind", F.lit("rental")).unionByName(hi.withColumn("kind", F.lit("hotel")))
    w = Window.partitionBy("match_id").orderBy(
        "total_price", "kind", "origin", "arrival_flight_id", "departure_flight_id", "hotel_id"
    )
    plain_best = (
        kinds.filter(F.col("total_price").isNotNull()).withColumn("rn", F.row_number().over(w)).filter("rn = 1")
        .select("match_id", "city", "kind", "origin", "arrival_flight_id", "departure_flight_id", "hotel_id", "total_price")
    )
    assert _bag(reports.cheapest_itinerary_per_match(medium.rental_windows, medium.hotel_windows)) == _bag(plain_best)


def test_two_team_itineraries_are_those_of_their_matches(spark, sf_medium, medium):
    trips = medium.rental_itineraries
    pair = trips.select("teams").first().teams[:2]
    want = {r.match_id for r in trips.filter(has_both_teams("teams", *pair)).select("match_id").distinct().collect()}
    shouted = [team.upper() for team in pair]
    got = jobs.team_rental_itineraries(spark, sf_medium, *shouted, ignore_case=True).select("match_id").distinct()
    assert want and {r.match_id for r in got.collect()} == want
    assert want <= {r.match_id for r in jobs.matches_by_teams(spark, sf_medium, *pair).collect()}


def test_one_way_equals_pairing_first(medium):
    from matchtrip.operators.fares import average_fares, collapse_observations

    f = medium.flights.withColumn("_dest", F.lower("destination_city"))
    pairs = medium.priced.join(f, medium.priced["city"] == f["_dest"])
    legs = average_fares(pairs, itinerary.FARE_KEY).select(
        "match_id", "city", "teams", "lowest_ticket_price", F.col("origin_city").alias("origin"),
        "airline", "arrival_datetime", "price", "id",
    )
    plain = collapse_observations(legs, "id", "arrival_flight_id")
    fast = medium.one_way.select(
        "match_id", "city", "teams", "lowest_ticket_price", "origin", "airline",
        F.col("arrival_time").alias("arrival_datetime"), F.col("flight_price").alias("price"), "arrival_flight_id",
    )
    assert plain.exceptAll(fast).count() == 0 and fast.exceptAll(plain).count() == 0


def test_band_join_equals_plain_range_join(medium):
    from matchtrip.operators.band import band_join

    m = medium.priced.select("match_id", "time", "city")
    f = medium.flights.select("id", "arrival_datetime", "destination_city")
    lo, hi = F.col("time") - F.expr("INTERVAL 3 DAYS"), F.col("time") - F.expr("INTERVAL 5 HOURS")
    fast = band_join(m, f, F.col("city"), F.lower("destination_city"), lo, hi, F.col("arrival_datetime"))
    plain = m.join(
        f,
        (m["city"] == F.lower(f["destination_city"]))
        & (f["arrival_datetime"] > m["time"] - F.expr("INTERVAL 3 DAYS"))
        & (f["arrival_datetime"] < m["time"] - F.expr("INTERVAL 5 HOURS")),
    )
    assert fast.count() > 0
    assert fast.exceptAll(plain).count() == 0 and plain.exceptAll(fast).count() == 0


def test_tickets_ids_equal_join_with_matches(medium):
    t = medium.tickets.select("match_id").distinct()
    assert t.join(medium.matches, "match_id", "left_anti").count() == 0
