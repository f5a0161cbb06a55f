"""Planning reports against plain joins over full itineraries and hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchtrip import jobs
from matchtrip.operators.stays import stay_summary
from matchtrip.plans import planning
from matchtrip.plans.data import TripData
from matchtrip.session import written
from matchtrip.sources.tables import RawTables

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def trips(spark, sf_medium):
    """Full itineraries of both kinds beside the matches, computed once."""
    d = TripData(RawTables(spark, sf_medium)).store_trips()
    d.rental_itineraries, d.hotel_itineraries = (written(x, "itineraries") for x in (d.rental_itineraries, d.hotel_itineraries))
    return d


def test_two_match_trips_pay_fare_and_stay_once(spark):
    """Three matches of one city; the second starts four hours after the first, the third a day later."""
    kick = {"m1": (D(2024, 5, 2), T(2024, 5, 2, 15)), "m2": (D(2024, 5, 2), T(2024, 5, 2, 19)), "m3": (D(2024, 5, 3), T(2024, 5, 3, 20))}
    ticket = {"m1": 10.0, "m2": 20.0, "m3": 40.0}
    priced = spark.createDataFrame(
        [(m, *kick[m], "bern", [m, "x"], ticket[m]) for m in kick],
        "match_id string, date date, time timestamp_ntz, city string, teams array<string>, lowest_ticket_price double",
    )
    flights = [(1, 2, 100.0), (1, 3, 150.0), (4, 2, None)]  # the last has no fare
    rows = [(m, "bern", D(2024, 5, 1), D(2024, 5, 4), i, o, ticket[m], f) for m in kick for i, o, f in flights if (m, o) != ("m3", 3)]
    trips = spark.createDataFrame(
        rows, "match_id string, city string, arrival_date date, departure_date date, arrival_flight_id long, departure_flight_id long, lowest_ticket_price double, flight_price double"
    )
    stay = "city string, check_in_date date, check_out_date date, price double, lodging_id long"
    rentals = spark.createDataFrame([("bern", D(2024, 5, 1), D(2024, 5, 4), p, i) for i, p in enumerate([60.0, 50.0, None])], stay)
    hotels = spark.createDataFrame([("bern", D(2024, 5, 2), D(2024, 5, 4), 30.0, 9), ("rome", D(2024, 5, 1), D(2024, 5, 4), 1.0, 8)], stay)
    got = planning.two_match_trips(trips, priced, stay_summary(rentals), stay_summary(hotels)).orderBy("first_teams").collect()
    assert [(r.first_teams[0], r.second_teams[0], r.trips, r.min_total_price) for r in got] == [("m1", "m3", 3, 180.0), ("m2", "m3", 3, 190.0)]
    assert (got[0].city, got[0].first_date, got[0].second_date) == ("bern", D(2024, 5, 2), D(2024, 5, 3))


def test_coverage_counts_every_stage(spark, sf_medium, trips):
    rows = jobs.trip_coverage(spark, sf_medium).collect()
    stages = [trips.tickets, trips.inbound, trips.outbound, trips.trips, trips.rental_itineraries, trips.hotel_itineraries]
    counts = [dict(x.groupBy("match_id").count().collect()) for x in stages]
    ids = {(r.date, tuple(r.teams)): r.match_id for r in trips.matches.collect()}
    assert len(rows) == len(ids)
    for r in rows:
        match = ids[r.date, tuple(r.teams)]
        assert [r.offers, r.inbound, r.outbound, r.round_trips, r.rentals, r.hotels] == [c.get(match, 0) for c in counts]
    priced = {r.match_id for r in jobs.cheapest_itinerary_per_match(spark, sf_medium).collect()}
    assert {ids[r.date, tuple(r.teams)] for r in rows if r.first_gap is None} == priced


def test_first_gap_is_the_first_stage_without_rows(spark):
    names = ["ticket", "inbound", "outbound", "round_trip", "lodging", "price", None]
    matches = spark.createDataFrame([(str(i), D(2024, 5, 1), [str(i)], "bern") for i in range(7)], "match_id string, date date, teams array<string>, city string")
    from_on = lambda first, *values: [(str(i), *values) for i in range(first, 7)]
    tickets = spark.createDataFrame([("0", None), *from_on(1, 5.0)], "match_id string, ticket_price double")
    legs = [spark.createDataFrame(from_on(first), "match_id string") for first in (2, 3, 4)]
    windows = spark.createDataFrame(
        [("5", 5.0, None, 2, 2), ("6", 5.0, 7.0, 3, 1)], "match_id string, lowest_ticket_price double, flight_price double, stays_n long, priced_n long"
    )
    rows = planning.trip_coverage(matches, tickets, *legs, windows.where("match_id = '5'"), windows).orderBy("teams").collect()
    assert [r.first_gap for r in rows] == names
    assert [(r.rentals, r.hotels) for r in rows[4:]] == [(0, 0), (2, 2), (0, 3)]


def test_weekday_trips_equal_the_mean_over_itineraries(spark, sf_medium, trips):
    rows = trips.rental_itineraries.select("city", "check_in_date", "total_price").union(trips.hotel_itineraries.select("city", "check_in_date", "total_price"))
    means = dict(rows.where("dayofweek(check_in_date) between 2 and 5").groupBy("city").agg(F.avg("total_price")).collect())
    got = jobs.cheapest_cities_by_weekday_trip(spark, sf_medium).collect()
    assert {r.city for r in got} == set(means) and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert all(r.avg_total_price == pytest.approx(means[r.city]) for r in got)
    assert [r.avg_total_price for r in got] == sorted(r.avg_total_price for r in got)


SNAPSHOT = (
    "snapshot_file string, date string, time string, teams array<string>, city string, country string, "
    "sport string, stadium string, tournament string, tickets array<struct<category: string, price: string, info: string>>"
)


def test_kickoff_changes_compare_with_the_last_day_that_has_a_time(spark):
    listed = [
        ("2024-04-01.json", "TBC"), ("2024-04-02.json", "18:00"), ("2024-04-02.again.json", "17:00"), ("2024-04-04.json", "TBC"),
        ("2024-04-05.json", "20:00"), ("2024-04-05.json", "20:00"), ("2024-04-06.json", "20:00"), ("2024-04-09.json", "17:00"), ("latest.json", "12:00"),
    ]
    rows = [(f, "9 May 2024", f"9 May 2024 {t}", ["Ash", "Birch"], "x", "y", "s", "st", "t", None) for f, t in reversed(listed)]
    rows += [("2024-04-02.json", "9 May 2024", "9 May 2024 11:00", ["Birch", "Ash"], "x", "y", "s", "st", "t", None)]
    got = planning.kickoff_changes(spark.createDataFrame(rows, SNAPSHOT)).orderBy("changed_on").collect()
    assert [(r.changed_on, r.old_time.hour, r.new_time.hour) for r in got] == [(D(2024, 4, 5), 17, 20), (D(2024, 4, 9), 20, 17)]


def test_pending_searches_are_those_without_a_row(spark):
    searches = spark.createDataFrame([("AAA", "BBB", D(2024, 4, d)) for d in (1, 1, 2, 3)], "origin string, destination string, search_date date")
    stays = spark.createDataFrame([("Bern", "CH", D(2024, 4, d), D(2024, 4, 19)) for d in (15, 16)], "city string, country string, checkin_date date, checkout_date date")
    fares = spark.createDataFrame([("AAA", "BBB", T(2024, 4, 2, 23)), ("aaa", "BBB", T(2024, 4, 3)), ("AAA", "BBB", None)], "origin string, destination string, departure_datetime timestamp_ntz")
    hotels = spark.createDataFrame(
        [(" BERN", "2024-04-15", "2024-04-19"), ("Bern", "16/04/2024", "2024-04-19")], "city string, checkin string, checkout string"
    ).selectExpr("*", *[f"null as {c}" for c in ("name", "address", "country", "property_type", "info_date")], *[f"0D as {c}" for c in ("avg_review", "size", "price")])
    rentals = spark.createDataFrame([("bern ", " 2024-04-16", "2024-04-19 (3 nights)")], "city string, checkin_date string, checkout_date string")
    got = planning.pending_searches(searches, stays, fares, hotels, rentals).collect()
    assert sorted((r.kind, r.city or r.origin, r.start_date.day) for r in got) == [("flight", "AAA", 1), ("flight", "AAA", 3), ("hotel", "Bern", 16), ("rental", "Bern", 15)]
    assert len(got[0]) == 7 and all((r.end_date is None) == (r.kind == "flight") for r in got)
