"""Meetings, season plans, journeys with a change and booking weeks against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations, product
from random import Random

import pytest

from matchtrip import jobs
from matchtrip.plans import booking, fans, itinerary, planning, reports
from matchtrip.plans.data import TripData
from matchtrip.sources.tables import RawTables

D, T = dt.date, dt.datetime
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


@pytest.fixture(scope="module")
def small(spark):
    """Invented trips of three home cities to five matches, with the stays that may fit them."""
    rng = Random(5)
    kick = {f"m{i}": T(2024, 5, 3 + 2 * i, 18) for i in range(5)}
    priced = spark.createDataFrame(
        [(m, t.date(), t, "bern", [m, "x"], None if m == "m4" else 10.0) for m, t in kick.items()],
        "match_id string, date date, time timestamp_ntz, city string, teams array<string>, lowest_ticket_price double",
    )
    trips = []
    for n in range(90):
        m = rng.choice(list(kick))
        there, back = kick[m] - rng.randint(6, 60) * HOUR, kick[m] + rng.randint(-3, 50) * HOUR
        home = rng.choice(["Oslo", " oslo", "Rome", "Ulm", None])
        price = rng.choice([None, *range(50, 90)])
        trips.append((m, "bern", [m, "x"], None if m == "m4" else 10.0, home, "a", there, there.date(), n, "b", back, back.date(), n, price and price + 0.25))
    trips = spark.createDataFrame(
        trips, "match_id string, city string, teams array<string>, lowest_ticket_price double, origin string, airline string, arrival_time timestamp_ntz, arrival_date date, "
        "arrival_flight_id long, airline_out string, departure_time timestamp_ntz, departure_date date, departure_flight_id long, flight_price double",
    )
    stays = []
    for n in range(80):
        start = D(2024, 5, 1) + rng.randint(0, 12) * DAY
        stays.append((n, "bern", start, start + rng.randint(1, 4) * DAY, rng.choice([None, 20.0, 33.3, 41.15])))
    rentals = spark.createDataFrame(stays[:40], "unique_id long, city string, checkin_date date, checkout_date date, price double")
    hotels = spark.createDataFrame(stays[40:], "hotel_id long, city string, check_in_date date, check_out_date date, hotel_price double")
    windows = [
        reports.trip_stay_windows(trips, reports.rental_summary(rentals), "rental"), reports.trip_stay_windows(trips, reports.hotel_summary(hotels), "hotel"),
    ]
    itineraries = [itinerary.rental_itineraries(trips, rentals).collect(), itinerary.hotel_itineraries(trips, hotels).collect()]
    return priced, windows, itineraries, kick


def test_meetings_equal_all_pairs_of_itineraries(small):
    priced, windows, itineraries, _ = small
    cheapest = {}
    for rows in itineraries:
        known = [r for r in rows if r.total_price is not None and r.origin]
        for a, b in product(known, known):
            homes = a.origin.strip().lower(), b.origin.strip().lower()
            if (a.match_id, a.hotel_id) == (b.match_id, b.hotel_id) and homes[0] < homes[1]:
                cost = round(a.total_price + b.total_price - a.hotel_price, 2)
                cheapest[*homes, a.match_id] = min(cost, cheapest.get((*homes, a.match_id), cost))
    got = fans.meeting_trips(fans.cheapest_shared_stays(*windows), priced).collect()
    assert cheapest and {(r.home_a, r.home_b, r.teams[0]): r.min_total_price for r in got} == cheapest
    for pair in {(r.home_a, r.home_b) for r in got}:
        ranked = sorted((r for r in got if (r.home_a, r.home_b) == pair), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert ranked == sorted(ranked, key=lambda r: (r.min_total_price, r.date, r.teams))


def test_season_plans_equal_the_best_of_all_sets_of_trips(small):
    priced, windows, itineraries, kick = small
    by_home = defaultdict(dict)
    for r in itineraries[0] + itineraries[1]:
        if r.total_price is not None and r.origin and r.departure_time > kick[r.match_id]:
            days, trips = (r.arrival_date, r.departure_date), by_home[r.origin.strip().lower()]
            trips[days] = min(trips.get(days, r.total_price), r.total_price)
    best = {}
    for home, trips in by_home.items():
        for n in range(1, 5):
            plans = [sum(trips[d] for d in plan) for plan in combinations(sorted(trips), n) if all(a[1] < b[0] for a, b in zip(plan, plan[1:]))]
            if plans:
                best[home, n] = min(plans)
    got = fans.season_plan(fans.season_trips(priced, *windows)).collect()
    assert max(n for _, n in best) > 1 and {(r.home_city, r.matches): pytest.approx(r.total_price) for r in got} == best
    assert all(len(set(r.match_ids)) == r.matches and r.match_ids == sorted(r.match_ids) for r in got)


def test_premium_compares_with_stays_free_of_matches(spark):
    matches = spark.createDataFrame(
        [(D(2024, 5, 2), ["a"], "bern"), (D(2024, 5, 3), ["b"], "bern"), (D(2024, 5, 2), ["c"], "rome"), (None, ["d"], "bern")], "date date, teams array<string>, city string"
    )
    stays = [
        ("hotel", "bern", 1, 3, 90.0), ("hotel", "bern", 1, 4, 150.0), ("hotel", "bern", 1, 4, 150.0), ("hotel", "bern", 4, 6, 80.0), ("hotel", "bern", 2, 2, 120.0),
        ("hotel", "bern", 2, 3, None), ("rental", "bern", 3, 4, 70.0), ("rental", "rome", 2, 3, 50.0), ("rental", "rome", 3, 4, 0.0), ("hotel", None, 1, 4, 9.0),
    ]
    lodging = spark.createDataFrame(
        [(k, c, D(2024, 5, a), D(2024, 5, b), p) for k, c, a, b, p in stays], "kind string, city string, check_in_date date, check_out_date date, price double"
    )
    got = {(r.teams[0], r.kind): (r.stays, r.avg_price, r.usual_price, r.premium_pct) for r in booking.match_night_premium(matches, lodging).collect()}
    assert got == {
        ("a", "hotel"): (3, 130.0, 100.0, 30.0), ("b", "hotel"): (2, 150.0, 100.0, 50.0), ("b", "rental"): (1, 70.0, None, None), ("c", "rental"): (1, 50.0, 0.0, None),
    }


def test_a_booking_week_equals_trips_from_its_rows_alone(spark, sf_medium):
    got = jobs.trip_price_by_booking_week(spark, sf_medium).collect()
    weeks = sorted({r.week_start for r in got})
    assert len(weeks) > 2 and all(w.weekday() == 0 for w in weeks)
    week = max(weeks, key=lambda w: sum(r.trips for r in got if r.week_start == w))
    d = TripData(RawTables(spark, sf_medium))
    seen = "to_date({}) between date'%s' and date'%s'" % (week, week + 6 * DAY)
    d.tickets, d.flights = d.tickets.where(seen.format("access_date")), d.flights.where(seen.format("access_date"))
    d.hotels, d.rentals = d.hotels.where(seen.format("hotel_info_date")), d.rentals.where(seen.format("info_date"))
    d.store_trips()
    alone = planning.trips_per_match(d.matches, d.rental_windows, d.hotel_windows).collect()
    assert sorted((r.date, r.teams, r.city, r.trips, round(r.min_total_price, 2)) for r in alone) == sorted(
        (r.date, r.teams, r.city, r.trips, round(r.min_total_price, 2)) for r in got if r.week_start == week
    )
    assert all(r.weeks_ahead == (r.date - r.week_start).days // 7 for r in got)
