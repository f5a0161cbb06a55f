"""Page extraction on pages built here from known rows (all content made up
for the test), plus checks on the saved pages of the small tables."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

from matchtrip.plans import flight_pages


FARE_PAGE = "\n".join([
    "Flights", "Sort by:", "6:00AM", "–", "8:05AM", "Corvia", "2 hr 5 min", "AAABBB", "Nonstop", "100 kg CO2", "Avg emissions", "€120",
    "9:00AM", "–", "11:00AM", "Velora", "2 hr", "AAABBB", "Nonstop", "€130",
    "10:00PM", "–", "6:10AM+1", "NordwingOperated by Halcyon", "8 hr 10 min", "AAABBB", "1 stop", "1 hr 5 min CCC", "€1,150",
    "Price insights", "Prices are currently low, €50 cheaper than usual", "Other departing flights",
    "11:00AM", "–", "1:00PM", "Corvia", "2 hr", "Flight + Train", "Nonstop", "€90",
    "3 more flights",
])


def test_fare_pages_segment_parse_and_build(spark):
    pages = spark.createDataFrame(
        [(5, FARE_PAGE, dt.datetime(2024, 4, 30, 12), "AAA", "BBB", dt.date(2024, 5, 1), None),
         (6, "Consent page", dt.datetime(2024, 4, 30, 12), "AAA", "BBB", dt.date(2024, 5, 1), None)],
        "page_id bigint, body string, fetched_at timestamp_ntz, origin string, destination string, date_leave date, date_return date",
    )
    segs = flight_pages.flight_results(pages).orderBy("seq").collect()
    assert [s.tokens[0] for s in segs] == ["6:00AM", "9:00AM", "10:00PM", "11:00AM"]
    trends = {r.page_id: (r.price_trend, r.price_value) for r in flight_pages.extract_price_trends(pages).collect()}
    assert trends == {5: ("low", 50), 6: (None, None)}
    fares = flight_pages.flight_pages_to_fares(pages).orderBy("departure_datetime").collect()
    assert len(fares) == 4
    first, train, third = fares[0], fares[2], fares[3]
    assert (first.travel_time, first.price_eur, first.airlines, first.layover_n) == (125, 120, "['Corvia']", 0)
    assert third.arrival_datetime == dt.datetime(2024, 5, 2, 6, 10)
    assert (third.airlines, third.layover_time, third.layover_location, third.price_eur) == (
        "['Nordwing']", 65, "CCC", 1150
    )
    assert (train.origin, train.destination, train.has_train) == ("AAA", "BBB", True)
    assert first.days_advance == 0 and first.one_way is True


def test_departure_before_observation_gives_minus_one(spark):
    pages = spark.createDataFrame(
        [(5, FARE_PAGE, dt.datetime(2024, 5, 1, 12), "AAA", "BBB", dt.date(2024, 5, 1), dt.date(2024, 5, 3))],
        "page_id bigint, body string, fetched_at timestamp_ntz, origin string, destination string, date_leave date, date_return date",
    )
    first = flight_pages.flight_pages_to_fares(pages).orderBy("departure_datetime").first()
    assert first.days_advance == -1 and first.one_way is False


def test_saved_pages_parse(spark, sf_small):
    from matchtrip import jobs

    assert jobs.extract_matches(spark, sf_small).count() > 0
    assert jobs.segment_flight_results(spark, sf_small).count() > 0
    assert jobs.flatten_hotel_responses(spark, sf_small).count() > 0


def test_layovers_name_codes_or_places(spark):
    from matchtrip.plans.flight_pages import with_flight_fields

    lines = ["5 min Ancona", "1 hr 10 min San Marino", "2 hr FRA", "2 hr 5 min"]
    rows = [(i, "AAA", "BBB", dt.date(2024, 5, 1), ["9:00AM", "1:00PM", line]) for i, line in enumerate(lines)]
    results = spark.createDataFrame(rows, "page_id long, origin string, destination string, date_leave date, tokens array<string>")
    got = with_flight_fields(results).orderBy("page_id").collect()
    assert [(r.layover_time, r.layover_location) for r in got] == [("5 min", "Ancona"), ("1 hr 10 min", "San Marino"), ("2 hr", "FRA"), (None, None)]
