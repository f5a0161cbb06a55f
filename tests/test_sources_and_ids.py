"""Readers and writers round-trip awkward rows; content ids are unique and
stable; grids and stage counts follow their rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from matchtrip.operators.ids import content_ids
from matchtrip.plans import grids, prepare
from matchtrip.sources import readers, schemas


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="matchtrip-io-")


def test_flight_csv_reads_gappy_integers(spark):
    path = os.path.join(_tmp(), "fares")
    os.makedirs(path)
    header = ",".join(f.name for f in schemas.FARE_CSV.fields)
    line = "2024-05-01 08:00:00,2024-05-01 10:00:00,\"['A']\",95.0,AAA,BBB,0.0,,,120.0,low,,2024-04-01 10:00:00.000000,true,false,30.0"
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write(header + "\n" + line + "\n" + header + "\n")
    rows = readers.read_flight_csv(spark, path).collect()
    good = [r for r in rows if r.departure_datetime is not None]
    assert len(good) == 1 and (good[0].price_eur, good[0].travel_time, good[0].days_advance) == (120, 95, 30)


def test_content_ids_unique_and_stable(spark):
    rows = [("a", 1), ("a", 1), ("b", None), (None, 2), ("a", 1)]
    df = spark.createDataFrame(rows, "x string, y int")
    one = content_ids(df, "id")
    two = content_ids(df.repartition(3), "id")
    ids = [r.id for r in one.collect()]
    assert len(set(ids)) == 5
    key = lambda d: sorted((str(r.x), str(r.y), r.id) for r in d.collect())
    assert key(one) == key(two)


def test_stay_and_route_grids(spark):
    cities = spark.createDataFrame([("Paris", "France"), ("Paris", "France")], "city string, country string")
    stays = grids.stay_grid(cities, dt.date(2024, 4, 1), dt.date(2024, 4, 14), dt.date(2024, 4, 3)).collect()
    # Week of 1 April: check-ins from Wednesday 3rd (as_of) give 2 x 3 stays; next week 4 x 3.
    assert len(stays) == 18
    assert all(s.checkin_date.weekday() < 4 and s.checkout_date.weekday() >= 4 for s in stays)
    assert all((s.checkout_date - s.checkin_date).days < 7 for s in stays)
    routes = spark.createDataFrame([("A", "B", 2), ("A", "B", 2), ("C", "D", 0), ("E", "F", -1)], "origin string, destination string, days int")
    got = [(r.origin, r.search_date) for r in grids.route_grid(routes, dt.date(2024, 3, 31)).collect()]
    assert sorted(got) == [("A", dt.date(2024, 4, 1))] * 2 + [("A", dt.date(2024, 4, 2))] * 2


def test_fx_series_fills_weekends(spark):
    quotes = spark.createDataFrame(
        [(dt.date(2024, 4, 5), 0.92, 0.94), (dt.date(2024, 4, 5), 0.92, 0.94), (dt.date(2024, 4, 8), 0.94, 0.96)],
        "quote_date date, open double, close double",
    )
    got = [tuple(r) for r in prepare.daily_fx_rates(quotes).orderBy("date").collect()]
    assert got == [(dt.date(2024, 4, 5), 0.93), (dt.date(2024, 4, 6), 0.93), (dt.date(2024, 4, 7), 0.93), (dt.date(2024, 4, 8), 0.95)]


def test_hotel_lower_median_imputation(spark):
    from matchtrip.operators.stats import lower_medians

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    assert lower_medians(df, ["v"]) == {"v": 2.0}


def test_stage_counts_cover_every_job(spark, sf_small):
    from matchtrip import jobs

    rows = {(r.job, r.stage): r.rows for r in jobs.cleaning_stage_counts(spark, sf_small).collect()}
    assert len(rows) == 17
    assert rows[("matches", "loaded")] >= rows[("matches", "two_teams")] >= rows[("matches", "distinct")]
    assert rows[("flights", "loaded")] >= rows[("flights", "has_departure")] >= rows[("flights", "has_airline")]
    assert rows[("hotels", "loaded")] >= rows[("hotels", "price_in_range")] >= rows[("hotels", "size_in_range")]
    assert rows[("rentals", "complete")] == jobs.prepare_rentals(spark, sf_small).count() or rows[("rentals", "complete")] >= rows[("rentals", "priced_complete")]
