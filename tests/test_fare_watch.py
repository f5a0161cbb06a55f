"""Fare drops from a stream whose rows come late, twice and in several runs, and the advice to wait."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from matchtrip.plans import models
from matchtrip.sources.tables import RawTables
from matchtrip.streaming import jobs as streaming
from tests.compare import rows_bag

T = dt.datetime
FARE = "fare_id long, origin string, destination string, departure_datetime timestamp_ntz, arrival_datetime timestamp_ntz, price_eur int, access_date string, airlines string"


def _drops(rows):
    """Drops by going through each flight's observations in order."""
    flights, out = {}, []
    for row in sorted(set(rows), key=lambda r: (r[6], r[0])):
        flight, price = row[1:5], row[5]
        if None in flight or price is None:
            continue
        lowest = flights.get(flight)
        if lowest is not None and price < lowest:
            out.append((*row[:6], lowest))
        flights[flight] = price if lowest is None else min(lowest, price)
    return out


def test_drops_follow_late_and_repeated_rows_over_several_runs(spark, tmp_path):
    pick = random.Random(4)
    rows = []
    for i in range(300):  # made-up observations of a few flights
        leave = T(2024, 5, 1 + pick.randrange(4), 8)
        rows.append((i, "AAA", pick.choice(["BBB", "CCC", None]), leave, leave + dt.timedelta(hours=2), pick.choice([None, *range(50, 90)]), f"2024-04-{pick.randrange(1, 29):02} 10:00:00.000000", "x"))
    pick.shuffle(rows)
    source, seen = str(tmp_path), []
    for part in (rows[:100], rows[80:200], rows[200:] + rows[:30]):
        spark.createDataFrame(part, FARE).coalesce(1).write.mode("append").parquet(f"{source}/fares.parquet")
        seen += part
        for _ in range(2):  # a second run finds nothing new
            got = streaming.stream_fare_drops(spark, source).collect()
            assert rows_bag(got) == rows_bag(_drops(seen))
    assert len(got) > 10


def test_record_lows_of_parts_hold_those_of_the_whole(spark):
    leave = T(2024, 5, 1, 8)
    seen = [(i, "AAA", "BBB", leave, leave, price, f"2024-04-{i:02}", "x") for i, price in enumerate([90, 95, 80, 80, 85, 70, 100], 1)]
    lows = [streaming.record_lows(spark.createDataFrame(part, FARE)) for part in (seen[::2], seen[1::2])]
    assert [sorted(r.price_eur for r in part.collect()) for part in lows] == [[80, 90], [70, 80, 95]]
    both = streaming.record_lows(lows[0].union(lows[1])).orderBy("fare_id").collect()
    assert [(r.price_eur, r.previous_low_eur) for r in both] == [(90, None), (80, 90), (70, 80)]


def test_drops_of_the_fares_table_equal_a_window(spark, sf_small):
    got = streaming.stream_fare_drops(spark, sf_small).collect()
    fares = RawTables(spark, sf_small).fares.dropDuplicates(["fare_id"]).select(*[f.split()[0] for f in FARE.split(", ")])
    assert got and rows_bag(got) == rows_bag(_drops([tuple(r) for r in fares.collect()]))


def test_history_reads_no_later_row(spark, sf_small):
    fares = RawTables(spark, sf_small).fares
    until = "2024-04-20"
    past = models.observed_history(fares.where(F.col("access_date") < until)).drop("cheaper")
    whole = models.observed_history(fares).drop("cheaper").join(past.select("fare_id"), "fare_id", "left_semi")
    assert past.count() > 100 and rows_bag(past.collect()) == rows_bag(whole.collect())


def test_waiting_is_advised_where_fares_fall(spark, sf_medium):
    fares = RawTables(spark, sf_medium).fares
    labels = models.observed_history(fares).where("cheaper is not null and departure_datetime >= '2024-06-01'").select("fare_id", "cheaper")
    rows = models.fare_buy_or_wait(fares).join(labels, "fare_id", "full").toPandas()
    assert rows.notna().all().all() and rows.fare_id.is_unique and rows.wait_score.between(0, 1).all()
    ranks, falls = rows.wait_score.rank(), rows.cheaper == 1
    pairs = (ranks[falls].sum() - falls.sum() * (falls.sum() + 1) / 2) / (falls.sum() * (~falls).sum())
    assert pairs >= 0.65, pairs
