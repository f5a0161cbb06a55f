"""The way from saved pages to trips: its tables, its rejects and its restart after a stop."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from matchtrip import jobs
from matchtrip.plans import page_trips, planning
from matchtrip.plans.data import TripData
from matchtrip.sources.tables import RawTables
from tests.compare import rows_bag

FLIGHT_PAGE = """Sort by:
8:05 AM
{first}
Castair, VeloraOperated by Nord
3 hr 5 min
AAABBB
Nonstop
1,204
11:10PM
1:20AM+1
Jet Blue
45 min
Price insights
Other flights
2 more flights"""


def test_fares_of_a_page_have_its_route_and_the_first_of_each_piece(spark):
    page = (7, "AAA", "BBB", dt.date(2024, 5, 1), dt.datetime(2024, 4, 1, 9), FLIGHT_PAGE.format(first="9:30AM\n12:35PM").replace("8:05 AM\n", ""))
    pages = spark.createDataFrame([page], "page_id long, origin string, destination string, date_leave date, fetched_at timestamp_ntz, body string")
    a, b = page_trips.fares(pages).orderBy("departure_datetime").collect()
    assert (a.departure_datetime, a.arrival_datetime) == (dt.datetime(2024, 5, 1, 9, 30), dt.datetime(2024, 5, 1, 12, 35))
    assert (b.departure_datetime, b.arrival_datetime) == (dt.datetime(2024, 5, 1, 23, 10), dt.datetime(2024, 5, 2, 1, 20))
    assert [(r.airlines, r.price_eur, r.origin, r.destination) for r in (a, b)] == [("[Castair]", 1204, "AAA", "BBB"), ("[Jet Blue]", None, "AAA", "BBB")]
    assert a.fare_id != b.fare_id and a.access_date.startswith("2024-04-01 09:00:00")


def test_a_stopped_run_goes_on_and_lists_broken_pages(spark, sf_medium, tmp_path, monkeypatch):
    for name in (*page_trips.PAGES, "airports", "fx_quotes"):
        shutil.copy(f"{sf_medium}/{name}.parquet", tmp_path)
    source, folders, built = str(tmp_path), [], []
    table = page_trips.Steps.table

    def watched(self, name, build):
        folders.append(self.folder)
        return table(self, name, lambda: built.append(name) or build())

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(page_trips.Steps, "table", watched)
    with monkeypatch.context() as m:
        m.setattr(planning, "trips_per_match", stopped)
        with pytest.raises(RuntimeError):
            jobs.saved_pages_to_trips(spark, source)
    before, built[:] = list(built), []
    got = jobs.saved_pages_to_trips(spark, source).collect()
    assert len(before) == 14 and built == ["trips_per_match"] and len(set(folders)) == 1

    d = TripData(RawTables(spark, folders[0]))
    rows = d.rental_itineraries.select("match_id", "total_price").union(d.hotel_itineraries.select("match_id", "total_price"))
    want = rows.where("total_price is not null").groupBy("match_id").agg(F.count("*").alias("trips"), F.min("total_price").alias("least"))
    want = d.matches.join(want, "match_id").select("date", "teams", "city", "trips", "least").collect()
    assert got and rows_bag(got) == rows_bag(want)
    rejected = {r.kind for r in spark.read.parquet(f"{folders[0]}/rejects.parquet").collect()}
    assert rejected == {"flight_pages"}

    # A broken rental page that comes later starts a new folder, where it is listed.
    pages = spark.read.parquet(f"{source}/rental_pages.parquet").limit(1).withColumn("page_id", F.lit(-1).cast("long")).withColumn("body", F.lit(None).cast("string"))
    shutil.copytree(tmp_path, tmp_path / "more")
    folder = tmp_path / "more" / "rental_pages.parquet"
    folder.rename(tmp_path / "old.parquet")
    spark.read.parquet(str(tmp_path / "old.parquet")).union(pages).write.parquet(str(folder))
    raw = RawTables(spark, str(tmp_path / "more"))
    assert page_trips.content_tag(raw) != page_trips.content_tag(RawTables(spark, source))
    assert [r.page_id for r in page_trips.rejects(raw).where("kind = 'rental_pages'").collect()] == [-1]
