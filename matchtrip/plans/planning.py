"""Planning reports: trips with two matches, gaps in the data behind the trips, searches
still to make and kick-offs that were moved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchtrip.functions.dates import parse_date
from matchtrip.functions.text import norm
from matchtrip.plans import prepare
from matchtrip.plans.itinerary import BAND_NEAR
from matchtrip.plans.reports import trip_stay_windows


def kickoff_changes(snapshots: DataFrame) -> DataFrame:
    """Each change of a match's kick-off between the days on which it was listed.

    A day without a fixed time is passed over.  If the listings of one day disagree, the
    earliest time counts, so neither repeated rows nor the order of files matter.
    """
    rows = prepare.two_team_rows(prepare.clean_snapshot_rows(snapshots)).where("access_date is not null and time is not null")
    days = rows.groupBy("date", "teams", "access_date").agg(F.min("time").alias("new_time"))
    before = F.lag("new_time").over(Window.partitionBy("date", "teams").orderBy("access_date"))
    changed = days.withColumn("old_time", before).where("old_time <> new_time")
    return changed.select("date", "teams", F.col("access_date").alias("changed_on"), "old_time", "new_time")


def _open_stays(stays: DataFrame, seen: DataFrame, kind: str) -> DataFrame:
    """Planned stays without an observed row of the same city, check-in and check-out."""
    planned = stays.distinct().withColumn("_city", norm("city"))
    found = seen.select("_city", "checkin_date", "checkout_date").distinct()
    left = planned.join(found, ["_city", "checkin_date", "checkout_date"], "left_anti")
    code = F.lit(None).cast("string")
    return left.select(
        F.lit(kind).alias("kind"), code.alias("origin"), code.alias("destination"), "city", "country",
        F.col("checkin_date").alias("start_date"), F.col("checkout_date").alias("end_date"),
    )


def pending_searches(searches: DataFrame, stays: DataFrame, fares: DataFrame, hotel_offers: DataFrame, rental_listings: DataFrame) -> DataFrame:
    """Planned searches that have brought no row yet, each once.

    ``searches`` and ``stays`` are the search grids, the others raw observations.  A row
    counts whatever it lacks, but one without a readable date can't be matched to a plan.
    """
    flown = fares.select("origin", "destination", F.to_date("departure_datetime").alias("search_date")).distinct()
    flights = searches.distinct().join(flown, ["origin", "destination", "search_date"], "left_anti")
    none = F.lit(None)
    flights = flights.select(
        F.lit("flight").alias("kind"), "origin", "destination", none.cast("string").alias("city"), none.cast("string").alias("country"),
        F.col("search_date").alias("start_date"), none.cast("date").alias("end_date"),
    )
    hotels = prepare.parse_hotel_offers(hotel_offers).select(
        norm("city").alias("_city"), F.col("check_in_date").alias("checkin_date"), F.col("check_out_date").alias("checkout_date")
    )
    rentals = rental_listings.select(norm("city").alias("_city"), *prepare.rental_stay_dates())
    return flights.union(_open_stays(stays, rentals, "rental")).union(_open_stays(stays, hotels, "hotel"))


def two_match_trips(trips: DataFrame, priced: DataFrame, rental_summary: DataFrame, hotel_summary: DataFrame) -> DataFrame:
    """Trips that take in two matches of one city for one return fare and one stay.

    Round trips of both matches with the same flights are paired first.  The flights settle
    the city and the dates, so a stay that fits one match fits the other, and the pairs are
    joined with lodging summaries, never with single stays.
    """
    flights = ["arrival_flight_id", "departure_flight_id"]
    timed = trips.select("match_id", "city", "arrival_date", "departure_date", *flights, "lowest_ticket_price", "flight_price")
    timed = timed.join(priced.select("match_id", "time"), "match_id")
    later = timed.select(
        *flights, F.col("match_id").alias("second_id"), F.col("time").alias("second_time"), F.col("lowest_ticket_price").alias("second_ticket")
    )
    pairs = timed.join(later, flights).where(F.col("second_time") >= F.col("time") + F.lit(BAND_NEAR))
    windows = trip_stay_windows(pairs, rental_summary, "rental").unionByName(trip_stay_windows(pairs, hotel_summary, "hotel"))
    cost = F.col("lowest_ticket_price") + F.col("flight_price") + F.col("best_price") + F.col("second_ticket")
    found = windows.withColumn("cost", cost).where("cost is not null").groupBy("match_id", "second_id").agg(
        F.sum("priced_n").alias("trips"), F.min("cost").alias("min_total_price")
    )
    first = priced.select("match_id", "city", F.col("date").alias("first_date"), F.col("teams").alias("first_teams"))
    second = priced.select(F.col("match_id").alias("second_id"), F.col("date").alias("second_date"), F.col("teams").alias("second_teams"))
    return found.join(first, "match_id").join(second, "second_id").select(
        "city", "first_date", "first_teams", "second_date", "second_teams", "trips", "min_total_price"
    )


COUNTS = ("offers", "priced_offers", "inbound", "outbound", "round_trips", "rentals", "hotels", "priced_trips")


def _counts(rows: DataFrame, **counts: Column) -> DataFrame:
    return rows.select("match_id", *[F.coalesce(counts.get(c, F.lit(0)), F.lit(0)).cast("long").alias(c) for c in COUNTS])


def trip_coverage(
    matches: DataFrame, tickets: DataFrame, inbound: DataFrame, outbound: DataFrame, trips: DataFrame, rental_windows: DataFrame, hotel_windows: DataFrame
) -> DataFrame:
    """How far trip planning gets for every match, and the first thing that is missing.

    All stages are counted in one aggregation over their stacked rows.
    """
    one = F.lit(1)
    price = F.when(F.col("lowest_ticket_price").isNotNull() & F.col("flight_price").isNotNull(), F.col("priced_n"))
    stages = [
        _counts(tickets, offers=one, priced_offers=F.col("ticket_price").isNotNull().cast("int")),
        _counts(inbound, inbound=one), _counts(outbound, outbound=one), _counts(trips, round_trips=one),
        _counts(rental_windows, rentals=F.col("stays_n"), priced_trips=price), _counts(hotel_windows, hotels=F.col("stays_n"), priced_trips=price),
    ]
    found = reduce(DataFrame.union, stages).groupBy("match_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
    listed = matches.select("match_id", "date", "teams", "city").join(found, "match_id", "left").na.fill(0, list(COUNTS))
    missing = {
        "ticket": F.col("priced_offers") == 0, "inbound": F.col("inbound") == 0, "outbound": F.col("outbound") == 0,
        "round_trip": F.col("round_trips") == 0, "lodging": F.col("rentals") + F.col("hotels") == 0, "price": F.col("priced_trips") == 0,
    }
    gap = F.coalesce(*[F.when(absent, F.lit(name)) for name, absent in missing.items()])
    return listed.select("date", "teams", "city", "offers", "inbound", "outbound", "round_trips", "rentals", "hotels", gap.alias("first_gap"))


def trips_per_match(matches: DataFrame, rental_windows: DataFrame, hotel_windows: DataFrame) -> DataFrame:
    """Number of priced itineraries of each match that has any, and the cheapest total."""
    total = F.col("lowest_ticket_price") + F.col("flight_price") + F.col("best_price")
    columns = ["match_id", "priced_n", total.alias("total")]
    rows = rental_windows.select(*columns).union(hotel_windows.select(*columns)).where("total is not null")
    found = rows.groupBy("match_id").agg(F.sum("priced_n").alias("trips"), F.min("total").alias("min_total_price"))
    return matches.join(found, "match_id").select("date", "teams", "city", "trips", "min_total_price")
