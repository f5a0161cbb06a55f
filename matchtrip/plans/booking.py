"""What the time of a match and the week of booking do to prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchtrip.functions.dates import parse_date
from matchtrip.functions.money import cents, mean_from_parts
from matchtrip.plans.data import TripData
from matchtrip.plans.planning import trips_per_match

WEEK_LENGTH = len(" 2024-04-01")  # of the text that sets the weeks apart


def match_night_premium(matches: DataFrame, lodging: DataFrame) -> DataFrame:
    """How much dearer stays over a match are than stays in the same city without any match.

    ``lodging`` holds the pooled stays.  They are reduced to one row per city, kind and dates
    before they are spread over their nights.  A stay without a night covers no match.
    """
    known = lodging.where("city is not null and check_in_date is not null and check_out_date is not null and price is not null")
    window = ["kind", "city", "check_in_date", "check_out_date"]
    windows = known.groupBy("kind", "city", "check_in_date", "check_out_date").agg(
        F.count(F.lit(1)).alias("stays"), F.sum(cents("price")).alias("cents")
    )
    last = F.date_sub("check_out_date", 1)
    nights = windows.where("check_in_date < check_out_date").withColumn("date", F.explode(F.sequence("check_in_date", last)))
    played = matches.where("date is not null").select("date", "teams", "city")
    mean = mean_from_parts(F.sum("cents"), F.sum("stays"))
    covering = nights.join(played, ["city", "date"])
    free = windows.join(covering.select(*window).distinct(), window, "left_anti")
    usual = free.groupBy("city", "kind").agg(mean.alias("usual_price"))
    around = covering.groupBy("date", "teams", "city", "kind").agg(F.sum("stays").alias("stays"), mean.alias("avg_price"))
    premium = F.try_divide(F.col("avg_price") - F.col("usual_price"), F.col("usual_price")) * 100
    return around.join(usual, ["city", "kind"], "left").select(
        "date", "teams", "city", "kind", "stays", "avg_price", "usual_price", premium.alias("premium_pct")
    )


def _by_week(rows: DataFrame, seen: Column, *names: str) -> DataFrame:
    """Rows with the Monday of the week in which they were seen put behind each of ``names``.

    Cities and matches of different weeks then have nothing in common, so the rules for fares
    and trips work on each week alone.  Rows without a readable date are left out.
    """
    dated = rows.withColumn("_week", F.trunc(seen, "week").cast("string")).where("_week is not null")
    return dated.withColumns({name: F.concat(name, F.lit(" "), "_week") for name in names}).drop("_week")


def split_by_week(data: TripData) -> TripData:
    """Cleaned tables of ``data`` with matches, flights and stays of each week apart."""
    weekly = TripData(data.raw)
    tickets = _by_week(data.tickets, F.col("access_date"), "match_id")
    lowest = tickets.groupBy("match_id").agg(F.min("ticket_price").alias("lowest_ticket_price"))
    week = F.right("match_id", F.lit(WEEK_LENGTH))
    lowest = lowest.select(F.col("match_id").alias("_match"), F.expr(f"left(match_id, length(match_id) - {WEEK_LENGTH})").alias("match_id"), week.alias("_week"), "lowest_ticket_price")
    weekly.priced = data.matches.join(lowest, "match_id").select(
        F.col("_match").alias("match_id"), "date", "time", F.concat("city", "_week").alias("city"), "teams", "lowest_ticket_price"
    )
    weekly.flights = _by_week(data.flights, F.col("access_date"), "origin_city", "destination_city")
    weekly.hotels = _by_week(data.hotels, parse_date(F.trim("hotel_info_date"), "yyyy-MM-dd"), "city")
    weekly.rentals = _by_week(data.rentals, parse_date(F.trim("info_date"), "yyyy-MM-dd"), "city")
    return weekly


def trip_price_by_booking_week(weekly: TripData) -> DataFrame:
    """For each match and week of booking, the priced trips that the week's offers make and the cheapest.

    ``weekly`` is the result of :func:`split_by_week`.
    """
    found = trips_per_match(weekly.priced, weekly.rental_windows, weekly.hotel_windows)
    week = F.right("city", F.lit(WEEK_LENGTH - 1)).cast("date")
    return found.withColumn("week_start", week).select(
        "date", "teams", F.expr(f"left(city, length(city) - {WEEK_LENGTH})").alias("city"), "week_start",
        F.floor(F.datediff("date", "week_start") / 7).cast("int").alias("weeks_ahead"), "trips", "min_total_price",
    )
