"""From cleaned tables to priced trips.

    matches + tickets -> priced matches (cheapest ticket per match)
    priced matches x flights -> inbound and outbound legs (band joins)
    legs -> round trips from a home city
    round trips x rentals / hotels -> priced itineraries

Money is in mixed currencies (ticket GBP, fares USD, lodging as listed) and
is added as given.  The nightly lodging price is counted once, whatever the
length of stay.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtrip.functions.money import cents, mean_price_rounded
from matchtrip.functions.teams import has_both_teams
from matchtrip.operators.band import band_join
from matchtrip.operators.fares import average_fares, collapse_observations
from matchtrip.operators.stays import fit_stays

DEFAULT_TEAMS = ("juvessa marenta", "everholm castile")

# Travel bands around kick-off: arrive between 3 days and 5 hours before it,
# and be back home between 5 hours and 3 days after it.
BAND_FAR = timedelta(days=3)
BAND_NEAR = timedelta(hours=5)

FARE_KEY = ["arrival_datetime", "airline", "origin_city"]

LEG_COLUMNS = [
    "id", "departure_datetime", "arrival_datetime", "airline",
    "origin_city", "destination_city", "price",
]

PRICED_COLUMNS = ["match_id", "date", "time", "city", "teams", "lowest_ticket_price"]


def matches_by_teams(matches: DataFrame, team_a: str, team_b: str, ignore_case: bool = False) -> DataFrame:
    """Matches in which both teams play, in either order."""
    return matches.filter(has_both_teams("teams", team_a, team_b, ignore_case))


def match_ticket_offers(matches: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every ticket offer with its match's details (inner join on the id)."""
    m = matches.select("match_id", "date", "time", "city", "teams")
    return tickets.join(m, "match_id").select(
        "match_id", "date", "time", "city", "teams", "access_date",
        "ticket_category", "ticket_info", "ticket_price",
    )


def lowest_ticket_per_match(matches: DataFrame, tickets: DataFrame) -> DataFrame:
    """Cheapest ticket of every match over all snapshots.

    Tickets are reduced to one row per match before the join (partial
    aggregation in each map task), so the join sees one row per match on
    each side.  Matches without ticket rows drop out.
    """
    lowest = tickets.groupBy("match_id").agg(F.min("ticket_price").alias("lowest_ticket_price"))
    return matches.join(lowest, "match_id").select(*PRICED_COLUMNS)


def lowest_ticket_for_teams(
    matches: DataFrame, tickets: DataFrame, team_a: str, team_b: str, ignore_case: bool = False
) -> DataFrame:
    """Cheapest ticket of each match between two teams."""
    return lowest_ticket_per_match(matches_by_teams(matches, team_a, team_b, ignore_case), tickets)


def _flight_side(flights: DataFrame) -> DataFrame:
    return flights.select(*LEG_COLUMNS)


def _match_side(priced: DataFrame) -> DataFrame:
    """Only what the band join needs; match details are joined back after the
    legs have been averaged and collapsed, so wide columns never travel
    through those shuffles."""
    return priced.select("match_id", "time", "city")


def _with_match_details(legs: DataFrame, priced: DataFrame) -> DataFrame:
    details = priced.select("match_id", "city", "teams", "lowest_ticket_price")
    return legs.join(details, "match_id")


def inbound_legs(priced: DataFrame, flights: DataFrame) -> DataFrame:
    """Flights into the match city arriving within the band before kick-off.

    ``lower(destination_city) = city`` and ``time - 3 days < arrival <
    time - 5 hours``.  Prices are averaged over legs sharing the fare key,
    then repeated observations collapse to one leg with the largest id.
    """
    pairs = band_join(
        _match_side(priced), _flight_side(flights),
        F.col("city"), F.lower("destination_city"),
        F.col("time") - F.lit(BAND_FAR), F.col("time") - F.lit(BAND_NEAR),
        F.col("arrival_datetime"),
    )
    legs = average_fares(pairs.select("match_id", *FARE_KEY, "price", "id"), FARE_KEY).select(
        "match_id", F.col("origin_city").alias("origin"), "airline", "arrival_datetime", "price", "id",
    )
    collapsed = collapse_observations(legs, "id", "arrival_flight_id")
    return _with_match_details(collapsed, priced).select(
        "match_id", "city", "teams", "lowest_ticket_price", "origin", "airline",
        "arrival_datetime", "price", "arrival_flight_id",
    )


def outbound_legs(priced: DataFrame, flights: DataFrame) -> DataFrame:
    """Flights out of the match city arriving back within the band after kick-off.

    ``lower(origin_city) = city`` and ``time + 5 hours < arrival <
    time + 3 days``; the arrival (not the departure) is tested.
    """
    pairs = band_join(
        _match_side(priced), _flight_side(flights),
        F.col("city"), F.lower("origin_city"),
        F.col("time") + F.lit(BAND_NEAR), F.col("time") + F.lit(BAND_FAR),
        F.col("arrival_datetime"),
    )
    legs = average_fares(pairs.drop("time", "city"), FARE_KEY).select(
        "match_id",
        F.col("destination_city").alias("return_city"),
        F.col("airline").alias("airline_out"),
        "departure_datetime", "arrival_datetime", "price", "id",
    )
    return collapse_observations(legs, "id", "departure_flight_id")


TRIP_COLUMNS = [
    "match_id", "city", "teams", "lowest_ticket_price", "origin", "airline",
    "arrival_time", "arrival_date", "arrival_flight_id", "airline_out",
    "departure_time", "departure_date", "departure_flight_id", "flight_price",
]


def pair_legs(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """Round trips: an inbound and an outbound leg of one match whose return
    city is the inbound origin; the fare is their sum."""
    o = outbound.withColumnRenamed("match_id", "_o_match").withColumnRenamed("price", "_o_price") \
        .withColumnRenamed("arrival_datetime", "_o_arrival")
    trips = inbound.join(
        o, (inbound["match_id"] == o["_o_match"]) & (inbound["origin"] == o["return_city"])
    )
    return trips.select(
        "match_id", "city", "teams", "lowest_ticket_price", "origin", "airline",
        F.col("arrival_datetime").alias("arrival_time"),
        F.to_date("arrival_datetime").alias("arrival_date"),
        "arrival_flight_id", "airline_out",
        F.col("departure_datetime").alias("departure_time"),
        F.to_date("departure_datetime").alias("departure_date"),
        "departure_flight_id",
        (F.col("price") + F.col("_o_price")).alias("flight_price"),
    )


def round_trips(priced: DataFrame, flights: DataFrame) -> DataFrame:
    """Round trips for every priced match."""
    return pair_legs(inbound_legs(priced, flights), outbound_legs(priced, flights))


ITINERARY_COLUMNS = TRIP_COLUMNS + [
    "hotel_id", "hotel_price", "check_in_date", "check_out_date", "total_price",
]


def rental_stays(rentals: DataFrame) -> DataFrame:
    """Rentals in the lodging shape used by the itinerary joins."""
    return rentals.select(
        "city", F.col("unique_id").alias("hotel_id"), F.col("price").alias("hotel_price"),
        F.col("checkin_date").alias("check_in_date"), F.col("checkout_date").alias("check_out_date"),
    )


def hotel_stays(hotels: DataFrame) -> DataFrame:
    """Hotels in the lodging shape used by the itinerary joins."""
    return hotels.select("city", "hotel_id", "hotel_price", "check_in_date", "check_out_date")


def _priced(itins: DataFrame) -> DataFrame:
    total = F.col("lowest_ticket_price") + F.col("flight_price") + F.col("hotel_price")
    return itins.withColumn("total_price", total).select(*ITINERARY_COLUMNS)


def rental_itineraries(trips: DataFrame, rentals: DataFrame) -> DataFrame:
    """Round trips with every rental that fits: same city, check-in on the
    arrival day, departure on the check-out day or the day after."""
    return _priced(fit_stays(trips, rental_stays(rentals), "rental"))


def hotel_itineraries(trips: DataFrame, hotels: DataFrame) -> DataFrame:
    """Round trips with every hotel stay that fits: same city, check-in on the
    arrival day or the day after, check-out on the departure day."""
    return _priced(fit_stays(trips, hotel_stays(hotels), "hotel"))


ONE_WAY_COLUMNS = [
    "match_id", "city", "teams", "lowest_ticket_price", "origin", "airline",
    "arrival_time", "arrival_date", "arrival_flight_id", "flight_price",
]


def one_way_legs(priced: DataFrame, flights: DataFrame) -> DataFrame:
    """Every flight into a city with priced matches, once, whatever its time.

    Fares are averaged over flights weighted by their city's number of priced
    matches, as if each flight stood beside every match, and repeated
    observations are collapsed.  All matches of a city have the same legs, so a
    mean per city over these rows is the mean over ``one_way_fares``.
    """
    f = _flight_side(flights).withColumn("_dest", F.lower("destination_city"))
    per_city = priced.groupBy(F.col("city").alias("_dest")).agg(F.count(F.lit(1)).alias("_w"))
    weighted = f.join(per_city, "_dest")
    known = F.col("price").isNotNull()
    key_means = weighted.groupBy(*FARE_KEY).agg(
        F.sum(F.when(known, cents("price") * F.col("_w"))).alias("_c"),
        F.sum(F.when(known, F.col("_w"))).alias("_n"),
    )
    averaged = weighted.drop("price").join(key_means, FARE_KEY, "left").withColumn(
        "price", mean_price_rounded(F.col("_c"), F.col("_n"))
    )
    collapsed = averaged.groupBy("_dest", "origin_city", "airline", "arrival_datetime", "price").agg(
        F.max("id").alias("arrival_flight_id")
    )
    return collapsed.select(
        F.col("_dest").alias("city"),
        F.col("origin_city").alias("origin"), "airline",
        F.col("arrival_datetime").alias("arrival_time"),
        F.to_date("arrival_datetime").alias("arrival_date"),
        "arrival_flight_id",
        F.col("price").alias("flight_price"),
    )


def one_way_fares(priced: DataFrame, flights: DataFrame) -> DataFrame:
    """Every flight into each priced match's city, whatever its time: the city's
    legs, once for each of its matches."""
    return priced.join(one_way_legs(priced, flights), "city").select(*ONE_WAY_COLUMNS)
