"""Cleaning jobs: raw feeds to the five cleaned tables and their lookups.

* matches  -- one row per ``(date, teams)``, the latest listing wins
* tickets  -- one row per ticket offer in every snapshot
* flights  -- fare observations with cities, countries and USD prices
* hotels   -- hotel offers with parsed stays, imputed gaps and range checks
* rentals  -- rental cards with whole-dollar prices and parsed stays

Step order matters (imputation before the range checks, null checks before
date parsing, ...), so each job is one ``transform`` chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchtrip.functions.dates import observation_timestamp, parse_date, parse_kickoff, snapshot_date
from matchtrip.functions.fares import country_name, is_airline, layover_array, primary_airline
from matchtrip.functions.money import eur_to_usd
from matchtrip.functions.teams import repair_teams
from matchtrip.functions.text import last_dollar_amount, norm, strip_line_feeds, ticket_info, ticket_price
from matchtrip.operators.ids import content_ids
from matchtrip.operators.stats import fill_missing, in_range, lower_medians

# ---------------------------------------------------------------- matches

MATCH_TEXT = ("city", "country", "sport", "stadium", "tournament")


def clean_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Parse dates and kick-off times, normalise labels and repair team arrays.

    Adds ``access_date`` (the snapshot day from the file name) and keeps the
    raw ticket array; rows are neither filtered nor deduplicated.
    """
    return snapshots.select(
        snapshot_date("snapshot_file").alias("access_date"),
        parse_date("date", "d MMM yyyy").alias("date"),
        parse_kickoff("time").alias("time"),
        repair_teams("teams").alias("teams"),
        *[norm(c).alias(c) for c in MATCH_TEXT],
        "tickets",
    )


def two_team_rows(rows: DataFrame) -> DataFrame:
    """Keep rows whose team array has exactly two names."""
    return rows.filter(F.size("teams") == 2)


def match_id(date: str | Column = "date", teams: str | Column = "teams") -> Column:
    """Stable match id: a hash of the match day and the ordered team names.

    It depends on ``(date, teams)`` only, so tickets of every snapshot get the
    same id as their match without a join.  Separators are control
    characters that never occur in names; a null date is spelt as empty.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(teams) if isinstance(teams, str) else teams
    return F.md5(F.concat(F.coalesce(d.cast("string"), F.lit("")), F.lit("\x1f"), F.array_join(t, "\x1e")))


def dedupe_matches(rows: DataFrame) -> DataFrame:
    """One row per ``(date, teams)``: latest ``access_date`` first (nulls
    last), then the smallest time, stadium, city, country, sport and
    tournament (nulls last).

    Written as a ``min_by`` aggregation, so Spark reduces each key inside
    every map task before the shuffle: a key listed in many snapshots sends
    one row per task, not one per listing.
    """
    ordering = [
        F.col("access_date").isNull(),
        -F.unix_date("access_date"),
    ]
    for c in ("time", "stadium", "city", "country", "sport", "tournament"):
        ordering += [F.col(c).isNull(), F.col(c)]
    rank = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(ordering)])
    row = F.struct(*[F.col(c) for c in ("time",) + MATCH_TEXT])
    best = rows.groupBy("date", "teams").agg(F.min_by(row, rank).alias("r"))
    return best.select(
        match_id().alias("match_id"), "date", F.col("r.time").alias("time"), "teams",
        *[F.col(f"r.{c}").alias(c) for c in MATCH_TEXT],
    )


def prepare_matches(snapshots: DataFrame) -> DataFrame:
    """Cleaned matches table (schema ``sources.schemas.MATCHES``)."""
    return dedupe_matches(two_team_rows(clean_snapshot_rows(snapshots)))


def ticket_offers(snapshots: DataFrame) -> DataFrame:
    """Ticket offers of every snapshot with the raw price text kept.

    Offers belong to cleaned two-team rows with a match day; the match id is
    derived from ``(date, teams)`` exactly as in :func:`prepare_matches`, so
    it equals the id a join with the matches table would attach, and rows
    with a null date (which match nothing) are dropped.
    """
    rows = two_team_rows(clean_snapshot_rows(snapshots)).filter(F.col("date").isNotNull())
    return rows.select(
        match_id().alias("match_id"), "access_date", F.explode("tickets").alias("t")
    ).select(
        "match_id",
        "access_date",
        norm("t.category").alias("ticket_category"),
        ticket_info("t.info").alias("ticket_info"),
        ticket_price("t.price").alias("ticket_price"),
        F.col("t.price").alias("raw_price"),
    )


def prepare_tickets(snapshots: DataFrame) -> DataFrame:
    """Cleaned tickets table (schema ``sources.schemas.TICKETS``)."""
    return ticket_offers(snapshots).drop("raw_price")


# ---------------------------------------------------------------- flights

AIRPORT_TYPES = ("large_airport", "medium_airport")

# Lookups joined to every fare row are broadcast only below this many rows.


def airport_cities(airports: DataFrame) -> DataFrame:
    """Usable airport codes with their city and full country name."""
    return airports.filter(
        F.col("type").isin(*AIRPORT_TYPES) & F.col("iata_code").isNotNull()
    ).select(
        "iata_code",
        F.col("municipality").alias("city"),
        country_name("iso_country").alias("country"),
    )


def daily_fx_rates(quotes: DataFrame) -> DataFrame:
    """Gap-free daily EUR-per-USD series from trading-day quotes.

    A quote's value is the mid of open and close, rounded half up to 2
    places.  Every calendar day from the first to the last quote takes the
    latest quote on or before it.  The forward fill runs over the distinct
    quote days (one row per trading day, a few hundred a year), after
    repeated quotes were reduced by a partial aggregation.
    """
    per_day = quotes.groupBy("quote_date").agg(
        F.min(F.round((F.col("open") + F.col("close")) / 2, 2)).alias("eur")
    )
    nxt = F.lead("quote_date").over(Window.orderBy("quote_date"))
    spans = per_day.select("quote_date", "eur", nxt.alias("next_date"))
    last = F.coalesce(F.date_sub("next_date", 1), F.col("quote_date"))
    return spans.select(
        F.explode(F.sequence(F.col("quote_date"), last)).alias("date"), "eur"
    )


def flight_rows(fares: DataFrame) -> DataFrame:
    """Fare rows with a departure time, a usable airline and layover arrays."""
    return (
        fares.filter(F.col("departure_datetime").isNotNull())
        .withColumn("airline", primary_airline("airlines"))
        .filter(is_airline("airline"))
        .select(
            F.col("fare_id").alias("id"),
            "departure_datetime",
            "arrival_datetime",
            "airline",
            F.col("layover_n").cast("int").alias("layover_number"),
            layover_array("layover_location").alias("layovers"),
            observation_timestamp("access_date").alias("access_date"),
            "origin",
            "destination",
            "price_eur",
        )
    )


def resolve_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Replace origin and destination codes by city and country; a code that
    is not a usable airport drops the row.  ``airports`` is the output of
    :func:`airport_cities` (a reference list, broadcast when provably small).
    """
    small = airports
    o = small.select(
        F.col("iata_code").alias("_o_code"),
        F.col("city").alias("origin_city"),
        F.col("country").alias("origin_country"),
    )
    d = small.select(
        F.col("iata_code").alias("_d_code"),
        F.col("city").alias("destination_city"),
        F.col("country").alias("destination_country"),
    )
    return (
        flights.join(o, flights["origin"] == o["_o_code"])
        .join(d, F.col("destination") == d["_d_code"])
        .drop("_o_code", "_d_code", "origin", "destination")
    )


def convert_currency(flights: DataFrame, rates: DataFrame) -> DataFrame:
    """USD price from the EUR fare and the rate of the observation day.

    ``price = round(price_eur / eur, 2)`` half up; null when no rate exists
    for that day, the rate is zero or the fare is missing.
    """
    r = rates.select(F.col("date").alias("_fx_day"), "eur")
    joined = flights.join(r, F.to_date("access_date") == r["_fx_day"], "left")
    return joined.withColumn("price", eur_to_usd("price_eur", "eur")).drop("_fx_day", "eur", "price_eur")


FLIGHT_COLUMNS = [
    "id", "departure_datetime", "arrival_datetime", "airline", "layover_number",
    "layovers", "access_date", "origin_country", "origin_city",
    "destination_country", "destination_city", "price",
]


def prepare_flights(fares: DataFrame, airports: DataFrame, quotes: DataFrame) -> DataFrame:
    """Cleaned flights table (schema ``sources.schemas.FLIGHTS``)."""
    lookup = airport_cities(airports)
    rates = daily_fx_rates(quotes)
    resolved = resolve_airports(flight_rows(fares), lookup)
    return convert_currency(resolved, rates).select(*FLIGHT_COLUMNS)


def flights_csv_copy(flights: DataFrame) -> DataFrame:
    """Flat copy for CSV export: the layover array reduced to its first element."""
    return flights.withColumn("layovers", F.try_element_at("layovers", F.lit(1)))


# ---------------------------------------------------------------- hotels

HOTEL_NUMBERS = ("size", "price", "avg_review", "stay_duration")
PRICE_RANGE = (50.0, 1500.0)
SIZE_RANGE = (10.0, 1000.0)


def parse_hotel_offers(offers: DataFrame) -> DataFrame:
    """Hotel offers with parsed stay dates and the number of nights."""
    cin = parse_date("checkin", "yyyy-MM-dd")
    cout = parse_date("checkout", "yyyy-MM-dd")
    return offers.select(
        "name", "address", "city", "country", "avg_review", "property_type", "size", "price",
        parse_date("info_date", "yyyy-MM-dd").alias("info_date"),
        cin.alias("check_in_date"),
        cout.alias("check_out_date"),
        F.datediff(cout, cin).alias("stay_duration"),
    )


def impute_hotels(parsed: DataFrame, medians: dict) -> DataFrame:
    """Fill null or NaN size, price, review and nights with the given medians."""
    return fill_missing(parsed, medians)


def hotel_range_checks(imputed: DataFrame) -> tuple[Column, Column]:
    """(price in range, size in range) predicates, both inclusive."""
    return in_range("price", *PRICE_RANGE), in_range("size", *SIZE_RANGE)


HOTEL_COLUMNS = [
    "hotel_id", "hotel_name", "city", "country", "hotel_address", "avg_review",
    "room_size_sqm", "hotel_price", "hotel_info_date", "check_in_date",
    "check_out_date", "hotel_stay_duration",
]


def conform_hotels(checked: DataFrame) -> DataFrame:
    """Rename to the hotel schema, normalise the city and add content ids."""
    conformed = checked.select(
        F.col("name").alias("hotel_name"),
        norm("city").alias("city"),
        "country",
        F.col("address").alias("hotel_address"),
        "avg_review",
        F.col("size").alias("room_size_sqm"),
        F.col("price").alias("hotel_price"),
        F.col("info_date").alias("hotel_info_date"),
        "check_in_date",
        "check_out_date",
        F.col("stay_duration").alias("hotel_stay_duration"),
    )
    return content_ids(conformed, "hotel_id").select(*HOTEL_COLUMNS)


def prepare_hotels(offers: DataFrame) -> DataFrame:
    """Cleaned hotels table (schema ``sources.schemas.HOTELS``).

    The medians are exact lower medians taken over all rows before the
    outliers are removed.
    """
    parsed = parse_hotel_offers(offers)
    imputed = impute_hotels(parsed, lower_medians(parsed, list(HOTEL_NUMBERS)))
    price_ok, size_ok = hotel_range_checks(imputed)
    return conform_hotels(imputed.filter(price_ok).filter(size_ok))


# ---------------------------------------------------------------- rentals

RENTAL_RAW = ["id", "listing", "desc", "price", "city", "country", "info_date", "checkin_date", "checkout_date"]
RENTAL_COLUMNS = ["unique_id", "listing", "desc", "price", "city", "country", "info_date", "checkin_date", "checkout_date"]


def complete_rentals(listings: DataFrame) -> DataFrame:
    """Line feeds removed from price and description; rows with any null dropped."""
    return (
        listings.select(*RENTAL_RAW)
        .withColumn("price", strip_line_feeds("price"))
        .withColumn("desc", strip_line_feeds("desc"))
        .na.drop()
    )


def priced_rentals(complete: DataFrame) -> DataFrame:
    """Whole-dollar price from the last ``$`` amount; rows without one dropped."""
    return complete.withColumn("price", last_dollar_amount("price")).na.drop()


def rental_stay_dates() -> list[Column]:
    """Check-in and check-out date of a raw rental row; any text after the check-out is cut off."""
    return [
        parse_date(F.trim("checkin_date"), "yyyy-MM-dd").alias("checkin_date"),
        parse_date(F.trim(F.substring_index("checkout_date", " ", 1)), "yyyy-MM-dd").alias("checkout_date"),
    ]


def prepare_rentals(listings: DataFrame) -> DataFrame:
    """Cleaned rentals table (schema ``sources.schemas.RENTALS``).

    Dates are parsed after the last null check, so an unparseable date
    survives as null.
    """
    priced = priced_rentals(complete_rentals(listings))
    cleaned = priced.select(
        "listing", "desc", "price", norm("city").alias("city"), "country", "info_date",
        *rental_stay_dates(),
    )
    return content_ids(cleaned, "unique_id").select(*RENTAL_COLUMNS)
