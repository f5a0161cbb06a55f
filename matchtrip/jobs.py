"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

These are the library's entry points.  Each reads the raw Parquet tables of
``data_dir`` (``<data_dir>/<table>.parquet``), runs one job and returns its
result as a DataFrame.  Jobs that publish a table write it below the shared
work folder (``spark.checkpoint.dir``) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchtrip.plans import booking, extract, fans, flight_pages, grids, itinerary, journeys, models, page_trips, planning, prepare, quality, reports, sketches
from matchtrip.plans.data import TripData
from matchtrip.session import fresh_path, output_path, source_name, written
from matchtrip.sources import writers
from matchtrip.sources.tables import RawTables

TEAM_A, TEAM_B = itinerary.DEFAULT_TEAMS
DEFAULT_CITY = "maraldmar"


def _data(spark: SparkSession, data_dir: str, teams=None, ignore_case: bool = False) -> TripData:
    return TripData(RawTables(spark, data_dir), teams=teams, ignore_case=ignore_case)


def _publish(spark: SparkSession, df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Write a table of this input; every input folder has tables of its own."""
    path = output_path(spark, "tables", source_name(name, data_dir))
    writers.write_parquet(df, path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ cleaning jobs


def prepare_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean match snapshots into the matches table and publish it."""
    return _publish(spark, _data(spark, data_dir).matches, "matches", data_dir)


def prepare_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and clean ticket offers of every snapshot; publish the tickets table."""
    return _publish(spark, _data(spark, data_dir).tickets, "tickets", data_dir)


def prepare_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean fares, resolve airports, convert to USD; publish Parquet and a CSV copy."""
    flights = _publish(spark, _data(spark, data_dir).flights, "flights", data_dir)
    writers.write_csv(prepare.flights_csv_copy(flights), output_path(spark, "tables", source_name("flights_csv", data_dir)))
    return flights


def prepare_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hotel offers; publish the hotels table."""
    return _publish(spark, _data(spark, data_dir).hotels, "hotels", data_dir)


def prepare_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rental cards and publish them as CSV, refusing to overwrite.

    Each run writes a new folder, since the rentals writer fails on an
    existing path.
    """
    path = fresh_path(spark, "tables", "rentals")
    rentals = _data(spark, data_dir).rentals
    writers.write_csv(rentals, path, mode="error")
    return spark.read.schema(rentals.schema).option("header", True).option("escape", '"') \
        .option("multiLine", True).csv(path)


def daily_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily EUR-per-USD series; published as CSV."""
    rates = prepare.daily_fx_rates(RawTables(spark, data_dir).fx_quotes)
    path = output_path(spark, "tables", source_name("fx_rates", data_dir))
    writers.write_csv(rates, path)
    return spark.read.schema("date date, eur double").option("header", True).csv(path)


def airport_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport code lookup with city and full country name."""
    return prepare.airport_cities(RawTables(spark, data_dir).airports)


# ------------------------------------------------------------ matches and tickets


def matches_by_teams(
    spark: SparkSession, data_dir: str, team_a: str = TEAM_A, team_b: str = TEAM_B, ignore_case: bool = False
) -> DataFrame:
    """Matches in which both teams play."""
    return itinerary.matches_by_teams(_data(spark, data_dir).matches, team_a, team_b, ignore_case)


def match_ticket_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return itinerary.match_ticket_offers(d.matches, d.tickets)


def lowest_ticket_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).priced


def lowest_ticket_for_teams(
    spark: SparkSession, data_dir: str, team_a: str = TEAM_A, team_b: str = TEAM_B, ignore_case: bool = False
) -> DataFrame:
    return _data(spark, data_dir, (team_a, team_b), ignore_case).priced


def ticket_price_timeline(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return reports.ticket_price_timeline(_data(spark, data_dir).priced, city)


def ticket_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ticket_price_history(_data(spark, data_dir).tickets)


def team_match_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_match_calendar(_data(spark, data_dir).priced)


def cheapest_cities_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cheapest_cities_by_ticket(_data(spark, data_dir).priced)


# ------------------------------------------------------------ legs and trips


def inbound_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).inbound


def outbound_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).outbound


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).trips


def rental_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every round trip with every fitting rental; published as a table."""
    return _publish(spark, _data(spark, data_dir).store_inputs().rental_itineraries, "rental_itineraries", data_dir)


def hotel_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every round trip with every fitting hotel stay; published as a table."""
    return _publish(spark, _data(spark, data_dir).store_inputs().hotel_itineraries, "hotel_itineraries", data_dir)


def team_rental_itineraries(
    spark: SparkSession, data_dir: str, team_a: str = TEAM_A, team_b: str = TEAM_B, ignore_case: bool = False
) -> DataFrame:
    """Rental itineraries for matches between two teams."""
    return _data(spark, data_dir, (team_a, team_b), ignore_case).store_inputs().rental_itineraries


def team_hotel_itineraries(
    spark: SparkSession, data_dir: str, team_a: str = TEAM_A, team_b: str = TEAM_B, ignore_case: bool = False
) -> DataFrame:
    """Hotel itineraries for matches between two teams."""
    return _data(spark, data_dir, (team_a, team_b), ignore_case).store_inputs().hotel_itineraries


def cheapest_cities_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cheapest_cities_by_flight(_data(spark, data_dir).trips)


def cheapest_cities_by_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cheapest_cities_by_lodging(_data(spark, data_dir).rental_windows)


def cheapest_cities_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cheapest_cities_by_lodging(_data(spark, data_dir).hotel_windows)


def cheapest_cities_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cheapest_cities_by_total(_data(spark, data_dir).rental_windows)


def cost_by_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir).store_trips()
    return reports.cost_by_stay_length(d.rental_windows, d.hotel_windows)


def city_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir).store_trips()
    return reports.city_cost_report(d.priced, d.trips, d.rental_windows, d.hotel_windows)


def cheapest_trip_by_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cheapest_trip_by_home_city(_data(spark, data_dir).rental_windows)


def cheapest_itinerary_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir).store_trips()
    return reports.cheapest_itinerary_per_match(d.rental_windows, d.hotel_windows)


def cheapest_cities_by_weekday_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cities ranked by the mean cost of trips that start from Monday to Thursday."""
    d = _data(spark, data_dir).store_trips()
    return reports.cheapest_cities_by_weekday_trip(d.rental_windows, d.hotel_windows)


def two_match_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of matches that one return fare and one stay take in, with the cheapest such trip."""
    d = _data(spark, data_dir).store_trips()
    return planning.two_match_trips(d.trips, d.priced, reports.rental_summary(d.rentals), reports.hotel_summary(d.hotels))


def trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match with the rows found at each stage of trip planning and the first gap."""
    d = _data(spark, data_dir).store_trips()
    return planning.trip_coverage(d.matches, d.tickets, d.inbound, d.outbound, d.trips, d.rental_windows, d.hotel_windows)


def meeting_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each two home cities, the matches at which their fans can meet, cheapest first."""
    d = _data(spark, data_dir).store_trips()
    offers = written(fans.cheapest_shared_stays(d.rental_windows, d.hotel_windows), "shared_stays")
    return fans.meeting_trips(offers, d.priced)


def season_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each home city, the cheapest way to attend one match, two matches and so on."""
    d = _data(spark, data_dir).store_trips()
    return fans.season_plan(fans.season_trips(d.priced, d.rental_windows, d.hotel_windows))


def journeys_with_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest return journey to each match from every home city, with a change each way if that is cheaper."""
    d = _data(spark, data_dir)
    matches, fares = written(d.matches, "matches"), written(journeys.lowest_fares(d.flights), "lowest_fares")
    return journeys.journeys_with_change(matches, fares)


def match_night_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much dearer lodging is around each match than while no match is on."""
    d = _data(spark, data_dir)
    return booking.match_night_premium(d.matches, reports.pool_lodging(d.hotels, d.rentals))


def trip_price_by_booking_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the cheapest whole trip to each match cost in each week of booking."""
    return booking.trip_price_by_booking_week(booking.split_by_week(_data(spark, data_dir)).store_trips())


def kickoff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of kick-off times between snapshots."""
    return planning.kickoff_changes(RawTables(spark, data_dir).match_snapshots)


# ------------------------------------------------------------ one-way fares


def one_way_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).one_way


def daily_fare_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_fare_by_origin(_data(spark, data_dir).one_way_legs)


def mean_fare_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean_fare_by_origin(_data(spark, data_dir).one_way_legs)


def fare_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fare_deviation(_data(spark, data_dir).one_way_legs)


def route_daily_min_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_daily_min_fare(_data(spark, data_dir).flights)


def fare_by_days_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fare_by_days_advance(RawTables(spark, data_dir).fares)


# ------------------------------------------------------------ lodging


def pool_lodging(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return reports.pool_lodging(d.hotels, d.rentals)


def common_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return reports.common_cities(d.hotels, d.rentals)


def lodging_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return reports.lodging_price_by_city(d.hotels, d.rentals)


def price_by_checkin_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return reports.price_by_checkin_weekday(d.hotels, d.rentals)


def price_by_checkout_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return reports.price_by_checkout_weekday(d.hotels, d.rentals)


def lodging_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return reports.lodging_price_trend(d.hotels, d.rentals)


def hotel_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hotel_price_by_city(_data(spark, data_dir).hotels)


def rental_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rental_price_by_city(_data(spark, data_dir).rentals)


def compare_lodging(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return reports.compare_lodging(d.hotels, d.rentals)


def list_rentals_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.list_rentals_by_city(_data(spark, data_dir).rentals)


def hotel_price_by_booking_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hotel_price_by_booking_lead(_data(spark, data_dir).hotels)


# ------------------------------------------------------------ data quality


def malformed_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.malformed_teams(RawTables(spark, data_dir).match_snapshots)


def distinct_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_match_keys(RawTables(spark, data_dir).match_snapshots)


def unparsed_ticket_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparsed_ticket_prices(RawTables(spark, data_dir).match_snapshots)


def duplicate_rental_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rental_keys(RawTables(spark, data_dir).rental_listings)


def hotel_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hotel_numeric_summary(RawTables(spark, data_dir).hotel_offers)


def impute_hotel_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.impute_hotel_medians(RawTables(spark, data_dir).hotel_offers)


def hotel_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hotel_rejected_rows(RawTables(spark, data_dir).hotel_offers)


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.cleaning_stage_counts(
        raw.match_snapshots, raw.fares, raw.airports, raw.fx_quotes, raw.hotel_offers, raw.rental_listings
    )


# ------------------------------------------------------------ grids, sketches, models


def stay_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.stay_grid(RawTables(spark, data_dir).search_cities)


def route_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.route_grid(RawTables(spark, data_dir).routes)


def pending_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned flight and lodging searches that have brought no row yet."""
    raw = RawTables(spark, data_dir)
    return planning.pending_searches(
        grids.route_grid(raw.routes), grids.stay_grid(raw.search_cities), raw.fares, raw.hotel_offers, raw.rental_listings
    )


def approx_fare_quantiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_fare_quantiles_by_route(RawTables(spark, data_dir).fares)


def approx_distinct_listings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return sketches.approx_distinct_listings_by_city(raw.rental_listings, raw.hotel_offers)


def fare_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fare_price_model(RawTables(spark, data_dir).fares)


def fare_trend_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fare_trend_classifier(RawTables(spark, data_dir).fares)


def fare_buy_or_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each observed fare is to fall before its flight departs."""
    return models.fare_buy_or_wait(RawTables(spark, data_dir).fares)


def export_flight_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fare rows as CSV files, search by search, and return what was written."""
    path = output_path(spark, "exports", source_name("flight_searches", data_dir))
    writers.export_flight_searches(RawTables(spark, data_dir).fares, path)
    return spark.read.option("header", True).csv(path)


# ------------------------------------------------------------ saved pages


def extract_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event cards of the saved listing pages; unparseable pages are written
    to a rejects table."""
    parsed = extract.parse_match_listings(RawTables(spark, data_dir).match_pages)
    parsed = _publish(spark, parsed, "match_listings", data_dir)
    writers.write_parquet(extract.rejects(parsed), output_path(spark, "rejects", source_name("match_pages", data_dir)))
    return parsed.filter("error IS NULL").drop("error")


def extract_ticket_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_ticket_offers(RawTables(spark, data_dir).match_pages)


def match_pages_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows from saved match pages, written as nested JSON with one
    folder per snapshot day (a rerun replaces only the days it writes)."""
    snaps = extract.match_pages_to_snapshots(RawTables(spark, data_dir).match_pages)
    path = output_path(spark, "raw", source_name("match_snapshots", data_dir))
    writers.write_match_snapshots(snaps, path)
    return spark.read.schema(snaps.schema).json(path).select(*extract.SNAPSHOT_COLUMNS)


def extract_rental_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_rental_cards(RawTables(spark, data_dir).rental_pages)


def flatten_hotel_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties of the saved hotel responses, published as the raw hotel
    table; bodies that are not JSON are listed in a rejects table."""
    responses = RawTables(spark, data_dir).hotel_responses
    writers.write_parquet(extract.hotel_response_rejects(responses), output_path(spark, "rejects", source_name("hotel_responses", data_dir)))
    return _publish(spark, extract.flatten_hotel_responses(responses), "hotel_offers_raw", data_dir)


def segment_flight_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_pages.flight_results(RawTables(spark, data_dir).flight_pages)


def parse_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_pages.parse_flight_records(RawTables(spark, data_dir).flight_pages)


def flight_pages_to_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_pages.flight_pages_to_fares(RawTables(spark, data_dir).flight_pages)


def extract_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_pages.extract_price_trends(RawTables(spark, data_dir).flight_pages)


def saved_pages_to_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest priced trip of each match, all the way from saved pages; every table on
    the way is published, and pages that don't parse are listed in ``rejects``."""
    return page_trips.saved_pages_to_trips(spark, data_dir)
