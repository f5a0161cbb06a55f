"""Lazy assembly of the cleaned tables and trip stages from the raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from matchtrip.plans import itinerary, prepare, reports
from matchtrip.session import written
from matchtrip.sources.tables import RawTables


class TripData:
    """Cleaned tables and derived stages of one data folder.

    Each property is a lazy DataFrame built once per instance; nothing is
    cached in memory, so Spark plans every query whole.  Optional team
    names restrict the priced matches, as in the two-team itineraries.
    """

    def __init__(self, raw: RawTables, teams: tuple[str, str] | None = None, ignore_case: bool = False):
        self.raw = raw
        self.teams = teams
        self.ignore_case = ignore_case

    @cached_property
    def matches(self) -> DataFrame:
        return prepare.prepare_matches(self.raw.match_snapshots)

    @cached_property
    def tickets(self) -> DataFrame:
        return prepare.prepare_tickets(self.raw.match_snapshots)

    @cached_property
    def flights(self) -> DataFrame:
        return prepare.prepare_flights(self.raw.fares, self.raw.airports, self.raw.fx_quotes)

    @cached_property
    def hotels(self) -> DataFrame:
        return prepare.prepare_hotels(self.raw.hotel_offers)

    @cached_property
    def rentals(self) -> DataFrame:
        return prepare.prepare_rentals(self.raw.rental_listings)

    @cached_property
    def priced(self) -> DataFrame:
        if self.teams:
            return itinerary.lowest_ticket_for_teams(self.matches, self.tickets, *self.teams, self.ignore_case)
        return itinerary.lowest_ticket_per_match(self.matches, self.tickets)

    @cached_property
    def inbound(self) -> DataFrame:
        return itinerary.inbound_legs(self.priced, self.flights)

    @cached_property
    def outbound(self) -> DataFrame:
        return itinerary.outbound_legs(self.priced, self.flights)

    @cached_property
    def trips(self) -> DataFrame:
        return itinerary.pair_legs(self.inbound, self.outbound)

    def store_inputs(self) -> TripData:
        """Write priced matches and the columns of flights that legs need.

        Trips read both for each direction, so snapshots and fares are cleaned once this way.
        """
        self.priced = written(self.priced, "priced_matches")
        self.flights = written(self.flights.select(*itinerary.LEG_COLUMNS), "flights")
        return self

    def store_trips(self) -> TripData:
        """Write the round trips and what they are made of, for jobs that read them more than once."""
        self.store_inputs()
        self.trips = written(self.trips, "round_trips")
        return self

    @cached_property
    def rental_itineraries(self) -> DataFrame:
        return itinerary.rental_itineraries(self.trips, self.rentals)

    @cached_property
    def hotel_itineraries(self) -> DataFrame:
        return itinerary.hotel_itineraries(self.trips, self.hotels)

    @cached_property
    def one_way(self) -> DataFrame:
        return itinerary.one_way_fares(self.priced, self.flights)

    @cached_property
    def one_way_legs(self) -> DataFrame:
        return itinerary.one_way_legs(self.priced, self.flights)

    @cached_property
    def rental_windows(self) -> DataFrame:
        return reports.trip_stay_windows(self.trips, reports.rental_summary(self.rentals), "rental")

    @cached_property
    def hotel_windows(self) -> DataFrame:
        return reports.trip_stay_windows(self.trips, reports.hotel_summary(self.hotels), "hotel")
