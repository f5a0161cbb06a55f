"""Declared schemas of the raw feeds and the cleaned tables.

Every reader passes one of these, so no job depends on schema inference and
every column is cast once, at ingest.
"""

from pyspark.sql import types as T

S, D, DT, TS, I, L, B = (
    T.StringType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TICKET = _struct(("category", S), ("price", S), ("info", S))

# One listed match as saved in a daily JSON array.
MATCH_SNAPSHOT = _struct(
    ("sport", S), ("date", S), ("tournament", S), ("teams", T.ArrayType(S)),
    ("time", S), ("stadium", S), ("city", S), ("country", S),
    ("tickets", T.ArrayType(TICKET)),
)

# Raw fare observations as appended by the fare search collector.  The
# integer money and duration fields are read as doubles and cast afterwards,
# because a pandas integer column with gaps is written as ``95.0``.
FARE_CSV = _struct(
    ("departure_datetime", TS), ("arrival_datetime", TS), ("airlines", S),
    ("travel_time", D), ("origin", S), ("destination", S), ("layover_n", D),
    ("layover_time", D), ("layover_location", S), ("price_eur", D),
    ("price_trend", S), ("price_value", S), ("access_date", S),
    ("one_way", B), ("has_train", B), ("days_advance", D),
)

FARE = _struct(
    ("fare_id", L), ("departure_datetime", TS), ("arrival_datetime", TS),
    ("airlines", S), ("travel_time", I), ("origin", S), ("destination", S),
    ("layover_n", I), ("layover_time", I), ("layover_location", S),
    ("price_eur", I), ("price_trend", S), ("price_value", S),
    ("access_date", S), ("one_way", B), ("has_train", B), ("days_advance", I),
)

AIRPORT_CSV = _struct(
    ("ident", S), ("type", S), ("name", S), ("iso_country", S),
    ("municipality", S), ("iata_code", S),
)

FX_RATE_CSV = _struct(("date", DT), ("eur", D))

HOTEL_CSV = _struct(
    ("name", S), ("address", S), ("city", S), ("country", S),
    ("avg_review", D), ("facility", S), ("property_type", S), ("size", D),
    ("checkin", S), ("checkout", S), ("price", D), ("info_date", S),
)

RENTAL_CSV = _struct(
    ("id", I), ("listing", S), ("desc", S), ("price", S), ("city", S),
    ("country", S), ("info_date", S), ("checkin_date", S), ("checkout_date", S),
)

# Cleaned tables.
MATCHES = _struct(
    ("match_id", S), ("date", DT), ("time", TS), ("teams", T.ArrayType(S)),
    ("city", S), ("country", S), ("sport", S), ("stadium", S), ("tournament", S),
)

TICKETS = _struct(
    ("match_id", S), ("access_date", DT), ("ticket_category", S),
    ("ticket_info", S), ("ticket_price", D),
)

FLIGHTS = _struct(
    ("id", L), ("departure_datetime", TS), ("arrival_datetime", TS),
    ("airline", S), ("layover_number", I), ("layovers", T.ArrayType(S)),
    ("access_date", TS), ("origin_country", S), ("origin_city", S),
    ("destination_country", S), ("destination_city", S), ("price", D),
)

HOTELS = _struct(
    ("hotel_id", L), ("hotel_name", S), ("city", S), ("country", S),
    ("hotel_address", S), ("avg_review", D), ("room_size_sqm", D),
    ("hotel_price", D), ("hotel_info_date", DT), ("check_in_date", DT),
    ("check_out_date", DT), ("hotel_stay_duration", I),
)

RENTALS = _struct(
    ("unique_id", L), ("listing", S), ("desc", S), ("price", D), ("city", S),
    ("country", S), ("info_date", S), ("checkin_date", DT), ("checkout_date", DT),
)
