"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``*_SQL`` constant is a complete query over the raw tables, registered
as views under their own names (``match_snapshots``, ``fares``, ...).  The
tests run it next to the Spark job of the same name and compare results.
The shared ``WITH`` blocks below restate the cleaning rules independently
of the Spark code; money means are computed from whole cents, as in the
Spark jobs, so both engines agree to the last digit.
"""

from __future__ import annotations

from matchtrip.functions.fares import COUNTRY_NAMES
from matchtrip.functions.teams import SPLIT_FRAGMENTS

_FRAGMENTS = ", ".join(f"'{f}'" for f in SPLIT_FRAGMENTS)
_COUNTRIES = ", ".join(f"('{k}', '{v}')" for k, v in COUNTRY_NAMES.items())

_REPAIRED_TEAMS = f"""CASE WHEN len(teams) = 2 THEN teams ELSE list_reduce(
      list_transform(teams, lambda x, i: {{'x': x, 'nxt': teams[i + 1], 'has_next': i < len(teams)}}),
      lambda acc, e: CASE
        WHEN acc.skip THEN {{'out': acc.out, 'skip': false}}
        WHEN list_contains([{_FRAGMENTS}],
               CASE WHEN instr(e.x, '-') > 0 THEN trim(split_part(e.x, '-', 2)) ELSE e.x END)
             AND e.has_next
          THEN {{'out': list_append(acc.out, lower(e.x || 'v' || e.nxt)), 'skip': true}}
        ELSE {{'out': list_append(acc.out, lower(e.x)), 'skip': false}} END,
      {{'out': []::VARCHAR[], 'skip': false}}).out END"""

MEAN_CENTS = "(sum(CAST(round({x} * 100) AS BIGINT))::DOUBLE / count({x})) / 100"


def _mean(x: str) -> str:
    return MEAN_CENTS.format(x=x)


SNAPSHOT_ROWS = f"""
snap_rows AS (
  SELECT
    try_strptime(split_part(snapshot_file, '.', 1), '%Y-%m-%d')::DATE AS access_date,
    try_strptime(date, '%d %b %Y')::DATE AS date,
    CASE WHEN regexp_matches(time, '^\\S+ \\S+ \\S+ \\d{{1,2}}:\\d{{2}}$')
         THEN try_strptime(time, '%d %b %Y %H:%M') END AS time,
    {_REPAIRED_TEAMS} AS teams,
    lower(trim(city)) AS city, lower(trim(country)) AS country, lower(trim(sport)) AS sport,
    lower(trim(stadium)) AS stadium, lower(trim(tournament)) AS tournament,
    tickets
  FROM match_snapshots),
two_team AS (SELECT * FROM snap_rows WHERE len(teams) = 2),
matches AS (
  SELECT md5(coalesce(CAST(date AS VARCHAR), '') || chr(31) || array_to_string(teams, chr(30))) AS match_id,
         date, time, teams, city, country, sport, stadium, tournament
  FROM (SELECT *, row_number() OVER (
          PARTITION BY date, teams
          ORDER BY access_date DESC NULLS LAST, time ASC NULLS LAST, stadium ASC NULLS LAST,
                   city ASC NULLS LAST, country ASC NULLS LAST, sport ASC NULLS LAST,
                   tournament ASC NULLS LAST) AS rn
        FROM two_team) WHERE rn = 1),
offers AS (
  SELECT md5(coalesce(CAST(date AS VARCHAR), '') || chr(31) || array_to_string(teams, chr(30))) AS match_id,
         access_date,
         lower(trim(t.category)) AS ticket_category,
         lower(trim(regexp_replace(t.info, '[*#$%&''()+,\\-.:=]', '', 'g'))) AS ticket_info,
         try_cast(regexp_replace(t.price, '[£, ]', '', 'g') AS DOUBLE) AS ticket_price,
         t.price AS raw_price
  FROM (SELECT date, teams, access_date, unnest(tickets) AS t FROM two_team WHERE date IS NOT NULL)),
tickets AS (SELECT match_id, access_date, ticket_category, ticket_info, ticket_price FROM offers),
priced AS (
  SELECT m.match_id, m.date, m.time, m.city, m.teams, l.lowest_ticket_price
  FROM matches m JOIN (SELECT match_id, min(ticket_price) AS lowest_ticket_price FROM tickets GROUP BY match_id) l
    USING (match_id))"""

FLIGHT_ROWS = f"""
country_names(code, name) AS (VALUES {_COUNTRIES}),
airport_lookup AS (
  SELECT a.iata_code, a.municipality AS city, coalesce(n.name, 'Unknown') AS country
  FROM airports a LEFT JOIN country_names n ON a.iso_country = n.code
  WHERE a.type IN ('large_airport', 'medium_airport') AND a.iata_code IS NOT NULL),
fx_days AS (
  SELECT quote_date,
         min(round(CAST(CAST((open + close) / 2 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE) AS eur
  FROM fx_quotes GROUP BY quote_date),
fx_spans AS (SELECT quote_date, eur, lead(quote_date) OVER (ORDER BY quote_date) AS nxt FROM fx_days),
fx_rates AS (
  SELECT CAST(unnest(generate_series(quote_date, coalesce(nxt - 1, quote_date), INTERVAL 1 DAY)) AS DATE) AS date, eur
  FROM fx_spans),
fare_rows AS (
  SELECT fare_id AS id, departure_datetime, arrival_datetime,
         CASE WHEN a = 'Jet' THEN 'JetBlue' ELSE a END AS airline,
         layover_n AS layover_number,
         CASE WHEN layover_location IS NULL OR layover_location IN ('min', 'Change of airport', 'Change of airports')
              THEN []::VARCHAR[] ELSE [layover_location] END AS layovers,
         try_cast(access_date AS TIMESTAMP) AS access_date, origin, destination, price_eur
  FROM (SELECT *, split_part(regexp_replace(airlines, '^\\[|\\]$|''', '', 'g'), ', ', 1) AS a FROM fares)
  WHERE departure_datetime IS NOT NULL),
flights AS (
  SELECT f.id, f.departure_datetime, f.arrival_datetime, f.airline, f.layover_number, f.layovers, f.access_date,
         o.country AS origin_country, o.city AS origin_city, d.country AS destination_country, d.city AS destination_city,
         CASE WHEN CAST(round(r.eur * 100) AS BIGINT) > 0 THEN
           ((CAST(f.price_eur AS BIGINT) * 10000 * 2 + CAST(round(r.eur * 100) AS BIGINT))
             // (CAST(round(r.eur * 100) AS BIGINT) * 2))::DOUBLE / 100 END AS price
  FROM fare_rows f
  JOIN airport_lookup o ON f.origin = o.iata_code
  JOIN airport_lookup d ON f.destination = d.iata_code
  LEFT JOIN fx_rates r ON CAST(f.access_date AS DATE) = r.date
  WHERE f.airline IS NOT NULL AND length(f.airline) > 0 AND f.airline <> 'Separate tickets booked together')"""

HOTEL_ROWS = """
hotel_parsed AS (
  SELECT name, address, city, country, avg_review, size, price,
         try_strptime(info_date, '%Y-%m-%d')::DATE AS info_date,
         try_strptime(checkin, '%Y-%m-%d')::DATE AS check_in_date,
         try_strptime(checkout, '%Y-%m-%d')::DATE AS check_out_date,
         date_diff('day', try_strptime(checkin, '%Y-%m-%d')::DATE, try_strptime(checkout, '%Y-%m-%d')::DATE)::INTEGER
           AS stay_duration
  FROM hotel_offers),
hotel_medians AS (
  SELECT
    (SELECT quantile_disc(size, 0.5) FROM hotel_parsed WHERE size IS NOT NULL AND NOT isnan(size)) AS m_size,
    (SELECT quantile_disc(price, 0.5) FROM hotel_parsed WHERE price IS NOT NULL AND NOT isnan(price)) AS m_price,
    (SELECT quantile_disc(avg_review, 0.5) FROM hotel_parsed WHERE avg_review IS NOT NULL AND NOT isnan(avg_review)) AS m_review,
    (SELECT quantile_disc(stay_duration, 0.5) FROM hotel_parsed WHERE stay_duration IS NOT NULL) AS m_nights),
hotel_imputed AS (
  SELECT name, address, city, country, info_date, check_in_date, check_out_date,
         CASE WHEN avg_review IS NULL OR isnan(avg_review) THEN m_review ELSE avg_review END AS avg_review,
         CASE WHEN size IS NULL OR isnan(size) THEN m_size ELSE size END AS size,
         CASE WHEN price IS NULL OR isnan(price) THEN m_price ELSE price END AS price,
         CASE WHEN stay_duration IS NULL THEN m_nights ELSE stay_duration END AS stay_duration
  FROM hotel_parsed, hotel_medians),
hotels AS (
  SELECT name AS hotel_name, lower(trim(city)) AS city, country, address AS hotel_address, avg_review,
         size AS room_size_sqm, price AS hotel_price, info_date AS hotel_info_date, check_in_date, check_out_date,
         stay_duration AS hotel_stay_duration
  FROM hotel_imputed WHERE price BETWEEN 50 AND 1500 AND size BETWEEN 10 AND 1000)"""

RENTAL_COMPLETE = """
rental_complete AS (
  SELECT id, listing, replace("desc", chr(10), '') AS "desc", replace(price, chr(10), '') AS price,
         city, country, info_date, checkin_date, checkout_date
  FROM rental_listings
  WHERE id IS NOT NULL AND listing IS NOT NULL AND "desc" IS NOT NULL AND price IS NOT NULL AND city IS NOT NULL
    AND country IS NOT NULL AND info_date IS NOT NULL AND checkin_date IS NOT NULL AND checkout_date IS NOT NULL)"""

RENTAL_ROWS = RENTAL_COMPLETE + """,
rentals AS (
  SELECT listing, "desc", p AS price, lower(trim(city)) AS city, country, info_date,
         try_strptime(trim(checkin_date), '%Y-%m-%d')::DATE AS checkin_date,
         try_strptime(trim(split_part(checkout_date, ' ', 1)), '%Y-%m-%d')::DATE AS checkout_date
  FROM (SELECT *, try_cast(replace(regexp_extract_all(price, '\\$\\s*(\\d+(?:,\\d{3})*)', 1)[-1], ',', '') AS DOUBLE) AS p
        FROM rental_complete)
  WHERE p IS NOT NULL),
pooled AS (
  SELECT city, check_in_date, check_out_date, hotel_price AS price FROM hotels
  UNION ALL
  SELECT city, checkin_date, checkout_date, price FROM rentals)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(b.strip("\n") for b in blocks) + "\n"


# ---------------------------------------------------------------- matches and tickets

PREPARE_MATCHES_SQL = _with(SNAPSHOT_ROWS) + "SELECT * FROM matches"
PREPARE_TICKETS_SQL = _with(SNAPSHOT_ROWS) + "SELECT * FROM tickets"
LOWEST_TICKET_PER_MATCH_SQL = _with(SNAPSHOT_ROWS) + "SELECT * FROM priced"
LOWEST_TICKET_FOR_TEAMS_SQL = _with(SNAPSHOT_ROWS) + (
    "SELECT * FROM priced WHERE list_contains(teams, 'juvessa marenta') AND list_contains(teams, 'everholm castile')"
)
MATCHES_BY_TEAMS_SQL = _with(SNAPSHOT_ROWS) + (
    "SELECT * FROM matches WHERE list_contains(teams, 'juvessa marenta') AND list_contains(teams, 'everholm castile')"
)
MATCH_TICKET_OFFERS_SQL = _with(SNAPSHOT_ROWS) + """
SELECT t.match_id, m.date, m.time, m.city, m.teams, t.access_date, t.ticket_category, t.ticket_info, t.ticket_price
FROM tickets t JOIN matches m USING (match_id)"""
TICKET_PRICE_HISTORY_SQL = _with(SNAPSHOT_ROWS) + """
SELECT match_id, access_date, min(ticket_price) AS min_price, count(*) AS offers, count(ticket_price) AS priced_offers
FROM tickets GROUP BY match_id, access_date"""
TICKET_PRICE_TIMELINE_SQL = _with(SNAPSHOT_ROWS) + """
SELECT date, match_id, lowest_ticket_price FROM priced WHERE city = 'maraldmar' ORDER BY date, match_id"""
TEAM_MATCH_CALENDAR_SQL = _with(SNAPSHOT_ROWS) + """
SELECT teams[1] AS team, match_id, date, city, teams[2] AS opponent, true AS home, lowest_ticket_price
FROM priced WHERE len(teams) = 2
UNION ALL
SELECT teams[2], match_id, date, city, teams[1], false, lowest_ticket_price FROM priced WHERE len(teams) = 2"""
CHEAPEST_CITIES_BY_TICKET_SQL = _with(SNAPSHOT_ROWS) + f"""
SELECT city, {_mean('lowest_ticket_price')} AS avg_lowest_ticket_price
FROM priced GROUP BY city ORDER BY avg_lowest_ticket_price ASC NULLS LAST, city LIMIT 10"""
DISTINCT_MATCH_KEYS_SQL = _with(SNAPSHOT_ROWS) + """
SELECT date, teams, count(*) AS rows, count(DISTINCT access_date) AS snapshots FROM two_team GROUP BY date, teams"""
UNPARSED_TICKET_PRICES_SQL = _with(SNAPSHOT_ROWS) + """
SELECT raw_price, count(*) AS offers FROM offers WHERE ticket_price IS NULL GROUP BY raw_price"""
MALFORMED_TEAMS_SQL = f"""
SELECT teams, {_REPAIRED_TEAMS} AS repaired, len({_REPAIRED_TEAMS}) <> 2 AS still_malformed, rows
FROM (SELECT teams, count(*) AS rows FROM match_snapshots WHERE len(teams) > 2 GROUP BY teams)"""

# ---------------------------------------------------------------- flights

AIRPORT_CITIES_SQL = _with(FLIGHT_ROWS) + "SELECT iata_code, city, country FROM airport_lookup"
DAILY_FX_RATES_SQL = _with(FLIGHT_ROWS) + "SELECT date, eur FROM fx_rates"
PREPARE_FLIGHTS_SQL = _with(FLIGHT_ROWS) + "SELECT * FROM flights"
ROUTE_DAILY_MIN_FARE_SQL = _with(FLIGHT_ROWS) + """
SELECT origin_city, destination_city, CAST(departure_datetime AS DATE) AS departure_date,
       min(price) AS min_price, count(DISTINCT id) AS flights,
       min(airline) FILTER (WHERE price = mp) AS airline_of_min
FROM (SELECT *, min(price) OVER (PARTITION BY origin_city, destination_city, CAST(departure_datetime AS DATE)) AS mp
      FROM flights)
GROUP BY origin_city, destination_city, CAST(departure_datetime AS DATE)"""
FARE_BY_DAYS_ADVANCE_SQL = """
SELECT origin, destination, days_advance, count(*) AS observations, avg(price_eur) AS avg_price_eur,
       min(price_eur) AS min_price_eur
FROM (SELECT DISTINCT * FROM fares) WHERE price_eur IS NOT NULL GROUP BY origin, destination, days_advance"""
ROUTE_GRID_SQL = """
SELECT origin, destination, CAST(unnest(generate_series(DATE '2024-04-01', DATE '2024-03-31' + days, INTERVAL 1 DAY)) AS DATE)
  AS search_date
FROM routes WHERE days > 0"""
STAY_GRID_SQL = """
WITH c AS (SELECT DISTINCT city, country FROM search_cities),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-04-10', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS checkin_date),
ci AS (SELECT checkin_date FROM d WHERE isodow(checkin_date) BETWEEN 1 AND 4),
pairs AS (SELECT checkin_date, CAST(checkin_date + CAST(k - (isodow(checkin_date) - 1) AS INTEGER) AS DATE) AS checkout_date
          FROM ci, (VALUES (4), (5), (6)) v(k))
SELECT city, country, checkin_date, checkout_date FROM c, pairs WHERE checkout_date <= DATE '2024-06-30'"""

# ---------------------------------------------------------------- lodging

HOTEL_PRICE_BY_CITY_SQL = _with(HOTEL_ROWS) + f"""
SELECT city, {_mean('hotel_price')} AS avg_price FROM hotels GROUP BY city ORDER BY city"""
HOTEL_REJECTED_ROWS_SQL = _with(HOTEL_ROWS) + """
SELECT name, lower(trim(city)) AS city, price, size,
       CASE WHEN coalesce(price BETWEEN 50 AND 1500, false) THEN 'size' ELSE 'price' END AS reason
FROM hotel_imputed
WHERE NOT coalesce(price BETWEEN 50 AND 1500, false) OR NOT coalesce(size BETWEEN 10 AND 1000, false)"""
HOTEL_PRICE_BY_BOOKING_LEAD_SQL = _with(HOTEL_ROWS) + f"""
SELECT city, date_diff('day', hotel_info_date, check_in_date)::INTEGER AS lead_days, count(*) AS rows,
       {_mean('hotel_price')} AS avg_price
FROM hotels WHERE hotel_info_date IS NOT NULL AND check_in_date IS NOT NULL GROUP BY 1, 2"""
RENTAL_PRICE_BY_CITY_SQL = _with(HOTEL_ROWS, RENTAL_ROWS) + f"""
SELECT city, {_mean('price')} AS avg_price FROM rentals
WHERE checkin_date IS NOT NULL AND checkout_date IS NOT NULL GROUP BY city ORDER BY city"""
COMPARE_LODGING_SQL = _with(HOTEL_ROWS, RENTAL_ROWS) + f"""
SELECT h.city, h.avg_hotel_price, r.avg_airbnb_price
FROM (SELECT city, {_mean('hotel_price')} AS avg_hotel_price FROM hotels GROUP BY city) h
JOIN (SELECT city, {_mean('price')} AS avg_airbnb_price FROM rentals
      WHERE checkin_date IS NOT NULL AND checkout_date IS NOT NULL GROUP BY city) r USING (city)"""
COMMON_CITIES_SQL = _with(HOTEL_ROWS, RENTAL_ROWS) + """
SELECT city FROM hotels WHERE city IS NOT NULL INTERSECT SELECT city FROM rentals WHERE city IS NOT NULL"""
LODGING_PRICE_BY_CITY_SQL = _with(HOTEL_ROWS, RENTAL_ROWS) + f"""
SELECT city, {_mean('price')} AS avg_price FROM pooled
WHERE city IN (SELECT city FROM hotels INTERSECT SELECT city FROM rentals)
GROUP BY city ORDER BY avg_price ASC NULLS LAST, city"""
PRICE_BY_CHECKIN_WEEKDAY_SQL = _with(HOTEL_ROWS, RENTAL_ROWS) + f"""
SELECT dayname(check_in_date) AS day_of_week, {_mean('price')} AS avg_hotel_price FROM pooled
WHERE check_in_date IS NOT NULL AND dayname(check_in_date) IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday')
GROUP BY 1 ORDER BY avg_hotel_price ASC NULLS LAST, day_of_week"""
PRICE_BY_CHECKOUT_WEEKDAY_SQL = _with(HOTEL_ROWS, RENTAL_ROWS) + f"""
SELECT dayname(check_out_date) AS day_of_week, {_mean('price')} AS avg_hotel_price FROM pooled
WHERE check_out_date IS NOT NULL AND dayname(check_out_date) IN ('Friday', 'Saturday', 'Sunday')
GROUP BY 1 ORDER BY avg_hotel_price ASC NULLS LAST, day_of_week"""
LODGING_PRICE_TREND_SQL = _with(HOTEL_ROWS, RENTAL_ROWS) + f"""
SELECT check_out_date, {_mean('price')} AS avg_hotel_price FROM pooled WHERE check_out_date IS NOT NULL
GROUP BY 1 ORDER BY avg_hotel_price ASC NULLS LAST, check_out_date"""
DUPLICATE_RENTAL_KEYS_SQL = _with(RENTAL_COMPLETE) + """
SELECT id, count(*) AS count FROM rental_complete GROUP BY id HAVING count(*) > 1"""


# ---------------------------------------------------------------- legs and trips


def _leg_avg(pairs: str) -> str:
    """Mean price over legs sharing (arrival_datetime, airline, origin_city),
    rounded half up to cents; null for a null key or no priced leg."""
    return f"""
SELECT *, CASE WHEN arrival_datetime IS NOT NULL AND airline IS NOT NULL AND origin_city IS NOT NULL
                AND count(price) OVER w > 0
           THEN ((2 * sum(CAST(round(price * 100) AS BIGINT)) OVER w + count(price) OVER w)
                 // (2 * count(price) OVER w))::DOUBLE / 100 END AS avg_price
FROM {pairs} WINDOW w AS (PARTITION BY arrival_datetime, airline, origin_city)"""


LEGS = f"""
in_pairs AS (
  SELECT p.match_id, p.city, p.teams, p.lowest_ticket_price, f.origin_city, f.airline, f.arrival_datetime, f.price, f.id
  FROM priced p JOIN flights f ON lower(f.destination_city) = p.city
   AND f.arrival_datetime > p.time - INTERVAL 3 DAY AND f.arrival_datetime < p.time - INTERVAL 5 HOUR),
inbound AS (
  SELECT match_id, city, teams, lowest_ticket_price, origin_city AS origin, airline, arrival_datetime,
         avg_price AS price, max(id) AS arrival_flight_id
  FROM ({_leg_avg('in_pairs')}) GROUP BY ALL),
out_pairs AS (
  SELECT p.match_id, f.origin_city, f.destination_city, f.airline, f.departure_datetime, f.arrival_datetime, f.price, f.id
  FROM priced p JOIN flights f ON lower(f.origin_city) = p.city
   AND f.arrival_datetime > p.time + INTERVAL 5 HOUR AND f.arrival_datetime < p.time + INTERVAL 3 DAY),
outbound AS (
  SELECT match_id, destination_city AS return_city, airline AS airline_out, departure_datetime, arrival_datetime,
         avg_price AS price, max(id) AS departure_flight_id
  FROM ({_leg_avg('out_pairs')}) GROUP BY ALL),
trips AS (
  SELECT i.match_id, i.city, i.teams, i.lowest_ticket_price, i.origin, i.airline,
         i.arrival_datetime AS arrival_time, CAST(i.arrival_datetime AS DATE) AS arrival_date, i.arrival_flight_id,
         o.airline_out, o.departure_datetime AS departure_time, CAST(o.departure_datetime AS DATE) AS departure_date,
         o.departure_flight_id, i.price + o.price AS flight_price
  FROM inbound i JOIN outbound o ON i.match_id = o.match_id AND i.origin = o.return_city),
one_way_pairs AS (
  SELECT p.match_id, p.city, p.teams, p.lowest_ticket_price, f.origin_city, f.airline, f.arrival_datetime, f.price, f.id
  FROM priced p JOIN flights f ON lower(f.destination_city) = p.city),
one_way AS (
  SELECT match_id, city, teams, lowest_ticket_price, origin_city AS origin, airline,
         arrival_datetime AS arrival_time, CAST(arrival_datetime AS DATE) AS arrival_date,
         max(id) AS arrival_flight_id, avg_price AS flight_price
  FROM ({_leg_avg('one_way_pairs')}) GROUP BY match_id, city, teams, lowest_ticket_price, origin_city, airline,
           arrival_datetime, avg_price)"""

INBOUND_LEGS_SQL = _with(SNAPSHOT_ROWS, FLIGHT_ROWS, LEGS) + "SELECT * FROM inbound"
OUTBOUND_LEGS_SQL = _with(SNAPSHOT_ROWS, FLIGHT_ROWS, LEGS) + "SELECT * FROM outbound"
ROUND_TRIPS_SQL = _with(SNAPSHOT_ROWS, FLIGHT_ROWS, LEGS) + "SELECT * FROM trips"
CHEAPEST_CITIES_BY_FLIGHT_SQL = _with(SNAPSHOT_ROWS, FLIGHT_ROWS, LEGS) + f"""
SELECT city, {_mean('flight_price')} AS avg_flight_price FROM trips
GROUP BY city ORDER BY avg_flight_price ASC NULLS LAST, city LIMIT 10"""
ONE_WAY_FARES_SQL = _with(SNAPSHOT_ROWS, FLIGHT_ROWS, LEGS) + "SELECT * FROM one_way"
DAILY_FARE_BY_ORIGIN_SQL = _with(SNAPSHOT_ROWS, FLIGHT_ROWS, LEGS) + f"""
SELECT city, arrival_date, origin, {_mean('flight_price')} AS daily_avg_price FROM one_way
GROUP BY city, arrival_date, origin ORDER BY city, arrival_date, origin"""
MEAN_FARE_BY_ORIGIN_SQL = _with(SNAPSHOT_ROWS, FLIGHT_ROWS, LEGS) + f"""
SELECT city, origin, {_mean('flight_price')} AS origin_avg_price FROM one_way GROUP BY city, origin"""
FARE_DEVIATION_SQL = _with(SNAPSHOT_ROWS, FLIGHT_ROWS, LEGS) + f"""
SELECT d.city, d.arrival_date, d.origin, d.daily_avg_price, m.origin_avg_price,
       CASE WHEN m.origin_avg_price <> 0 THEN (d.daily_avg_price - m.origin_avg_price) / m.origin_avg_price * 100 END
         AS percent_difference
FROM (SELECT city, arrival_date, origin, {_mean('flight_price')} AS daily_avg_price FROM one_way
      GROUP BY city, arrival_date, origin) d
JOIN (SELECT city, origin, {_mean('flight_price')} AS origin_avg_price FROM one_way GROUP BY city, origin) m
  USING (city, origin)
ORDER BY d.city, d.arrival_date, d.origin"""


def reference_sql() -> dict[str, str]:
    """All reference queries, keyed by query name."""
    return {
        name[: -len("_SQL")].lower(): text
        for name, text in globals().items()
        if name.endswith("_SQL") and isinstance(text, str)
    }
