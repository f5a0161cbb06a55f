"""Reports: rankings, lodging and fare price reports, per-match summaries.

Reports over itineraries never build the itineraries themselves: every
report here needs only sums, counts or minima of lodging prices per
``(city, check-in, check-out)``, so lodging is reduced to one summary row per
stay window (:func:`operators.stays.stay_summary`) and joined to the round
trips.  The trips are then never multiplied by the stays, and the results
equal those over the full itinerary rows (money is summed in exact cents).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchtrip.functions.money import cents, mean_from_parts, mean_price
from matchtrip.operators.ranking import cheapest_first, top_k_cheapest
from matchtrip.operators.stays import fit_stays, stay_summary

CHECKIN_DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday")
CHECKOUT_DAYS = ("Friday", "Saturday", "Sunday")

# ---------------------------------------------------------------- lodging


def pool_lodging(hotels: DataFrame, rentals: DataFrame) -> DataFrame:
    """Hotel and rental stays stacked with common columns (UNION ALL)."""
    h = hotels.select(
        F.lit("hotel").alias("kind"), F.col("hotel_id").alias("lodging_id"), "city",
        "check_in_date", "check_out_date", F.col("hotel_price").alias("price"),
    )
    r = rentals.select(
        F.lit("rental").alias("kind"), F.col("unique_id").alias("lodging_id"), "city",
        F.col("checkin_date").alias("check_in_date"), F.col("checkout_date").alias("check_out_date"),
        "price",
    )
    return h.unionByName(r)


def common_cities(hotels: DataFrame, rentals: DataFrame) -> DataFrame:
    """Distinct cities present in both feeds (null is not a city)."""
    h = hotels.select("city").filter(F.col("city").isNotNull())
    r = rentals.select("city").filter(F.col("city").isNotNull())
    return h.intersect(r)


def lodging_price_by_city(hotels: DataFrame, rentals: DataFrame) -> DataFrame:
    """Mean pooled lodging price per city covered by both feeds, cheapest first."""
    pooled = pool_lodging(hotels, rentals).join(common_cities(hotels, rentals), "city", "left_semi")
    means = pooled.groupBy("city").agg(mean_price("price").alias("avg_price"))
    return cheapest_first(means, "avg_price", "city")


def _by_weekday(pooled: DataFrame, date_col: str, days) -> DataFrame:
    day = F.date_format(date_col, "EEEE")
    means = (
        pooled.filter(F.col(date_col).isNotNull())
        .withColumn("day_of_week", day)
        .filter(F.col("day_of_week").isin(*days))
        .groupBy("day_of_week")
        .agg(mean_price("price").alias("avg_hotel_price"))
    )
    return cheapest_first(means, "avg_hotel_price", "day_of_week")


def price_by_checkin_weekday(hotels: DataFrame, rentals: DataFrame, days=CHECKIN_DAYS) -> DataFrame:
    """Mean pooled lodging price by check-in weekday (Monday to Thursday)."""
    return _by_weekday(pool_lodging(hotels, rentals), "check_in_date", days)


def price_by_checkout_weekday(hotels: DataFrame, rentals: DataFrame, days=CHECKOUT_DAYS) -> DataFrame:
    """Mean pooled lodging price by check-out weekday (Friday to Sunday)."""
    return _by_weekday(pool_lodging(hotels, rentals), "check_out_date", days)


def lodging_price_trend(hotels: DataFrame, rentals: DataFrame) -> DataFrame:
    """Mean pooled lodging price per check-out date, cheapest first."""
    means = (
        pool_lodging(hotels, rentals)
        .filter(F.col("check_out_date").isNotNull())
        .groupBy("check_out_date")
        .agg(mean_price("price").alias("avg_hotel_price"))
    )
    return cheapest_first(means, "avg_hotel_price", "check_out_date")


def hotel_price_by_city(hotels: DataFrame) -> DataFrame:
    """Mean hotel nightly price per city, ordered by city."""
    return hotels.groupBy("city").agg(mean_price("hotel_price").alias("avg_price")).orderBy("city")


def complete_rental_rows(rentals: DataFrame) -> DataFrame:
    """Cleaned rentals with no null in any column (unparseable dates drop)."""
    return rentals.na.drop()


def rental_price_by_city(rentals: DataFrame) -> DataFrame:
    """Mean rental price per city over complete rows, ordered by city."""
    return (
        complete_rental_rows(rentals).groupBy("city")
        .agg(mean_price("price").alias("avg_price")).orderBy("city")
    )


def compare_lodging(hotels: DataFrame, rentals: DataFrame) -> DataFrame:
    """Average hotel and rental price side by side for cities in both feeds."""
    h = hotel_price_by_city(hotels).withColumnRenamed("avg_price", "avg_hotel_price")
    r = rental_price_by_city(rentals).withColumnRenamed("avg_price", "avg_airbnb_price")
    return h.join(r, "city").select("city", "avg_hotel_price", "avg_airbnb_price")


def list_rentals_by_city(rentals: DataFrame) -> DataFrame:
    """Complete rental rows ordered by city, then id."""
    return complete_rental_rows(rentals).orderBy("city", "unique_id")


def hotel_price_by_booking_lead(hotels: DataFrame) -> DataFrame:
    """Mean hotel price by city and days between observation and check-in."""
    return (
        hotels.filter(F.col("hotel_info_date").isNotNull() & F.col("check_in_date").isNotNull())
        .withColumn("lead_days", F.datediff("check_in_date", "hotel_info_date"))
        .groupBy("city", "lead_days")
        .agg(F.count(F.lit(1)).alias("rows"), mean_price("hotel_price").alias("avg_price"))
    )


# ---------------------------------------------------------------- tickets


def cheapest_cities_by_ticket(priced: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the lowest mean cheapest ticket per match."""
    return top_k_cheapest(priced, "city", mean_price("lowest_ticket_price"), "avg_lowest_ticket_price", k)


def ticket_price_timeline(priced: DataFrame, city: str) -> DataFrame:
    """Cheapest ticket of each match in one city, by match date."""
    return (
        priced.filter(F.col("city") == F.lower(F.trim(F.lit(city))))
        .select("date", "match_id", "lowest_ticket_price")
        .orderBy("date", "match_id")
    )


def ticket_price_history(tickets: DataFrame) -> DataFrame:
    """Cheapest ticket of each match in each snapshot, with offer counts."""
    return tickets.groupBy("match_id", "access_date").agg(
        F.min("ticket_price").alias("min_price"),
        F.count(F.lit(1)).alias("offers"),
        F.count("ticket_price").alias("priced_offers"),
    )


def team_match_calendar(priced: DataFrame) -> DataFrame:
    """Two rows per priced two-team match: one per team, with its opponent."""
    two = priced.filter(F.size("teams") == 2)
    sides = F.array(
        F.struct(F.col("teams")[0].alias("team"), F.col("teams")[1].alias("opponent"), F.lit(True).alias("home")),
        F.struct(F.col("teams")[1].alias("team"), F.col("teams")[0].alias("opponent"), F.lit(False).alias("home")),
    )
    return two.select("match_id", "date", "city", "lowest_ticket_price", F.explode(sides).alias("s")).select(
        "s.team", "match_id", "date", "city", "s.opponent", "s.home", "lowest_ticket_price"
    )


# ---------------------------------------------------------------- fares


def cheapest_cities_by_flight(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k match cities with the lowest mean round-trip fare."""
    return top_k_cheapest(trips, "city", mean_price("flight_price"), "avg_flight_price", k)


def daily_fare_by_origin(one_way: DataFrame) -> DataFrame:
    """Mean one-way fare per match city, arrival day and home city."""
    return (
        one_way.groupBy("city", "arrival_date", "origin")
        .agg(mean_price("flight_price").alias("daily_avg_price"))
        .orderBy("city", "arrival_date", "origin")
    )


def mean_fare_by_origin(one_way: DataFrame) -> DataFrame:
    """Mean one-way fare per match city and home city, over all rows."""
    return one_way.groupBy("city", "origin").agg(mean_price("flight_price").alias("origin_avg_price"))


def fare_deviation(one_way: DataFrame) -> DataFrame:
    """Percent deviation of each day's mean fare from its home city's mean.

    Both means come from one aggregation per day: the home-city mean is
    re-derived from the daily cents totals and counts, so the one-way legs
    are aggregated once.
    """
    daily = one_way.groupBy("city", "arrival_date", "origin").agg(
        F.sum(cents("flight_price")).alias("_c"), F.count("flight_price").alias("_n")
    )
    overall = daily.groupBy("city", "origin").agg(
        mean_from_parts(F.sum("_c"), F.sum("_n")).alias("origin_avg_price")
    )
    d = daily.select("city", "arrival_date", "origin", mean_from_parts(F.col("_c"), F.col("_n")).alias("daily_avg_price"))
    joined = d.join(overall, ["city", "origin"])
    pct = F.try_divide(F.col("daily_avg_price") - F.col("origin_avg_price"), F.col("origin_avg_price")) * 100
    return joined.select(
        "city", "arrival_date", "origin", "daily_avg_price", "origin_avg_price", pct.alias("percent_difference")
    ).orderBy("city", "arrival_date", "origin")


def route_daily_min_fare(flights: DataFrame) -> DataFrame:
    """Cheapest USD fare per city pair and departure day, with its airline."""
    priced = F.col("price").isNotNull()
    best = F.min(F.when(priced, F.struct(F.col("price"), F.col("airline"))))
    return (
        flights.withColumn("departure_date", F.to_date("departure_datetime"))
        .groupBy("origin_city", "destination_city", "departure_date")
        .agg(best.alias("_b"), F.count_distinct("id").alias("flights"))
        .select(
            "origin_city", "destination_city", "departure_date",
            F.col("_b.price").alias("min_price"), "flights", F.col("_b.airline").alias("airline_of_min"),
        )
    )


def distinct_fares(fares: DataFrame) -> DataFrame:
    """One row per fare id.  Rows sharing a fare id are copies, so any one
    serves; Spark keeps one per id inside each map task before shuffling."""
    return fares.dropDuplicates(["fare_id"])


def fare_by_days_advance(fares: DataFrame) -> DataFrame:
    """Observed EUR fare of each route by days booked in advance."""
    return (
        distinct_fares(fares)
        .filter(F.col("price_eur").isNotNull())
        .groupBy("origin", "destination", "days_advance")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.avg("price_eur").alias("avg_price_eur"),
            F.min("price_eur").alias("min_price_eur"),
        )
    )


# ---------------------------------------------------------------- itineraries


def trip_stay_windows(trips: DataFrame, summary: DataFrame, kind: str) -> DataFrame:
    """Round trips joined with the lodging summary rows that fit them.

    Each output row stands for ``stays_n`` itinerary rows of ``kind``
    ('rental' or 'hotel') that share one trip and one stay window.
    """
    return fit_stays(trips, summary, kind).withColumn("kind", F.lit(kind))


def rental_summary(rentals: DataFrame) -> DataFrame:
    return stay_summary(
        rentals.select(
            "city", F.col("checkin_date").alias("check_in_date"), F.col("checkout_date").alias("check_out_date"),
            "price", F.col("unique_id").alias("lodging_id"),
        )
    )


def hotel_summary(hotels: DataFrame) -> DataFrame:
    return stay_summary(
        hotels.select(
            "city", "check_in_date", "check_out_date",
            F.col("hotel_price").alias("price"), F.col("hotel_id").alias("lodging_id"),
        )
    )


def _base_known() -> Column:
    return F.col("lowest_ticket_price").isNotNull() & F.col("flight_price").isNotNull()


def _total_parts(windows: DataFrame) -> DataFrame:
    """Per window row: cents total and count of the non-null itinerary totals."""
    known = _base_known()
    base = cents("lowest_ticket_price") + cents("flight_price")
    return windows.withColumn(
        "total_cents", F.when(known, base * F.col("priced_n") + F.col("price_cents"))
    ).withColumn("total_n", F.when(known, F.col("priced_n")).otherwise(F.lit(0)))


def cheapest_cities_by_lodging(windows: DataFrame, k: int = 10) -> DataFrame:
    """The k match cities with the lowest mean lodging price over fitting itineraries."""
    mean = mean_from_parts(F.sum("price_cents"), F.sum("priced_n"))
    return top_k_cheapest(windows, "city", mean, "avg_hotel_price", k)


def cheapest_cities_by_total(rental_windows: DataFrame, k: int = 10) -> DataFrame:
    """The k match cities with the lowest mean total cost of rental itineraries."""
    mean = mean_from_parts(F.sum("total_cents"), F.sum("total_n"))
    return top_k_cheapest(_total_parts(rental_windows), "city", mean, "avg_total_price", k)


def cheapest_cities_by_weekday_trip(rental_windows: DataFrame, hotel_windows: DataFrame, days=CHECKIN_DAYS) -> DataFrame:
    """All match cities by the mean total cost of trips, of both kinds, whose stay starts on one of ``days``."""
    rows = _total_parts(rental_windows).unionByName(_total_parts(hotel_windows)).where(F.date_format("check_in_date", "EEEE").isin(*days))
    means = rows.groupBy("city").agg(mean_from_parts(F.sum("total_cents"), F.sum("total_n")).alias("avg_total_price"))
    order = Window.orderBy(F.col("avg_total_price").asc_nulls_last(), "city")  # a row per city
    return means.select(F.row_number().over(order).alias("rank"), "city", "avg_total_price").orderBy("rank")


def cost_by_stay_length(rental_windows: DataFrame, hotel_windows: DataFrame) -> DataFrame:
    """Mean total trip cost by days from flight arrival to check-out, both kinds pooled."""
    cols = ["days_after_arrival", "total_cents", "total_n"]
    parts = [
        _total_parts(w).withColumn("days_after_arrival", F.datediff("check_out_date", "arrival_date")).select(*cols)
        for w in (rental_windows, hotel_windows)
    ]
    means = parts[0].unionByName(parts[1]).groupBy("days_after_arrival").agg(
        mean_from_parts(F.sum("total_cents"), F.sum("total_n")).alias("avg_total_price")
    )
    return cheapest_first(means, "avg_total_price", "days_after_arrival")


def city_cost_report(priced: DataFrame, trips: DataFrame, rental_windows: DataFrame, hotel_windows: DataFrame) -> DataFrame:
    """One row per match city: average ticket, fare, rental, hotel and total."""
    base = priced.groupBy("city").agg(
        F.count(F.lit(1)).alias("matches"), mean_price("lowest_ticket_price").alias("avg_ticket")
    )
    flight = trips.groupBy("city").agg(mean_price("flight_price").alias("avg_flight"))
    rental = _total_parts(rental_windows).groupBy("city").agg(
        mean_from_parts(F.sum("price_cents"), F.sum("priced_n")).alias("avg_rental"),
        mean_from_parts(F.sum("total_cents"), F.sum("total_n")).alias("avg_total"),
    )
    hotel = hotel_windows.groupBy("city").agg(
        mean_from_parts(F.sum("price_cents"), F.sum("priced_n")).alias("avg_hotel")
    )
    return (
        base.join(flight, "city", "left").join(rental, "city", "left").join(hotel, "city", "left")
        .select("city", "matches", "avg_ticket", "avg_flight", "avg_rental", "avg_hotel", "avg_total")
    )


def cheapest_trip_by_home_city(rental_windows: DataFrame) -> DataFrame:
    """Per match and home city: the cheapest rental itinerary total and the
    number of itineraries compared."""
    best_total = F.when(_base_known(), F.col("lowest_ticket_price") + F.col("flight_price") + F.col("best_price"))
    return rental_windows.groupBy("match_id", "origin").agg(
        F.min(best_total).alias("min_total_price"), F.sum("stays_n").cast("bigint").alias("itineraries")
    )


def cheapest_itinerary_per_match(rental_windows: DataFrame, hotel_windows: DataFrame) -> DataFrame:
    """The single cheapest priced trip of each match over both lodging kinds.

    Ties go to the smaller kind, origin, arrival flight, departure flight and
    lodging id.  Each window row contributes its cheapest priced stay, so the
    per-match minimum is a plain aggregation with map-side reduction.
    """
    cols = ["match_id", "city", "kind", "origin", "arrival_flight_id", "departure_flight_id"]
    best_total = F.col("lowest_ticket_price") + F.col("flight_price") + F.col("best_price")
    cand = [
        w.select(*cols, best_total.alias("total_price"), F.col("best_id").alias("hotel_id"))
        for w in (rental_windows, hotel_windows)
    ]
    rows = cand[0].unionByName(cand[1]).filter(F.col("total_price").isNotNull())
    rank = F.struct("total_price", "kind", "origin", "arrival_flight_id", "departure_flight_id", "hotel_id")
    best = rows.groupBy("match_id").agg(F.min(F.struct(rank.alias("k"), F.col("city"))).alias("b"))
    return best.select(
        "match_id", F.col("b.city").alias("city"), F.col("b.k.kind").alias("kind"),
        F.col("b.k.origin").alias("origin"), F.col("b.k.arrival_flight_id").alias("arrival_flight_id"),
        F.col("b.k.departure_flight_id").alias("departure_flight_id"), F.col("b.k.hotel_id").alias("hotel_id"),
        F.col("b.k.total_price").alias("total_price"),
    )
