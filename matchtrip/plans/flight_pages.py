"""Fares from saved fare search pages, by array expressions over their lines.

Each field of a flight result is looked for on its own: it is the first line that has
the field's form, wherever it stands in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOCK = r"^(\d{1,2}):(\d{2})(AM|PM)(?:\+(\d+))?$"
DURATION = r"^(?:\d+ hr(?: \d+ min)?|\d+ min)$"
STOPS = r"^(?:Nonstop|\d+ stops?)$"
#: A wait and where it is spent: airport codes, or the name of a place.
WAIT = r"^(?:\d+ hr(?: \d+ min)?|\d+ min),? "
LAYOVER = WAIT + r"(?:[A-Z]{3}(?:, [A-Z]{3})*|[A-Z][a-z][A-Za-z .'-]*)$"
ROUTE = r"^[A-Z]{6}$"
PRICE = r"^[0-9][0-9,]*$"
TRAIN = "Flight + Train"
MOVE = "Change of airport"
#: Lines that are no airline, beside those of the forms above.
OTHER = r"^$|CO2$|emissions$|^Delayed|^round trip$|^Climate friendly$|^Change of airport$|Flight \+ Train"
ROW_COLUMNS = ["page_id", "fetched_at", "date_return", "price_trend", "price_value"]


def page_lines(body: str | Column) -> Column:
    """Lines of a page body with non-ASCII characters removed, trimmed."""
    col = F.col(body) if isinstance(body, str) else body
    return F.transform(F.split(col, "\n"), lambda line: F.trim(F.regexp_replace(line, "[^\\x00-\\x7F]", "")))


def price_trend(lines: Column) -> tuple[Column, Column]:
    """The site's label for the prices, and by how much they are 'cheaper', from its line on them."""
    line = F.get(F.filter(lines, lambda x: x.startswith("Prices are currently")), 0)
    label = F.regexp_extract(line, "(typical|high|low)", 1)
    amount = F.when(line.contains("cheaper"), F.regexp_extract(line, r"(?:^| )(\d+)(?: |$)", 1))
    return F.when(label != "", label), amount.try_cast("int")


def extract_price_trends(pages: DataFrame) -> DataFrame:
    """The price label of each fare search page, and the amount it is cheaper by."""
    label, amount = price_trend(page_lines("body"))
    return pages.select("page_id", label.alias("price_trend"), amount.alias("price_value"))


def _place(*marks: str) -> Column:
    """Place of the first of ``marks`` that the page has as a line, from 1; null without any."""
    return F.coalesce(*[F.nullif(F.array_position("lines", mark), F.lit(0)) for mark in marks])


def _between(after: Column, before: Column) -> Column:
    """Lines between two places; none if there is no first place, up to the end if no second."""
    length = F.coalesce(before, F.size("lines") + 1) - after - 1
    return F.coalesce(F.slice("lines", after.cast("int") + 1, F.greatest(length, F.lit(0)).cast("int")), F.array().cast("array<string>"))


def flight_results(pages: DataFrame, *columns: str) -> DataFrame:
    """A row per flight result: ``page_id``, ``seq``, its ``tokens`` and further page columns."""
    lines = pages.select("page_id", *columns, page_lines("body").alias("lines")).where(F.array_contains("lines", "Sort by:"))
    more = F.get(F.filter(F.transform("lines", lambda x, i: F.when(x.endswith("more flights"), i + 1)), lambda i: i.isNotNull()), 0)
    best = _between(_place("Sort by:"), _place("Price insights", "Other flights"))
    shown = lines.withColumn("shown", F.concat(best, _between(_place("Other departing flights", "Other flights"), more)))
    clocks = F.filter(F.transform("shown", lambda x, i: F.when(x.rlike(CLOCK), i + 1)), lambda i: i.isNotNull())
    # Every result has two clock times, and begins with the first.
    cut = shown.withColumn("clocks", clocks).withColumn("starts", F.filter("clocks", lambda _, i: i % 2 == 0))
    part = lambda start, i: F.slice("shown", start, F.coalesce(F.get("starts", i + 1), F.size("shown") + 1) - start)
    return cut.select("page_id", *columns, F.posexplode(F.transform("starts", part)).alias("seq", "tokens"))


def _first(form: str) -> Column:
    return F.get(F.filter("tokens", lambda x: x.rlike(form)), 0)


def _time(which: int) -> Column:
    clock = F.get(F.filter("tokens", lambda x: x.rlike(CLOCK)), which)
    hour, minute, half, days = (F.regexp_extract(clock, CLOCK, i) for i in (1, 2, 3, 4))
    hours = hour.try_cast("int") % 12 + F.when(half == "PM", 12).otherwise(0)
    later = F.make_dt_interval(F.coalesce(days.try_cast("int"), F.lit(0)), hours, minute.try_cast("int"))
    return F.col("date_leave").cast("timestamp_ntz") + later


def flight_times() -> tuple[Column, Column]:
    """Departure and arrival of a result, from its first two clock times."""
    return _time(0), _time(1)


def with_flight_fields(results: DataFrame) -> DataFrame:
    """Add the typed fields of each result; needs the page's route and ``date_leave``.

    A field that the result doesn't show is null.  With a change of airport, both layover
    columns say so.
    """
    number = lambda text: F.regexp_replace(text, "[^0-9+-]", "").try_cast("int")
    route, layover, stops = _first(ROUTE), _first(LAYOVER), _first(STOPS)
    train = F.exists("tokens", lambda x: x.contains(TRAIN))
    moved = F.when(F.array_contains("tokens", MOVE), F.lit(MOVE))
    waited = F.regexp_extract(layover, r"^((?:\d+ hr)?(?: ?\d+ min)?)", 1)
    known = "|".join([CLOCK, DURATION, STOPS, LAYOVER, ROUTE, PRICE, OTHER])
    airline = F.get(F.filter("tokens", lambda x: ~x.rlike(known)), 0)
    names = F.regexp_replace(F.substring_index(airline, "Operated", 1), "([a-z])([A-Z])", "$1, $2")
    emissions = _first("emissions$")
    return results.select(
        *[c for c in results.columns if c not in ("origin", "destination")],
        _time(0).alias("departure_datetime"),
        _time(1).alias("arrival_datetime"),
        F.split(names, ", ").alias("airlines"),
        _first(DURATION).alias("travel_time"),
        F.when(train, F.col("origin")).otherwise(F.substring(route, 1, 3)).alias("origin"),
        F.when(train, F.col("destination")).otherwise(F.substring(route, 4, 3)).alias("destination"),
        F.when(stops == "Nonstop", 0).otherwise(number(stops)).alias("stops"),
        F.coalesce(moved, waited).alias("layover_time"),
        F.coalesce(moved, F.when(layover.contains(","), layover).otherwise(F.regexp_replace(layover, WAIT, ""))).alias("layover_location"),
        number(F.regexp_extract(_first("CO2$"), r"^([\d,]+) ", 1)).alias("co2_kg"),
        F.when(emissions.startswith("Avg"), 0).otherwise(number(emissions)).alias("emissions_pct"),
        number(_first(PRICE)).alias("price_eur"),
        train.alias("has_train"),
    )


def parse_flight_records(pages: DataFrame) -> DataFrame:
    """Typed flight fields of every flight result."""
    return with_flight_fields(flight_results(pages, "origin", "destination", "date_leave")).drop("tokens", "date_leave")


def duration_minutes(text: str | Column) -> Column:
    """'2 hr 5 min' -> 125, '4 hr' -> 240, text without a unit -> 0, null -> null."""
    col = F.col(text) if isinstance(text, str) else text
    hours, minutes = (F.coalesce(F.regexp_extract(col, rf"(\d+) {unit}", 1).try_cast("int"), F.lit(0)) for unit in ("hr", "min"))
    return F.when(col.isNotNull(), hours * 60 + minutes)


def flight_pages_to_fares(pages: DataFrame) -> DataFrame:
    """The raw fare table: one row per flight result, with its page's price trend and
    the whole days between the search and the departure."""
    label, amount = price_trend(page_lines("body"))
    told = pages.withColumns({"price_trend": label, "price_value": amount.cast("string")})
    rows = with_flight_fields(flight_results(told, "origin", "destination", "date_leave", *ROW_COLUMNS[1:]))
    seconds = F.timestamp_diff("SECOND", F.col("fetched_at"), F.col("departure_datetime"))
    printed = F.concat(F.lit("['"), F.array_join("airlines", "', '"), F.lit("']"))
    return rows.select(
        F.xxhash64("page_id", "seq").alias("fare_id"),
        "departure_datetime",
        "arrival_datetime",
        F.coalesce(printed, F.lit("[]")).alias("airlines"),
        duration_minutes("travel_time").alias("travel_time"),
        "origin",
        "destination",
        F.col("stops").alias("layover_n"),
        duration_minutes("layover_time").alias("layover_time"),
        "layover_location",
        "price_eur",
        "price_trend",
        "price_value",
        F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("access_date"),
        F.col("date_return").isNull().alias("one_way"),
        "has_train",
        F.floor(seconds / 86400).cast("int").alias("days_advance"),
    )
