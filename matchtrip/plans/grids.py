"""Search grids: which lodging stays and fare searches to collect.

Both grids are expansions of a table (cities, routes) by a calendar rule, so
each input row expands on its own executor with ``explode(sequence(...))``;
there is no join against a calendar table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAY_START = dt.date(2024, 4, 1)
STAY_END = dt.date(2024, 6, 30)
STAY_AS_OF = dt.date(2024, 4, 10)
ROUTES_AS_OF = dt.date(2024, 3, 31)


def stay_grid(
    cities: DataFrame,
    start: dt.date = STAY_START,
    end: dt.date = STAY_END,
    as_of: dt.date = STAY_AS_OF,
) -> DataFrame:
    """Every Monday-Thursday check-in with each Friday-Sunday check-out of the
    same week (12 stays a week), both within ``[start, end]``, check-in not
    before ``as_of``; one row per distinct (city, country, check-in, check-out)."""
    days = F.explode(F.sequence(F.lit(max(start, as_of)), F.lit(end))).alias("checkin_date")
    dow = F.dayofweek("checkin_date")  # Sunday = 1, Monday = 2, ..., Saturday = 7
    checkins = cities.select("city", "country").distinct().select("city", "country", days).filter(dow.between(2, 5))
    # Friday, Saturday and Sunday of the same week lie 4..6 days after Monday.
    monday_offset = dow - 2
    outs = F.transform(F.array(F.lit(4), F.lit(5), F.lit(6)), lambda k: F.date_add("checkin_date", k - monday_offset))
    return checkins.select("city", "country", "checkin_date", F.explode(outs).alias("checkout_date")).filter(
        F.col("checkout_date") <= F.lit(end)
    )


def route_grid(routes: DataFrame, as_of: dt.date = ROUTES_AS_OF) -> DataFrame:
    """One fare search per route row and each of the ``days`` days after
    ``as_of``; routes with no positive day count give none.  Repeated route
    rows give repeated searches."""
    return routes.filter(F.col("days") > 0).select(
        "origin", "destination",
        F.explode(
            F.sequence(F.date_add(F.lit(as_of), 1), F.date_add(F.lit(as_of), F.col("days")))
        ).alias("search_date"),
    )
