"""Plans for fans: where two of them can meet, and how many matches one can attend."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchtrip.functions.text import norm


def cheapest_shared_stays(rental_windows: DataFrame, hotel_windows: DataFrame) -> DataFrame:
    """For each match, stay window and home city: the cheapest ticket and fare, and the cheapest stay."""
    windows = rental_windows.unionByName(hotel_windows).withColumn("travel", F.col("lowest_ticket_price") + F.col("flight_price"))
    found = windows.where("travel is not null and best_price is not null and origin is not null")
    return found.groupBy("kind", "match_id", "check_in_date", "check_out_date", norm("origin").alias("home")).agg(
        F.min("travel").alias("travel"), F.min("best_price").alias("stay")
    )


def meeting_trips(offers: DataFrame, priced: DataFrame) -> DataFrame:
    """Matches at which fans from two home cities can meet, ranked by the cost of both trips.

    ``offers`` is the result of :func:`cheapest_shared_stays`.  Any stay of a window fits both
    fans, so the cheapest one serves, and only the cheapest trip of each home city is paired.
    """
    window = ["kind", "match_id", "check_in_date", "check_out_date"]
    a = offers.withColumnsRenamed({"home": "home_a", "travel": "travel_a"})
    b = offers.drop("stay").withColumnsRenamed({"home": "home_b", "travel": "travel_b"})
    cost = F.round(F.col("travel_a") + F.col("travel_b") + F.col("stay"), 2)
    met = a.join(b, window).where("home_a < home_b").groupBy("home_a", "home_b", "match_id").agg(F.min(cost).alias("min_total_price"))
    order = Window.partitionBy("home_a", "home_b").orderBy("min_total_price", "date", "teams")
    return met.join(priced.select("match_id", "date", "teams", "city"), "match_id").select(
        "home_a", "home_b", F.row_number().over(order).alias("rank"), "date", "teams", "city", "min_total_price"
    )


def season_trips(priced: DataFrame, rental_windows: DataFrame, hotel_windows: DataFrame) -> DataFrame:
    """Cheapest trip of each home city for every first and last day, over trips that last until after kick-off.

    Other trips of the same days can never improve a plan, so what is left for a home city
    grows with the days of the calendar and not with the trips.
    """
    total = F.col("lowest_ticket_price") + F.col("flight_price") + F.col("best_price")
    trips = rental_windows.unionByName(hotel_windows).withColumn("total_price", total).where("total_price is not null and origin is not null")
    seen = trips.join(priced.select("match_id", "time"), "match_id").where("departure_time > time")
    best = F.min(F.struct("total_price", "match_id")).alias("best")
    return seen.groupBy(norm("origin").alias("home_city"), "arrival_date", "departure_date").agg(best).select(
        "home_city", "arrival_date", "departure_date", "best.*"
    )


def _cheapest_plans(trips: pd.DataFrame) -> pd.DataFrame:
    """Cheapest plan of one home city for each number of trips that share no day.

    Days are taken in order.  ``cost[d, k]`` is the least cost of ``k`` trips that end by the
    d-th last day; ``taken[d, k]`` is the trip that ends on it, or -1.
    """
    days, end = np.unique(pd.to_datetime(trips["departure_date"]).to_numpy(), return_inverse=True)
    before = np.searchsorted(days, pd.to_datetime(trips["arrival_date"]).to_numpy())  # last days before the trip starts
    price = trips["total_price"].to_numpy()
    cost = np.full((len(days) + 1, len(days) + 1), np.inf)
    taken = np.full(cost.shape, -1)
    cost[0, 0] = 0
    by_end = np.split(np.argsort(end, kind="stable"), np.cumsum(np.bincount(end))[:-1])
    for d, ending in enumerate(by_end, start=1):
        cost[d] = cost[d - 1]
        for t in ending:
            with_trip = cost[before[t], :-1] + price[t]
            better = np.flatnonzero(with_trip < cost[d, 1:])
            cost[d, better + 1] = with_trip[better]
            taken[d, better + 1] = t
    plans = []
    for matches in range(1, int(np.isfinite(cost[-1]).sum())):
        d, left, chosen = len(days), matches, []
        while left:
            t = taken[d, left]
            if t < 0:
                d -= 1
            else:
                chosen.append(trips["match_id"].iat[t])
                d, left = before[t], left - 1
        plans.append((trips["home_city"].iat[0], matches, cost[-1, matches], chosen[::-1]))
    return pd.DataFrame(plans, columns=["home_city", "matches", "total_price", "match_ids"])


def season_plan(trips: DataFrame) -> DataFrame:
    """How many matches a fan of each home city can attend, and the least that each number costs.

    ``trips`` is the result of :func:`season_trips`.
    """
    return trips.groupBy("home_city").applyInPandas(_cheapest_plans, "home_city string, matches int, total_price double, match_ids array<string>")
