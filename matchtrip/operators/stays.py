"""Fitting lodging stays to round trips.

Both fit rules allow one date to be off by a day.  Instead of an OR in the
join condition (which Spark can only evaluate as a residual after an equi-join
on the city), each stay is listed under the two pairs of travel dates that it
fits and the join runs on three equality keys.  Trips, the larger side, pass
through the join once, and both kinds of lodging find them by the same keys.

Both sides are shuffled.  Files of stays compress so well that Spark takes millions of
stays for a small table, which it would gather in its driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtrip.functions.money import cents


def by_travel_dates(stays: DataFrame, kind: str) -> DataFrame:
    """Stays under the arrival and departure dates that they fit.

    A rental starts on the arrival day and ends on the departure day or the day before; a
    hotel stay starts on the arrival day or the day after and ends on the departure day.
    """
    arrive, depart = F.col("check_in_date"), F.col("check_out_date")
    if kind == "rental":
        return stays.withColumn("_arrive", arrive).withColumn("_depart", F.explode(F.array(depart, F.date_add(depart, 1))))
    return stays.withColumn("_arrive", F.explode(F.array(arrive, F.date_sub(arrive, 1)))).withColumn("_depart", depart)


def fit_stays(trips: DataFrame, stays: DataFrame, kind: str) -> DataFrame:
    """Trips with each stay ``(city, check_in_date, check_out_date, ...)`` of ``kind``
    ('rental' or 'hotel') that fits them.

    ``stays`` must not repeat trip column names other than ``city``.
    """
    s = by_travel_dates(stays.withColumnRenamed("city", "_stay_city"), kind)
    cond = (
        (trips["city"] == s["_stay_city"])
        & (trips["arrival_date"] == s["_arrive"])
        & (trips["departure_date"] == s["_depart"])
    )
    return trips.join(s.hint("merge"), cond).drop("_stay_city", "_arrive", "_depart")


def stay_summary(stays: DataFrame) -> DataFrame:
    """Reduce stays to one row per ``(city, check_in_date, check_out_date)``.

    ``stays_n`` counts rows, ``priced_n`` non-null prices, ``price_cents`` sums
    their cents, and ``best_price`` / ``best_id`` give the cheapest priced stay
    (smallest id on ties).  Reports that only need sums, counts or minima
    join this instead of every stay, so trips are never multiplied by stays.
    """
    priced = F.col("price").isNotNull()
    best = F.min(F.when(priced, F.struct(F.col("price"), F.col("lodging_id"))))
    return (
        stays.groupBy("city", "check_in_date", "check_out_date")
        .agg(
            F.count(F.lit(1)).alias("stays_n"),
            F.count("price").alias("priced_n"),
            F.sum(cents("price")).alias("price_cents"),
            best.alias("_best"),
        )
        .select(
            "city", "check_in_date", "check_out_date", "stays_n", "priced_n", "price_cents",
            F.col("_best.price").alias("best_price"), F.col("_best.lodging_id").alias("best_id"),
        )
    )
