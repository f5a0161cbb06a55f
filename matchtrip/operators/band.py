"""Band (range) join of events against timestamped facts.

Spark has no native band join: an equi-join on the city alone would pair
every flight into a city with every match there and test each pair.  Here
each event is expanded to the calendar days its open interval touches (at
most a handful for a bounded band), the facts are keyed by their own day,
and the join runs on ``(key, day)`` with the exact bounds as a residual.
The candidate pairs are thus limited to the band, and a hot ``(key, day)``
bucket is split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band_join(
    events: DataFrame,
    facts: DataFrame,
    event_key: Column,
    fact_key: Column,
    lower: Column,
    upper: Column,
    ts: Column,
) -> DataFrame:
    """Pairs where the keys are equal and ``lower < ts < upper`` (all strict).

    ``event_key``, ``lower`` and ``upper`` are expressions over ``events``;
    ``fact_key`` and ``ts`` over ``facts``.  Null bounds or timestamps join
    nothing.  Returns all columns of both sides (they must not clash).
    """
    ev = events.select(
        "*",
        event_key.alias("_band_key"),
        lower.alias("_band_lo"),
        upper.alias("_band_hi"),
    ).withColumn(
        "_band_day", F.explode(F.sequence(F.to_date("_band_lo"), F.to_date("_band_hi")))
    )
    fa = facts.select("*", fact_key.alias("_fact_key"), ts.alias("_fact_ts")).withColumn(
        "_fact_day", F.to_date("_fact_ts")
    )
    cond = (
        (ev["_band_key"] == fa["_fact_key"])
        & (ev["_band_day"] == fa["_fact_day"])
        & (fa["_fact_ts"] > ev["_band_lo"])
        & (fa["_fact_ts"] < ev["_band_hi"])
    )
    return ev.join(fa, cond, "inner").drop(
        "_band_key", "_band_lo", "_band_hi", "_band_day", "_fact_key", "_fact_ts", "_fact_day"
    )
