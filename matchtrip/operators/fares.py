"""Fare averaging and observation collapsing over flight legs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchtrip.functions.money import cents, mean_price_rounded


def average_fares(legs: DataFrame, keys: list[str], price: str = "price", id_col: str = "id") -> DataFrame:
    """Replace each leg's price by the mean over legs sharing ``keys``.

    The mean ignores null prices and is rounded half up to 2 decimals from
    exact cents.  A leg with a null key value gets a null price, since a null
    key identifies no fare group.

    Observations that differ in price and id alone become one leg with the
    largest id first, inside the map tasks.  The window over the fare key then
    sees one row per flight and match, however often a flight was observed.
    """
    flight = [c for c in legs.columns if c not in (price, id_col)]
    once = legs.groupBy(*flight).agg(
        F.sum(cents(price)).alias("_cents"), F.count(price).alias("_priced"), F.max(id_col).alias(id_col)
    )
    w = Window.partitionBy(*keys)
    mean = mean_price_rounded(F.sum("_cents").over(w), F.sum("_priced").over(w))
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    return once.withColumn(price, F.when(known, mean)).drop("_cents", "_priced")


def collapse_observations(legs: DataFrame, id_col: str, out_id: str) -> DataFrame:
    """Group legs by every column except ``id_col`` and keep the largest id.

    Repeated observations of one flight then become a single leg; the id is
    only a stable representative of the group.
    """
    others = [c for c in legs.columns if c != id_col]
    return legs.groupBy(*others).agg(F.max(id_col).alias(out_id))
