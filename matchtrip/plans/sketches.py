"""Approximate per-group statistics from mergeable sketches.

Quantile and distinct-count sketches combine partial results from every map
task, so a group of any size is summarised without gathering its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtrip.functions.text import norm
from matchtrip.plans.reports import distinct_fares


def approx_fare_quantiles_by_route(fares: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of observed EUR fares per route (rank error
    at most ``1/accuracy`` of the count; exact for small routes)."""
    q = F.percentile_approx("price_eur", [0.5, 0.9], accuracy)
    return (
        distinct_fares(fares)
        .filter(F.col("price_eur").isNotNull())
        .groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("origin", "destination", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
    )


def approx_distinct_listings_by_city(listings: DataFrame, offers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct rental listings ``(listing, desc)`` and hotels
    ``(name, address)`` per normalised city; a feed missing a city counts 0."""
    r = (
        listings.filter(F.col("listing").isNotNull() & F.col("desc").isNotNull())
        .groupBy(norm("city").alias("city"))
        .agg(F.approx_count_distinct(F.struct("listing", "desc"), rsd).alias("listings"))
    )
    h = (
        offers.filter(F.col("name").isNotNull() & F.col("address").isNotNull())
        .groupBy(norm("city").alias("city"))
        .agg(F.approx_count_distinct(F.struct("name", "address"), rsd).alias("hotels"))
    )
    return (
        r.join(h, "city", "full")
        .filter(F.col("city").isNotNull())
        .select("city", F.coalesce("listings", F.lit(0)).alias("listings"), F.coalesce("hotels", F.lit(0)).alias("hotels"))
    )
