"""Access to the raw tables of one data folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class RawTables:
    """Lazy loader for the raw Parquet tables below ``root``.

    Reading is lazy, so only the columns and row groups a query needs are
    scanned: Catalyst pushes projections and filters into each Parquet scan.
    """

    NAMES = (
        "match_snapshots", "match_pages", "fares", "flight_pages", "airports",
        "fx_quotes", "hotel_offers", "hotel_responses", "rental_listings",
        "rental_pages", "routes", "search_cities",
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RawTables.NAMES:
            return self.table(name)
        raise AttributeError(name)
