"""Readers for the raw feeds in their landing formats (JSON and CSV).

All readers declare their schema; none infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtrip.sources import schemas


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load a cleaned table."""
    return spark.read.parquet(path)


def read_match_snapshots(spark: SparkSession, directory: str) -> DataFrame:
    """Load a folder of daily JSON arrays, one listed match per element.

    Each row keeps the base name of the file it came from in
    ``snapshot_file``; the snapshot date is derived from that name later.
    """
    return (
        spark.read.schema(schemas.MATCH_SNAPSHOT)
        .option("multiLine", True)
        .json(directory)
        .select(F.col("_metadata.file_name").alias("snapshot_file"), "*")
    )


def read_string_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line; every column stays a string."""
    return spark.read.option("header", True).csv(path)


def read_hotel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hotel export: header, quoted fields spanning lines, doubled quotes."""
    return (
        spark.read.schema(schemas.HOTEL_CSV)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def read_rental_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rental history: no header, quoted multi-line fields, 9 declared columns."""
    return (
        spark.read.schema(schemas.RENTAL_CSV)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def read_flight_csv(spark: SparkSession, directory: str) -> DataFrame:
    """Appended fare search results; unreadable fields become null.

    Integer fields are read as doubles (a column with gaps is written as
    ``95.0``) and cast to int with a tolerant cast.  Header lines repeated by
    appends read as rows of nulls and are removed by the departure filter of
    the cleaning job.
    """
    raw = (
        spark.read.schema(schemas.FARE_CSV)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(directory)
    )
    ints = {"travel_time", "layover_n", "layover_time", "price_eur", "days_advance"}
    return raw.select(
        *[
            F.expr(f"try_cast({c} AS INT)").alias(c) if c in ints else F.col(c)
            for c in raw.columns
        ]
    )


def read_fx_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily ``(date, eur)`` rates written by :func:`plans.prepare.daily_fx_rates`."""
    return (
        spark.read.schema(schemas.FX_RATE_CSV)
        .option("header", True)
        .csv(path)
        .filter(F.col("date").isNotNull())
    )
