"""From saved pages to priced trips, in steps that each leave a table behind.

Pages become the raw tables of matches, fares, hotels and rentals, and a table of pages
that don't parse.  The raw tables are cleaned, and the cleaned ones joined to trips.  A
step whose table is complete is not run again, so a stopped run goes on where it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtrip.plans import extract, flight_pages, planning
from matchtrip.plans.data import TripData
from matchtrip.session import output_path, source_name
from matchtrip.sources.tables import RawTables

PAGES = ("match_pages", "flight_pages", "hotel_responses", "rental_pages")


def match_snapshots(pages: DataFrame) -> DataFrame:
    """Raw match listings; the day of the snapshot stands for its file name."""
    rows = extract.match_pages_to_snapshots(pages)
    return rows.withColumn("snapshot_file", F.concat(F.col("access_date").cast("string"), F.lit(".json"))).drop("access_date")


def fares(pages: DataFrame) -> DataFrame:
    """A raw fare for each flight result, on its page's route.

    The airline stands before the flight's duration, up to the first comma or 'Operated'.
    """
    results = flight_pages.flight_results(pages, "origin", "destination", "date_leave", "fetched_at")
    duration = F.get(F.filter(F.transform("tokens", lambda x, i: F.when(x.rlike(flight_pages.DURATION), i)), lambda i: i.isNotNull()), 0)
    line = F.when(duration > 0, F.get("tokens", duration - 1))
    airline = F.trim(F.substring_index(F.substring_index(line, "Operated", 1), ",", 1))
    departure, arrival = flight_pages.flight_times()
    price = F.get(F.filter("tokens", lambda x: x.rlike("^[0-9,]+$")), 0)
    return results.select(
        F.xxhash64("page_id", "seq").alias("fare_id"), departure.alias("departure_datetime"), arrival.alias("arrival_datetime"),
        F.concat(F.lit("["), airline, F.lit("]")).alias("airlines"), F.lit(None).cast("int").alias("layover_n"),
        F.lit(None).cast("string").alias("layover_location"), "origin", "destination",
        F.regexp_replace(price, ",", "").try_cast("int").alias("price_eur"), F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("access_date"),
    )


def rejects(raw: RawTables) -> DataFrame:
    """Pages that could not be read, with their kind and the reason."""
    bad = "error is not null"
    listings, tickets = extract.parse_match_listings(raw.match_pages), extract.parse_ticket_pages(raw.match_pages)
    found = [
        (listings.where(bad).select("page_id", "error").union(tickets.where(bad).select("page_id", "error")).dropDuplicates(["page_id"]), "match_pages"),
        (extract.parse_rental_pages(raw.rental_pages).where(bad).select("page_id", "error"), "rental_pages"),
        (extract.hotel_response_rejects(raw.hotel_responses).select("page_id", F.lit("not JSON").alias("error")), "hotel_responses"),
        (raw.flight_pages.where(~F.array_contains(flight_pages.page_lines("body"), "Sort by:")).select("page_id", F.lit("no flight results").alias("error")), "flight_pages"),
    ]
    parts = [rows.select(F.lit(kind).alias("kind"), "page_id", "error") for rows, kind in found]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


class Steps:
    """Tables of one run below ``folder``, each computed once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def done(self, name: str) -> bool:
        """Whether the table was written to its end."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}.parquet/_SUCCESS")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if not self.done(name):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def content_tag(raw: RawTables, names=PAGES) -> str:
    """Changes when a file of the given tables is added, changed or removed."""
    parts = []
    for name in names:
        files = raw.table(name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts.append(str(files.agg(F.count("*"), F.sum(F.crc32(F.concat_ws("|", *[F.col(c).cast("string") for c in files.columns]).cast("binary")))).first()))
    return "".join(parts)


def saved_pages_to_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest priced trip of each match, from saved pages, airports and exchange rates.

    All tables lie in one folder for each state of the pages: raw tables and rejects, the
    cleaned tables, and the result.  New pages start a new folder.
    """
    raw = RawTables(spark, data_dir)
    steps = Steps(spark, output_path(spark, "page_trips", source_name("run", data_dir + content_tag(raw, (*PAGES, "airports", "fx_quotes")))))
    steps.table("rejects", lambda: rejects(raw))
    steps.table("match_snapshots", lambda: match_snapshots(raw.match_pages))
    steps.table("fares", lambda: fares(raw.flight_pages))
    steps.table("hotel_offers", lambda: extract.flatten_hotel_responses(raw.hotel_responses))
    steps.table("rental_listings", lambda: extract.extract_rental_cards(raw.rental_pages))
    for lookup in ("airports", "fx_quotes"):
        steps.table(lookup, lambda: raw.table(lookup))

    d = TripData(RawTables(spark, steps.folder))
    for name in ("matches", "tickets", "flights", "hotels", "rentals"):
        setattr(d, name, steps.table(name, lambda: getattr(d, name)))
    d.trips = steps.table("round_trips", lambda: d.trips)
    return steps.table("trips_per_match", lambda: planning.trips_per_match(d.matches, d.rental_windows, d.hotel_windows))
