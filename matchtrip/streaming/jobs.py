"""Streaming ingest, upsert and running-aggregate jobs.

Sources are folders of Parquet files (new files are new input).  Merges follow
tie rules of their own, so it doesn't matter which files a batch holds.  Sinks are either Spark's
exactly-once file sink (append jobs) or an upsert log written by
``foreachBatch``: each micro-batch writes the rows it changed into a folder
named by its batch id (rewritten whole if the batch is replayed after a
failure), and the current table is the latest row of every key across the
log.  Keys are merged by Spark's state store, which is partitioned across
executors and checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchtrip.plans import extract, prepare
from matchtrip.session import output_path, ship_package, source_name
from matchtrip.sources.schemas import MATCHES
from matchtrip.sources.tables import RawTables
from matchtrip.sources.writers import CSV_OPTIONS


def stream_folder(spark: SparkSession, name: str, source: str) -> str:
    """Work folder of one streaming job over one source (checkpoint and sink)."""
    return output_path(spark, "streams", source_name(name, source))


def read_table_stream(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    """Stream ``<table>.parquet`` in ``folder``, one file or a folder of part files.

    Spark streams from a single file only where a pattern names it, hence the ``[t]``.
    """
    return spark.readStream.schema(schema).parquet(f"{folder}/{table}.parque[t]")


def _run(writer) -> None:
    """Process everything available now, then stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def _upsert_log_sink(log_path: str):
    """A foreachBatch function writing each batch's changed rows to the log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")

    return write


def current_rows(spark: SparkSession, log_path: str, keys: list[str]) -> DataFrame:
    """The current table of an upsert log: the latest logged row of each key."""
    log = spark.read.option("mergeSchema", "false").parquet(log_path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in log.columns if c not in keys]), F.col("_batch")).alias("r"))
    return latest.select(*keys, "r.*").drop("_batch", "batch")


# ------------------------------------------------------------ flights


def stream_fare_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean fare observations as they arrive and append them to the flights
    table; airports and the daily rates are static lookups."""
    raw = RawTables(spark, data_dir)
    base = stream_folder(spark, "fare_ingest", data_dir)
    fares = read_table_stream(spark, data_dir, "fares", raw.fares.schema)
    flights = prepare.convert_currency(
        prepare.resolve_airports(prepare.flight_rows(fares), prepare.airport_cities(raw.airports)),
        prepare.daily_fx_rates(raw.fx_quotes),
    ).select(*prepare.FLIGHT_COLUMNS)
    _run(
        flights.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{base}/checkpoint").option("path", f"{base}/flights")
    )
    return spark.read.parquet(f"{base}/flights")


def stream_daily_route_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean of observed EUR fares per route and observation
    day.  Re-appended copies of a fare id count once (the state store keeps
    the ids seen); late rows still count, since no watermark drops them."""
    raw = RawTables(spark, data_dir)
    base = stream_folder(spark, "daily_route_fares", data_dir)
    fares = read_table_stream(spark, data_dir, "fares", raw.fares.schema)
    keys = ["origin", "destination", "obs_date"]
    running = (
        fares.dropDuplicates(["fare_id"])
        .withColumn("obs_date", F.to_date(F.substring("access_date", 1, 10)))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count("price_eur").alias("priced"),
            F.avg("price_eur").alias("avg_price_eur"),
        )
    )
    _run(
        running.writeStream.outputMode("update").foreachBatch(_upsert_log_sink(f"{base}/log"))
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    return current_rows(spark, f"{base}/log", keys).select(*keys, "observations", "priced", "avg_price_eur")


def fare_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge appended fare batches into a history keyed by fare id.

    The state store remembers every fare id merged so far, so a re-appended
    batch adds nothing and a restart resumes from the checkpoint.
    """
    raw = RawTables(spark, data_dir)
    base = stream_folder(spark, "fare_history", data_dir)
    fares = read_table_stream(spark, data_dir, "fares", raw.fares.schema)
    _run(
        fares.dropDuplicates(["fare_id"]).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{base}/checkpoint").option("path", f"{base}/history")
    )
    return spark.read.parquet(f"{base}/history")


FLIGHT = ["origin", "destination", "departure_datetime", "arrival_datetime"]
OBSERVATION = ["access_date", "fare_id", "price_eur"]


def record_lows(observations: DataFrame) -> DataFrame:
    """The first observation of each flight and every one cheaper than all before it, with their
    lowest price as ``previous_low_eur``.

    This is all that later observations need: the record lows of two sets together are
    those of the record lows of each.
    """
    before = Window.partitionBy(*FLIGHT).orderBy(*OBSERVATION).rowsBetween(Window.unboundedPreceding, -1)
    lows = observations.select(*FLIGHT, *OBSERVATION).withColumn("previous_low_eur", F.min("price_eur").over(before))
    return lows.where("previous_low_eur is null or price_eur < previous_low_eur")


def stream_fare_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time that a flight was seen cheaper than ever before, with the lowest price until then.

    Every batch adds the record lows among its rows to a log, and the drops are the record lows
    of the log.  An observation that arrives late takes its place among them by its time, so it
    can add, change or withdraw drops.
    """
    raw = RawTables(spark, data_dir)
    base = stream_folder(spark, "fare_lows", data_dir)
    fares = read_table_stream(spark, data_dir, "fares", raw.fares.schema).na.drop(subset=[*FLIGHT, "price_eur"])
    log = _upsert_log_sink(f"{base}/log")
    _run(
        fares.writeStream.foreachBatch(lambda batch, batch_id: log(record_lows(batch), batch_id))
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    drops = record_lows(spark.read.parquet(f"{base}/log")).where("previous_low_eur is not null")
    return drops.select("fare_id", *FLIGHT, "price_eur", "previous_low_eur")


# ------------------------------------------------------------ matches and tickets


def stream_match_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the matches table current as snapshot rows arrive.

    Each ``(date, teams)`` key keeps its best listing in the state store
    under the tie rules of the batch job (latest snapshot first), so a late,
    older snapshot never replaces a newer listing.  Changed keys go to the
    upsert log.
    """
    raw = RawTables(spark, data_dir)
    base = stream_folder(spark, "match_upsert", data_dir)
    snaps = read_table_stream(spark, data_dir, "match_snapshots", raw.match_snapshots.schema)
    best = prepare.dedupe_matches(prepare.two_team_rows(prepare.clean_snapshot_rows(snaps)))
    _run(
        best.writeStream.outputMode("update").foreachBatch(_upsert_log_sink(f"{base}/log"))
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    return current_rows(spark, f"{base}/log", ["date", "teams"]).select(*MATCHES.fieldNames())


def stream_lowest_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lowest ticket price per match as snapshots arrive, with the
    match columns of the final matches table."""
    raw = RawTables(spark, data_dir)
    base = stream_folder(spark, "lowest_ticket", data_dir)
    snaps = read_table_stream(spark, data_dir, "match_snapshots", raw.match_snapshots.schema)
    lowest = prepare.ticket_offers(snaps).groupBy("match_id").agg(F.min("ticket_price").alias("lowest_ticket_price"))
    _run(
        lowest.writeStream.outputMode("update").foreachBatch(_upsert_log_sink(f"{base}/log"))
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    current = current_rows(spark, f"{base}/log", ["match_id"])
    matches = prepare.prepare_matches(raw.match_snapshots)
    return matches.join(current, "match_id").select("match_id", "date", "time", "city", "teams", "lowest_ticket_price")


# ------------------------------------------------------------ rentals


#: Equal rows that one batch may hold before their ids reach those of the next batch.
COPIES = 1 << 24


def with_batch_ids(rentals: DataFrame, batch_id: int) -> DataFrame:
    """Keep ids apart from those of other batches.

    An id is a bucket of 20 bits and a number of 43 bits within it.  The upper 19 of
    these take the batch, so 500,000 batches fit.
    """
    return rentals.withColumn("unique_id", F.col("unique_id") + F.lit(batch_id * COPIES).cast("bigint"))


def stream_rental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rental cards as they arrive and append them to the rentals table.

    Ids hold the batch's number, so they stay unique across batches; a replayed
    batch rewrites its own folder.
    """
    raw = RawTables(spark, data_dir)
    base = stream_folder(spark, "rental_ingest", data_dir)
    listings = read_table_stream(spark, data_dir, "rental_listings", raw.rental_listings.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = with_batch_ids(prepare.prepare_rentals(batch), batch_id)
        cleaned.write.mode("overwrite").parquet(f"{base}/rentals/batch={batch_id}")

    _run(listings.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/rentals").select(*prepare.RENTAL_COLUMNS)


def rental_pages_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cards of newly saved rental pages to the raw rental history.

    The checkpoint records which page files were processed, and the file sink
    commits each batch once, so a restart neither skips nor repeats pages.
    """
    raw = RawTables(spark, data_dir)
    base = stream_folder(spark, "rental_pages", data_dir)
    ship_package(spark)
    pages = read_table_stream(spark, data_dir, "rental_pages", raw.rental_pages.schema)
    cards = extract.extract_rental_cards(pages).drop("page_id")
    _run(
        cards.writeStream.format("csv").outputMode("append").options(**CSV_OPTIONS)
        .option("checkpointLocation", f"{base}/checkpoint").option("path", f"{base}/history")
    )
    return (
        spark.read.schema(cards.schema).option("header", True).option("escape", '"').option("multiLine", True)
        .csv(f"{base}/history")
    )
