"""Data-quality reports of the cleaning jobs.

Each report re-uses the cleaning steps of :mod:`matchtrip.plans.prepare`, so
it describes exactly what the cleaning job does to the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtrip.functions.teams import repair_teams
from matchtrip.functions.text import norm
from matchtrip.functions.fares import is_airline, primary_airline
from matchtrip.operators.stats import approx_medians, lower_medians, numeric_summary
from matchtrip.plans import prepare


def malformed_teams(snapshots: DataFrame) -> DataFrame:
    """Raw team arrays longer than two, what repair makes of them, and how
    many snapshot rows carry each."""
    raw = snapshots.filter(F.size("teams") > 2).groupBy("teams").agg(F.count(F.lit(1)).alias("rows"))
    repaired = repair_teams("teams")
    return raw.select(
        "teams", repaired.alias("repaired"), (F.size(repaired) != 2).alias("still_malformed"), "rows"
    )


def distinct_match_keys(snapshots: DataFrame) -> DataFrame:
    """Distinct ``(date, teams)`` keys of cleaned two-team rows, with row and
    snapshot counts, before deduplication."""
    rows = prepare.two_team_rows(prepare.clean_snapshot_rows(snapshots))
    return rows.groupBy("date", "teams").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("access_date").alias("snapshots")
    )


def unparsed_ticket_prices(snapshots: DataFrame) -> DataFrame:
    """Raw price texts that did not parse, with the number of offers each."""
    return (
        prepare.ticket_offers(snapshots)
        .filter(F.col("ticket_price").isNull())
        .groupBy(F.col("raw_price"))
        .agg(F.count(F.lit(1)).alias("offers"))
    )


def duplicate_rental_keys(listings: DataFrame) -> DataFrame:
    """Raw rental ids occurring more than once after the first cleaning steps."""
    return (
        prepare.complete_rentals(listings)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )


def hotel_numeric_summary(offers: DataFrame) -> DataFrame:
    """Summary statistics of hotel numbers before imputation and filtering."""
    parsed = prepare.parse_hotel_offers(offers)
    return numeric_summary(parsed, ["avg_review", "size", "price", "stay_duration"])


IMPUTED_COLUMNS = ["name", "city", "check_in_date", "check_out_date", "stay_duration", "size", "price", "avg_review"]


def impute_hotel_medians(offers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Hotel rows with missing numbers filled by approximate column medians
    (rank error at most ``1/accuracy`` of the count)."""
    parsed = prepare.parse_hotel_offers(offers)
    medians = approx_medians(parsed, list(prepare.HOTEL_NUMBERS), accuracy)
    return prepare.impute_hotels(parsed, medians).select(*IMPUTED_COLUMNS)


def hotel_rejected_rows(offers: DataFrame) -> DataFrame:
    """Hotel rows removed by the price or size range check, with the reason."""
    parsed = prepare.parse_hotel_offers(offers)
    imputed = prepare.impute_hotels(parsed, lower_medians(parsed, list(prepare.HOTEL_NUMBERS)))
    price_ok, size_ok = prepare.hotel_range_checks(imputed)
    price_ok = F.coalesce(price_ok, F.lit(False))
    size_ok = F.coalesce(size_ok, F.lit(False))
    return imputed.filter(~price_ok | ~size_ok).select(
        "name", norm("city").alias("city"), "price", "size",
        F.when(~price_ok, F.lit("price")).otherwise(F.lit("size")).alias("reason"),
    )


def _counts(job: str, df: DataFrame, stages: list[tuple[str, object]]) -> DataFrame:
    """One aggregation pass: a conditional count per stage."""
    aggs = [F.count_if(cond).alias(name) if cond is not None else F.count(F.lit(1)).alias(name) for name, cond in stages]
    wide = df.agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).cast("bigint").alias("rows")) for n, _ in stages]))
    return wide.select(F.lit(job).alias("job"), pairs.alias("p")).select("job", "p.stage", "p.rows")


def cleaning_stage_counts(
    snapshots: DataFrame, fares: DataFrame, airports: DataFrame, quotes: DataFrame,
    offers: DataFrame, listings: DataFrame,
) -> DataFrame:
    """Rows before and after each cleaning step of the five cleaning jobs.

    Every job is counted in one aggregation pass over its stage flags, so a
    job's input is scanned once however many stages it reports.
    """
    # matches
    rows = prepare.clean_snapshot_rows(snapshots)
    two = F.size("teams") == 2
    m = _counts("matches", rows, [("loaded", None), ("two_teams", two)])
    distinct = prepare.prepare_matches(snapshots).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("matches").alias("job"), F.lit("distinct").alias("stage"), "rows"
    )
    # tickets
    joined = prepare.two_team_rows(rows).filter(F.col("date").isNotNull())
    t_joined = _counts("tickets", joined, [("joined", None)])
    offers_df = prepare.ticket_offers(snapshots)
    t_offers = _counts("tickets", offers_df, [("offers", None), ("null_price", F.col("ticket_price").isNull())])
    # flights
    has_dep = F.col("departure_datetime").isNotNull()
    with_airline = fares.withColumn("_a", primary_airline("airlines"))
    f_early = _counts("flights", with_airline, [
        ("loaded", None), ("has_departure", has_dep),
        ("has_airline", has_dep & is_airline("_a")),
    ])
    resolved = prepare.resolve_airports(prepare.flight_rows(fares), prepare.airport_cities(airports))
    priced = prepare.convert_currency(resolved, prepare.daily_fx_rates(quotes))
    f_late = _counts("flights", priced, [("airports_resolved", None), ("priced", F.col("price").isNotNull())])
    # hotels
    parsed = prepare.parse_hotel_offers(offers)
    imputed = prepare.impute_hotels(parsed, lower_medians(parsed, list(prepare.HOTEL_NUMBERS)))
    price_ok, size_ok = prepare.hotel_range_checks(imputed)
    h = _counts("hotels", imputed, [("loaded", None), ("price_in_range", price_ok), ("size_in_range", price_ok & size_ok)])
    # rentals
    strip = listings.select(*prepare.RENTAL_RAW)
    complete = prepare.complete_rentals(listings)
    r1 = _counts("rentals", strip, [("loaded", None)])
    r2 = _counts("rentals", complete, [("complete", None)])
    r3 = _counts("rentals", prepare.priced_rentals(complete), [("priced_complete", None)])
    parts = [m, distinct, t_joined, t_offers, f_early, f_late, h, r1, r2, r3]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
