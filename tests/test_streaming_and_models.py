"""Streaming jobs equal their batch counterparts, survive a rerun, and the
fare models beat their baselines on held-out fares."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchtrip import jobs
from matchtrip.plans import models, prepare, reports
from matchtrip.sources.tables import RawTables
from matchtrip.streaming import jobs as streaming


def _same(a, b):
    from tests.compare import rows_bag

    return rows_bag(a.select(*sorted(a.columns)).collect()) == rows_bag(b.select(*sorted(b.columns)).collect())


def test_stream_fare_ingest_equals_batch_and_reruns(spark, sf_small):
    raw = RawTables(spark, sf_small)
    batch = prepare.prepare_flights(raw.fares, raw.airports, raw.fx_quotes)
    first = streaming.stream_fare_ingest(spark, sf_small)
    assert _same(first, batch)
    # A second run resumes from the checkpoint and writes nothing twice.
    assert _same(streaming.stream_fare_ingest(spark, sf_small), batch)


def test_stream_match_upsert_equals_batch(spark, sf_medium):
    raw = RawTables(spark, sf_medium)
    assert _same(streaming.stream_match_upsert(spark, sf_medium), prepare.prepare_matches(raw.match_snapshots))


def test_stream_lowest_ticket_equals_batch(spark, sf_medium):
    assert _same(streaming.stream_lowest_ticket(spark, sf_medium), jobs.lowest_ticket_per_match(spark, sf_medium))


def test_stream_daily_route_fares_equals_batch(spark, sf_medium):
    fares = reports.distinct_fares(RawTables(spark, sf_medium).fares)
    batch = (
        fares.withColumn("obs_date", F.to_date(F.substring("access_date", 1, 10)))
        .groupBy("origin", "destination", "obs_date")
        .agg(F.count(F.lit(1)).alias("observations"), F.count("price_eur").alias("priced"),
             F.avg("price_eur").alias("avg_price_eur"))
    )
    got = streaming.stream_daily_route_fares(spark, sf_medium)
    rnd = lambda df: df.withColumn("avg_price_eur", F.round("avg_price_eur", 6))
    assert _same(rnd(got), rnd(batch))


def test_fare_history_holds_each_fare_once(spark, sf_small):
    hist = streaming.fare_history_upsert(spark, sf_small)
    fares = RawTables(spark, sf_small).fares
    assert hist.count() == fares.select("fare_id").distinct().count()
    assert _same(hist, fares.distinct())


def test_stream_rental_ingest_equals_batch_up_to_ids(spark, sf_small):
    raw = RawTables(spark, sf_small)
    got = streaming.stream_rental_ingest(spark, sf_small)
    batch = prepare.prepare_rentals(raw.rental_listings)
    assert got.select("unique_id").distinct().count() == got.count()
    assert _same(got.drop("unique_id"), batch.drop("unique_id"))


def test_fare_price_model_beats_route_median(spark, sf_medium):
    fares = reports.distinct_fares(RawTables(spark, sf_medium).fares).filter(F.col("price_eur").isNotNull())
    day = F.to_date("departure_datetime")
    train, test = fares.filter(day < F.lit(models.CUTOFF)), fares.filter(day >= F.lit(models.CUTOFF))
    med = train.groupBy("origin", "destination").agg(F.percentile_approx("price_eur", 0.5, 100000).alias("m"))
    overall = train.agg(F.percentile_approx("price_eur", 0.5, 100000)).first()[0]
    base = test.join(med, ["origin", "destination"], "left").select(
        F.avg(F.abs(F.col("price_eur") - F.coalesce("m", F.lit(overall)))).alias("mae")
    ).first().mae
    pred = models.fare_price_model(RawTables(spark, sf_medium).fares)
    mae = pred.join(test, "fare_id").select(F.avg(F.abs(F.col("predicted_price") - F.col("price_eur"))).alias("mae")).first().mae
    assert pred.count() == test.count()
    assert mae <= 0.8 * base, (mae, base)


def test_fare_trend_classifier_beats_majority(spark, sf_medium):
    fares = reports.distinct_fares(RawTables(spark, sf_medium).fares).filter(F.col("price_trend").isNotNull())
    day = F.to_date("departure_datetime")
    train, test = fares.filter(day < F.lit(models.CUTOFF)), fares.filter(day >= F.lit(models.CUTOFF))
    top = train.groupBy("price_trend").count().orderBy(F.desc("count")).first()
    majority_share = top["count"] / train.count()
    pred = models.fare_trend_classifier(RawTables(spark, sf_medium).fares)
    acc = pred.join(test, "fare_id").select(F.avg((F.col("predicted_trend") == F.col("price_trend")).cast("double"))).first()[0]
    assert acc >= majority_share + 0.10, (acc, majority_share)


@pytest.mark.parametrize("model, label, predicted", [
    (models.fare_price_model, "price_eur", "predicted_price"), (models.fare_trend_classifier, "price_trend", "predicted_trend"),
])
def test_fare_models_learn_in_few_passes(spark, model, label, predicted):
    rows = []
    for i in range(600):
        route, airline, dear = i % 3, i // 3 % 2, i // 6 % 2
        price = (100 + 100 * route) * (10 + 2 * airline) * (10 + 5 * dear) // 100
        leaves = dt.datetime(2024, 5 if i < 400 else 6, 1 + i % 28, 6 + 12 * dear)
        rows.append((i, "AAA", f"BB{route}", price, ["low", "high"][dear], leaves, f"['Air {airline}']", 0, 90, 30, True, False))
    schema = "fare_id long, origin string, destination string, price_eur int, price_trend string, departure_datetime timestamp, airlines string, layover_n int, travel_time int, days_advance int, one_way boolean, has_train boolean"
    fares = spark.createDataFrame(rows, schema)
    spark.sparkContext.setJobGroup(model.__name__, "training")
    found = {r.fare_id: r[predicted] for r in model(fares).collect()}
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(model.__name__)) < 120
    want = {row[0]: row[3 if label == "price_eur" else 4] for row in rows[400:]}
    assert found == (pytest.approx(want, rel=0.02) if label == "price_eur" else want)


def test_trend_classifier_trains_on_finished_vectors(spark, monkeypatch):
    fares = spark.range(240).selectExpr(
        "id as fare_id", "'AAA' as origin", "concat('BB', id % 3) as destination", "cast(100 + 50 * (id % 2) as int) as price_eur",
        "if(id % 2 = 0, 'low', 'high') as price_trend", "timestamp'2024-05-01 06:00:00' + make_dt_interval(cast(id % 60 as int)) as departure_datetime",
        "'[]' as airlines", "0 as layover_n", "90 as travel_time", "30 as days_advance", "true as one_way", "false as has_train",
    )
    plans, fit = [], models.LogisticRegression.fit

    def watched(self, rows, *args):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return fit(self, rows, *args)

    monkeypatch.setattr(models.LogisticRegression, "fit", watched)
    assert models.fare_trend_classifier(fares).count() == 116
    assert len(plans) == 1 and "Join" not in plans[0] and "UDF" not in plans[0]
