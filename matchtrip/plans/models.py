"""Fare models trained with Spark ML.

The models train on fares departing before a cut-off day and predict the
fares departing on or after it.  Features come from the raw fare columns
(route, first airline, stops, schedule, days in advance) plus the mean
training price of each category and the median one of the route.

Price and trend come from linear models over ranges of the features, which need few
passes over the training fares, whatever the number of routes and airlines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchtrip.functions.fares import primary_airline
from matchtrip.plans.reports import distinct_fares
from matchtrip.session import written

CUTOFF = dt.date(2024, 6, 1)
CATEGORICAL = ["origin", "destination", "airline"]
#: Features of few values, each of which has a weight of its own.
COUNTED = ["layover_n", "dep_hour", "dep_weekday", "one_way_i", "has_train_i"]
#: Features of many values, cut into ranges that hold about as many training fares each.
RANGED = ["travel_time", "days_advance", "route_median", *(f"{c}_mean" for c in CATEGORICAL)]
RANGES = 32


def _features(fares: DataFrame) -> DataFrame:
    return distinct_fares(fares).select(
        "fare_id", "origin", "destination", "price_eur", "price_trend", "departure_datetime",
        F.coalesce(primary_airline("airlines"), F.lit("")).alias("airline"),
        F.greatest(F.least(F.coalesce("layover_n", F.lit(0)), F.lit(RANGES)), F.lit(0)).cast("double").alias("layover_n"),
        F.coalesce("travel_time", F.lit(-1)).cast("double").alias("travel_time"),
        F.coalesce("days_advance", F.lit(-1)).cast("double").alias("days_advance"),
        F.hour("departure_datetime").cast("double").alias("dep_hour"),
        F.dayofweek("departure_datetime").cast("double").alias("dep_weekday"),
        F.col("one_way").cast("double").alias("one_way_i"),
        F.col("has_train").cast("double").alias("has_train_i"),
    )


def _split(features: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    day = F.to_date("departure_datetime")
    return features.filter(day < F.lit(cutoff)), features.filter(day >= F.lit(cutoff))


def _log_price(price: Column) -> Column:
    return F.log1p(F.greatest(price, F.lit(0)))


def _with_training_prices(rows: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add the mean training price of each origin, destination and airline, the median of the
    route, and the mean logarithms of the route and of the airline on it.

    Values not seen in training get those of all rows, and an airline new to a route
    those of the route.  The prices are written first, since Spark then knows how small they
    are and leaves the fares where they stand.
    """
    known = _split(rows, cutoff)[0].filter(F.col("price_eur").isNotNull())
    median, mean = F.percentile_approx("price_eur", 0.5, 10000).cast("double"), F.avg("price_eur")
    log_mean, route = F.avg(_log_price(F.col("price_eur"))), ["origin", "destination"]
    overall = known.agg(median.alias("median"), mean.alias("mean"), log_mean.alias("log")).first()
    stats = [([c], mean, f"{c}_mean", F.lit(overall["mean"])) for c in CATEGORICAL]
    stats += [(route, median, "route_median", F.lit(overall["median"])), (route, log_mean, "route_log", F.lit(overall["log"]))]
    stats += [([*route, "airline"], log_mean, "airline_log", F.col("route_log"))]
    for keys, value, name, default in stats:
        rows = rows.join(written(known.groupBy(*keys).agg(value.alias(name)), name), keys, "left")
        rows = rows.withColumn(name, F.coalesce(name, default.cast("double")))
    return rows


def _encoded(*more: str) -> list[Estimator | Transformer]:
    """Stages that make a vector of the features, with ``more`` ones of many values."""
    ranged = [*RANGED, *more]
    ranges = [f"{c}_range" for c in ranged]
    places = [f"{c}_place" for c in [*COUNTED, *ranges]]
    return [
        QuantileDiscretizer(numBuckets=RANGES, inputCols=ranged, outputCols=ranges, handleInvalid="keep"),
        OneHotEncoder(inputCols=[*COUNTED, *ranges], outputCols=places, handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=[*places, "route_log", "airline_log"], outputCol="features", handleInvalid="keep"),
    ]


def fare_price_model(fares: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Predicted EUR fare for every labelled fare departing on or after ``cutoff``.

    What raises a fare does so in proportion, so the model adds up logarithms.
    """
    feats = written(_features(fares).filter(F.col("price_eur").isNotNull()), "fare_features")
    train, test = _split(_with_training_prices(feats, cutoff), cutoff)
    linear = LinearRegression(labelCol="label", solver="normal", regParam=1e-6)
    model = Pipeline(stages=[*_encoded(), linear]).fit(train.withColumn("label", _log_price(F.col("price_eur"))))
    return model.transform(test).select("fare_id", F.expm1("prediction").alias("predicted_price"))


def fare_trend_classifier(fares: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Predicted price label ('low', 'typical', 'high') of every labelled fare
    departing on or after ``cutoff``."""
    feats = written(_features(fares).filter(F.col("price_trend").isNotNull()), "fare_features")
    feats = feats.withColumn("price_i", F.coalesce(F.col("price_eur").cast("double"), F.lit(-1.0)))
    ratio = F.when(F.col("price_eur").isNotNull() & (F.col("route_median") > 0), F.col("price_eur") / F.col("route_median")).otherwise(F.lit(-1.0))
    train, test = _split(written(_with_training_prices(feats, cutoff).withColumn("price_ratio", ratio), "fare_prices"), cutoff)
    label = StringIndexer(inputCol="price_trend", outputCol="label").fit(train)
    back = IndexToString(inputCol="prediction", outputCol="predicted_trend", labels=label.labels)
    encoder = Pipeline(stages=_encoded("price_i", "price_ratio")).fit(train)
    # Training reads the vectors more than once, and making them takes longer than reading them.
    encoded = written(encoder.transform(label.transform(train)).select("features", "label"), "fare_vectors")
    model = LogisticRegression(maxIter=20, regParam=1e-5).fit(encoded)
    return back.transform(model.transform(encoder.transform(test))).select("fare_id", "predicted_trend")


FLIGHT = ["origin", "destination", "departure_datetime", "arrival_datetime"]


def observed_history(fares: DataFrame) -> DataFrame:
    """Every priced observation with what was seen of its flight until then, and its label.

    ``cheaper`` is 1 if a later observation of the flight has a lower price, else 0, and null
    for the last one.  The other columns read no later row.
    """
    known = distinct_fares(fares).na.drop(subset=[*FLIGHT, "price_eur"])
    order = Window.partitionBy(*FLIGHT).orderBy("access_date", "fare_id")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    price = F.col("price_eur").cast("double")
    ratio = lambda past: F.coalesce(price / F.nullif(past, F.lit(0)), F.lit(1.0))
    return known.select(
        "fare_id", *FLIGHT, "price_eur", "price_trend",
        F.when(F.min("price_eur").over(after).isNotNull(), (F.min("price_eur").over(after) < F.col("price_eur")).cast("double")).alias("cheaper"),
        F.count("price_eur").over(before).cast("double").alias("seen"),
        ratio(F.min("price_eur").over(before)).alias("to_lowest"),
        ratio(F.max("price_eur").over(before)).alias("to_highest"),
        ratio(F.avg("price_eur").over(before)).alias("to_mean"),
        ratio(F.lag("price_eur").over(order)).alias("to_last"),
        F.coalesce("days_advance", F.lit(-1)).cast("double").alias("days_left"),
        F.coalesce("layover_n", F.lit(0)).cast("double").alias("stops"),
        F.dayofweek("departure_datetime").cast("double").alias("weekday"),
        F.coalesce(F.array_position(F.array(F.lit("low"), F.lit("typical"), F.lit("high")), F.col("price_trend")), F.lit(0)).cast("double").alias("trend"),
    )


HISTORY = ["seen", "to_lowest", "to_highest", "to_mean", "to_last", "days_left", "stops", "weekday", "trend", "to_route"]


def fare_buy_or_wait(fares: DataFrame, cutoff: dt.date = CUTOFF, seed: int = 7) -> DataFrame:
    """How likely each observed fare is to fall before departure, for flights on or after ``cutoff``.

    Trained on the flights that depart earlier.  The median price of the route comes from
    these too; a route that they don't have counts as having the fare's own price.
    """
    train, test = _split(observed_history(fares).where("cheaper is not null"), cutoff)
    medians = train.groupBy("origin", "destination").agg(F.percentile_approx("price_eur", 0.5, 10000).alias("median"))

    def rows(part: DataFrame) -> DataFrame:
        to_route = F.coalesce(F.col("price_eur") / F.nullif("median", F.lit(0)), F.lit(1.0))
        return part.join(medians, ["origin", "destination"], "left").withColumn("to_route", to_route)

    gbt = GBTClassifier(featuresCol="features", labelCol="cheaper", maxIter=40, maxDepth=4, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=HISTORY, outputCol="features"), gbt]).fit(rows(train))
    return model.transform(rows(test)).select("fare_id", vector_to_array("probability")[1].alias("wait_score"))
