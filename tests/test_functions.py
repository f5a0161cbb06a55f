"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchtrip.functions.dates import parse_kickoff, snapshot_date
from matchtrip.functions.fares import country_name, is_airline, layover_array, primary_airline
from matchtrip.functions.money import eur_to_usd, mean_price_rounded
from matchtrip.functions.teams import has_both_teams, repair_teams
from matchtrip.functions.text import last_dollar_amount, ticket_info, ticket_price


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_team_repair(spark):
    rows = [
        ["Arsenal", "Chelsea"],
        ["Li", "erpool", "E", "erton"],
        ["Final - Ju", "entus", "Roma"],
        ["Se", "illa", "Betis"],
        ["Roma", "Lazio", "Li"],
        ["A-", "B", "C"],
        [],
    ]
    got = one_col(spark, rows, repair_teams, "array<string>")
    assert got == [
        ["Arsenal", "Chelsea"],
        ["liverpool", "everton"],
        ["final - juventus", "roma"],
        ["se", "illa", "betis"],
        ["roma", "lazio", "li"],
        ["a-", "b", "c"],
        [],
    ]


def test_team_lookup_is_case_sensitive(spark):
    df = spark.createDataFrame([(["liverpool", "everton"],)], "t array<string>")
    assert df.filter(has_both_teams("t", "Liverpool", "Everton")).count() == 0
    assert df.filter(has_both_teams("t", "Liverpool", "Everton", ignore_case=True)).count() == 1
    assert df.filter(has_both_teams("t", "everton", "liverpool")).count() == 1


def test_kickoff_and_snapshot_dates(spark):
    got = one_col(spark, ["2 May 2024 20:00", "02 May 2024 TBC", "31 Feb 2024 10:00", None], parse_kickoff)
    assert got == [dt.datetime(2024, 5, 2, 20, 0), None, None, None]
    got = one_col(spark, ["2024-04-26.json", "2024-04-26.retry.json", "snapshot.json", None], snapshot_date)
    assert got == [dt.date(2024, 4, 26), dt.date(2024, 4, 26), None, None]


def test_ticket_text(spark):
    assert one_col(spark, ["£1,204.50", "£ 85", "Sold out", None, ""], ticket_price) == [1204.5, 85.0, None, None, None]
    assert one_col(spark, ["*Row A-C (pair): 2+"], ticket_info) == ["row ac pair 2"]


def test_airlines_and_layovers(spark):
    got = one_col(spark, ["['Jet', 'Blue']", "['KLM', 'Delta']", "[]", None, "Separate tickets booked together"], primary_airline)
    assert got == ["JetBlue", "KLM", "", None, "Separate tickets booked together"]
    df = spark.createDataFrame([(g,) for g in got], "a string")
    assert [r[0] for r in df.filter(is_airline("a")).collect()] == ["JetBlue", "KLM"]
    got = one_col(spark, [None, "min", "AMS, CDG", "Change of airport", "Change of airports"], layover_array)
    assert got == [[], [], ["AMS, CDG"], [], []]


def test_country_names(spark):
    assert one_col(spark, ["DE", "TR", None, "de"], country_name) == ["Germany", "Unknown", "Unknown", "Unknown"]


def test_dollar_amounts(spark):
    got = one_col(spark, ["$140 $ 95 night", "$80.75", "N/A", "$1,250", "$1,250\ntotal", None], last_dollar_amount)
    assert got == [95.0, 80.0, None, 1250.0, 1250.0, None]


def test_currency_conversion_rounds_half_up(spark):
    df = spark.createDataFrame([(100, 0.93), (100, None), (3, 0.96), (None, 0.9), (10, 0.0)], "p int, r double")
    got = [r[0] for r in df.select(eur_to_usd("p", "r")).collect()]
    # 3 / 0.96 = 3.125 exactly, which rounds half up to 3.13.
    assert got == [107.53, None, 3.13, None, None]


def test_mean_rounding_from_cents(spark):
    df = spark.createDataFrame([(21101, 2), (1, 2), (None, 0)], "c long, n long")
    got = [r[0] for r in df.select(mean_price_rounded(F.col("c"), F.col("n"))).collect()]
    assert got == [105.51, 0.01, None]


def test_a_filter_on_airlines_reads_each_list_once(spark):
    rows = spark.createDataFrame([("['Jet', 'Blue']",), ("[]",), (None,), ("['Separate tickets booked together']",), ("['Castair', 'Velora']",)], "airlines string")
    kept = rows.withColumn("airline", primary_airline("airlines")).where(is_airline("airline"))
    assert [r.airline for r in kept.collect()] == ["JetBlue", "Castair"]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert next(line for line in plan.splitlines() if "Filter" in line).count("substring_index") == 1, plan
