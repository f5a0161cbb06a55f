"""Jobs that write tables: folder inputs, several inputs in turn, padded texts, ids at size."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchtrip import jobs
from matchtrip.operators.ids import content_ids
from matchtrip.plans import reports
from matchtrip.streaming import jobs as streaming


@pytest.fixture(scope="module")
def folder_tables(spark, sf_small, tmp_path_factory):
    """The small tables, each as a folder of three part files."""
    to = str(tmp_path_factory.mktemp("folders"))
    for name in ("fares", "airports", "fx_quotes", "rental_pages", "rental_listings", "match_snapshots"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{to}/{name}.parquet")
    return to


@pytest.mark.parametrize("job", [streaming.stream_fare_ingest, streaming.fare_history_upsert, streaming.rental_pages_to_listings])
def test_streams_read_folder_tables(spark, sf_small, folder_tables, job):
    assert job(spark, folder_tables).count() == job(spark, sf_small).count() > 0


def test_each_input_has_its_own_snapshots(spark, sf_small, sf_medium):
    small = jobs.match_pages_to_snapshots(spark, sf_small).count()
    medium = jobs.match_pages_to_snapshots(spark, sf_medium).count()
    assert medium > small == jobs.match_pages_to_snapshots(spark, sf_small).count()


def test_rental_texts_keep_outer_spaces(spark, tmp_path):
    row = (1, " Loft ", "two beds", "$140 night", "Rome", "Italy", "2024-04-01", "2024-04-02", "2024-04-05")
    columns = "id int, listing string, desc string, price string, city string, country string, info_date string, checkin_date string, checkout_date string"
    spark.createDataFrame([row], columns).write.parquet(os.path.join(tmp_path, "rental_listings.parquet"))
    assert jobs.prepare_rentals(spark, str(tmp_path)).first().listing == " Loft "


def test_ids_are_unique_in_a_large_table_and_follow_content(spark):
    rows = spark.range(1_000_000).select((F.col("id") % 700_000).alias("x"))
    ids = content_ids(rows, "key")
    assert ids.select("key").distinct().count() == 1_000_000
    again = content_ids(rows.repartition(5), "key")
    assert ids.agg(F.expr("bit_xor(xxhash64(x, key))")).first() == again.agg(F.expr("bit_xor(xxhash64(x, key))")).first()


def test_tables_of_two_inputs_can_both_be_read(spark, sf_small, sf_medium):
    first = jobs.prepare_matches(spark, sf_small)
    rows = first.count()
    assert jobs.prepare_matches(spark, sf_medium).count() != rows == first.count()


def test_rental_ids_stay_apart_after_many_batches(spark):
    from matchtrip.streaming.jobs import with_batch_ids

    top = (1 << 63) - (1 << 43)  # the last bucket
    ids = spark.createDataFrame([(1,), (top + 1,)], "unique_id long")
    found = {r.unique_id for batch in (0, 1, 2048, 500_000) for r in with_batch_ids(ids, batch).collect()}
    assert len(found) == 8 and all(0 < i < 1 << 63 for i in found)
    assert {i >> 43 for i in found} == {0, top >> 43}


def test_fare_means_by_city_equal_those_over_all_matches(spark, sf_small):
    one_way = jobs.one_way_fares(spark, sf_small)
    want = {(r.city, r.origin): r.origin_avg_price for r in reports.mean_fare_by_origin(one_way).collect()}
    assert want == {(r.city, r.origin): r.origin_avg_price for r in jobs.mean_fare_by_origin(spark, sf_small).collect()}
