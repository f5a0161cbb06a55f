"""Reading inputs and keeping intermediate tables where every executor sees them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtrip.session import fresh_path, ship_package


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    What follows no longer depends on the executors that computed it, and a
    value such as a row number stays the same however often it is read.  ``options``
    are those of the Parquet writer.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def chosen_by_hash(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the distinct ``doc_id``, the same ones whatever the partitions."""
    ids = ids.where("doc_id is not null").select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
