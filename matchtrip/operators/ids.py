"""Surrogate ids derived from row content.

An id is made of the leading bits of the row's hash and the row's place among the
rows that share them.  It depends on nothing but what the table holds, so it is the
same however the rows are partitioned, and rows are numbered in many small buckets.
A query that doesn't use the id doesn't pay for it, since Spark drops the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_BITS = 20


def content_ids(df: DataFrame, name: str, cols: list[str] | None = None) -> DataFrame:
    """Add a unique bigint id ``name`` that follows from ``cols``, all columns by default.

    Rows that are equal in ``cols`` are interchangeable: each gets an id of its own, but
    which copy gets which is open.
    """
    cols = list(cols or df.columns)
    content = F.xxhash64(*cols)
    bucket = F.shiftrightunsigned(content, 64 - BUCKET_BITS)
    order = Window.partitionBy(bucket).orderBy(content, *[F.col(c).asc_nulls_first() for c in cols])
    return df.withColumn(name, F.shiftleft(bucket, 63 - BUCKET_BITS) + F.row_number().over(order))
