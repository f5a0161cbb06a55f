"""Exact duplicates with the most frequent texts split off.

A Misra-Gries summary of every partition finds the digests that may be frequent.
Their exact counts and first documents, a table of at most ``HEAVY`` rows, are
broadcast, so copies of a frequent text are told apart where they lie.  Only the
other digests, none of which can hold many rows, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchtrip.llm.tables import map_rows, read, saved

#: Counters of a summary.  Every digest that makes up 2 / HEAVY of the rows or more is found.
HEAVY = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", " "), 256)


def frequent_digests(digests: DataFrame, counters: int = HEAVY) -> DataFrame:
    """At most ``counters`` digests, among them all that make up ``2 / counters`` of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, int] = {}
        for batch in batches:
            for pair in batch.column("digest").value_counts().to_pylist():
                held[pair["values"]] = held.get(pair["values"], 0) + pair["counts"]
            if len(held) > counters:
                least = int(np.partition(np.fromiter(held.values(), dtype=np.int64), -counters - 1)[-counters - 1])
                held = {digest: n - least for digest, n in held.items() if n > least}
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["digest", "n"])

    counted = map_rows(digests.select("digest"), summarise, "digest string, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    # A lone row needs no broadcast: what is left with a count of one is no frequent text.
    return counted.where("n > 1").orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: which row of the documents with an equal text stays.

    Returns ``doc_id``, ``keep_id`` (the smallest ``doc_id`` of the group),
    ``group_size``, ``kept`` and ``text_sha256``.  Of rows that share text and
    ``doc_id`` one stays.  A null ``doc_id`` stays only where its group has no other.
    """
    rows = saved(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_digest(F.col("text")).alias("digest")), "digests"
    )
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    heavy = rows.join(F.broadcast(frequent_digests(rows)), "digest")
    winners = saved(heavy.groupBy("digest").agg(F.min(first).alias("first"), F.count("*").alias("group_size")), "winners")
    winners = F.broadcast(winners)
    group = Window.partitionBy("digest")
    others = rows.join(winners, "digest", "left_anti")
    others = others.select("*", F.min(first).over(group).alias("first"), F.count("*").over(group).alias("group_size"))
    return (
        rows.join(winners, "digest")
        .unionByName(others)
        .select(
            "doc_id",
            F.col("first.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("first.row")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns, by the rule of ``exact_duplicates``.

    Copies of a frequent text are removed before anything is shuffled.
    """
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_digest(F.col("text")).alias("digest"))
    digests = saved(packed.select("id", "digest"), "digests")
    heavy = digests.join(F.broadcast(frequent_digests(digests)), "digest")
    winners = saved(heavy.groupBy("digest").agg(F.min("id").alias("keep_id")), "winners")
    left = packed.join(F.broadcast(winners), "digest", "left").where("keep_id is null or id = keep_id")
    order = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last())
    return left.withColumn("place", F.row_number().over(order)).where("place = 1").select("doc.*")


def documents_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts of the whole ``documents`` table."""
    return exact_duplicates(read(spark, data_dir, "documents"))
