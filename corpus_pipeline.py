"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the table that the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchtrip.llm.exact_duplicates import drop_exact_duplicates
from matchtrip.llm.mixing import sample_mixture
from matchtrip.llm.near_duplicates import keep_one_of_each
from matchtrip.llm.packing import default_tokenizer, pack_documents
from matchtrip.llm.tables import read, saved
from matchtrip.llm.toxicity import drop_toxic, learned_model

#: Documents that share this much of their shingles repeat each other in training.
NEAR_PERCENT = 80


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, learned_model(spark, docs, data_dir))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each(docs, percent=NEAR_PERCENT)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sample_mixture(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_exact_copies),
    ("near duplicates", without_near_copies),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
