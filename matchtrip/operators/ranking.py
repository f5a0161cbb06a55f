"""Ranking helpers: mean per group, cheapest first, top k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cheapest_first(df: DataFrame, value: str, tie: str) -> DataFrame:
    """Order by ``value`` ascending with nulls last, ties by ``tie``."""
    return df.orderBy(F.col(value).asc_nulls_last(), F.col(tie).asc_nulls_last())


def top_k_cheapest(df: DataFrame, group: str, mean: Column, alias: str, k: int = 10) -> DataFrame:
    """The ``k`` groups with the smallest mean, ascending, nulls last, ties by group.

    Sort plus limit plans as a ``TakeOrderedAndProject``: each task keeps its
    own k best rows and only those reach the final merge.
    """
    means = df.groupBy(group).agg(mean.alias(alias))
    return cheapest_first(means, alias, group).limit(k)
