"""Column statistics: medians for imputation and numeric summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _stacked(df: DataFrame, cols: list[str]) -> DataFrame:
    """One ``(column, value)`` row per input cell; null and NaN cells dropped."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
    )
    v = F.col("value")
    return df.select(pairs.alias("p")).select("p.*").filter(v.isNotNull() & ~F.isnan(v))


def lower_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact lower median of each column: the smallest value with at least
    half of the column's non-null, non-NaN values at or below it.

    Values are first reduced to a histogram of distinct values with counts
    (a partial aggregation, so repeated values never travel individually);
    the running count then walks each column's distinct values in order.
    Only the distinct values of one column meet in one task.
    """
    hist = _stacked(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w_run = Window.partitionBy("column").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("column")
    ranked = hist.select(
        "column",
        "value",
        F.sum("n").over(w_run).alias("run"),
        F.sum("n").over(w_all).alias("total"),
    )
    rows = (
        ranked.filter(F.col("run") * 2 >= F.col("total"))
        .groupBy("column")
        .agg(F.min("value").alias("median"))
        .collect()
    )
    found = {r["column"]: r["median"] for r in rows}
    return {c: found.get(c) for c in cols}


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Approximate median of each column (rank error at most ``1/accuracy`` of
    the count), from one pass of mergeable quantile sketches."""
    aggs = [
        F.percentile_approx(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")), 0.5, accuracy).alias(c)
        for c in cols
    ]
    row = df.agg(*aggs).collect()[0]
    return {c: row[c] for c in cols}


def fill_missing(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace null and NaN cells by the given per-column value (cast to the column's type)."""
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in values and values[c] is not None:
            col = F.col(c)
            missing = col.isNull() | (F.isnan(col) if types[c] in ("double", "float") else F.lit(False))
            out.append(F.when(missing, F.lit(values[c]).cast(types[c])).otherwise(col).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def numeric_summary(df: DataFrame, cols: list[str], accuracy: int = 1000) -> DataFrame:
    """Count, mean, sample standard deviation, min, approximate quartiles and
    max of each column, one row per column, as typed numbers.

    Cells that are null or NaN are not counted.  Quartiles come from
    mergeable sketches with rank error at most ``1/accuracy`` of the count.
    """
    v = F.col("value")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (
        _stacked(df, cols)
        .groupBy("column")
        .agg(
            F.count(v).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"),
            F.min(v).alias("min"),
            q.alias("_q"),
            F.max(v).alias("max"),
        )
        .select(
            "column", "count", "mean", "stddev", "min",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
            "max",
        )
    )


def in_range(c: str | Column, lo: float, hi: float) -> Column:
    """Inclusive range test; null is outside."""
    col = F.col(c) if isinstance(c, str) else c
    return col.between(lo, hi)
