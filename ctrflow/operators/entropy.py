"""Entropy, conditional entropy, information gain and gain ratio of features.

One contingency table (group, feature, value, label) -> count is built from a
single unpivot of the rows; partial aggregation collapses hot values on the
map side. All entropies come from sums over that table:

    H(X)   = log2 N - sum_x n_x log2 n_x / N
    H(Y|X) = (sum_x n_x log2 n_x - sum_xy n_xy log2 n_xy) / N
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrflow.functions import columns as C


def unpivot(df: DataFrame, by: Sequence[str], columns: Sequence[str], value=None,
            extra: dict[str, Column] | None = None) -> DataFrame:
    """(by..., extra..., column_name, value) with one row per input row and column."""
    value = value or (lambda c: F.col(f"`{c}`").cast("string"))
    extra = extra or {}
    return df.select(
        *by, *[e.alias(n) for n, e in extra.items()],
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in columns])),
    )


def contingency(df: DataFrame, by: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """(by..., column_name, value, label, cnt); NULL values and labels read as 'null'."""
    long = unpivot(df, by, features, value=lambda c: C.null_as_text(F.col(f"`{c}`")),
                   extra={"label": C.null_as_text(F.col(label))})
    return long.groupBy(*by, "column_name", "value", "label").agg(F.count(F.lit(1)).alias("cnt"))


def _xlog2x(c: Column) -> Column:
    return c * F.log2(c)


def label_entropy(df: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """(by..., label_entropy) with NULL labels read as 'null'."""
    counts = df.groupBy(*by, C.null_as_text(F.col(label)).alias("_y")).agg(F.count(F.lit(1)).alias("n"))
    agg = counts.groupBy(*by).agg(F.sum("n").alias("_N"), F.sum(_xlog2x(F.col("n").cast("double"))).alias("_s"))
    return agg.select(*by, (F.log2(F.col("_N")) - F.col("_s") / F.col("_N")).alias("label_entropy"))


def entropy_breakdown(cont: DataFrame, labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., column_name, distinct_values, entropy, conditional_entropy,
    information_gain, gain_ratio, label_entropy) from a contingency table."""
    by = list(by)
    per_value = cont.groupBy(*by, "column_name", "value").agg(
        F.sum("cnt").alias("n_x"), F.sum(_xlog2x(F.col("cnt").cast("double"))).alias("s_xy"))
    per_col = per_value.groupBy(*by, "column_name").agg(
        F.sum("n_x").alias("N"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(_xlog2x(F.col("n_x").cast("double"))).alias("s_x"),
        F.sum("s_xy").alias("s_xy"),
    )
    n = F.col("N").cast("double")
    hx = F.when(F.col("distinct_values") > 1, F.log2(n) - F.col("s_x") / n).otherwise(F.lit(0.0))
    hyx = (F.col("s_x") - F.col("s_xy")) / n
    if not by:
        raise ValueError("entropy_breakdown needs at least one grouping column")
    joined = per_col.join(labels, by, "left")
    hy = F.col("label_entropy")
    gain = F.greatest(F.lit(0.0), F.least(hy - hyx, hy, hx))
    ratio = F.when(F.col("distinct_values") > 1, gain / hx)
    return joined.select(
        *by, "column_name", F.col("distinct_values").cast("long"),
        F.greatest(hx, F.lit(0.0)).alias("entropy"), F.greatest(hyx, F.lit(0.0)).alias("conditional_entropy"),
        gain.alias("information_gain"), ratio.alias("gain_ratio"), hy.alias("label_entropy"),
    )


def rank_by_gain_ratio(breakdown: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds rank: 1 for the smallest gain ratio, NULL ratios last, ties by column name."""
    w = Window.partitionBy(*by).orderBy(F.col("gain_ratio").asc_nulls_last(), F.col("column_name"))
    return breakdown.withColumn("rank", F.row_number().over(w).cast("int"))


def value_entropy(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(by..., column_name, distinct_values, entropy) with NULL its own value."""
    long = unpivot(df, by, columns)
    per_value = long.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    agg = per_value.groupBy(*by, "column_name").agg(
        F.sum("n").alias("N"), F.count(F.lit(1)).alias("distinct_values"),
        F.sum(_xlog2x(F.col("n").cast("double"))).alias("s"))
    n = F.col("N").cast("double")
    return agg.select(*by, "column_name", F.col("distinct_values").cast("long"),
                      F.when(F.col("distinct_values") > 1, F.greatest(F.log2(n) - F.col("s") / n, F.lit(0.0)))
                      .otherwise(F.lit(0.0)).alias("entropy"))
