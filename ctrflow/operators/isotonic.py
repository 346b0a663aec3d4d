"""Isotonic regression on tables too large for one task: monotone curves fitted to labels by score.

Adjacent scores whose means fall are pooled (Ayer et al., 1955) until no mean
falls. Pooling first within slices of the score axis and then over what is left
of the slices gives the same curve as pooling all scores in order, so the first
step runs on many tasks and the second sees pools only. N labels of 0 and 1
leave about N^(1/3) pools, and never more than the order of N^(2/3).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the score axis from 0 to 1 by which scores find their place on a curve.
CELLS = 4096


def _pooled(rows: DataFrame, group: str) -> DataFrame:
    """Pools neighbouring rows (group, low, high, total, n) of each partition, which must be sorted by group and low."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools: list[list] = []

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pools], f.type) for i, f in enumerate(schema)], schema=schema)

        for batch in batches:
            schema = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if pools and pools[-1][0] != row[0]:
                    yield table()
                    pools.clear()
                pools.append(list(row))
                while len(pools) > 1 and pools[-2][3] * pools[-1][4] >= pools[-1][3] * pools[-2][4]:
                    _, _, high, total, n = pools.pop()
                    pools[-1][2:] = [high, pools[-1][3] + total, pools[-1][4] + n]
        if pools:
            yield table()

    return rows.select(group, "low", "high", "total", "n").mapInArrow(run, rows.select(group, "low", "high", "total", "n").schema)


def monotone_curves(counts: DataFrame, group: str) -> DataFrame:
    """The non-decreasing curve of least squared error for each group of counts(group, score, total, n).

    `total` is the sum of the n whole-numbered labels at a score; a score may have
    several rows. Returns the curve's level parts in order: (group, low, high, mean).
    """
    scores = counts.groupBy(group, "score").agg(F.sum("total").cast("long").alias("total"), F.sum("n").cast("long").alias("n"))
    rows = scores.select(group, F.col("score").alias("low"), F.col("score").alias("high"), "total", "n")
    slices = _pooled(rows.repartitionByRange(group, "low").sortWithinPartitions(group, "low"), group)
    pools = _pooled(slices.repartition(group).sortWithinPartitions(group, "low"), group)
    return pools.select(group, "low", "high", (F.col("total") / F.col("n")).alias("mean"))


def _cell(score: Column) -> Column:
    return F.floor(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * CELLS).cast("int")


def on_curve(rows: DataFrame, curves: DataFrame, group: str, score: str, out: str) -> DataFrame:
    """Adds `out`, the value of the group's curve at `score`: linear between level parts, constant beyond the outermost.

    NULL where the score is NULL or the group has no curve. Each piece of a curve
    is listed under the cells it crosses, so rows find theirs by an equality join.
    """
    order = Window.partitionBy(group).orderBy("low")
    pieces = curves.select(
        F.col(group).alias("_group"), F.col("high").alias("_high"), F.col("mean").alias("_mean"),
        F.when(F.row_number().over(order) == 1, F.lit(float("-inf"))).otherwise(F.col("low")).alias("_from"),
        F.coalesce(F.lead("low").over(order), F.lit(float("inf"))).alias("_to"), F.lead("mean").over(order).alias("_next"))
    pieces = pieces.withColumn("_cell", F.explode(F.sequence(_cell(F.col("_from")), _cell(F.col("_to")))))
    x = F.col(score)
    found = rows.withColumn("_at", _cell(x)).join(
        pieces, (F.col(group) == F.col("_group")) & (F.col("_at") == F.col("_cell")) & (x >= F.col("_from")) & (x < F.col("_to")), "left")
    rise = (F.col("_next") - F.col("_mean")) * ((x - F.col("_high")) / (F.col("_to") - F.col("_high")))
    value = F.when((x <= F.col("_high")) | F.col("_next").isNull(), F.col("_mean")).otherwise(
        F.least(F.col("_mean") + rise, F.col("_next")))
    return found.select(*[F.col(f"`{c}`") for c in rows.columns], value.alias(out))


def later_groups(day: Column, days: Sequence[str]) -> Column:
    """One row for each of `days` after `day`: what a day's rows contribute to."""
    return F.explode(F.filter(F.array(*map(F.lit, days)), lambda d: d > day))
