"""Column profiles computed in one pass over a table.

Per-column measures are computed as one wide aggregation (one aggregate per
column and measure) grouped by the caller's keys, and the small result is then
turned into one row per group and column. The scan count never depends on the
number of columns, and no row is exploded before aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrflow.functions import columns as C


def wide_to_long(df: DataFrame, by: Sequence[str], columns: Sequence[str],
                 measures: dict[str, Callable[[Column], Column]],
                 shared: dict[str, Column] | None = None) -> DataFrame:
    """Aggregates `measures` for every column, grouped by `by`, one output row per
    group and column: (by..., column_name, shared..., measure...)."""
    shared = shared or {}
    aggs = [expr.alias(f"_s{j}") for j, expr in enumerate(shared.values())]
    for i, c in enumerate(columns):
        for j, fn in enumerate(measures.values()):
            aggs.append(fn(F.col(f"`{c}`")).alias(f"_m{i}_{j}"))
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"_m{i}_{j}").alias(name) for j, name in enumerate(measures)])
        for i, c in enumerate(columns)
    ])
    return wide.select(
        *by, *[F.col(f"_s{j}").alias(name) for j, name in enumerate(shared)],
        F.inline(rows),
    ).select(*by, "column_name", *shared, *measures)


def missing_counts(df: DataFrame, by: Sequence[str], columns: Sequence[str],
                   with_nulls: bool = False) -> DataFrame:
    """(by..., column_name, total, present[, null_rows]): present = not NULL and not ''."""
    measures: dict[str, Callable[[Column], Column]] = {"present": lambda c: F.count_if(C.is_present(c))}
    if with_nulls:
        measures["null_rows"] = lambda c: F.count_if(c.isNull())
    return wide_to_long(df, by, columns, measures, {"total": F.count(F.lit(1))})


def missing_rate(total: Column, present: Column) -> Column:
    """100 * (1 - present / total); NULL when there are no rows."""
    return F.when(total > 0, F.lit(100.0) * (F.lit(1.0) - present / total))
