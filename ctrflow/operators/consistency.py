"""Served-versus-training feature consistency.

Both sides are reduced to one row per (impression key, serving day) before the
join: the row whose columns, compared as text in table order, are smallest
(NULL first). `min` over a struct is algebraic, so a key repeated on many rows
collapses in the map-side partial aggregation. The six rates per column are
one wide aggregation over the pairs, grouped by day.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrflow.functions import columns as C
from ctrflow.sources.tables import KEY

RATE_COLUMNS = [
    "online_is_null", "offline_is_null", "online_offline_is_null",
    "online_is_null_offline_not_null", "online_not_null_offline_is_null", "online_not_equal_offline",
]


def first_row_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the row smallest by its columns as text in the given order, NULL first."""
    ordered = F.struct(*[F.col(f"`{c}`").cast("string").alias(f"c{i}") for i, c in enumerate(columns)])
    best = df.groupBy(*keys).agg(F.min(ordered).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.c{i}").alias(c) for i, c in enumerate(columns) if c not in keys])


def deciding_columns(columns: Sequence[str], keys: Sequence[str], wanted: Sequence[str]) -> list[str]:
    """The columns first_row_per_key needs for the right values of `wanted`.

    Keys are equal in all rows they group, and columns behind the last wanted one
    only choose between rows that agree on all wanted values.
    """
    last = max((i for i, c in enumerate(columns) if c in wanted and c not in keys), default=-1)
    return [c for c in columns[:last + 1] if c not in keys] or list(keys)


def paired_columns(online: DataFrame, offline: DataFrame, day: str, shared: Sequence[str]) -> DataFrame:
    """Joins one-row-per-key sides on (imp_id, day), keeping shared columns as on_/off_ pairs."""
    on = online.select(KEY, day, *[F.col(f"`{c}`").alias(f"on_{i}") for i, c in enumerate(shared)])
    off = offline.select(KEY, day, *[F.col(f"`{c}`").alias(f"off_{i}") for i, c in enumerate(shared)])
    return on.join(off, [KEY, day], "inner")


def _missing(c: Column) -> Column:
    """Only the empty string is missing; NULL is a value."""
    return F.coalesce(c == F.lit(""), F.lit(False))


def consistency_rates(pairs: DataFrame, by: Sequence[str], shared: Sequence[str]) -> DataFrame:
    """(by..., column_name, sample_cnt, six rates) over the pairs of each group.

    The pairs are unpivoted to (column, online value, offline value) and counted
    per group and column; partial aggregation keeps the shuffle at one row per
    group, column and task.
    """
    long = pairs.select(*by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"on_{i}").alias("a"), F.col(f"off_{i}").alias("b"))
        for i, c in enumerate(shared)])))
    a, b = F.col("a"), F.col("b")
    ma, mb = _missing(a), _missing(b)
    conds = [ma, mb, ma & mb, ma & ~mb, ~ma & mb, ~ma & ~mb & ~a.eqNullSafe(b)]
    counts = long.groupBy(*by, "column_name").agg(
        F.count(F.lit(1)).alias("sample_cnt"),
        *[F.count_if(cond).alias(f"_k{k}") for k, cond in enumerate(conds)])
    n = F.col("sample_cnt")
    return counts.select(
        *by, "column_name", n.cast("long").alias("sample_cnt"),
        *[C.rate_half_up(F.col(f"_k{k}"), n).alias(name) for k, name in enumerate(RATE_COLUMNS)])


def uniform_sample(df: DataFrame, n: int, seed: int, margin_sigmas: float = 10.0) -> DataFrame:
    """A uniform random sample of at most n rows, repeatable for a given seed.

    Each row gets a seeded hash of its content; the n rows with the smallest
    hashes are a uniform sample. A Bernoulli pre-filter with a margin of
    `margin_sigmas` standard deviations keeps the final top-n small, so no
    task ever sorts more than about n rows regardless of the input size.
    """
    h = C.row_fingerprint(df.columns, seed)
    hashed = df.withColumn("_h", h)
    total = df.count()
    if total > n:
        frac = min(1.0, (n + margin_sigmas * math.sqrt(n) + 100.0) / total)
        unit = (F.col("_h").bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
        hashed = hashed.where(unit < F.lit(frac))
    return hashed.orderBy("_h").limit(n).drop("_h")
