"""Headerless tab-separated sample exports.

Each physical line is one sample row in sample-table column order; NULL is an
empty field. Lines are split with Spark's `split(line, '\\t', -1)`, which keeps
empty fields, and validated without leaving the JVM. Invalid lines are kept
with a reason so they can be quarantined instead of silently dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_lines(lines: DataFrame, columns: Sequence[str], label_values: Sequence[str] = ("0", "1"),
                line_col: str = "line", sep: str = "\t") -> DataFrame:
    """Adds `fields` (array<string>), `reason` (NULL when valid) and one column per
    sample column for valid lines (empty fields read as NULL)."""
    text = F.regexp_replace(F.col(line_col), "\r$", "")
    parts = F.split(text, sep, -1)
    n = len(columns)
    reason = (
        F.when(F.col(line_col).isNull(), F.lit("null line"))
        .when(F.size(F.col("fields")) != n, F.concat(F.lit("expected "), F.lit(str(n)), F.lit(" fields, got "),
                                                     F.size(F.col("fields")).cast("string")))
        .when(~F.col("fields")[0].isin(*label_values), F.lit("bad label"))
    )
    out = lines.withColumn("fields", parts).withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return out.select(
        "*",
        *[F.when(valid, F.nullif(F.col("fields")[i], F.lit(""))).alias(c) for i, c in enumerate(columns)],
    )


def path_split(path_col: str = "path"):
    """'train' / 'test' from a path '.../{train,test}/stat_date=yyyy-MM-dd/file'."""
    return F.regexp_extract(F.col(path_col), r"/(train|test)/stat_date=", 1)


def path_day(path_col: str = "path"):
    """The stat_date of a path as text 'yyyy-MM-dd'."""
    return F.regexp_extract(F.col(path_col), r"stat_date=(\d{4}-\d{2}-\d{2})", 1)
