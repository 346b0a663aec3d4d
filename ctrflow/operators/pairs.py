"""Pairing served impressions with their training labels.

Samples are written one day after serving: serve_log partition d (yyyyMMdd)
pairs with sample partition d + 1 day (yyyy-MM-dd). Both sides carry the
serving day as `sample_date`, so one equi-join on (imp_id, sample_date) pairs
any number of days; a key with m served and k labelled rows gives m*k pairs.
Broken keys are removed before the shuffle. Skewed keys are split by AQE's
skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrflow.functions import columns as C
from ctrflow.sources.tables import KEY, LABEL, SERVE_SCORE


def served_side(serve: DataFrame, columns: Sequence[str] = (), days: Sequence[str] | None = None) -> DataFrame:
    """Served rows with usable keys: (imp_id, sample_date, columns...)."""
    s = serve
    if days is not None:
        s = s.where(F.col("pt").isin(list(days)))
    return s.where(C.usable_key(KEY)).select(KEY, F.col("pt").alias("sample_date"), *columns)


def labelled_side(samples: DataFrame, columns: Sequence[str] = (LABEL,),
                  days: Sequence[str] | None = None) -> DataFrame:
    """Sample rows with usable keys, tagged with their serving day."""
    s = samples
    if days is not None:
        sample_pts = [f"{d[:4]}-{d[4:6]}-{d[6:8]}" for d in _next_days(days)]
        s = s.where(F.col("pt").isin(sample_pts))
    return s.where(C.usable_key(KEY)).select(
        KEY, C.serving_day_of_sample_pt(F.col("pt")).alias("sample_date"), *columns)


def _next_days(days: Sequence[str]) -> list[str]:
    import datetime as dt

    return [(dt.datetime.strptime(d, "%Y%m%d") + dt.timedelta(days=1)).strftime("%Y%m%d") for d in days]


def serve_label_pairs(serve: DataFrame, test: DataFrame, serve_columns: Sequence[str] = (SERVE_SCORE,),
                      sample_columns: Sequence[str] = (LABEL,), days: Sequence[str] | None = None) -> DataFrame:
    """Inner join of served rows and labelled rows of the same impression and serving day."""
    return served_side(serve, serve_columns, days).join(
        labelled_side(test, sample_columns, days), [KEY, "sample_date"], "inner")


def scored(pairs: DataFrame) -> DataFrame:
    """Adds p (score as double) and y (label as number) and keeps pairs where both parse."""
    return (
        pairs.withColumn("p", C.parse_score(F.col(SERVE_SCORE)))
        .withColumn("y", C.parse_number(F.col(LABEL)))
        .where(F.col("p").isNotNull() & F.col("y").isNotNull())
    )
