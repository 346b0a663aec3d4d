"""Run dates and the partition keys derived from them.

For run date D, the served log of D-1 ('yyyyMMdd') pairs with the sample
partition of D ('yyyy-MM-dd'); reports are written to D; vocabularies and
models carry D as 'yyyyMMdd'. When a job is not given a run date it takes the
newest complete one in its input: the day after the newest serving day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_date(day: str) -> dt.date:
    """Accepts 'yyyy-MM-dd' or 'yyyyMMdd'."""
    day = day.strip()
    fmt = "%Y-%m-%d" if "-" in day else "%Y%m%d"
    return dt.datetime.strptime(day, fmt).date()


def is_day(text: str | None) -> bool:
    """Whether the text is a date written 'yyyyMMdd'."""
    try:
        return text is not None and to_date(text).strftime("%Y%m%d") == text
    except ValueError:
        return False


def dashed(day: str | dt.date) -> str:
    d = to_date(day) if isinstance(day, str) else day
    return d.strftime("%Y-%m-%d")


def compact(day: str | dt.date) -> str:
    d = to_date(day) if isinstance(day, str) else day
    return d.strftime("%Y%m%d")


def shift(day: str, days: int) -> dt.date:
    return to_date(day) + dt.timedelta(days=days)


def run_keys(run_date: str) -> dict[str, str]:
    """Partition keys of run date D: sample pt, serving pt, report pt and expiry pt."""
    return {
        "sample_pt": dashed(run_date),
        "serve_pt": compact(shift(run_date, -1)),
        "report_pt": dashed(run_date),
        "expire_pt": dashed(shift(run_date, -7)),
        "compact": compact(run_date),
    }


def latest_run_date_from_serve_log(serve: DataFrame) -> str:
    """The day after the newest serving partition, as 'yyyy-MM-dd'."""
    newest = serve.agg(F.max("pt").alias("pt")).collect()[0]["pt"]
    if newest is None:
        raise ValueError("serve_log is empty; pass a run date")
    return dashed(shift(newest, 1))


def latest_run_date_from_samples(samples: DataFrame) -> str:
    """The day after the newest serving day recorded in the samples, as 'yyyy-MM-dd'."""
    newest = samples.agg(F.max("sample_date").alias("d")).collect()[0]["d"]
    if newest is None:
        raise ValueError("sample table is empty; pass a run date")
    return dashed(shift(newest, 1))
