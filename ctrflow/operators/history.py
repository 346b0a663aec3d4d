"""Click rates that a row's own day could already know: clicks over rows of all earlier days.

Rows are first counted per day and value, which collapses frequent values
before the shuffle. Running sums over the days then run on those counts, so no
window ever holds more than one row per day of a value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _value(columns: Sequence[str]):
    """The values of one or more columns as an array; NULL when one of them is NULL or ''."""
    parts = [F.nullif(F.col(f"`{c}`"), F.lit("")) for c in columns]
    whole = parts[0].isNotNull()
    for p in parts[1:]:
        whole = whole & p.isNotNull()
    return F.when(whole, F.array(*parts))


def earlier_click_rates(labelled: DataFrame, rates: Mapping[str, Sequence[str]], day: str, label: str) -> DataFrame:
    """(rate, day, value, ctr): for each rate, value and day on which it occurs, its click rate over all earlier days.

    `rates` names the columns whose values a rate is taken over. Labels other
    than '0' and '1' don't count; without an earlier labelled row, ctr is NULL.
    """
    long = labelled.where(F.col(day).isNotNull()).select(day, label, F.inline(F.array(*[
        F.struct(F.lit(name).alias("rate"), _value(columns).alias("value")) for name, columns in rates.items()])))
    daily = long.where(F.col("value").isNotNull()).groupBy("rate", "value", day).agg(
        F.count_if(F.col(label) == "1").alias("clicks"), F.count_if(F.col(label).isin("0", "1")).alias("n"))
    earlier = Window.partitionBy("rate", "value").orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    return daily.select("rate", day, "value", F.try_divide(F.sum("clicks").over(earlier), F.sum("n").over(earlier)).alias("ctr"))


def with_rates(rows: DataFrame, history: DataFrame, rates: Mapping[str, Sequence[str]], day: str) -> DataFrame:
    """Adds a column per rate to every row, looked up by the row's day and values.

    `history` is what earlier_click_rates returns, stored by rate. Spark
    broadcasts the part of a rate when it turns out small, and splits frequent
    values over several tasks when it doesn't.
    """
    for name, columns in rates.items():
        part = history.where((F.col("rate") == name) & F.col("ctr").isNotNull()).select(
            F.col(day).alias("_day"), F.col("value").alias("_value"), F.col("ctr").alias(name))
        rows = rows.join(part, (F.col(day) == F.col("_day")) & (_value(columns) == F.col("_value")), "left").drop("_day", "_value")
    return rows
