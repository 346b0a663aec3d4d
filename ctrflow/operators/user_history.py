"""What a user had seen and clicked before each impression.

Ranks and looks back in a user's own order of time. One device id may hold a
large share of all impressions, so no task gets a whole user: impressions are
cut into ranges of (user, time), and a user who crosses a border carries the
counts and the newest impression of the earlier ranges into the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIME = ["log_time", "imp_id"]

# The groups of a user's impressions that features rank within or look back in.
GROUPS = {
    "all": ["uid"],
    "activity": ["uid", "activityid"],
    "day": ["uid", "day"],
    "day_activity": ["uid", "day", "activityid"],
    "day_ticket": ["uid", "day", "pre_id"],
}


def _impression():
    return F.struct(*TIME, "activityid", "pre_id", "clicked")


def _within(rows: DataFrame, *borders: str) -> DataFrame:
    """Adds rank_<group> and previous_<group>, counted within the columns `borders`."""
    measures = []
    for name, key in GROUPS.items():
        order = Window.partitionBy(*borders, *key).orderBy(*TIME)
        measures += [F.row_number().over(order).alias(f"rank_{name}"),
                     F.lag(_impression()).over(order).alias(f"previous_{name}")]
    return rows.select("*", *measures)


def _carried(rows: DataFrame, name: str) -> DataFrame:
    """Per range and group: how many impressions earlier ranges hold, and the newest of them."""
    key = GROUPS[name]
    ranges = rows.groupBy("range", *key).agg(F.count("*").alias("n"), F.max(_impression()).alias("newest"))
    order = Window.partitionBy(*key).orderBy("range")
    return ranges.select(F.col("range").alias("_range"), *[F.col(c).alias(f"_{c}") for c in key],
                         F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                         F.lag("newest").over(order).alias("_newest")).where(F.col("_before").isNotNull())


def _across_ranges(rows: DataFrame) -> DataFrame:
    """The same columns as _within(rows), for users whose impressions lie in several ranges."""
    out = _within(rows, "range")
    for name, key in GROUPS.items():
        same = F.col("range") == F.col("_range")
        for c in key:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        out = out.join(_carried(rows, name), same, "left").withColumns({
            f"rank_{name}": F.col(f"rank_{name}") + F.coalesce("_before", F.lit(0)),
            f"previous_{name}": F.coalesce(f"previous_{name}", "_newest"),
        }).drop("_range", "_before", "_newest", *[f"_{c}" for c in key])
    return out


def with_history(impressions: DataFrame, path: str, ranges: int | None = None) -> DataFrame:
    """Adds rank_<group> and previous_<group> for every group in GROUPS.

    `impressions` has uid (not NULL), imp_id (unique), log_time, activityid,
    pre_id and clicked. The rank counts the impressions of the group up to this
    one; `previous` is the one before it, NULL for the first. NULL equals NULL.
    The ranges are stored under the new folder `path`, since a recomputation could
    draw other borders. An empty input gives an empty result.
    """
    read = impressions.sparkSession.read
    rows = impressions.withColumn("day", F.to_date("log_time"))
    by_time = ["uid", *TIME]
    ranged = rows.repartitionByRange(ranges, *by_time) if ranges else rows.repartitionByRange(*by_time)
    ranged.withColumn("range", F.spark_partition_id()).write.parquet(f"{path}/ranges")
    stored = read.parquet(f"{path}/ranges")
    # A user can only go on into the next range as its first user, so there are fewer of them than ranges.
    first = stored.groupBy("range").agg(F.min("uid").alias("first"), F.max("uid").alias("last"))
    first.select(F.col("first").alias("uid"), F.lag("last").over(Window.orderBy("range")).alias("before")).where(
        F.col("uid") == F.col("before")).select("uid").distinct().write.parquet(f"{path}/crossing")
    crossing = read.parquet(f"{path}/crossing")
    return _within(stored.join(F.broadcast(crossing), "uid", "left_anti")).unionByName(
        _across_ranges(stored.join(F.broadcast(crossing), "uid", "left_semi")))
