"""Storage listings: raw directory-listing output parsed into entries.

An entry line has eight space-separated fields: permissions ('d' folder, '-'
file), replication, owner, group, size, date, time, path. Other lines (such as
'Found N items' headers) are not entries. A partition folder is named
key=value with key stat_date or pt and a yyyy-MM-dd date value; hidden names
(starting '.' or '_') and the default partition are not partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_KEYS = ("stat_date", "pt")
_DATE = r"^\d{4}-\d{2}-\d{2}$"


def entries(listing: DataFrame) -> DataFrame:
    """(is_dir, bytes, modified, path, name, parent, parent_name) of every entry line, once each."""
    parts = F.split(F.trim(F.col("line")), " +", -1)
    perms = parts[0]
    ok = (F.size(parts) == 8) & (perms.startswith("d") | perms.startswith("-"))
    rows = listing.select(parts.alias("_p")).where(ok)
    path = F.col("_p")[7]
    parent = F.regexp_extract(path, r"^(.*)/[^/]+$", 1)
    return rows.select(
        F.col("_p")[0].startswith("d").alias("is_dir"),
        F.col("_p")[4].try_cast("long").alias("bytes"),
        F.try_to_timestamp(F.concat_ws(" ", F.col("_p")[5], F.col("_p")[6]), F.lit("yyyy-MM-dd HH:mm")).alias("modified"),
        path.alias("path"),
        F.regexp_extract(path, r"([^/]+)$", 1).alias("name"),
        parent.alias("parent"),
        F.regexp_extract(parent, r"([^/]+)$", 1).alias("parent_name"),
    ).distinct()


def partition_of(name_col: str):
    """(key, day) of a partition folder name, NULLs when the name is no partition."""
    name = F.col(name_col)
    key = F.regexp_extract(name, r"^([^=]+)=", 1)
    value = F.regexp_extract(name, r"^[^=]+=(.*)$", 1)
    is_partition = (key.isin(*PARTITION_KEYS) & value.rlike(_DATE)
                    & ~name.startswith(".") & ~name.startswith("_"))
    day = F.to_date(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")))
    return F.when(is_partition & day.isNotNull(), key), F.when(is_partition, day)


def partition_folders(listing: DataFrame) -> DataFrame:
    """(dataset, part_key, day, path) of every listed partition folder."""
    e = entries(listing).where(F.col("is_dir"))
    key, day = partition_of("name")
    return e.select(F.col("parent").alias("dataset"), key.alias("part_key"), day.alias("day"), "path").where(
        F.col("part_key").isNotNull())


def data_files(listing: DataFrame) -> DataFrame:
    """(dataset, part_key, day, path, name, bytes, modified) of files inside partition folders,
    markers and hidden files included (filter on `name`)."""
    e = entries(listing).where(~F.col("is_dir"))
    key, day = partition_of("parent_name")
    return e.select(
        F.regexp_extract(F.col("parent"), r"^(.*)/[^/]+$", 1).alias("dataset"),
        key.alias("part_key"), day.alias("day"), "path", "name", "bytes", "modified",
    ).where(F.col("part_key").isNotNull())


def is_data_file(name_col: str = "name"):
    name = F.col(name_col)
    return (name != "_SUCCESS") & ~name.startswith(".") & ~name.startswith("_")
