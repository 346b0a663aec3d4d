"""Upkeep of the dated sample and report tables, planned from storage listings.

Every job returns its plan as a DataFrame. Applying a plan deletes folders,
which this library only does inside table folders it created itself in the
same process (plans.storage); for any other location the plan is the output
and the deletion is left to the storage's own tooling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.plans import dates as D
from ctrflow.plans import storage as S
from ctrflow.sources import listing as L
from ctrflow.sources.tables import read_table

SAMPLE_ROOT = "/warehouse/model_sample"
REPORT_ROOT = "/warehouse/ctr_reports.db"


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fs_listing").select("root", "line")


def newest_listed_day(folders: DataFrame) -> str:
    """The newest partition date in a listing, the default run date of upkeep jobs."""
    newest = folders.agg(F.max("day").alias("d")).collect()[0]["d"]
    if newest is None:
        raise ValueError("the listing has no partitions; pass a run date")
    return newest.strftime("%Y-%m-%d")


def partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Dated partitions and their data files, from raw listings."""
    files = L.data_files(_listing(spark, root)).where(L.is_data_file())
    return files.select("dataset", "part_key", "day", "path", "bytes", "modified").distinct()


def _split_folders(listing: DataFrame, sample_root: str) -> DataFrame:
    folders = L.partition_folders(listing)
    split = F.regexp_extract(F.col("dataset"), "^" + sample_root.rstrip("/") + r"/(train|test)$", 1)
    return folders.withColumn("split", split).where(F.col("split") != "")


def retain_samples(spark: SparkSession, root: str, run_date: str | None = None, days: int = 2,
                   apply: bool = False, sample_root: str = SAMPLE_ROOT) -> DataFrame:
    """Plans deletion of sample partitions strictly before D-2, guarded: nothing is
    deleted unless train and test both exist for D, or both for D-1.

    A dry run (the default) returns the plan; `apply=True` also deletes the
    planned folders.
    """
    folders = _split_folders(_listing(spark, root), sample_root)
    run_date = run_date or newest_listed_day(folders)
    d0, d1 = D.to_date(run_date), D.shift(run_date, -1)
    complete = folders.where(F.col("day").isin(d0, d1)).groupBy("day").agg(
        F.count_distinct("split").alias("splits")).where(F.col("splits") == 2)
    guard = complete.limit(1).count() > 0
    cutoff = D.shift(run_date, -days)
    plan = folders.where(F.lit(guard) & (F.col("day") < F.lit(cutoff))).select(
        "split", F.date_format("day", "yyyy-MM-dd").alias("stat_date"), "path").distinct()
    if apply:
        for row in plan.collect():
            S.delete_created(spark, row["path"])
    return plan


def _report_partitions(listing: DataFrame, report_root: str) -> DataFrame:
    folders = L.partition_folders(listing).where(F.col("part_key") == "pt")
    report = F.regexp_extract(F.col("dataset"), "^" + report_root.rstrip("/") + r"/([^/]+)$", 1)
    return folders.withColumn("report", report).where(F.col("report") != "")


def expire_report_partitions(spark: SparkSession, root: str, run_date: str | None = None,
                             catch_up: bool = False, days: int = 7, apply: bool = False,
                             report_root: str = REPORT_ROOT) -> DataFrame:
    """Plans dropping report partition D-7 (every one up to D-7 when catching up)."""
    listing = _listing(spark, root)
    parts = _report_partitions(listing, report_root)
    run_date = run_date or newest_listed_day(L.partition_folders(listing))
    cutoff = D.shift(run_date, -days)
    cond = (F.col("day") <= F.lit(cutoff)) if catch_up else (F.col("day") == F.lit(cutoff))
    plan = parts.where(cond).select("report", F.date_format("day", "yyyy-MM-dd").alias("pt"), "path").distinct()
    if apply:
        for row in plan.collect():
            S.delete_created(spark, row["path"])
    return plan.select("report", "pt")


def missing_report_days(spark: SparkSession, root: str, run_date: str | None = None,
                        report_root: str = REPORT_ROOT) -> DataFrame:
    """Days from each report's earliest partition through D with no partition written."""
    listing = _listing(spark, root)
    parts = _report_partitions(listing, report_root)
    run_date = run_date or newest_listed_day(L.partition_folders(listing))
    spans = parts.groupBy("report").agg(F.min("day").alias("first"))
    spans = spans.where(F.col("first") <= F.lit(D.to_date(run_date)))
    calendar = spans.select("report", F.explode(F.sequence(F.col("first"), F.lit(D.to_date(run_date)))).alias("day"))
    missing = calendar.join(parts.select("report", "day"), ["report", "day"], "left_anti")
    return missing.select("report", F.date_format("day", "yyyy-MM-dd").alias("pt"))


def sample_partition_audit(spark: SparkSession, root: str, sample_root: str = SAMPLE_ROOT) -> DataFrame:
    """Per split and day: files, bytes, completion marker, and whether the other split has the day."""
    listing = _listing(spark, root)
    folders = _split_folders(listing, sample_root).select("split", "day", "path").distinct()
    files = L.data_files(listing).select(F.regexp_extract(F.col("path"), r"^(.*)/[^/]+$", 1).alias("folder"),
                                         "name", "bytes")
    per_folder = files.groupBy("folder").agg(
        F.count_if(L.is_data_file()).alias("files"),
        F.sum(F.when(L.is_data_file(), F.col("bytes"))).alias("bytes"),
        F.max(F.col("name") == "_SUCCESS").alias("has_success"),
    )
    days_per_split = folders.groupBy("day").agg(F.count_distinct("split").alias("_splits"))
    out = (folders.join(per_folder, folders["path"] == per_folder["folder"], "left")
           .join(days_per_split, "day", "left"))
    return out.select(
        "split", F.date_format("day", "yyyy-MM-dd").alias("stat_date"),
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.coalesce(F.col("has_success"), F.lit(False)).alias("has_success"),
        (F.col("_splits") == 2).alias("paired"),
    )
