"""Calibration buckets and cumulative precision / recall / F1 of served scores.

Input is a score-count table (see metrics.score_counts). Bucket statistics,
the cumulative curves, exact AUC and log loss all come from it, so the
labelled pairs are shuffled once however many outputs the report has. The
per-group bucket grid is generated with explode(sequence(0, 19)) on the
distinct groups, so every group gets 20 rows without a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrflow.functions import columns as C
from ctrflow.operators import metrics as M

REPORT_COLUMNS = [
    ("pre_ctr_section", "string"), ("bucket", "int"), ("neg_cnt", "bigint"), ("pos_cnt", "bigint"),
    ("pre_ctr_avg", "double"), ("stat_ctr", "double"), ("precision", "double"), ("recall", "double"),
    ("f1", "double"), ("auc", "double"), ("log_loss", "double"),
]


def bucket_stats(counts: DataFrame, by: Sequence[str], score: str = "p") -> DataFrame:
    """(by..., bucket, neg_cnt, pos_cnt, pre_ctr_avg, stat_ctr) for buckets holding pairs, 0..19."""
    b = C.score_bucket(F.col(score))
    rows = F.col("pos") + F.col("neg")
    stats = (
        counts.withColumn("bucket", b)
        .where(F.col("bucket").between(0, C.NUM_BUCKETS - 1))
        .groupBy(*by, "bucket")
        .agg(
            F.sum("neg").alias("neg_cnt"),
            F.sum("pos").alias("pos_cnt"),
            F.sum(F.col(score) * rows).alias("_score_sum"),
        )
    )
    total = F.col("neg_cnt") + F.col("pos_cnt")
    return stats.select(
        *by, "bucket", "neg_cnt", "pos_cnt",
        F.try_divide(F.col("_score_sum"), total).alias("pre_ctr_avg"),
        F.try_divide(F.col("pos_cnt"), total).alias("stat_ctr"),
    )


def bucket_rows(counts: DataFrame, by: Sequence[str], score: str = "p", groups: DataFrame | None = None
                ) -> DataFrame:
    """All 20 bucket rows per group with cumulative precision, recall and F1.

    Groups are those of `counts`, or exactly `groups` when given (so a day
    without pairs still gets its rows).
    """
    by = list(by)
    base = groups.select(*by) if groups is not None else counts.select(*by).distinct()
    grid = base.withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), F.lit(C.NUM_BUCKETS - 1))))
    g = M.join_groups(grid, bucket_stats(counts, by, score), [*by, "bucket"], "left").fillna(
        0, ["neg_cnt", "pos_cnt"])
    upto = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    cum_pos = F.sum("pos_cnt").over(upto)
    cum_rows = F.sum(F.col("pos_cnt") + F.col("neg_cnt")).over(upto)
    positives = F.sum("pos_cnt").over(whole)
    return g.select(
        *by,
        C.bucket_section(F.col("bucket")).alias("pre_ctr_section"),
        F.col("bucket").cast("int").alias("bucket"),
        F.col("neg_cnt").cast("long").alias("neg_cnt"),
        F.col("pos_cnt").cast("long").alias("pos_cnt"),
        "pre_ctr_avg", "stat_ctr",
        F.try_divide(cum_pos, cum_rows).alias("precision"),
        F.try_divide(cum_pos, positives).alias("recall"),
        F.try_divide(F.lit(2) * cum_pos, cum_rows + positives).alias("f1"),
        F.lit(None).cast("double").alias("auc"),
        F.lit(None).cast("double").alias("log_loss"),
    )


def summary_rows(counts: DataFrame, by: Sequence[str], score: str = "p", groups: DataFrame | None = None
                 ) -> DataFrame:
    """The 'total' row per group: counts over buckets 0..19, AUC and log loss over all pairs."""
    by = list(by)
    in_buckets = C.score_bucket(F.col(score)).between(0, C.NUM_BUCKETS - 1)
    totals = counts.groupBy(*by).agg(
        F.sum(F.when(in_buckets, F.col("neg")).otherwise(0)).alias("neg_cnt"),
        F.sum(F.when(in_buckets, F.col("pos")).otherwise(0)).alias("pos_cnt"),
    )
    auc = M.exact_auc(counts, by, score)
    loss = M.log_loss(counts, by, score).select(*by, "log_loss")
    if not by:
        raise ValueError("summary rows need at least one grouping column")
    joined = M.join_groups(M.join_groups(totals, auc, by, "left"), loss, by, "left")
    if groups is not None:
        joined = M.join_groups(groups.select(*by), joined, by, "left").fillna(0, ["neg_cnt", "pos_cnt"])
    null_d = F.lit(None).cast("double")
    return joined.select(
        *by,
        F.lit("total").alias("pre_ctr_section"),
        F.lit(None).cast("int").alias("bucket"),
        F.col("neg_cnt").cast("long").alias("neg_cnt"),
        F.col("pos_cnt").cast("long").alias("pos_cnt"),
        null_d.alias("pre_ctr_avg"), null_d.alias("stat_ctr"), null_d.alias("precision"),
        null_d.alias("recall"), null_d.alias("f1"),
        "auc", "log_loss",
    )


def calibration_rows(counts: DataFrame, by: Sequence[str], score: str = "p", groups: DataFrame | None = None
                     ) -> DataFrame:
    """20 bucket rows and one 'total' row per group."""
    return bucket_rows(counts, by, score, groups).unionByName(summary_rows(counts, by, score, groups))
