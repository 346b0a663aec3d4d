"""Ranking and probability metrics as distributed aggregations.

Everything starts from a *score-count* table: one row per group and distinct
score with its positive and negative counts. Reducing the labelled pairs to
that table is one partial + final aggregation, and every metric below works on
it, so a report that needs AUC, log loss and calibration buckets shuffles the
pairs once.

Exact ROC AUC needs, for every score, the number of negatives scored below it.
A single ordered window would put a whole day on one task, so the score axis is
cut into fixed ranges: a small per-range table gives the negatives before each
range, and a window partitioned by (group, range) adds the negatives below
within the range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS_LOGLOSS = 1e-15
AUC_RANGES = 4096
HISTOGRAM_BINS = 1 << 16
NUM_THRESHOLDS = 200
THRESHOLD_EDGE = 1e-7


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on group keys where NULL is a group of its own (NULL matches NULL)."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def score_counts(pairs: DataFrame, by: Sequence[str], score: str = "p", label: str = "y") -> DataFrame:
    """(by..., score, pos, neg) from labelled rows with a 0/1 label."""
    return pairs.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def _clip01(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def exact_auc(counts: DataFrame, by: Sequence[str], score: str = "p", ranges: int = AUC_RANGES) -> DataFrame:
    """(by..., auc): probability that a random positive outscores a random negative,
    ties counting one half; NULL when a class is absent."""
    by = list(by)
    rng = F.floor(_clip01(F.col(score)) * F.lit(ranges)).cast("int")
    c = counts.withColumn("_rng", rng)
    per_range = c.groupBy(*by, "_rng").agg(F.sum("neg").alias("_rng_neg"))
    before = Window.partitionBy(*by).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *by, "_rng", F.coalesce(F.sum("_rng_neg").over(before), F.lit(0)).alias("_neg_before")
    )
    within = Window.partitionBy(*by, "_rng").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = join_groups(c, offsets, [*by, "_rng"]).withColumn(
        "_neg_below",
        (F.col("_neg_before") + F.coalesce(F.sum("neg").over(within), F.lit(0))).cast("double"),
    )
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("_neg_below") + F.col("neg") / F.lit(2.0))).alias("_num"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    auc = F.when(
        (F.col("_p") > 0) & (F.col("_n") > 0),
        F.col("_num") / (F.col("_p").cast("double") * F.col("_n").cast("double")),
    )
    return agg.select(*by, auc.alias("auc"))


def log_loss_terms(score: Column, eps: float = EPS_LOGLOSS) -> tuple[Column, Column]:
    """Per-row loss of a positive and of a negative, with p clipped to [eps, 1-eps]."""
    p = F.least(F.greatest(score, F.lit(eps)), F.lit(1.0 - eps))
    return -F.ln(p), -F.ln(F.lit(1.0) - p)


def log_loss(counts: DataFrame, by: Sequence[str], score: str = "p") -> DataFrame:
    """(by..., pairs, positives, log_loss) from a score-count table."""
    lp, ln_ = log_loss_terms(F.col(score))
    total = F.col("pos") + F.col("neg")
    agg = counts.groupBy(*by).agg(
        F.sum(F.col("pos") * lp + F.col("neg") * ln_).alias("_loss"),
        F.sum(total).alias("pairs"),
        F.sum("pos").alias("positives"),
    )
    return agg.select(*by, "pairs", "positives",
                      F.try_divide(F.col("_loss"), F.col("pairs")).alias("log_loss"))


def thresholds_passed(p: Column) -> Column:
    """How many of the 200 thresholds lie strictly below p.

    Thresholds are i/199 for i = 1..198, with -1e-7 and 1 + 1e-7 at the ends.
    They increase, so the thresholds a score passes are a prefix. The middle
    ones are counted from floor(199 p), checking the two candidates next to it
    exactly in double arithmetic.
    """
    n = NUM_THRESHOLDS - 1
    k0 = F.floor(p * F.lit(float(n)))
    below = F.least(F.greatest(k0 - 1, F.lit(0)), F.lit(n - 1))

    def passes(i: Column) -> Column:
        return F.when((i >= 1) & (i <= n - 1) & (i / F.lit(float(n)) < p), 1).otherwise(0)

    low_end = F.when(p > F.lit(-THRESHOLD_EDGE), 1).otherwise(0)
    high_end = F.when(p > F.lit(1.0 + THRESHOLD_EDGE), 1).otherwise(0)
    return (low_end + below + passes(k0) + passes(k0 + 1) + high_end).cast("int")


def thresholded_auc(counts: DataFrame, by: Sequence[str], score: str = "p") -> DataFrame:
    """(by..., pairs, auc): trapezoid area under (fpr, tpr) over 200 fixed thresholds,
    a score above a threshold counting as positive; NULL when a class is absent."""
    by = list(by)
    hist = counts.withColumn("_m", thresholds_passed(F.col(score))).groupBy(*by, "_m").agg(
        F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    grid = hist.select(*by).distinct().withColumn("_m", F.explode(F.sequence(F.lit(0), F.lit(NUM_THRESHOLDS))))
    g = join_groups(grid, hist, [*by, "_m"], "left").fillna(0, ["_pos", "_neg"])
    at_or_above = Window.partitionBy(*by).orderBy(F.col("_m").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    g = g.select(
        *by, "_m",
        F.sum("_pos").over(at_or_above).alias("_tp"),
        F.sum("_neg").over(at_or_above).alias("_fp"),
        F.sum("_pos").over(whole).alias("_P"),
        F.sum("_neg").over(whole).alias("_N"),
    )
    # Threshold i is passed by scores with m > i, so its counts sit on grid row m = i + 1.
    g = g.where(F.col("_m") >= 1).select(
        *by, "_m", "_P", "_N",
        F.try_divide("_tp", "_P").alias("_tpr"),
        F.try_divide("_fp", "_N").alias("_fpr"),
    )
    nxt = Window.partitionBy(*by).orderBy("_m")
    g = g.select(
        *by, "_P", "_N", "_m",
        ((F.col("_fpr") - F.lead("_fpr").over(nxt)) * (F.col("_tpr") + F.lead("_tpr").over(nxt)) / F.lit(2.0)
         ).alias("_area"),
    )
    agg = g.groupBy(*by).agg(F.sum("_area").alias("_auc"), F.first("_P").alias("_P"), F.first("_N").alias("_N"))
    return agg.select(
        *by,
        (F.col("_P") + F.col("_N")).alias("pairs"),
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.abs(F.col("_auc"))).alias("auc"),
    )


def binned_auc(scored: DataFrame, by: Sequence[str], score: str = "p", label: str = "y",
               bins: int = HISTOGRAM_BINS) -> DataFrame:
    """(by..., pairs, positives, auc) from a fixed score histogram.

    Scores in the same bin count as ties, so the error is at most half the
    share of positive-negative pairs that fall in one bin. The histogram has a
    fixed size per group, so partial aggregation shrinks the input to at most
    `bins` rows per group and task before any shuffle.
    """
    by = list(by)
    b = F.floor(_clip01(F.col(score)) * F.lit(bins)).cast("int")
    hist = scored.groupBy(*by, b.alias("_bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    before = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    h = hist.withColumn("_below", F.coalesce(F.sum("neg").over(before), F.lit(0)).cast("double"))
    agg = h.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("_below") + F.col("neg") / F.lit(2.0))).alias("_num"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("_n"),
    )
    return agg.select(
        *by,
        (F.col("positives") + F.col("_n")).alias("pairs"),
        "positives",
        F.when((F.col("positives") > 0) & (F.col("_n") > 0),
               F.col("_num") / (F.col("positives").cast("double") * F.col("_n").cast("double"))).alias("auc"),
    )
