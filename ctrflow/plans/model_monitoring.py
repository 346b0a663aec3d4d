"""Monitoring of served click probabilities against training labels.

Every job pairs served rows with labelled test rows (operators.pairs), reduces
the pairs to a score-count table in one aggregation, and derives its outputs
from that table. Jobs taking `root` read the input tables under that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.functions import columns as C
from ctrflow.operators import calibration as CAL
from ctrflow.operators import isotonic as ISO
from ctrflow.operators import metrics as M
from ctrflow.operators import pairs as P
from ctrflow.operators import segments as SEG
from ctrflow.plans import dates as D
from ctrflow.plans import storage as S
from ctrflow.plans.snapshots import SnapshotTable, table_root
from ctrflow.sources.tables import KEY, load_field_spec, read_table

REPORT_TABLE = "calibration_daily"
PAIR_TABLE = "scored_pairs"


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "serve_log"), read_table(spark, root, "sample_test")


def stored_counts(pairs: DataFrame, by: list[str]) -> DataFrame:
    """The score counts of served pairs, stored so that several measures of them join the pairs once."""
    spark, counts = pairs.sparkSession, M.score_counts(P.scored(pairs), by)
    path = S.scratch_root(spark, "score_counts")
    counts.write.parquet(path)
    return spark.read.schema(counts.schema).parquet(path)


# -- daily calibration report -------------------------------------------------

def calibration_frame(serve: DataFrame, test: DataFrame, run_date: str) -> DataFrame:
    """The 21-row calibration report of run date D (served day D-1); a day without
    pairs still reports its 20 buckets and the total row."""
    keys = D.run_keys(run_date)
    pairs = P.serve_label_pairs(serve, test, days=[keys["serve_pt"]])
    day = serve.sparkSession.createDataFrame([(keys["serve_pt"],)], "sample_date string")
    rows = CAL.calibration_rows(stored_counts(pairs, ["sample_date"]), ["sample_date"], groups=day)
    return rows.select(*[c for c, _ in CAL.REPORT_COLUMNS], "sample_date")


def calibration_report(spark: SparkSession, root: str, run_date: str | None = None,
                       out_root: str | None = None) -> DataFrame:
    """Daily calibration report: replaces report partition D, drops partition D-7,
    and returns the partition as written."""
    serve, test = _inputs(spark, root)
    run_date = run_date or D.latest_run_date_from_serve_log(serve)
    table = SnapshotTable(spark, out_root or table_root(spark, REPORT_TABLE, root))
    return store_report(table, calibration_frame(serve, test, run_date), run_date)


def calibration_report_by_run_date(spark: SparkSession, root: str, run_date: str = "2026-10-28") -> DataFrame:
    """The calibration report of a given run date, whatever the newest day is: for reruns and comparisons."""
    return calibration_report(spark, root, run_date)


def store_report(table: SnapshotTable, report: DataFrame, run_date: str, days: int = 7) -> DataFrame:
    """Replaces partition D of a stored report, drops the one dated D-7, and returns D's rows as stored."""
    pt = D.run_keys(run_date)["report_pt"]
    table.change({pt: report.withColumn("pt", F.lit(pt))}, drop=[D.dashed(D.shift(run_date, -days))])
    return table.read(pt).drop("pt")


def calibration_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The 21-row calibration report of every serving day with pairs, in one plan."""
    serve, test = _inputs(spark, root)
    rows = CAL.calibration_rows(stored_counts(P.serve_label_pairs(serve, test), ["sample_date"]), ["sample_date"])
    return rows.select(*[c for c, _ in CAL.REPORT_COLUMNS], "sample_date")


def calibration_by_media(spark: SparkSession, root: str) -> DataFrame:
    """Calibration buckets per serving day and media, buckets 0..19 with pairs."""
    serve, test = _inputs(spark, root)
    pairs = P.scored(P.serve_label_pairs(serve, test, serve_columns=("pre_ctr", "media_id")))
    counts = M.score_counts(pairs, ["sample_date", "media_id"])
    stats = CAL.bucket_stats(counts, ["sample_date", "media_id"])
    return stats.select("sample_date", "media_id", "bucket", "neg_cnt", "pos_cnt", "pre_ctr_avg", "stat_ctr")


# -- AUC and log loss ------------------------------------------------------------

def auc_and_loss(counts: DataFrame, by: list[str]) -> DataFrame:
    loss = M.log_loss(counts, by)
    return M.join_groups(loss, M.exact_auc(counts, by), by, "left").select(
        *by, F.col("pairs").cast("long"), F.col("positives").cast("long"), "auc", "log_loss")


def served_auc_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC and log loss of served probabilities per serving day."""
    serve, test = _inputs(spark, root)
    return auc_and_loss(stored_counts(P.serve_label_pairs(serve, test), ["sample_date"]), ["sample_date"])


def served_auc_by_segment(spark: SparkSession, root: str, segment: str = "position_entrance") -> DataFrame:
    """Exact AUC and log loss per serving day and placement type."""
    serve, test = _inputs(spark, root)
    pairs = P.serve_label_pairs(serve, test, serve_columns=("pre_ctr", segment))
    return auc_and_loss(stored_counts(pairs, ["sample_date", segment]), ["sample_date", segment])


def served_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """Daily AUC from a fixed score histogram: one bounded aggregation per day."""
    serve, test = _inputs(spark, root)
    scored = P.scored(P.serve_label_pairs(serve, test))
    out = M.binned_auc(scored, ["sample_date"])
    return out.select("sample_date", F.col("pairs").cast("long"), F.col("positives").cast("long"), "auc")


def served_thresholded_auc(spark: SparkSession, root: str) -> DataFrame:
    """Daily AUC by the 200-threshold trapezoid rule used in training evaluation."""
    serve, test = _inputs(spark, root)
    out = M.thresholded_auc(stored_counts(P.serve_label_pairs(serve, test), ["sample_date"]), ["sample_date"])
    return out.select("sample_date", F.col("pairs").cast("long"), "auc")


# -- pair table and join coverage ----------------------------------------------

def scored_pairs_frame(serve: DataFrame, test: DataFrame) -> DataFrame:
    pairs = P.scored(P.serve_label_pairs(serve, test, serve_columns=("pre_ctr", "media_id", "position")))
    return pairs.select(
        "sample_date", KEY,
        F.col("p").alias("pre_ctr"),
        F.col("ctr_label").try_cast("int").alias("label"),
        C.score_bucket(F.col("p")).alias("bucket"),
        "media_id", "position",
    ).where(F.col("label").isNotNull())


def scored_pairs(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every served probability with its label; written partitioned by sample_date.

    Partitions of the days in this input are replaced; the rows returned are
    those days read back from the table.
    """
    serve, test = _inputs(spark, root)
    out_root = out_root or S.output_root(spark, PAIR_TABLE)
    S.overwrite_partitions(scored_pairs_frame(serve, test), out_root, "sample_date")
    # Serving days of this input: one value per partition of serve_log.
    days = [r[0] for r in serve.select("pt").distinct().collect()]
    written = spark.read.parquet(out_root).withColumn("sample_date", F.col("sample_date").cast("string"))
    return written.where(F.col("sample_date").isin(days)).select(
        "sample_date", KEY, "pre_ctr", "label", "bucket", "media_id", "position")


# -- recalibration ---------------------------------------------------------------

def recalibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Served click probabilities corrected by a monotone curve learned from all earlier days' labels.

    One row per serve_log row: pt, imp_id, pre_ctr and calibrated. Scores that
    aren't finite numbers give NULL; days without earlier pairs keep their scores.
    """
    serve, test = _inputs(spark, root)
    score = F.col("pre_ctr").try_cast("double")
    # One value per partition of serve_log.
    days = sorted(r[0] for r in serve.select("pt").distinct().collect())
    pairs = scored_pairs_frame(serve, test).where(F.abs("pre_ctr") < float("inf"))
    daily = pairs.groupBy("sample_date", F.col("pre_ctr").alias("score")).agg(F.sum("label").alias("total"), F.count("*").alias("n"))
    earlier = daily.select(ISO.later_groups(F.col("sample_date"), days).alias("pt"), "score", "total", "n")
    curves = ISO.monotone_curves(earlier, "pt")
    path = S.scratch_root(spark, "calibration_curves")
    curves.write.parquet(path)
    rows = serve.select("pt", KEY, F.when(F.abs(score) < float("inf"), score).alias("pre_ctr"))
    return ISO.on_curve(rows, spark.read.parquet(path), "pt", "pre_ctr", "calibrated").withColumn(
        "calibrated", F.coalesce("calibrated", "pre_ctr"))


def miscalibrated_segments(spark: SparkSession, root: str, min_pairs: int = 100, min_score: float = 2.0) -> DataFrame:
    """Values and value pairs of the model fields whose rows are clicked far more or less than the served scores say.

    Expected clicks are the served scores, scaled so that they sum to all clicks.
    """
    fields = [f.name for f in sorted(load_field_spec(spark, root).active, key=lambda f: (f.list_pos, f.name))]
    serve, test = _inputs(spark, root)
    pairs = P.scored(P.serve_label_pairs(serve, test, serve_columns=("pre_ctr", *fields)))
    path = S.scratch_root(spark, "segment_sums")
    pairs.select(F.col("ctr_label").try_cast("int").alias("y"), "p", *[C.normalize_category(f).alias(f) for f in fields]).where(
        F.col("y").isNotNull() & F.col("p").between(0, 1)).write.parquet(f"{path}/pairs")
    rows = spark.read.parquet(f"{path}/pairs")
    SEG.single_sums(rows, fields).write.parquet(f"{path}/singles")
    singles = spark.read.parquet(f"{path}/singles")
    clicks, scores = rows.agg(F.sum("y"), F.sum("p")).first()
    doubles = SEG.double_sums(rows, fields, singles, min_pairs)
    return SEG.outlying_segments(singles, doubles, fields, clicks / scores if scores else 0.0, min_pairs, min_score)


def label_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per serving day: served keys, labelled keys, matches, and labels filed late."""
    serve = read_table(spark, root, "serve_log")
    samples = read_table(spark, root, "sample_train").select(KEY, "pt").unionByName(
        read_table(spark, root, "sample_test").select(KEY, "pt"))
    served = serve.where(C.usable_key(KEY)).select(F.col("pt").alias("d"), KEY).distinct()
    labelled_all = samples.where(C.usable_key(KEY)).select(C.parse_dashed(F.col("pt")).alias("pt_date"), KEY)
    labelled = labelled_all.select(
        C.compact_day(F.date_sub("pt_date", 1)).alias("d"), KEY).where(F.col("d").isNotNull()).distinct()
    both = served.withColumn("s", F.lit(1)).join(labelled.withColumn("l", F.lit(1)), ["d", KEY], "full")
    per_day = both.groupBy("d").agg(
        F.count_if(F.col("s").isNotNull()).alias("served_keys"),
        F.count_if(F.col("l").isNotNull()).alias("labelled_keys"),
        F.count_if(F.col("s").isNotNull() & F.col("l").isNotNull()).alias("matched_keys"),
        F.count_if(F.col("s").isNotNull() & F.col("l").isNull()).alias("served_only"),
        F.count_if(F.col("s").isNull() & F.col("l").isNotNull()).alias("labelled_only"),
    )
    # Keys served on d and found only in sample partitions later than d + 1.
    served_only = both.where(F.col("l").isNull()).select("d", KEY)
    later = labelled_all.select(KEY, "pt_date").distinct()
    late = (
        served_only.join(later, KEY)
        .groupBy("d", KEY).agg(F.min("pt_date").alias("first_pt"))
        .where(F.col("first_pt") > F.date_add(C.parse_compact(F.col("d")), 1))
        .groupBy("d").agg(F.count("*").alias("late_labels"))
    )
    out = per_day.join(late, "d", "left").fillna(0, ["late_labels"])
    return out.select(
        F.col("d").alias("sample_date"),
        *[F.col(c).cast("long").alias(c) for c in
          ["served_keys", "labelled_keys", "matched_keys", "served_only", "labelled_only", "late_labels"]],
    )
