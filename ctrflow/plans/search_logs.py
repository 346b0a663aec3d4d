"""Hyper-parameter search logs as tables: metrics, trial ledger and best trials.

Log lines are a table (log_path, line_no, line); metrics are pulled out with
regexp_extract_all and exploded, so every log is processed on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.functions import columns as C
from ctrflow.sources.tables import read_table

TRIAL_PATH = r"^/logs/search/(\d{8})/(s[^/]+)/stage(\d+)_trial(\d+)\.log$"


def metric_matches(logs: DataFrame, name: str = "auc") -> DataFrame:
    """(log_path, line_no, <name>): every '<name> = <value>,' occurrence; NULL when not finite."""
    values = F.regexp_extract_all(F.col("line"), F.lit(name + r" = ([^,]*),"), 1)
    return logs.select("log_path", "line_no", F.explode(values).alias("_v")).select(
        "log_path", F.col("line_no").cast("int"), C.parse_score(F.col("_v")).alias(name))


def extract_metric(spark: SparkSession, root: str) -> DataFrame:
    """Every logged AUC value in the training logs."""
    return metric_matches(read_table(spark, root, "train_log"))


def training_log_curve(spark: SparkSession, root: str) -> DataFrame:
    """Validation AUC and loss by global step of every search trial, one curve per start of the trial.

    NULL where a line gives no finite number. Lines of one log are counted
    together; a log is one trial's output, so no group grows with the corpus.
    """
    line, path = F.col("line"), F.col("log_path")
    above = Window.partitionBy("log_path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    runs = read_table(spark, root, "train_log").withColumn(
        "run", F.coalesce(F.sum(line.contains(" start trial=").cast("int")).over(above), F.lit(0)).cast("int"))

    def number(pattern: str) -> Column:
        return C.parse_score(F.nullif(F.regexp_extract(line, pattern, 1), F.lit("")))

    return runs.where(line.rlike(r"global_step = \d") & line.rlike("auc = [^,]*,")).select(
        "log_path", F.col("line_no").cast("int").alias("line_no"),
        F.regexp_extract(path, r"stage(\d+)_trial\d+\.log$", 1).try_cast("int").alias("stage"),
        F.regexp_extract(path, r"stage\d+_trial(\d+)\.log$", 1).try_cast("int").alias("trial"), "run",
        F.regexp_extract(line, r"global_step = (\d+)", 1).cast("long").alias("global_step"),
        number("auc = ([^,]*),").alias("auc"), number("loss = ([^,]*)").alias("loss"))


def trial_ledger_frame(logs: DataFrame) -> DataFrame:
    is_start = F.col("line").contains(" start trial=")
    params_text = F.trim(F.regexp_extract(F.col("line"), r"params:(.*)$", 1))
    starts = logs.where(is_start).groupBy("log_path").agg(
        F.min_by(params_text, F.col("line_no")).alias("_params"),
        F.count(F.lit(1)).alias("_starts"))
    aucs = metric_matches(logs).groupBy("log_path").agg(
        F.max("auc").alias("max_auc"), F.count("auc").alias("evals"))
    trials = logs.select("log_path").distinct()
    out = trials.join(starts, "log_path", "left").join(aucs, "log_path", "left")
    path = F.col("log_path")
    return out.select(
        "log_path",
        F.concat(F.regexp_extract(path, TRIAL_PATH, 1), F.lit("/"), F.regexp_extract(path, TRIAL_PATH, 2)).alias(
            "session"),
        F.regexp_extract(path, TRIAL_PATH, 3).try_cast("int").alias("stage"),
        F.regexp_extract(path, TRIAL_PATH, 4).try_cast("int").alias("trial"),
        F.when(F.col("_params").isNotNull() & (F.col("_params") != ""),
               F.str_to_map(F.col("_params"), F.lit(" "), F.lit("="))).alias("params"),
        "max_auc",
        F.coalesce(F.col("evals"), F.lit(0)).cast("int").alias("evals"),
        F.greatest(F.coalesce(F.col("_starts"), F.lit(0)) - 1, F.lit(0)).cast("int").alias("restarts"),
    )


def trial_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per search trial: stage, parameters, best AUC, evaluations and restarts."""
    return trial_ledger_frame(read_table(spark, root, "train_log"))


def best_trials(ledger: DataFrame) -> DataFrame:
    """Per session and stage, the trial with the highest AUC; the smallest trial wins ties."""
    w = Window.partitionBy("session", "stage").orderBy(F.col("max_auc").desc(), F.col("trial").asc())
    ranked = ledger.where(F.col("max_auc").isNotNull()).withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") == 1).select("session", "stage", "trial", "log_path", "max_auc", "params")


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    """Best trial of every stage of every search session."""
    return best_trials(trial_ledger(spark, root))
