"""Feature ranking by information gain ratio, and value statistics behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.functions import columns as C
from ctrflow.operators import entropy as E
from ctrflow.operators import pairs as P
from ctrflow.operators import redundancy as R
from ctrflow.plans import dates as D
from ctrflow.plans import storage as S
from ctrflow.sources.tables import KEY, LABEL, load_field_spec, read_table

# Columns that are not features of the ranking: the label, the key, a feature
# the model does not use, and the two date columns.
RANKING_EXCLUDED = ("ctr_label", "imp_id", "ticket_tag_3", "sample_date", "pt")
RANKING_TABLE = "feature_gain_ratio"


def ranking_rows(train: DataFrame) -> DataFrame:
    """Training rows of the ranking: keys that are NULL or 'b' drop, '' stays."""
    return train.where(C.valid_key(KEY))


def ranking_features(train: DataFrame) -> list[str]:
    return [c for c in train.columns if c not in RANKING_EXCLUDED]


def gain_ratio_breakdown(rows: DataFrame, by: list[str], features: list[str], label: str = LABEL) -> DataFrame:
    cont = E.contingency(rows, by, features, label)
    return E.entropy_breakdown(cont, E.label_entropy(rows, by, label), by)


def _train_day(spark: SparkSession, root: str, run_date: str | None) -> DataFrame:
    train = read_table(spark, root, "sample_train")
    run_date = run_date or D.latest_run_date_from_samples(train)
    return train.where(F.col("pt") == F.lit(D.dashed(run_date)))


def information_gain_report(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Entropy, conditional label entropy, information gain and gain ratio of every feature of day D."""
    day = _train_day(spark, root, run_date)
    out = gain_ratio_breakdown(ranking_rows(day), ["pt"], ranking_features(day))
    return out.select("column_name", "distinct_values", "entropy", "conditional_entropy",
                      "information_gain", "gain_ratio", "label_entropy")


def rank_features(spark: SparkSession, root: str, run_date: str | None = None,
                  out_root: str | None = None) -> DataFrame:
    """Gain ratio of every feature of day D, ranked ascending; replaces the ranking table."""
    day = _train_day(spark, root, run_date)
    ranked = E.rank_by_gain_ratio(gain_ratio_breakdown(ranking_rows(day), ["pt"], ranking_features(day)), ["pt"])
    out_root = out_root or S.output_root(spark, RANKING_TABLE)
    S.overwrite_table(ranked.select("column_name", "gain_ratio", "rank"), out_root)
    return spark.read.parquet(out_root).select("column_name", "gain_ratio", "rank")


def feature_redundancy(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """What every training feature of day D tells about every other, to find those that others already determine."""
    day = _train_day(spark, root, run_date)
    features = ranking_features(day)
    path = S.scratch_root(spark, "feature_pair_sums")
    R.pair_sums(ranking_rows(day), features).write.parquet(path)
    return R.redundancy(spark.read.parquet(path), features)


def rank_features_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Gain-ratio ranking of every training partition, in one plan."""
    train = read_table(spark, root, "sample_train")
    ranked = E.rank_by_gain_ratio(gain_ratio_breakdown(ranking_rows(train), ["pt"], ranking_features(train)), ["pt"])
    return ranked.select("pt", "column_name", "gain_ratio", "rank")


def rank_served_features(spark: SparkSession, root: str) -> DataFrame:
    """Gain ratio of served feature values against the labels of the same impressions, all days."""
    spec = load_field_spec(spark, root)
    serve, test = read_table(spark, root, "serve_log"), read_table(spark, root, "sample_test")
    pairs = P.serve_label_pairs(serve, test, serve_columns=spec.names).withColumn("_all", F.lit(1))
    ranked = E.rank_by_gain_ratio(gain_ratio_breakdown(pairs, ["_all"], spec.names), ["_all"])
    return ranked.select("column_name", "gain_ratio", "rank")


def served_feature_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Daily entropy and distinct count of each served feature (NULL its own value)."""
    spec = load_field_spec(spark, root)
    serve = read_table(spark, root, "serve_log")
    return E.value_entropy(serve, ["pt"], spec.names).select("pt", "column_name", "distinct_values", "entropy")


def value_frequencies(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Frequency and share of every raw value of every feature of day D (NULL its own value)."""
    spec = load_field_spec(spark, root)
    day = _train_day(spark, root, run_date)
    long = E.unpivot(day, ["pt"], spec.names)
    counts = long.groupBy("pt", "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    rows = day.groupBy("pt").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.join(rows, "pt").select(
        "column_name", "value", F.col("cnt").cast("long"), (F.col("cnt") / F.col("_rows")).alias("share"))


def label_contingency(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Counts of each feature value by click label: the table behind the ranking."""
    day = _train_day(spark, root, run_date)
    cont = E.contingency(ranking_rows(day), ["pt"], ranking_features(day), LABEL)
    return cont.select("column_name", "value", "label", F.col("cnt").cast("long"))
