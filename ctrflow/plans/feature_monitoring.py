"""Feature monitoring: missing rates, table health and served-versus-training consistency.

Missing rates are one wide aggregation per job (operators.profile); distinct
counts and consistency rates unpivot once and aggregate with map-side
combining. Either way a job scans its input once however many columns it
profiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.functions import columns as C
from ctrflow.operators import consistency as CONS
from ctrflow.operators import history as HIST
from ctrflow.operators import profile as PR
from ctrflow.operators import user_history as UH
from ctrflow.operators.calibration import REPORT_COLUMNS
from ctrflow.plans import dates as D
from ctrflow.plans import storage as S
from ctrflow.plans.model_monitoring import REPORT_TABLE, calibration_report, store_report
from ctrflow.plans.snapshots import SnapshotTable, table_root
from ctrflow.sources.tables import KEY, LABEL, load_field_spec, read_table, sample_tables

ACCESS_COLUMNS = ["app_key", "mac", "imei", "oaid", "idfa", "ip", "user_agent", "sdk_version"]
SERVE_EXTRA_COLUMNS = ["imp_id", "pre_ctr", "best_ticketid", "spm"]
CONSISTENCY_TABLE = "feature_consistency_daily"
MAIN_MODEL_TYPE = 13001


# -- missing rates -----------------------------------------------------------------

def missing_rate_report(spark: SparkSession, root: str, days: Sequence[str] | None = None,
                        columns: Sequence[str] = ("mac",), model_type: int = MAIN_MODEL_TYPE,
                        run_date: str | None = None) -> DataFrame:
    """Missing rate of identifier columns per requested day for one model type.

    Days default to the day before the run date; the run date defaults to the
    day after the newest access-log partition. A requested day without rows
    reports total 0 and NULL rates.
    """
    log = read_table(spark, root, "access_log")
    if days is None:
        if run_date is None:
            newest = log.agg(F.max("pt").alias("pt")).collect()[0]["pt"]
            days = [newest] if newest is not None else []
        else:
            days = [D.compact(D.shift(run_date, -1))]
    days = list(days)
    rows = log.where(F.col("pt").isin(days) & (F.col("model_type") == F.lit(model_type)))
    counts = PR.missing_counts(rows, ["pt"], list(columns))
    requested = spark.createDataFrame([(d, c) for d in days for c in columns], "pt string, column_name string")
    out = requested.join(counts, ["pt", "column_name"], "left").fillna(0, ["total", "present"])
    rate = PR.missing_rate(F.col("total"), F.col("present"))
    return out.select(
        "pt", "column_name",
        F.col("total").cast("long").alias("total"), F.col("present").cast("long").alias("present"),
        rate.alias("missing_rate"), C.percent_text(rate).alias("missing_text"),
    )


def missing_rate_by_model_type(spark: SparkSession, root: str) -> DataFrame:
    """Missing rate of every access-log identifier per day and model type."""
    log = read_table(spark, root, "access_log")
    counts = PR.missing_counts(log, ["pt", "model_type"], ACCESS_COLUMNS)
    return counts.select(
        "pt", "model_type", "column_name",
        F.col("total").cast("long"), F.col("present").cast("long"),
        PR.missing_rate(F.col("total"), F.col("present")).alias("missing_rate"),
    )


def missing_rate_serve_log(spark: SparkSession, root: str) -> DataFrame:
    """Missing rate of each served feature and serving field per serving day."""
    spec = load_field_spec(spark, root)
    log = read_table(spark, root, "serve_log")
    counts = PR.missing_counts(log, ["pt"], spec.names + SERVE_EXTRA_COLUMNS, with_nulls=True)
    return counts.select(
        "pt", "column_name", F.col("total").cast("long"), F.col("present").cast("long"),
        F.col("null_rows").cast("long"), PR.missing_rate(F.col("total"), F.col("present")).alias("missing_rate"),
    )


def missing_rate_samples(spark: SparkSession, root: str) -> DataFrame:
    """Missing rate of every sample column per split and partition."""
    samples = sample_tables(spark, root)
    columns = [c for c in read_table(spark, root, "sample_train").columns if c != "pt"]
    counts = PR.missing_counts(samples, ["split", "pt"], columns, with_nulls=True)
    return counts.select(
        "split", "pt", "column_name", F.col("total").cast("long"), F.col("present").cast("long"),
        F.col("null_rows").cast("long"), PR.missing_rate(F.col("total"), F.col("present")).alias("missing_rate"),
    )


# -- table health --------------------------------------------------------------------

def _row_hash(df: DataFrame) -> list:
    # Two independent 64-bit fingerprints of the whole row; equal rows always
    # agree, different rows collide with probability about 2^-128 per pair.
    return [C.row_fingerprint(df.columns), C.row_fingerprint(df.columns, "row")]


def duplicate_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Per pt: rows, broken-key rows, distinct usable keys, repeated keys, duplicate rows."""
    per_key = (
        df.where(C.usable_key(KEY)).groupBy("pt", KEY).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("pt").agg(F.count(F.lit(1)).alias("distinct_keys"),
                           F.count_if(F.col("n") > 1).alias("repeated_keys"))
    )
    h1, h2 = _row_hash(df)
    per_row = (
        df.select("pt", KEY, h1.alias("h1"), h2.alias("h2"))
        .groupBy("pt", "h1", "h2").agg(F.count(F.lit(1)).alias("n"),
                                        F.count_if(~C.usable_key(KEY)).alias("bad"))
        .groupBy("pt").agg(F.sum("n").alias("rows"), F.sum("bad").alias("bad_key_rows"),
                           F.sum(F.col("n") - 1).alias("duplicate_rows"))
    )
    out = per_row.join(per_key, "pt", "left").fillna(0, ["distinct_keys", "repeated_keys"])
    return out.select(
        F.lit(table_name).alias("table_name"), "pt",
        *[F.col(c).cast("long").alias(c) for c in
          ["rows", "bad_key_rows", "distinct_keys", "repeated_keys", "duplicate_rows"]],
    )


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Broken, repeated and duplicated impression keys per table and partition."""
    parts = [duplicate_keys(read_table(spark, root, t), t) for t in ("serve_log", "sample_train", "sample_test")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, labels and click rate of each sample partition."""
    s = sample_tables(spark, root)
    label = F.col(LABEL)
    out = s.groupBy("split", "pt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(label.isin("0", "1")).alias("labelled"),
        F.count_if(label == F.lit("1")).alias("positives"),
        F.count_distinct(F.when(C.usable_key(KEY), F.col(KEY))).alias("distinct_keys"),
    )
    return out.select(
        "split", "pt", F.col("rows").cast("long"), F.col("labelled").cast("long"),
        F.col("positives").cast("long"), (F.col("rows") - F.col("labelled")).cast("long").alias("other_labels"),
        F.col("distinct_keys").cast("long"), F.try_divide(F.col("positives"), F.col("labelled")).alias("ctr"),
    )


def _late_rows(df: DataFrame, table_name: str, pt_date, expected) -> DataFrame:
    shift = F.abs(F.datediff(pt_date, expected))
    off = F.coalesce(pt_date != expected, F.lit(True))
    out = df.groupBy("pt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(off).alias("off_rows"),
        F.max(F.when(off, shift)).alias("max_shift_days"),
    )
    return out.select(F.lit(table_name).alias("table_name"), "pt", F.col("rows").cast("long"),
                      F.col("off_rows").cast("long"),
                      F.coalesce(F.col("max_shift_days"), F.lit(0)).cast("int").alias("max_shift_days"))


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows filed under a different day than their event date, per table and partition."""
    serve = read_table(spark, root, "serve_log")
    access = read_table(spark, root, "access_log")
    parts = [
        _late_rows(serve, "serve_log", C.parse_compact(F.col("pt")), F.to_date(F.col("log_time"))),
        _late_rows(access, "access_log", C.parse_compact(F.col("pt")), F.to_date(F.col("req_time"))),
    ]
    for t in ("sample_train", "sample_test"):
        s = read_table(spark, root, t)
        parts.append(_late_rows(s, t, C.parse_dashed(F.col("pt")),
                                F.date_add(C.parse_compact(F.col("sample_date")), 1)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- column profiles -------------------------------------------------------------------

def profile_columns(spark: SparkSession, root: str, run_date: str | None = None,
                    max_distinct: int = 10000, max_null_rate: float = 0.5) -> DataFrame:
    """Distinct count (NULL as one value) and NULL rate of every training column of day D."""
    train = read_table(spark, root, "sample_train")
    run_date = run_date or D.latest_run_date_from_samples(train)
    day = train.where(F.col("pt") == F.lit(D.dashed(run_date)))
    columns = day.columns
    values = day.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in columns])))
    distinct = values.groupBy("column_name", "value").agg(F.lit(1).alias("_one")).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"))
    nulls = PR.wide_to_long(day, [], columns, {"null_rows": lambda c: F.count_if(c.isNull())},
                            {"rows": F.count(F.lit(1))})
    out = nulls.join(distinct, "column_name", "left").fillna(0, ["distinct_values"])
    null_rate = F.try_divide(F.col("null_rows"), F.col("rows"))
    keep = (F.col("distinct_values") <= max_distinct) & (null_rate <= max_null_rate) & (F.col("distinct_values") > 1)
    return out.select("column_name", F.col("rows").cast("long"), F.col("distinct_values").cast("long"),
                      null_rate.alias("null_rate"), F.coalesce(keep, F.lit(False)).alias("keep"))


def profile_columns_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++, NULL as one value) and exact NULL rates
    of every sample column over all partitions.

    Values are unpivoted and sketched per column; each task ships one sketch per
    column, so the shuffle does not grow with the rows.
    """
    s = read_table(spark, root, "sample_train").unionByName(read_table(spark, root, "sample_test"))
    long = s.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in s.columns])))
    out = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_rows"),
        F.approx_count_distinct("value", rsd).alias("_approx"),
    )
    approx = F.col("_approx") + F.when(F.col("null_rows") > 0, 1).otherwise(0)
    return out.select("column_name", F.col("rows").cast("long"),
                      F.try_divide(F.col("null_rows"), F.col("rows")).alias("null_rate"),
                      approx.cast("long").alias("approx_distinct"))


# -- served versus training consistency -----------------------------------------------

def _shared_columns(serve: DataFrame, test: DataFrame) -> list[str]:
    """Columns present on both sides, in served-table order."""
    test_cols = set(test.columns)
    return [c for c in serve.columns if c in test_cols]


def consistency_pairs(serve: DataFrame, test: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per key and serving day on each side, paired on (imp_id, day)."""
    shared = _shared_columns(serve, test)
    # The serving day is the served pt itself, so pt goes along as a key.
    online = CONS.first_row_per_key(
        serve.where(C.usable_key(KEY)), [KEY, "pt"], CONS.deciding_columns(serve.columns, [KEY, "pt"], shared)
    ).withColumn("_day", F.col("pt"))
    offline = CONS.first_row_per_key(
        test.where(C.usable_key(KEY)).withColumn("_day", C.serving_day_of_sample_pt(F.col("pt"))),
        [KEY, "_day"], CONS.deciding_columns(test.columns, [KEY, "_day"], shared))
    return CONS.paired_columns(online, offline, "_day", shared), shared


def consistency_all_rows(spark: SparkSession, root: str) -> DataFrame:
    """Consistency rates of every matched impression of every serving day."""
    serve, test = read_table(spark, root, "serve_log"), read_table(spark, root, "sample_test")
    pairs, shared = consistency_pairs(serve, test)
    rates = CONS.consistency_rates(pairs, ["_day"], shared)
    return rates.select(F.col("_day").alias("check_date"), "column_name", "sample_cnt", *CONS.RATE_COLUMNS)


def consistency_frame(serve: DataFrame, test: DataFrame, run_date: str, n: int | None = 20000,
                      seed: int = 42) -> DataFrame:
    """Consistency rates of day D-1 over a uniform sample of at most n served rows
    (every row when n is None)."""
    keys = D.run_keys(run_date)
    online = serve.where((F.col("pt") == F.lit(keys["serve_pt"])) & F.col(KEY).isNotNull())
    if n is not None:
        # Stored, because its rows and its keys would each search the whole day for it.
        spark, sample = serve.sparkSession, CONS.uniform_sample(online, n, seed)
        path = S.scratch_root(spark, "consistency_sample")
        sample.write.parquet(path)
        online = spark.read.schema(sample.schema).parquet(path)
        sampled_keys = F.broadcast(online.select(KEY).where(C.usable_key(KEY)).distinct())
    else:
        sampled_keys = online.select(KEY).where(C.usable_key(KEY)).distinct()
    offline = test.where(F.col("pt") == F.lit(keys["sample_pt"])).join(sampled_keys, KEY, "left_semi")
    pairs, shared = consistency_pairs(online, offline)
    rates = CONS.consistency_rates(pairs, [], shared)
    return rates.select("column_name", F.lit(keys["serve_pt"]).alias("check_date"), "sample_cnt",
                        *CONS.RATE_COLUMNS)


def consistency_report(spark: SparkSession, root: str, run_date: str | None = None, n: int | None = 20000,
                       seed: int = 42, out_root: str | None = None) -> DataFrame:
    """Daily consistency report: replaces report partition D, drops D-7, returns the partition."""
    serve, test = read_table(spark, root, "serve_log"), read_table(spark, root, "sample_test")
    run_date = run_date or D.latest_run_date_from_serve_log(serve)
    table = SnapshotTable(spark, out_root or table_root(spark, CONSISTENCY_TABLE, root))
    return store_report(table, consistency_frame(serve, test, run_date, n, seed), run_date).select(
        "column_name", "check_date", "sample_cnt", *CONS.RATE_COLUMNS)


# -- both daily reports over history ------------------------------------------------------

def monitoring_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Runs the daily consistency and calibration reports for every run date in turn.

    Each run knows earlier ones only by the report tables in the folder `store`, by
    default a new one. Returns the calibration table as a reader finds it after the last run.
    """
    store = store or S.scratch_root(spark, "monitoring_history")
    days = (r[0] for r in read_table(spark, root, "serve_log").select("pt").distinct().collect())  # one per partition
    for run_date in sorted(D.dashed(D.shift(d, 1)) for d in days if D.is_day(d)):
        # The two reports have tables of their own and can be made side by side.
        with ThreadPoolExecutor(2) as pool:
            made = [pool.submit(report, spark, root, run_date, out_root=f"{store}/{table}") for report, table in (
                (consistency_report, CONSISTENCY_TABLE), (calibration_report, REPORT_TABLE))]
        for report in made:
            report.result()
    return SnapshotTable(spark, f"{store}/{REPORT_TABLE}").read().select("pt", *[c for c, _ in REPORT_COLUMNS], "sample_date")


# -- historical click rates --------------------------------------------------------------

# Each historical click rate and the columns whose values it is taken over.
CLICK_RATES = {
    "ticket_stat_ctr": ["pre_id"],
    "media_stat_ctr": ["media_id"],
    "position_stat_ctr": ["position"],
    "activity_stat_ctr": ["activityid"],
    "provider_stat_ctr": ["provider_id"],
    "ticket_media_stat_ctr": ["pre_id", "media_id"],
    "ticket_position_stat_ctr": ["pre_id", "position"],
    "ticket_activity_stat_ctr": ["pre_id", "activityid"],
    "ticket_provider_stat_ctr": ["pre_id", "provider_id"],
}


def click_rate_features(spark: SparkSession, root: str) -> DataFrame:
    """The nine historical click rates of every sample row, rebuilt from the labels of earlier days only."""
    sources = sorted({c for columns in CLICK_RATES.values() for c in columns})
    rows = sample_tables(spark, root).select("split", "pt", "sample_date", KEY, LABEL, *sources)
    path = S.scratch_root(spark, "click_rate_history")
    HIST.earlier_click_rates(rows, CLICK_RATES, "sample_date", LABEL).write.partitionBy("rate").parquet(path)
    history = spark.read.schema("sample_date string, value array<string>, ctr double, rate string").parquet(path)
    return HIST.with_rates(rows, history, CLICK_RATES, "sample_date").select("split", "pt", "sample_date", KEY, *CLICK_RATES)


# -- user history ------------------------------------------------------------------------

# Device ids that stand for a withheld or missing id.
NO_USER = ("", "00000000-0000-0000-0000-000000000000")


def user_history_features(spark: SparkSession, root: str, ranges: int | None = None) -> DataFrame:
    """The user-history features of every served impression, rebuilt from the log and the labels.

    Of an impression logged several times the earliest row counts. Without a
    device id all features are NULL. `ranges` sets into how many ranges of
    (user, time) the log is cut, by default the session's shuffle partitions.
    """
    logged = read_table(spark, root, "serve_log").where(C.usable_key(KEY)).groupBy(KEY).agg(
        F.min(F.struct("log_time", "uid", "activityid", "pre_id")).alias("_first")).select(KEY, "_first.*")
    clicks = sample_tables(spark, root).where(F.col(LABEL) == "1").select(KEY).distinct().withColumn("_click", F.lit(1))
    path = S.scratch_root(spark, "user_history")
    logged.join(clicks, KEY, "left").withColumn("clicked", F.coalesce("_click", F.lit(0))).drop("_click").write.parquet(
        f"{path}/impressions")
    impressions = spark.read.parquet(f"{path}/impressions")
    has_user = F.coalesce(~F.col("uid").isin(*NO_USER), F.lit(False))
    rows = UH.with_history(impressions.where(has_user), f"{path}/history", ranges)

    def same_as_last(column):
        last = F.col("previous_day")
        return F.when(last.isNull(), -1).otherwise(F.col(column).eqNullSafe(last[column]).cast("int"))

    def last_clicked(group):
        return F.coalesce(F.col(f"previous_{group}.clicked"), F.lit(-1))

    features = {
        "user_imp_rank": F.col("rank_all"),
        "user_activity_imp_rank": F.col("rank_activity"),
        "user_day_imp_rank": F.col("rank_day"),
        "user_day_activity_imp_rank": F.col("rank_day_activity"),
        "user_day_ticket_repeat_rank": F.col("rank_day_ticket"),
        "user_day_last_activityid_if_same": same_as_last("activityid"),
        "user_day_last_pre_id_if_same": same_as_last("pre_id"),
        "user_last_imp_if_click": last_clicked("all"),
        "user_activity_last_imp_if_click": last_clicked("activity"),
    }
    known = rows.select(KEY, "uid", *[f.cast("int").alias(name) for name, f in features.items()])
    return known.unionByName(impressions.where(~has_user).select(KEY, "uid"), allowMissingColumns=True)
