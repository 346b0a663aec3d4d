"""Monitoring jobs kept current while rows arrive, with Structured Streaming.

Single-table monitors (missing rates, score histogram, vocabulary) are
streaming aggregations whose state lives in the query's checkpoint; each
micro-batch writes the complete, small result table, so a replayed batch
rewrites the same output.

Monitors that pair two streams (calibration, consistency) land every
micro-batch of each source in its own batch folder (overwritten on replay,
so landing is idempotent) and then recompute only the serving days that
batch touched, replacing those report partitions. After both streams have
been read to the end the report equals the batch job over the same rows.

A restart with the same checkpoint folder resumes after the last committed
micro-batch, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.functions import columns as C
from ctrflow.operators import calibration as CAL
from ctrflow.operators import consistency as CONS
from ctrflow.operators import pairs as P
from ctrflow.plans import storage as S
from ctrflow.plans.feature_monitoring import ACCESS_COLUMNS, consistency_pairs
from ctrflow.plans.model_monitoring import stored_counts
from ctrflow.plans.snapshots import table_root
from ctrflow.sources.tables import KEY, LABEL, load_field_spec, table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table under `root` as a file stream (its schema taken from the files)."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = S._fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    # A table stored as a single file: stream its folder, filtered to that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Runs a stream over everything available now and waits for it to finish."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _overwrite_sink(path: str):
    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return sink


def _folders(spark: SparkSession, name: str, root: str, checkpoint: str | None, out: str | None
             ) -> tuple[str, str]:
    """Default checkpoint and result folders of a stream over the tables under `root`.

    They depend on the input folder and not on the application, so a restart over
    the same input resumes, while a stream over other input starts its own state.
    """
    base = table_root(spark, f"{name}_stream", root)
    return checkpoint or f"{base}/checkpoint", out or f"{base}/result"


# -- single-stream aggregations --------------------------------------------------------------

def missing_rate_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                        out: str | None = None) -> DataFrame:
    """Running missing rates of access-log identifiers per day and model type."""
    checkpoint, out = _folders(spark, "missing_rate", root, checkpoint, out)
    s = stream_table(spark, root, "access_log")
    agg = s.groupBy("pt", "model_type").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(C.is_present(F.col(c))).alias(c) for c in ACCESS_COLUMNS])
    _run(agg, _overwrite_sink(out), checkpoint, "complete")
    res = spark.read.parquet(out)
    long = res.select("pt", "model_type", "total", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("present")) for c in ACCESS_COLUMNS])))
    return long.select("pt", "model_type", "column_name", F.col("total").cast("long"),
                       F.col("present").cast("long"),
                       F.when(F.col("total") > 0, F.lit(100.0) * (F.lit(1.0) - F.col("present") / F.col("total")))
                       .alias("missing_rate"))


def served_score_histogram_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                                  out: str | None = None) -> DataFrame:
    """Live histogram of served probabilities per serving day and bucket (NULL bucket: unscored)."""
    checkpoint, out = _folders(spark, "score_histogram", root, checkpoint, out)
    s = stream_table(spark, root, "serve_log")
    p = C.parse_score(F.col("pre_ctr"))
    agg = s.select("pt", p.alias("p")).groupBy("pt", C.score_bucket(F.col("p")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_score"))
    _run(agg, _overwrite_sink(out), checkpoint, "complete")
    return spark.read.parquet(out).select("pt", F.col("bucket").cast("int"), F.col("rows").cast("long"),
                                          "mean_score")


def vocabulary_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                      out: str | None = None) -> DataFrame:
    """Normalized values of every model field with the first day each appeared and its row count."""
    checkpoint, out = _folders(spark, "vocabulary", root, checkpoint, out)
    spec = load_field_spec(spark, root)
    s = stream_table(spark, root, "sample_train").where(C.valid_key(KEY))
    long = s.select("pt", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("field"), C.normalize_category(F.col(f"`{f.name}`")).alias("value"))
        for f in spec.active])))
    agg = long.groupBy("field", "value").agg(F.min("pt").alias("first_pt"), F.count(F.lit(1)).alias("rows"))
    _run(agg, _overwrite_sink(out), checkpoint, "complete")
    return spark.read.parquet(out).select("field", "value", "first_pt", F.col("rows").cast("long"))


# -- two-stream reports ------------------------------------------------------------------------

def _land(spark: SparkSession, stream: DataFrame, landing: str, checkpoint: str,
          on_batch: Callable[[DataFrame], None]) -> None:
    def sink(df: DataFrame, batch_id: int) -> None:
        path = f"{landing}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        on_batch(spark.read.parquet(path))
    _run(stream, sink, checkpoint, "append")


def _days(df: DataFrame, col) -> list[str]:
    # The distinct serving days of one micro-batch: a handful of values.
    return sorted(r[0] for r in df.select(col.alias("d")).where(F.col("d").isNotNull()).distinct().collect())


def _landed(spark: SparkSession, landing: str) -> DataFrame | None:
    if not S.path_exists(spark, landing):
        return None
    return spark.read.parquet(landing).drop("batch_id")


def _two_stream_report(spark: SparkSession, root: str, name: str, serve_cols, test_cols,
                       build: Callable[[DataFrame, DataFrame, list[str]], DataFrame], day_col: str,
                       checkpoint: str | None, out: str | None) -> DataFrame:
    checkpoint, out = _folders(spark, name, root, checkpoint, out)
    land_serve, land_test = f"{out}_landing/serve", f"{out}_landing/test"

    def refresh(days: list[str]) -> None:
        serve, test = _landed(spark, land_serve), _landed(spark, land_test)
        if serve is None or test is None or not days:
            return
        report = build(serve, test, days)
        S.overwrite_partitions(report, out, day_col)

    serve_stream = stream_table(spark, root, "serve_log").select(*serve_cols)
    test_stream = stream_table(spark, root, "sample_test").select(*test_cols)
    _land(spark, serve_stream, land_serve, f"{checkpoint}/serve",
          lambda b: refresh(_days(b, F.col("pt"))))
    _land(spark, test_stream, land_test, f"{checkpoint}/test",
          lambda b: refresh(_days(b, C.serving_day_of_sample_pt(F.col("pt")))))
    if not S.path_exists(spark, out):
        return None
    # Partition discovery would read the day folders back as numbers.
    return spark.read.parquet(out).withColumn(day_col, F.col(day_col).cast("string"))


def calibration_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Calibration buckets, curves, AUC and log loss per serving day, updated as rows arrive."""
    def build(serve: DataFrame, test: DataFrame, days: list[str]) -> DataFrame:
        pairs = P.serve_label_pairs(serve, test, days=days)
        rows = CAL.calibration_rows(stored_counts(pairs, ["sample_date"]), ["sample_date"])
        return rows.select(*[c for c, _ in CAL.REPORT_COLUMNS], "sample_date")

    res = _two_stream_report(spark, root, "calibration", [KEY, "pt", "pre_ctr"], [KEY, "pt", LABEL], build,
                             "sample_date", checkpoint, out)
    if res is None:
        return spark.createDataFrame([], "sample_date string, " + ", ".join(f"{c} {t}" for c, t in CAL.REPORT_COLUMNS))
    return res.select("sample_date", *[c for c, _ in CAL.REPORT_COLUMNS])


def consistency_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Served-versus-training consistency rates per serving day, updated as rows arrive."""
    serve_cols = spark.read.parquet(table_path(root, "serve_log")).columns
    test_cols = spark.read.parquet(table_path(root, "sample_test")).columns

    def build(serve: DataFrame, test: DataFrame, days: list[str]) -> DataFrame:
        next_days = P._next_days(days)
        s = serve.where(F.col("pt").isin(days)).select(*serve_cols)
        t = test.where(F.col("pt").isin([f"{d[:4]}-{d[4:6]}-{d[6:8]}" for d in next_days])).select(*test_cols)
        pairs, shared = consistency_pairs(s, t)
        rates = CONS.consistency_rates(pairs, ["_day"], shared)
        return rates.select(F.col("_day").alias("check_date"), "column_name", "sample_cnt", *CONS.RATE_COLUMNS)

    res = _two_stream_report(spark, root, "consistency", serve_cols, test_cols, build, "check_date",
                             checkpoint, out)
    cols = ["check_date", "column_name", "sample_cnt", *CONS.RATE_COLUMNS]
    if res is None:
        return spark.createDataFrame([], "check_date string, column_name string, sample_cnt bigint, "
                                         + ", ".join(f"{c} double" for c in CONS.RATE_COLUMNS))
    return res.select(*cols)
