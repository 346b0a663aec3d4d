import pytest
from pyspark.sql import functions as F

from ctrflow.plans import feature_monitoring, model_monitoring, ranking
from ctrflow.streaming import monitors


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_equals_batch_and_restart_counts_once(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.001"
    from ctrflow.plans import storage as S

    base = S.scratch_root(spark, "stream_test")
    first = monitors.missing_rate_stream(spark, root, checkpoint=f"{base}/ck", out=f"{base}/out")
    batch = feature_monitoring.missing_rate_by_model_type(spark, root).select(first.columns)
    assert _rows(first) == _rows(batch)
    again = monitors.missing_rate_stream(spark, root, checkpoint=f"{base}/ck", out=f"{base}/out")
    assert _rows(again) == _rows(batch)


def test_calibration_stream_equals_backfill(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.001"
    from ctrflow.plans import storage as S

    base = S.scratch_root(spark, "calib_stream_test")
    s = monitors.calibration_stream(spark, root, checkpoint=f"{base}/ck", out=f"{base}/out")
    b = model_monitoring.calibration_backfill(spark, root).select(s.columns)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_plans_stay_on_the_jvm_and_avoid_cartesian_products(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.001"
    for df in [model_monitoring.calibration_backfill(spark, root), feature_monitoring.consistency_all_rows(spark, root),
               ranking.rank_features_by_day(spark, root), feature_monitoring.missing_rate_serve_log(spark, root),
               model_monitoring.served_auc_binned(spark, root), model_monitoring.calibration_by_media(spark, root)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.001"
    plan = model_monitoring.served_auc_binned(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<imp_id:string,pre_ctr:string,pt:string>" in plan
    assert "PushedFilters: [IsNotNull(imp_id)" in plan


@pytest.fixture
def counted(monkeypatch):
    """The score counts that jobs make and store, as frames whose plans can be looked at."""
    made, count = [], model_monitoring.M.score_counts
    monkeypatch.setattr(model_monitoring.M, "score_counts", lambda *a, **k: made.append(count(*a, **k)) or made[-1])
    return made


def test_measures_of_the_same_pairs_join_them_once(spark, data_dir, counted):
    root = f"{data_dir.rstrip('/')}/sf0.001"
    for job in (model_monitoring.calibration_backfill, model_monitoring.served_auc_by_day,
                model_monitoring.served_auc_by_segment, model_monitoring.served_thresholded_auc):
        counted.clear()
        assert "imp_id" not in job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
        joins = [c._jdf.queryExecution().optimizedPlan().toString().count("Join ") for c in counted]
        assert joins == [1]


def test_streams_resume_in_later_applications(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.001"
    first = _rows(monitors.served_score_histogram_stream(spark, root))
    checkpoint, out = monitors._folders(spark, "score_histogram", root, None, None)
    assert spark.sparkContext.applicationId not in checkpoint + out
    commits = spark.read.text(f"{checkpoint}/commits").count()
    assert _rows(monitors.served_score_histogram_stream(spark, root)) == first
    assert spark.read.text(f"{checkpoint}/commits").count() == commits


def test_served_unseen_by_day_agrees_with_day_coverage(spark, data_dir):
    from ctrflow.plans import encoding

    root = f"{data_dir.rstrip('/')}/sf0.01"
    by_day = {r.field: r for r in encoding.served_unseen_by_day(spark, root)
              .where(F.col("sample_date") == "20261101").collect()}
    cov = {r.field: r for r in encoding.vocabulary_coverage(spark, root, run_date="2026-11-02")
           .where(F.col("source") == "served").collect()}
    assert set(by_day) == set(cov) and len(cov) == 51
    for f, r in cov.items():
        assert (by_day[f].rows, by_day[f].unseen_rows) == (r.rows, r.unseen_rows)


def test_unsampled_daily_consistency_equals_the_all_rows_day(spark, data_dir):
    from ctrflow.sources.tables import read_table

    root = f"{data_dir.rstrip('/')}/sf0.01"
    serve, test = read_table(spark, root, "serve_log"), read_table(spark, root, "sample_test")
    full = feature_monitoring.consistency_frame(serve, test, "2026-11-02", n=None)
    day = feature_monitoring.consistency_all_rows(spark, root).where(F.col("check_date") == "20261101")
    assert _rows(full) == _rows(day.select(full.columns))
    sampled = feature_monitoring.consistency_frame(serve, test, "2026-11-02", n=150).collect()
    assert len(sampled) == 58 and all(r.sample_cnt <= 150 for r in sampled)


def test_daily_report_scans_one_partition_per_side(spark, data_dir, counted):
    from ctrflow.sources.tables import read_table

    root = f"{data_dir.rstrip('/')}/sf0.01"
    serve, test = read_table(spark, root, "serve_log"), read_table(spark, root, "sample_test")
    model_monitoring.calibration_frame(serve, test, "2026-11-02")
    plan = counted[0]._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(pt,20261101)" in plan or "In(pt, [20261101])" in plan
    assert "In(pt, [2026-11-02])" in plan or "EqualTo(pt,2026-11-02)" in plan
