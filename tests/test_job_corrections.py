"""Edge cases of the daily jobs: one class only, capital sigma, early run dates, restarted trials."""

import numpy as np

from ctrflow.functions import columns as C
from ctrflow.operators import metrics as M
from ctrflow.plans import modeling, search_logs


def test_thresholded_auc_is_null_when_a_class_is_absent(spark):
    rows = spark.createDataFrame([("a", 0.2, 3, 0), ("a", 0.7, 1, 0), ("b", 0.2, 0, 1), ("b", 0.7, 1, 0)],
                                 "g string, p double, pos long, neg long")
    got = {r["g"]: (r["pairs"], r["auc"]) for r in M.thresholded_auc(rows, ["g"]).collect()}
    assert got == {"a": (4, None), "b": (2, 1.0)}


def test_categories_are_lower_cased_character_by_character(spark):
    rows = spark.createDataFrame([("ΟΔΟΣ",), ("IOS",), ("",), (None,)], "v string")
    assert [r[0] for r in rows.select(C.normalize_category("v")).collect()] == ["οδοσ", "ios", "null", "null"]


def test_training_curves_keep_restarts_apart(spark, tmp_path):
    """The log lines are made up for the test."""
    path = "/logs/search/20240101/s1/stage2_trial07.log"
    lines = ["x start trial=7 params: a=1", "global_step = 10: auc = 0.5, loss = 0.3", "loss = 0.2", "x start trial=7",
             "auc = nan, global_step = 10, loss = 0.25"]
    spark.createDataFrame([(path, i + 1, x) for i, x in enumerate(lines)], "log_path string, line_no int, line string") \
        .write.parquet(f"{tmp_path}/train_log.parquet")
    got = [tuple(r)[1:] for r in search_logs.training_log_curve(spark, str(tmp_path)).orderBy("line_no").collect()]
    assert got == [(2, 2, 7, 1, 10, 0.5, 0.3), (5, 2, 7, 2, 10, None, 0.25)]


def test_weight_listing_leaves_the_exported_model_as_it_is(spark, data_dir, tmp_path):
    root = str(tmp_path)
    trained = spark.createDataFrame([("w", 0, [0.5, 0.25])], "tensor string, row long, vals array<float>")
    modeling.store_model(modeling.model_table(spark, "", root), trained, ["f1"], "20261102")
    for _ in range(2):
        got = modeling.dump_model_weights(spark, f"{data_dir}/sf0.001", "2026-11-02", root).collect()
        assert sorted(map(tuple, got)) == [("w", 0, 0, 0.5), ("w", 0, 1, 0.25)]
