"""Weighted click models: the stand-in's measures against plain formulas, and what training reaches."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrflow.operators import metrics as M
from ctrflow.plans import weighted_modeling as W


def table(root, name, where="true"):
    return duckdb.execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet') WHERE {where}").df()


def category(value):
    return "null" if value is None or value == "" else "".join(c.lower() for c in value)


def number(value):
    try:
        x = float(value)
    except (TypeError, ValueError):
        return 0.0
    return x if np.isfinite(x) else 0.0


def test_stand_in_measures_equal_plain_formulas(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    fields = table(root, "field_spec", "list_pos IS NOT NULL").sort_values("list_pos")["field"].tolist()
    train, test = table(root, "sample_train", "pt = '2026-11-02'"), table(root, "sample_test", "pt = '2026-11-02'")
    known = train[train["imp_id"].notna() & (train["imp_id"] != "b")]
    numbers = {}
    for f in fields:
        values = {"null"} if f.endswith("_stat_ctr") else {"null", *map(category, known[f])}
        numbers |= {(f, v): len(numbers) + i for i, v in enumerate(sorted(values))}
    y = np.array([float(x) if x in ("0", "1") else np.nan for x in test["ctr_label"]])
    test, y = test[~np.isnan(y)], y[~np.isnan(y)]
    rate = [f.endswith("_stat_ctr") for f in fields]
    ids = np.array([[numbers.get((f, "null" if r else category(v)), numbers[f, "null"]) for f, r, v in zip(fields, rate, row)]
                    for row in test[fields].itertuples(index=False)])
    x = np.array([[number(v) if r else 1.0 for r, v in zip(rate, row)] for row in test[fields].itertuples(index=False)])
    i, k, b = np.arange(len(numbers))[:, None], np.arange(32), np.arange(400)
    w, v = ((7 * i[:, 0]) % 17 - 8) / 64, ((31 * i + 17 * k) % 33 - 16) / 256
    parts = v[ids] * x[:, :, None]
    logit = (w[ids] * x).sum(1) + 0.5 * (parts.sum(1) ** 2 - (parts ** 2).sum(1)).sum(1)
    h = parts.reshape(len(test), -1)
    for layer in (1, 2, 3):
        h = np.maximum(0, h @ (((13 * np.arange(h.shape[1])[:, None] + 7 * b + layer) % 9 - 4) / 128))
        h = (h - b % 5 / 64) / np.sqrt((1 + b % 3) / 64 + 0.001)
    p = 1 / (1 + np.exp(-logit - h @ ((5 * b % 7 - 3) / 64)))
    losses = {"log_loss": np.mean(-y * np.log(p) - (1 - y) * np.log1p(-p)), "square_loss": np.mean((p - y) ** 2)}
    penalties = {"l2": 0.0001 * 0.5 * ((w ** 2).sum() + (v ** 2).sum()), "l1": 0.0001 * (np.abs(w).sum() + np.abs(v).sum())}
    got = W.evaluate_weighted_deepfm(spark, root, "2026-11-02").collect()
    assert {(r["loss_type"], r["reg_type"]) for r in got} == {(a, b) for a in losses for b in penalties}
    for r in got:
        loss, penalty = losses[r["loss_type"]], penalties[r["reg_type"]]
        assert r["rows"] == len(y) and 0 < r["auc"] < 1
        assert (r["data_loss"], r["penalty"], r["loss"]) == pytest.approx((loss, penalty, loss + penalty), rel=1e-6)


def test_rates_are_numbers_and_anything_else_is_zero(spark, data_dir):
    from ctrflow.sources.tables import Field

    rate = Field("media_stat_ctr", "f1", "media", 1, 0)
    rows = spark.createDataFrame([("0.125",), ("",), (None,), ("null",), ("NaN",), ("Infinity",), ("1e999",)], "media_stat_ctr string")
    assert [r[0] for r in rows.select(W.feature_value(rate)).collect()] == [0.125, 0, 0, 0, 0, 0, 0]


def test_training_on_twenty_thousand_rows_ranks_clicks(spark, data_dir):
    scored = W.train_weighted_deepfm(spark, os.path.join(data_dir, "sf0.1")).cache()
    low, high, missing = scored.agg(F.min("prob"), F.max("prob"), F.count_if(F.col("prob").isNull() | F.isnan("prob"))).first()
    assert 0 < low <= high < 1 and missing == 0
    counts = M.score_counts(scored.select(F.lit(1).alias("g"), F.col("prob").alias("p"), F.col("label").try_cast("double").alias("y")), ["g"])
    assert M.exact_auc(counts, ["g"]).first()["auc"] >= 0.60
