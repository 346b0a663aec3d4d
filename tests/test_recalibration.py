"""Monotone score curves against the min-max formula, and the recalibration job's laws."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrflow.operators import isotonic
from ctrflow.plans import model_monitoring


def brute_force(scores, labels):
    """The fitted value at each distinct score: the largest, over starts, of the smallest mean up to any end."""
    x = np.unique(scores)
    total, n = np.array([labels[scores == s].sum() for s in x]), np.array([(scores == s).sum() for s in x])
    sums, counts = np.concatenate([[0], np.cumsum(total)]), np.concatenate([[0], np.cumsum(n)])
    mean = lambda a, b: (sums[b + 1] - sums[a]) / (counts[b + 1] - counts[a])
    return x, np.array([max(min(mean(a, b) for b in range(i, len(x))) for a in range(i + 1)) for i in range(len(x))])


def test_curves_equal_brute_force_between_and_beyond_the_scores(spark):
    random = np.random.default_rng(4)
    groups = {"a": 150, "b": 40, "c": 1}
    data = {g: (np.round(random.random(n) ** 2, 2), random.integers(0, 2, n)) for g, n in groups.items()}
    data["d"] = (np.array([-3.0, 0.5, 7.0]), np.array([0, 1, 2]))
    rows = [(g, float(s), int(y), 1) for g, (scores, labels) in data.items() for s, y in zip(scores, labels)]
    curves = isotonic.monotone_curves(spark.createDataFrame(rows, "g string, score double, total long, n long").repartition(4), "g")
    asked = [(g, float(x), 1) for g in [*data, "none"] for x in [-9, -1, 0, 0.005, *random.random(60).round(3), 1, 1.5, 99]] + [("a", None, 1)]
    got = isotonic.on_curve(spark.createDataFrame(asked, "g string, x double, low int"), curves, "g", "x", "y").collect()
    assert len(got) == len(asked)
    for r in got:
        expected = None if r["g"] == "none" or r["x"] is None else np.interp(r["x"], *brute_force(*data[r["g"]]))
        assert r["y"] == (None if expected is None else pytest.approx(expected, abs=1e-12))


def test_recalibrated_scores_keep_rows_order_and_mean(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = model_monitoring.recalibrate_scores(spark, root).cache()
    served = spark.read.parquet(f"{root}/serve_log.parquet")
    assert got.count() == served.count()
    first = served.agg(F.min("pt")).first()[0]
    rows = got.where("pre_ctr IS NOT NULL").toPandas()
    assert (rows[rows["pt"] == first].eval("pre_ctr == calibrated")).all()
    pairs = model_monitoring.scored_pairs_frame(served, spark.read.parquet(f"{root}/sample_test.parquet")).toPandas()
    for day, part in rows.groupby("pt"):
        part = part.sort_values(["pre_ctr", "calibrated"])
        assert (part["calibrated"].diff().fillna(0) >= 0).all()
        earlier = pairs[pairs["sample_date"] < day]
        if 0 < len(earlier) < 400:
            assert np.allclose(part["calibrated"], np.interp(part["pre_ctr"], *brute_force(earlier["pre_ctr"].to_numpy(), earlier["label"].to_numpy())))
    assert got.where("pre_ctr IS NULL AND calibrated IS NOT NULL").count() == 0
