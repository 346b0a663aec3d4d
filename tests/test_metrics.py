import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from ctrflow.operators import calibration as CAL
from ctrflow.operators import metrics as M

GOLDEN = [(0.97, 1), (0.96, 0), (0.62, 1), (0.62, 0), (0.15, 1), (0.12, 0), (0.02, 0), (1.0, 1)]


def _counts(spark, rows, groups=None):
    data = [(g, float(p), float(y)) for g, p, y in rows] if groups else [("d", float(p), float(y)) for p, y in rows]
    df = spark.createDataFrame(data, "g string, p double, y double")
    return M.score_counts(df, ["g"])


def brute_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


def test_calibration_golden(spark):
    rows = {r["pre_ctr_section"]: r for r in CAL.calibration_rows(_counts(spark, GOLDEN), ["g"]).collect()}
    assert len(rows) == 21
    b0, b7, b17, b19 = rows["[0.95, 1.0)"], rows["[0.6, 0.65)"], rows["[0.1, 0.15)"], rows["[0.0, 0.05)"]
    assert (b0.neg_cnt, b0.pos_cnt) == (1, 1) and b0.pre_ctr_avg == pytest.approx(0.965)
    assert b0.precision == 0.5 and b0.recall == pytest.approx(1 / 3) and b0.f1 == pytest.approx(0.4)
    assert b7.recall == pytest.approx(2 / 3) and b7.f1 == pytest.approx(0.571429, abs=1e-6)
    # 0.15 falls in bucket 17 in double arithmetic.
    assert b17.bucket == 17 and (b17.neg_cnt, b17.pos_cnt) == (1, 1) and b17.pre_ctr_avg == pytest.approx(0.135)
    assert b19.precision == pytest.approx(3 / 7) and b19.f1 == pytest.approx(0.6)
    empty = rows["[0.5, 0.55)"]
    assert empty.neg_cnt == 0 and empty.pre_ctr_avg is None and empty.stat_ctr is None
    total = rows["total"]
    # Score 1.0 is outside the buckets but inside AUC and log loss.
    assert (total.neg_cnt, total.pos_cnt) == (4, 3)
    assert total.auc == pytest.approx(0.78125)
    assert total.log_loss == pytest.approx(0.842514, abs=1e-6)


def test_exact_auc_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    data = []
    for g in ("a", "b", "c"):
        for _ in range(300):
            p = rng.choice([0.0, 0.1, 0.5, 0.5, 1.0, rng.random()])
            data.append((g, round(p, 2), float(rng.random() < p * 0.8 + 0.1)))
    data.append(("d", 0.3, 1.0))  # one class only
    got = {r["g"]: r["auc"] for r in M.exact_auc(_counts(spark, data, groups=True), ["g"]).collect()}
    for g in ("a", "b", "c"):
        assert got[g] == pytest.approx(brute_auc([(p, y) for gg, p, y in data if gg == g]), abs=1e-12)
    assert got["d"] is None


def test_exact_auc_small_ranges_equal_large(spark):
    rng = random.Random(3)
    data = [("x", rng.random(), float(rng.random() < 0.3)) for _ in range(500)]
    c = _counts(spark, data, groups=True)
    a = M.exact_auc(c, ["g"], ranges=3).collect()[0]["auc"]
    b = M.exact_auc(c, ["g"], ranges=4096).collect()[0]["auc"]
    assert a == pytest.approx(b, abs=1e-12)


def brute_thresholded(rows):
    t = [i / 199 for i in range(200)]
    t[0], t[-1] = -1e-7, 1 + 1e-7
    P = sum(1 for _, y in rows if y == 1)
    N = len(rows) - P
    tpr = [sum(1 for p, y in rows if y == 1 and p > x) / P for x in t]
    fpr = [sum(1 for p, y in rows if y == 0 and p > x) / N for x in t]
    return abs(sum((fpr[i] - fpr[i + 1]) * (tpr[i] + tpr[i + 1]) / 2 for i in range(199)))


def test_thresholded_auc_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.choice([rng.random(), 3 / 199, 0.0, 1.0, 100 / 199]), float(rng.random() < 0.4)) for _ in range(400)]
    got = M.thresholded_auc(_counts(spark, rows), ["g"]).collect()[0]
    assert got["pairs"] == 400
    assert got["auc"] == pytest.approx(brute_thresholded(rows), abs=1e-12)


def test_binned_auc_within_tolerance(spark):
    rng = random.Random(5)
    rows = [("d", rng.random() ** 2, float(rng.random() < 0.3)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, p double, y double")
    got = M.binned_auc(df, ["g"]).collect()[0]
    assert got["auc"] == pytest.approx(brute_auc([(p, y) for _, p, y in rows]), abs=0.002)


def test_log_loss_clips_extreme_scores(spark):
    rows = [(0.0, 1.0), (1.0, 0.0), (0.5, 1.0)]
    got = M.log_loss(_counts(spark, rows), ["g"]).collect()[0]
    expected = (-math.log(1e-15) - math.log(1.0 - (1.0 - 1e-15)) - math.log(0.5)) / 3
    assert got["log_loss"] == pytest.approx(expected, rel=1e-6)
    assert got["pairs"] == 3 and got["positives"] == 2


def test_calibration_rows_do_not_change_under_repartition(spark):
    rng = random.Random(2)
    rows = [(rng.random(), float(rng.random() < 0.2)) for _ in range(300)]
    df = spark.createDataFrame([("d", p, y) for p, y in rows], "g string, p double, y double")
    a = sorted(map(tuple, CAL.calibration_rows(M.score_counts(df, ["g"]), ["g"]).collect()), key=repr)
    b = sorted(map(tuple, CAL.calibration_rows(M.score_counts(df.repartition(7), ["g"]), ["g"]).collect()), key=repr)
    assert [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in a] == \
           [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in b]
    recalls = [r.recall for r in sorted(CAL.bucket_rows(M.score_counts(df, ["g"]), ["g"]).collect(),
                                        key=lambda r: r.bucket)]
    assert all(a <= b for a, b in zip(recalls, recalls[1:]))
