from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ctrflow.functions import columns as C
from ctrflow.operators import consistency as CONS
from ctrflow.operators import profile as PR
from ctrflow.plans import feature_monitoring


def test_rates_of_the_golden_pairs(spark):
    # Served and training values of keys a..g; key e has a second, different offline row.
    online = [("a", ""), ("b", ""), ("c", "x"), ("d", "x"), ("e", "x"), ("f", None), ("g", "x")]
    offline = [("a", ""), ("b", "x"), ("c", ""), ("d", "X"), ("e", "x"), ("e", "y"), ("f", "x")]
    on = spark.createDataFrame([(k, "d1", v) for k, v in online], "imp_id string, day string, f string")
    off = spark.createDataFrame([(k, "d1", v) for k, v in offline], "imp_id string, day string, f string")
    on1 = CONS.first_row_per_key(on, ["imp_id", "day"], ["imp_id", "f"])
    off1 = CONS.first_row_per_key(off, ["imp_id", "day"], ["imp_id", "f"])
    pairs = CONS.paired_columns(on1, off1, "day", ["f"])
    r = CONS.consistency_rates(pairs, ["day"], ["f"]).collect()[0]
    assert r.sample_cnt == 6
    assert [r[c] for c in CONS.RATE_COLUMNS] == [0.33333, 0.33333, 0.16667, 0.16667, 0.16667, 0.33333]
    # Law: online missing = both missing + online only.
    assert round(r.online_is_null * 6) == round(r.online_offline_is_null * 6) + round(r.online_is_null_offline_not_null * 6)


def test_rate_rounds_half_up_exactly(spark):
    cases = [(k, n) for n in (1, 3, 7, 1600, 99999) for k in range(0, n + 1, max(1, n // 97))]
    df = spark.createDataFrame(cases, "k long, n long").select("k", "n", C.rate_half_up("k", "n").alias("r"))
    for row in df.collect():
        expected = float((Decimal(row.k) / Decimal(row.n)).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP))
        assert row.r == expected, (row.k, row.n)


def test_missing_rate_counts_only_null_and_empty(spark):
    # Seven made-up served values: '' twice, NULL once, and present values including ' ' and 'null'.
    vals = ["", "", None, "x", " ", "null", "NULL"]
    df = spark.createDataFrame([("d", v) for v in vals], "pt string, mac string")
    r = PR.missing_counts(df, ["pt"], ["mac"]).collect()[0]
    rate = spark.createDataFrame([(r.total, r.present)], "t long, p long").select(
        C.percent_text(PR.missing_rate(F.col("t"), F.col("p"))).alias("txt")).collect()[0].txt
    assert (r.total, r.present, rate) == (7, 4, "42.85714%")


def test_uniform_sample_is_bounded_and_repeatable(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("imp_id"), (F.col("id") % 7).alias("v"))
    a = CONS.uniform_sample(df, 300, 42).collect()
    b = CONS.uniform_sample(df.repartition(5), 300, 42).collect()
    assert len(a) == 300 and sorted(a) == sorted(b)
    assert CONS.uniform_sample(df, 10000, 1).count() == 5000


def test_daily_rates_draw_their_sample_once(spark, tmp_path):
    # Made-up rows: a key served twice, keys that identify nothing, NULL and '' as values.
    served = [("k1", "ios"), ("k1", "android"), ("k2", None), ("k3", ""), ("k4", "ios"), (None, "x"), ("", "x"), ("b", "x")]
    tested = [("k1", "android"), ("k2", None), ("k3", "x"), ("k3", "y"), (None, "x"), ("", "x"), ("b", "x")]
    for name, rows, pt in (("serve", served, "20261101"), ("test", tested, "2026-11-02")):
        spark.createDataFrame([(*r, pt) for r in rows], "imp_id string, os_type string, pt string").write.parquet(f"{tmp_path}/{name}")
    serve, test = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("serve", "test"))
    rates = feature_monitoring.consistency_frame(serve, test, "2026-11-02")
    assert not any(f"{tmp_path}/serve" in f for f in rates.inputFiles())
    found = {r.column_name: [r.sample_cnt, *(r[c] for c in CONS.RATE_COLUMNS)] for r in rates.collect()}
    assert found["os_type"] == [3, 0.33333, 0.0, 0.0, 0.33333, 0.0, 0.0] and found["imp_id"] == [3] + [0.0] * 6
    assert feature_monitoring.consistency_frame(serve, test, "2026-11-05").count() == 0


def test_repeated_keys_pair_by_their_smallest_row_without_carrying_other_columns(spark):
    # Made-up rows: k1 is served twice and its smaller uid counts; NULL sorts first; k3 comes as an exact copy.
    served = [("u2", "k1", "a", "t1", "d1"), ("u1", "k1", "b", "t9", "d1"), ("u1", "k1", "b", "t0", "d1"), ("u1", "k2", "x", "t1", "d1"),
              (None, "k2", None, "t2", "d1"), ("u3", "k3", "", None, "d1"), ("u3", "k3", "", None, "d1"), ("u1", None, "x", "t", "d1"), ("u1", "b", "x", "t", "d1")]
    tested = [("1", "k1", "b", "d2"), ("0", "k2", None, "d2"), ("1", "k2", "x", "d2"), (None, "k3", "c", "d2"), ("1", "b", "x", "d2")]
    days = {"d1": "20261101", "d2": "2026-11-02"}
    serve = spark.createDataFrame([(*r[:4], days[r[4]]) for r in served], "uid string, imp_id string, f string, log_time string, pt string")
    test = spark.createDataFrame([(*r[:3], days[r[3]]) for r in tested], "ctr_label string, imp_id string, f string, pt string")
    pairs, shared = feature_monitoring.consistency_pairs(serve, test)
    assert shared == ["imp_id", "f", "pt"]
    assert {(r.imp_id, r.on_1, r.off_1, r.on_2, r.off_2) for r in pairs.collect()} == {
        ("k1", "b", "b", "20261101", "2026-11-02"), ("k2", None, None, "20261101", "2026-11-02"), ("k3", "", "c", "20261101", "2026-11-02")}
    sums = [line for line in pairs._jdf.queryExecution().executedPlan().toString().splitlines() if "partial_min(" in line]
    assert sums and not any("log_time" in line for line in sums)


def test_sides_that_share_only_the_key_still_pair(spark):
    serve = spark.createDataFrame([("k1", "20261101"), ("k1", "20261101")], "imp_id string, pt string")
    test = spark.createDataFrame([("k1", "2026-11-02"), ("k1", "2026-11-02")], "imp_id string, pt string")
    assert feature_monitoring.consistency_pairs(serve, test)[0].count() == 1
