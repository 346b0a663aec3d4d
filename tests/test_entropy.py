import pytest

from ctrflow.operators import entropy as E


def test_gain_ratio_golden(spark):
    labels = ["1", "1", "0", "0"]
    features = {
        "same": ["p", "p", "q", "q"],
        "indep": ["p", "q", "p", "q"],
        "with_null": ["p", "p", "p", None],
        "unique": ["1", "2", "3", "4"],
        "constant": ["x", "x", "x", "x"],
    }
    names = list(features)
    rows = [tuple(["d", labels[i]] + [features[n][i] for n in names]) for i in range(4)]
    schema = "pt string, ctr_label string, " + ", ".join(f"{n} string" for n in names)
    df = spark.createDataFrame(rows, schema)
    out = {r.column_name: r for r in E.entropy_breakdown(E.contingency(df, ["pt"], names, "ctr_label"),
                                                          E.label_entropy(df, ["pt"], "ctr_label"), ["pt"]).collect()}
    expect = {
        "same": (1, 0, 1, 1), "indep": (1, 1, 0, 0), "with_null": (0.811278, 0.688722, 0.311278, 0.383689),
        "unique": (2, 0, 1, 0.5), "constant": (0, 1, 0, None),
    }
    for name, (hx, hyx, gain, ratio) in expect.items():
        r = out[name]
        assert r.entropy == pytest.approx(hx, abs=1e-6)
        assert r.conditional_entropy == pytest.approx(hyx, abs=1e-6)
        assert r.information_gain == pytest.approx(gain, abs=1e-6)
        assert (r.gain_ratio is None) if ratio is None else r.gain_ratio == pytest.approx(ratio, abs=1e-6)
        assert r.label_entropy == pytest.approx(1.0)
    ranked = E.rank_by_gain_ratio(E.entropy_breakdown(E.contingency(df, ["pt"], names, "ctr_label"),
                                                      E.label_entropy(df, ["pt"], "ctr_label"), ["pt"]), ["pt"])
    order = [r.column_name for r in sorted(ranked.collect(), key=lambda r: r["rank"])]
    assert order == ["indep", "with_null", "unique", "same", "constant"]
