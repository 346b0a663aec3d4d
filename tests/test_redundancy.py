import math
import os
from collections import Counter

import numpy as np
import pytest

from ctrflow.operators import redundancy
from ctrflow.plans import ranking


def entropy(values):
    n = len(values)
    return -sum(c / n * math.log2(c / n) for c in Counter(values).values())


def test_pairs_equal_brute_force_over_several_blocks(spark, monkeypatch):
    """Made-up columns: one determines another, one is constant, one is nearly unique, and NULL equals 'null'."""
    monkeypatch.setattr(redundancy, "BLOCK_ROWS", 150)
    random = np.random.default_rng(6)
    a = random.integers(0, 9, 700)
    rows = [(str(x), str(x // 3), "same", str(random.integers(0, 600)), random.choice([None, "null", "", "A", "a"])) for x in a]
    names = ["a", "third", "same", "many", "odd"]
    frame = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).repartition(3)
    got = {(r["column_name"], r["other_name"]): r for r in redundancy.redundancy(redundancy.pair_sums(frame, names).cache(), names).collect()}
    assert len(got) == 20
    columns = {n: ["null" if r[i] is None else r[i] for r in rows] for i, n in enumerate(names)}
    for (x, y), r in got.items():
        own, joint = entropy(columns[x]), entropy(list(zip(columns[x], columns[y])))
        left = joint - entropy(columns[y])
        assert (r["conditional_entropy"], r["information_gain"]) == pytest.approx((left, own - left), abs=1e-9)
        assert r["information_gain"] == pytest.approx(got[y, x]["information_gain"], abs=1e-12)
        assert r["explained"] == (None if x == "same" else pytest.approx((own - left) / own, abs=1e-9))
    assert got["third", "a"]["explained"] == 1 and got["a", "third"]["explained"] < 1


def test_entropies_agree_with_the_gain_report(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pairs = ranking.feature_redundancy(spark, root).collect()
    assert len(pairs) == 55 * 54
    own = {r["column_name"]: r["entropy"] for r in ranking.information_gain_report(spark, root).collect()}
    assert all(r["conditional_entropy"] + r["information_gain"] == pytest.approx(own[r["column_name"]], abs=1e-9) for r in pairs)
