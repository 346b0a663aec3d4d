"""Segment search against a brute-force version over made-up rows."""

from itertools import combinations

import numpy as np
import pytest

from ctrflow.operators import segments


def brute_force(rows, columns, min_pairs, min_score):
    ratio = sum(r["y"] for r in rows) / sum(r["p"] for r in rows)

    def measure(wanted):
        part = [r for r in rows if all(r[c] == v for c, v in wanted)]
        expected = sum(r["p"] for r in part) * ratio
        clicks = sum(r["y"] for r in part)
        return len(part), clicks, expected, (clicks - expected) / expected ** 0.5 if expected else 0.0

    found = {}
    for size in (1, 2):
        for names in combinations(columns, size):
            for values in {tuple(r[c] for c in names) for r in rows}:
                wanted = list(zip(names, values))
                n, clicks, expected, score = measure(wanted)
                inner = max((abs(measure([w])[3]) for w in wanted), default=0) if size == 2 else -1
                if n >= min_pairs and expected and abs(score) >= min_score and abs(score) > inner + 1e-6:
                    key = [x for w in wanted for x in w] + ["", ""] * (2 - size)
                    found[tuple(key)] = (n, clicks, expected, score)
    return found


@pytest.mark.parametrize("sent", [0, 1000])
def test_segments_equal_brute_force(spark, monkeypatch, sent):
    """One value pair is clicked far too often, one column is nearly unique, and one value has only scores of 0."""
    monkeypatch.setattr(segments, "BLOCK_ROWS", 120)
    monkeypatch.setattr(segments, "MAX_SENT_VALUES", sent)
    random, columns, rows = np.random.default_rng(8), ["a", "b", "c"], []
    for i in range(600):
        a, b = str(random.integers(0, 4)), str(random.integers(0, 3))
        rate = 0.9 if (a, b) == ("1", "2") else 0.2
        rows.append({"a": a, "b": b, "c": f"v{random.integers(0, 300)}", "y": int(random.random() < rate), "p": 0.0 if a == "3" else 0.25})
    frame = spark.createDataFrame(rows, "a string, b string, c string, y int, p double").repartition(3).cache()
    singles = segments.single_sums(frame, columns).cache()
    ratio = sum(r["y"] for r in rows) / sum(r["p"] for r in rows)
    doubles = segments.double_sums(frame, columns, singles, 5)
    got = segments.outlying_segments(singles, doubles, columns, ratio, 5, 1.0).collect()
    expected = brute_force(rows, columns, 5, 1.0)
    assert {tuple(r)[:4] for r in got} == set(expected) and len(got) == len(expected)
    assert ("a", "1", "b", "2") in expected
    for r in got:
        assert tuple(r)[4:] == pytest.approx(expected[tuple(r)[:4]], abs=1e-9)


def test_no_rows_give_no_segments(spark):
    frame = spark.createDataFrame([], "a string, b string, y int, p double")
    singles = segments.single_sums(frame, ["a", "b"])
    doubles = segments.double_sums(frame, ["a", "b"], singles, 1)
    assert segments.outlying_segments(singles, doubles, ["a", "b"], 0.0, 1, 0.0).count() == 0


def test_tasks_sum_a_quarter_of_the_column_pairs_each():
    parts = segments._pair_parts(51)
    assert [i for part in parts for i in part] == list(range(50)) and len(parts) == segments.PAIR_PARTS
    assert max(sum(50 - i for i in part) for part in parts) < 1.1 * 51 * 50 / 2 / segments.PAIR_PARTS


def test_one_column_has_no_pairs_and_keeps_missing_values_and_repeated_rows(spark):
    # Made-up rows, each of them twice, one without a value.
    frame = spark.createDataFrame([("x", 1, 0.5), (None, 0, 0.5)] * 2, "a string, y int, p double")
    singles = segments.single_sums(frame, ["a"])
    assert {(r["value"], r["pairs"], r["clicks"]) for r in singles.collect()} == {("x", 2, 2), (None, 2, 0)}
    assert segments.double_sums(frame, ["a"], singles, 1).count() == 0
