"""A user's history cut into ranges gives what one pass over the user's whole history gives."""

import datetime as dt
import random

import pytest

from ctrflow.operators.user_history import GROUPS, with_history

SCHEMA = "imp_id string, uid string, log_time timestamp, activityid string, pre_id string, clicked int"


def one_pass(rows):
    found, seen = {}, {}
    for imp, uid, time, activity, ticket, _ in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        values = {"uid": uid, "day": time.date(), "activityid": activity, "pre_id": ticket}
        for name, key in GROUPS.items():
            earlier = seen.setdefault((name, *[values[c] for c in key]), [])
            found[imp, name] = (len(earlier) + 1, earlier[-1] if earlier else None)
            earlier.append(imp)
    return found


@pytest.mark.parametrize("ranges", [None, 1, 9])
def test_ranges_carry_the_history_of_users_who_cross_them(spark, tmp_path, ranges):
    rng = random.Random(5)
    start = dt.datetime(2026, 10, 30, 23, 0)
    # Made-up log: user 'm' holds most rows, many at the same second, some without activity or ticket.
    rows = [(f"i{n}", rng.choice(["a", "m", "m", "m", "m", "z"]), start + dt.timedelta(minutes=rng.randrange(150)),
             rng.choice([None, "", "x", "y"]), rng.choice([None, "t", "u"]), rng.randrange(2)) for n in range(600)]
    got = with_history(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "ranges"), ranges).collect()
    expected = one_pass(rows)
    assert len(got) == len(rows)
    for r in got:
        for name in GROUPS:
            previous = r[f"previous_{name}"]
            assert (r[f"rank_{name}"], previous and previous["imp_id"]) == expected[r["imp_id"], name]


def test_no_impressions(spark, tmp_path):
    assert with_history(spark.createDataFrame([], SCHEMA), str(tmp_path / "ranges")).count() == 0
