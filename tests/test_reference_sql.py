"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from ctrflow.plans import encoding, feature_monitoring, model_monitoring, ranking, search_logs, upkeep
from ctrflow.plans.reference_sql import reference_sql, reference_sql_names

TABLES = ["field_spec", "serve_log", "sample_train", "sample_test", "access_log", "sample_tsv", "fs_listing",
          "train_log"]
MODULES = [model_monitoring, feature_monitoring, ranking, encoding, search_logs, upkeep]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir.rstrip('/')}/{scale}"
    if scale == "odd" and not os.path.isdir(root):
        pytest.skip("no odd tables beside the scale folders")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    got = job(name)(spark, root)
    cols = got.columns
    rel = con.sql(reference_sql(name))

    def key(r):
        return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else "" if x is None else str(x)) for x in r)

    spark_rows = sorted((tuple(_norm(x) for x in r) for r in got.collect()), key=key)
    idx = [rel.columns.index(c) for c in cols]
    duck_rows = sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=key)
    assert len(spark_rows) == len(duck_rows)
    for a, b in zip(spark_rows, duck_rows):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
