"""How far a click probability moves when single fields of a row are exchanged.

A row is scored in full once. For each field, only what the field touches is
worked out anew: its part of the linear and pairwise sums and of the first
hidden layer. Rows in which the field doesn't differ are left out.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrflow.models import network as N

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _deep(p: N.DeepFMParams, first: np.ndarray) -> np.ndarray:
    """The deep part of the score from the first hidden layer's inputs."""
    h = first
    for i in range(len(p.layers)):
        if i:
            h = h @ p.layers[i] + p.layer_biases[i]
        h = np.maximum(h, 0.0)
        if p.norms:
            scale, centre, mean, variance = p.norms[i].astype(np.float64)
            h = scale * (h - mean) / np.sqrt(variance + N.NORM_EPSILON) + centre
    return h @ p.out_w + p.out_b[0]


def probability_shifts(p: N.DeepFMParams, ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """|change in probability| per row: a column for each field exchanged alone, and a last one for all at once."""
    rows, fields = ids.shape
    k = p.factors
    w, v = p.w[ids].astype(np.float64), p.v[ids].astype(np.float64)
    new_w, new_v = p.w[others].astype(np.float64), p.v[others].astype(np.float64)
    linear, total, squares = w.sum(axis=1), v.sum(axis=1), (v * v).sum(axis=(1, 2))
    weights = p.layers[0].astype(np.float64)
    first = v.reshape(rows, -1) @ weights + p.layer_biases[0]

    def probability(linear, total, squares, first):
        return N.sigmoid(p.bias[0] + linear + 0.5 * ((total * total).sum(axis=1) - squares) + _deep(p, first))

    before = probability(linear, total, squares, first)
    shifts = np.zeros((rows, fields + 1))
    for f in range(fields):
        at = np.flatnonzero(ids[:, f] != others[:, f])
        if len(at):
            old, new = v[at, f], new_v[at, f]
            after = probability(linear[at] - w[at, f] + new_w[at, f], total[at] - old + new,
                                squares[at] - (old * old).sum(axis=1) + (new * new).sum(axis=1),
                                first[at] + (new - old) @ weights[f * k:(f + 1) * k])
            shifts[at, f] = np.abs(after - before[at])
    at = np.flatnonzero((ids != others).any(axis=1))
    if len(at):
        new = new_v[at]
        after = probability(new_w[at].sum(axis=1), new.sum(axis=1), (new * new).sum(axis=(1, 2)),
                            new.reshape(len(at), -1) @ weights + p.layer_biases[0])
        shifts[at, fields] = np.abs(after - before[at])
    return shifts


def shift_summary(pairs: DataFrame, make: Callable[[], N.DeepFMParams], names: list[str]) -> DataFrame:
    """(field, pairs, changed, mean_shift, max_shift) for each named field and for 'all', from pairs(ids, others).

    `make` gives the model inside a task. Each task sends one row per field.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p, n, changed, total, largest = None, 0, 0, 0.0, 0.0
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.iloc[start:start + 2000]
                p = p or make()
                ids, others = np.stack(part["ids"].to_numpy()), np.stack(part["others"].to_numpy())
                shifts, differs = probability_shifts(p, ids, others), ids != others
                n += len(part)
                changed = changed + np.append(differs.sum(axis=0), differs.any(axis=1).sum())
                total, largest = total + shifts.sum(axis=0), np.maximum(largest, shifts.max(axis=0))
        if n:
            yield pd.DataFrame({"field": [*names, "all"], "pairs": n, "changed": changed, "total": total, "largest": largest})

    spark = pairs.sparkSession
    parts = pairs.select("ids", "others").mapInPandas(run, "field string, pairs long, changed long, total double, largest double")
    sums = parts.groupBy("field").agg(F.sum("pairs").alias("pairs"), F.sum("changed").alias("changed"),
                                      F.sum("total").alias("total"), F.max("largest").alias("max_shift"))
    return spark.createDataFrame([(n,) for n in [*names, "all"]], "field string").join(sums, "field", "left").select(
        "field", F.coalesce("pairs", F.lit(0)).alias("pairs"), F.coalesce("changed", F.lit(0)).alias("changed"),
        (F.col("total") / F.col("pairs")).alias("mean_shift"), "max_shift")
