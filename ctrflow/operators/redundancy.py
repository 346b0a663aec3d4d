"""How much features tell about each other: exact joint counts for all pairs of columns.

Each task counts its rows in blocks. Values become numbers within the block, and
a pair of columns is counted on the pair of numbers, so what is shuffled is one
row per distinct value pair of a block and not one per pair of columns and row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000
#: Spreads the first value's hash before the second one's is added.
SPREAD = np.int64(0x1E3779B97F4A7C15)


def _block_counts(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(first, second, key, n) for every pair of columns and each value pair that occurs, a column with itself included."""
    columns = [np.unique(values[:, i], return_inverse=True) for i in range(values.shape[1])]
    for i, (own, first) in enumerate(columns):
        for j, (other, second) in enumerate(columns[i:], i):
            both = first * len(other) + second
            if len(own) * len(other) <= 4 * len(both):
                counts = np.bincount(both)
                found = np.flatnonzero(counts)
                counts = counts[found]
            else:
                found, counts = np.unique(both, return_counts=True)
            keys = own[found // len(other)] * SPREAD + other[found % len(other)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), x, np.int32)) for x in (i, j)] + [pa.array(keys), pa.array(counts.astype(np.int64))],
                names=["first", "second", "key", "n"])


def pair_sums(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """(first, second, rows, distinct, weighted) for each pair of column numbers, first <= second.

    `weighted` sums n * log2(n) over the counts n of the value pairs: all that
    entropies need. NULL counts as the text 'null'. Values are told apart by 64-bit hashes.
    """
    codes = F.array(*[F.xxhash64(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("null"))) for c in features])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).flatten().to_numpy().reshape(-1, len(features)))
            if sum(map(len, held)) >= BLOCK_ROWS:
                yield from _block_counts(np.concatenate(held))
                held = []
        if sum(map(len, held)):
            yield from _block_counts(np.concatenate(held))

    counts = rows.select(codes.alias("codes")).mapInArrow(run, "first int, second int, key long, n long").groupBy(
        "first", "second", "key").agg(F.sum("n").alias("n"))
    return counts.groupBy("first", "second").agg(
        F.sum("n").alias("rows"), F.count("*").alias("distinct"), F.sum(F.col("n") * F.log2("n")).alias("weighted"))


def _exact_zero(bits: Column) -> Column:
    """Sums of logarithms come out a little off zero."""
    return F.when(F.abs(bits) < 1e-10, 0.0).otherwise(bits)


def redundancy(sums: DataFrame, features: Sequence[str]) -> DataFrame:
    """(column_name, other_name, conditional_entropy, information_gain, explained) for ordered pairs of different columns.

    `sums` is what pair_sums returns, stored: it is small and used several times.
    """
    alone = sums.where("first = second")
    pairs = sums.where("first < second")
    pairs = pairs.select("first", "second", "weighted").union(pairs.select("second", "first", "weighted"))
    x = alone.select("first", "rows", F.col("weighted").alias("x"), F.col("distinct").alias("values"))
    y = alone.select("second", F.col("weighted").alias("y"))
    names = F.array(*map(F.lit, features))
    # H(X) = log2(N) - x/N, H(Y) = log2(N) - y/N and H(X, Y) = log2(N) - weighted/N.
    n, entropy = F.col("rows"), F.log2("rows") - F.col("x") / F.col("rows")
    gain = _exact_zero(F.log2(n) - (F.col("x") + F.col("y") - F.col("weighted")) / n)
    left = _exact_zero((F.col("y") - F.col("weighted")) / n)
    explained = F.when(F.col("values") > 1, F.when(left == 0, 1.0).otherwise(gain / entropy))
    return pairs.join(x, "first").join(y, "second").select(
        names[F.col("first")].alias("column_name"), names[F.col("second")].alias("other_name"),
        left.alias("conditional_entropy"), gain.alias("information_gain"), explained.alias("explained"))
