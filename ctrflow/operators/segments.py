"""Sums over all segments of one or two column values, to find where scores and outcomes part.

A segment of two values can't hold more rows than either value alone. So single
values are summed first, and only those frequent enough are paired.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000
# Up to this many frequent values (8 bytes each) go to the tasks, which then leave out all others at once.
# With more of them every value is paired; the results are the same.
MAX_SENT_VALUES = 4_000_000
# The column pairs are summed in so many parts, each in tasks of its own: a task holds the sums of one part only.
PAIR_PARTS = 4
SUMS = {"pairs": "long", "clicks": "long", "score_sum": "double"}


def single_sums(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(field, value, code, pairs, clicks, score_sum) per column number and value of rows(columns..., p, y)."""
    long = rows.select("p", "y", F.inline(F.array(*[
        F.struct(F.lit(i).alias("field"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(columns)])))
    sums = long.groupBy("field", "value").agg(
        F.count("*").alias("pairs"), F.sum("y").cast("long").alias("clicks"), F.sum("p").alias("score_sum"))
    return sums.withColumn("code", F.xxhash64("value"))


def _pair_parts(columns: int) -> list[range]:
    """Ranges of first columns that have about equally many columns to pair with, those after them."""
    wanted, parts, start, pairs = columns * (columns - 1) / 2 / PAIR_PARTS, [], 0, 0
    last = max(columns - 2, 0)
    for i in range(last + 1):
        pairs += columns - 1 - i
        if pairs >= wanted * (len(parts) + 1) or i == last:
            parts.append(range(start, i + 1))
            start = i + 1
    return parts


def _block_sums(codes: np.ndarray, p: np.ndarray, y: np.ndarray, frequent: list[np.ndarray] | None, firsts: range) -> Iterator[pa.RecordBatch]:
    """The sums of all pairs whose first column is in `firsts`; `codes` has the columns from there on."""
    columns = []
    for i in range(codes.shape[1]):
        values, numbers = np.unique(codes[:, i], return_inverse=True)
        used = np.ones(len(values), bool) if frequent is None else np.isin(values, frequent[firsts.start + i])
        columns.append((values, numbers, np.flatnonzero(used[numbers]), used[numbers]))
    for i, (own, first, rows, _) in enumerate(columns[:len(firsts)]):
        for j in range(i + 1, len(columns)):
            other, second, _, used = columns[j]
            both = rows[used[rows]]
            if not len(both):
                continue
            found, where = np.unique(first[both] * len(other) + second[both], return_inverse=True)
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, x, np.int32)) for x in (firsts.start + i, firsts.start + j)] + [
                    pa.array(own[found // len(other)]), pa.array(other[found % len(other)]), pa.array(np.bincount(where, minlength=n)),
                    pa.array(np.bincount(where, y[both], n).astype(np.int64)), pa.array(np.bincount(where, p[both], n))],
                names=["first", "second", "code_1", "code_2", *SUMS])


def double_sums(rows: DataFrame, columns: Sequence[str], singles: DataFrame, min_pairs: int) -> DataFrame:
    """(first, second, code_1, code_2, pairs, clicks, score_sum) per two values that share at least `min_pairs` rows.

    `singles` is what single_sums returns, stored. Values are told apart by 64-bit hashes.
    """
    spark = rows.sparkSession
    often = singles.where(F.col("pairs") >= min_pairs).select("field", "code")
    frequent = None
    if often.count() <= MAX_SENT_VALUES:
        known = often.toPandas()
        frequent = spark.sparkContext.broadcast([known["code"][known["field"] == i].to_numpy(np.int64) for i in range(len(columns))])

    keys = ["first", "second", "code_1", "code_2"]

    def part(firsts: range) -> DataFrame:
        used = columns[firsts.start:]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, wanted = [], frequent.value if frequent is not None else None

            def sums():
                codes, p, y = (np.concatenate(x) for x in zip(*held))
                return _block_sums(codes, p, y, wanted, firsts)

            for batch in batches:
                held.append((batch.column(0).flatten().to_numpy().reshape(-1, len(used)),
                             batch.column(1).to_numpy(), batch.column(2).to_numpy()))
                if sum(len(h[1]) for h in held) >= BLOCK_ROWS:
                    yield from sums()
                    held = []
            if held:
                yield from sums()

        coded = rows.select(F.array(*[F.xxhash64(f"`{c}`") for c in used]).alias("codes"), F.col("p").cast("double"), F.col("y").cast("double"))
        parts = coded.mapInArrow(run, "first int, second int, code_1 long, code_2 long, " + ", ".join(f"{k} {v}" for k, v in SUMS.items()))
        return parts.groupBy(*keys).agg(*[F.sum(k).alias(k) for k in SUMS]).where(F.col("pairs") >= min_pairs)

    return reduce(DataFrame.union, map(part, _pair_parts(len(columns))))


def _scored(sums: DataFrame, ratio: Column) -> DataFrame:
    """Adds expected clicks and how many standard deviations the clicks lie from them."""
    expected = F.col("score_sum") * ratio
    return sums.withColumn("expected", expected).where(F.col("expected") > 0).withColumn(
        "score", (F.col("clicks") - F.col("expected")) / F.sqrt("expected")).drop("score_sum")


def outlying_segments(singles: DataFrame, doubles: DataFrame, columns: Sequence[str], ratio: float, min_pairs: int,
                      min_score: float) -> DataFrame:
    """Segments whose clicks lie at least `min_score` deviations off `ratio` times their scores.

    Two values count only where they lie further off than each of them alone.
    """
    names = F.array(*map(F.lit, columns))
    one, two = _scored(singles, F.lit(ratio)), _scored(doubles, F.lit(ratio)).where(F.abs("score") >= min_score)
    around = [one.select(F.col("field").alias(place), F.col("code").alias(f"code_{i}"), F.col("value").alias(f"value_{i}"),
                         F.abs("score").alias(f"alone_{i}")) for i, place in ((1, "first"), (2, "second"))]
    two = two.join(around[0], ["first", "code_1"]).join(around[1], ["second", "code_2"]).where(
        F.abs("score") > F.greatest("alone_1", "alone_2") + 1e-6)
    result = ["pairs", "clicks", "expected", "score"]
    one = one.where((F.col("pairs") >= min_pairs) & (F.abs("score") >= min_score))
    return one.select(names[F.col("field")].alias("field_1"), F.col("value").alias("value_1"), F.lit("").alias("field_2"),
                      F.lit("").alias("value_2"), *result).union(
        two.select(names[F.col("first")], "value_1", names[F.col("second")], "value_2", *result))
