"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Anchors are scored against all rows in tiles. A tile's scores are one matrix
product of whole numbers, computed by Strassen's recursion: seven products of
quarter size and exact additions. Each tile keeps the leaders of every anchor,
and leaders of tiles merge into leaders of the table: first the positives, then
the negatives within a window below each positive's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrflow.llm.tables import kept

#: Candidates of one share of the table, anchors of one tile, and the side below which products aren't divided.
SHARE_ROWS, TILE_ROWS, LEAF = 8_192, 256, 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, exact as long as its own entries fit in 64 bits.

    Odd sides are padded with zeros. Sums inside may pass 64 bits: they wrap around and cancel out.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(x, 2) for x in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(x, 2) for x in np.vsplit(b, 2))
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def leaders(scores: np.ndarray, eligible: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k highest eligible scores of each row, ties to the smaller column."""
    held = np.where(eligible, scores, np.iinfo(np.int64).min)
    if held.shape[1] > k:
        eligible = eligible & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(eligible)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    lead = np.arange(len(row)) - first < k
    return row[lead], column[lead]


def _by_tile(rows: DataFrame, anchors: DataFrame, shares: int, dims: int, pick: Callable, schema: str) -> DataFrame:
    """Runs pick(tile of anchors, ids, labels, scores) for all anchors against each share of the rows.

    anchors: anchor_id, anchor_label, anchor_vector, positives. Every share gets
    every anchor, after its own rows, and holds only the current tile of them.
    """
    candidates = rows.select(F.pmod(F.hash("vec_id"), F.lit(shares)).alias("share"), F.lit(False).alias("anchor"),
                             "vec_id", "label", "vector", F.lit(None).cast("array<struct<id:bigint,score:bigint>>").alias("positives"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.lit(True).alias("anchor"),
                           "vec_id", "label", "vector", "positives")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, own, table = None, [], None

        def parts() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column("share").to_numpy().astype(np.int64) * 2 + batch.column("anchor").to_numpy(zero_copy_only=False)
                edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), batch.num_rows]
                for start, end in zip(edges[:-1], edges[1:], strict=True):
                    for at in range(start, end, TILE_ROWS):
                        yield batch.slice(at, min(TILE_ROWS, end - at))

        for part in parts():
            if not part.num_rows:
                continue
            if part.column("share")[0].as_py() != share:
                share, own, table = part.column("share")[0].as_py(), [], None
            cells = (part.column("vec_id").to_numpy(), part.column("label").to_numpy(),
                     part.column("vector").flatten().to_numpy().reshape(-1, dims).astype(np.int64))
            if not part.column("anchor")[0].as_py():
                own.append(cells)
                continue
            if not own:
                continue
            if table is None:
                table = [np.concatenate(x) for x in zip(*own, strict=True)]
            ids, labels, vectors = table
            yield from pick(part, cells, ids, labels, strassen(cells[2], vectors.T))

    return (candidates.union(asked).repartition(shares, "share").sortWithinPartitions("share", "anchor", "vec_id")
            .mapInArrow(run, schema))


def _positives(k: int) -> Callable:
    def pick(part: pa.RecordBatch, anchors: tuple, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        row, column = leaders(scores, (labels == anchors[1][:, None]) & (ids != anchors[0][:, None]), k)
        yield pa.RecordBatch.from_arrays([pa.array(anchors[0][row]), pa.array(ids[column]), pa.array(scores[row, column])],
                                         names=["anchor_id", "positive_id", "positive_score"])
    return pick


def _negatives(k: int, low: int, high: int) -> Callable:
    def pick(part: pa.RecordBatch, anchors: tuple, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        positives, other = part.column("positives").to_pylist(), labels != anchors[1][:, None]
        for i in range(max(map(len, positives))):
            with_one = np.flatnonzero([len(p) > i for p in positives])
            bar = np.array([positives[r][i]["score"] for r in with_one], dtype=np.int64)
            own = 100 * scores[with_one]
            row, column = leaders(scores[with_one], other[with_one] & (own >= low * bar[:, None]) & (own <= high * bar[:, None]), k)
            positive = np.array([positives[r][i]["id"] for r in with_one], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[0][with_one][row]), pa.array(positive[row]), pa.array(ids[column]), pa.array(bar[row]),
                 pa.array(scores[with_one][row, column])],
                names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return pick


def _merged(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives of rows(vec_id, label, vector): anchor_id, positive_id, rank, negative_id, both scores.

    A row's score is its inner product with the anchor; `vector` holds whole
    numbers as doubles. An anchor's positives are the `positives` highest scores
    of its own label. Negatives of a positive are the `negatives` highest scores
    of other labels from `low` to `high` hundredths of the positive's score. Ties go
    to the smaller vec_id.

    Rows with NULL as id, label, vector or component take no part, nor do vectors of
    another length than most. Of rows with the same vec_id the smallest label and vector
    count. Anchors without positives or negatives give no rows; nor does an empty table.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", is_anchor.alias("anchor")).where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, v -> v IS NULL)")
    size = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if size is None or not size["dims"]:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    one = usable.where(F.size("vector") == size["dims"]).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    table = kept(spark, one.select("vec_id", "row.*"), "scored-vectors")
    shares = max(1, -(-table.count() // SHARE_ROWS))
    anchors = table.where("anchor")
    found = _by_tile(table, anchors.withColumn("positives", F.lit(None)), shares, size["dims"], _positives(positives),
                     "anchor_id long, positive_id long, positive_score long")
    nearest = _merged(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score")))).alias("positives"))
    paired = kept(spark, anchors.join(nearest, "vec_id"), "anchors-with-positives")
    found = _by_tile(table, paired, shares, size["dims"], _negatives(negatives, low, high),
                     "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _merged(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
