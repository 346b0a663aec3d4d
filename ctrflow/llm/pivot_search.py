"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more component that brings them all to the same length; then the
largest inner product is the smallest distance, and the triangle inequality
holds. Each vector is keyed by its nearest pivot and its distance from it, so a
pivot's vectors lie in sorted rings. A query first looks into the ring where it
would lie itself. The k-th score found there bounds how far off a better vector
can be, and only rings within that reach are searched after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.llm.tables import kept, read_table

#: Vectors or queries that lie in one block, and so the largest product computed at once.
BLOCK_ROWS = 2_048


def _matrix(data: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.float32).reshape(-1, dims).astype(float)


class Rings:
    """Pivots, and the distances at which each pivot's rings begin; fitted on a sample, exact for any vector."""

    def __init__(self, sample: np.ndarray, longest: float, pivots: int, rings: int, seed: int = 3) -> None:
        self.longest = longest  # squared length that all vectors are brought to
        points = self.lifted(sample)
        centres = points[np.random.default_rng(seed).permutation(len(points))[:pivots]]
        for _ in range(5):
            near = self._distances(points, centres).argmin(1)
            centres = np.stack([points[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centres)])
        self.centres = centres
        near, far = self.place(sample)
        self.edges = np.stack([np.quantile(far[near == i], np.linspace(0, 1, rings + 1)[1:-1]) if (near == i).any()
                               else np.zeros(rings - 1) for i in range(len(centres))])

    @staticmethod
    def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, (x ** 2).sum(1)[:, None] + (y ** 2).sum(1) - 2 * x @ y.T))

    def lifted(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(0, self.longest - (x ** 2).sum(1)))])

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivot of each vector, and the distance."""
        far = self._distances(self.lifted(x), self.centres)
        return far.argmin(1), far.min(1)

    def ring(self, pivot: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """The number of the ring; rings of all pivots are numbered through."""
        return pivot * (self.edges.shape[1] + 1) + (distance[:, None] >= self.edges[pivot]).sum(1)

    def in_reach(self, x: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Marks the rings that can hold a vector with at least the given inner product with x (one row per query)."""
        # Queries are scaled to the common length too, which scales their scores and not their order.
        scale = np.sqrt(self.longest / np.maximum((x ** 2).sum(1), 1e-12))
        reach = np.sqrt(np.maximum(0, 2 * self.longest - 2 * score * scale)) + 1e-6 * np.sqrt(self.longest) + 1e-3
        far = self._distances(np.column_stack([x * scale[:, None], np.zeros(len(x))]), self.centres)
        low = np.column_stack([np.zeros(len(self.edges)), self.edges])
        high = np.column_stack([self.edges, np.full(len(self.edges), np.inf)])
        far, reach = far[:, :, None], reach[:, None, None]
        return ((low <= far + reach) & (high >= far - reach)).reshape(len(x), -1)


BLOCK = "ring int, ids binary, vectors binary"


def _blocks(rows: DataFrame) -> DataFrame:
    """Packs rows (ring, vec_id, vector), sorted by ring, into blocks of at most BLOCK_ROWS rows of one ring."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring, ids, vectors = None, [], []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([ring], pa.int32()), pa.array([np.array(ids, "<i8").tobytes()]), pa.array([b"".join(vectors)])],
                names=["ring", "ids", "vectors"])

        for batch in batches:
            for r, i, v in zip(*(batch.column(c).to_pylist() for c in ("ring", "vec_id", "vector")), strict=True):
                if ids and (r != ring or len(ids) == BLOCK_ROWS):
                    yield block()
                    ids, vectors = [], []
                ring = r
                ids.append(i)
                vectors.append(v)
        if ids:
            yield block()

    return rows.select("ring", "vec_id", "vector").mapInArrow(run, BLOCK)


def _best(index: DataFrame, queries: DataFrame, dims: int, k: int) -> DataFrame:
    """The k best of each ring block for each query sent to that ring: (query_id, vec_id, score)."""
    pairs = index.join(queries.select("ring", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "ring")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, asked = (np.frombuffer(batch.column(c)[i].as_py(), "<i8") for c in ("ids", "query_ids"))
                order = np.argsort(ids, kind="stable")  # so that ties go to the smaller vec_id
                ids = ids[order]
                scores = _matrix(batch.column("queries")[i].as_py(), dims) @ _matrix(batch.column("vectors")[i].as_py(), dims)[order].T
                scores[asked[:, None] == ids] = -np.inf
                n = min(k, len(ids))
                top = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                best = np.take_along_axis(scores, top, 1).ravel()
                found = np.isfinite(best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked, n)[found]), pa.array(ids[top.ravel()][found]), pa.array(best[found].astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    found = pairs.select("ids", "vectors", "query_ids", "queries").mapInArrow(run, "query_id long, vec_id long, score long")
    return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 16, rings: int = 8, sample_rows: int = 10_000) -> DataFrame:
    """The k highest inner products of each query with all other rows: query_id, rank, vec_id, score.

    vectors: vec_id and `vector`, an array of whole numbers as doubles; ids are
    unique. Ties go to the smaller vec_id. NULL vectors, those that hold NULL and
    those of another length than most take no part. Pivots and rings are fitted
    on at most `sample_rows` vectors, those with the smallest hashes of their id;
    every vector is indexed, and the result is exact whatever the sample.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vector IS NOT NULL AND NOT exists(vector, v -> v IS NULL)")
    size = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dims = size["dims"]
    usable = usable.where(F.size("vector") == dims)
    longest = usable.agg(F.max(F.expr("aggregate(vector, 0D, (a, v) -> a + v * v)"))).first()[0]
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()["vector"]
    keys = Rings(np.array(sample.to_pylist(), dtype=float).reshape(-1, dims), longest, pivots, rings)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("vector").flatten().to_numpy().reshape(-1, dims)
                pivot, distance = keys.place(x)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ring(pivot, distance), pa.int32()), pa.array(distance), batch.column("vec_id"),
                     batch.column("query"), pa.array([v.tobytes() for v in x.astype(np.float32)], pa.binary())],
                    names=["ring", "distance", "vec_id", "query", "vector"])

    keyed = kept(spark, usable.select("vec_id", "vector", is_query.alias("query")).mapInArrow(
        key, "ring int, distance double, vec_id long, query boolean, vector binary"), "keyed-vectors")
    index = kept(spark, _blocks(keyed.repartitionByRange("ring", "distance", "vec_id").sortWithinPartitions(
        "ring", "distance", "vec_id")), "vector-rings")
    asked = keyed.where("query").select("ring", "vec_id", "vector")
    near = kept(spark, _best(index, _blocks(asked.repartition("ring").sortWithinPartitions("ring")), dims, k), "nearest-ring")
    # A query with fewer than k vectors in its own ring has no bound yet, and looks everywhere.
    bound = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                x = _matrix(b"".join(part.column("vector").to_pylist()), dims)
                near = part.column("bound").to_numpy(zero_copy_only=False).astype(float)
                wanted = keys.in_reach(x, np.where(np.isnan(near), -np.inf, near)) | np.isnan(near)[:, None]
                wanted[np.arange(len(x)), part.column("ring").to_numpy()] = False
                query, ring = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ring, pa.int32()), part.column("vec_id").take(pa.array(query)), part.column("vector").take(pa.array(query))],
                    names=["ring", "vec_id", "vector"])

    wider = asked.join(bound, "vec_id", "left").select("ring", "vec_id", "vector", "bound").mapInArrow(
        reach, "ring int, vec_id long, vector binary")
    far = _best(index, _blocks(wider.repartition("ring").sortWithinPartitions("ring")), dims, k)
    return _ranked(near.drop("rank").union(far.drop("rank")), k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(column: str, scale: int = 256) -> Column:
    """floor(scale * x) of each component, as doubles; NULL for vectors that hold NULL, NaN or infinity."""
    return F.expr(f"""CASE WHEN NOT exists({column}, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))
                      THEN transform({column}, x -> double(floor({scale} * double(x)))) END""")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all `embeddings` of every fiftieth one, scored in whole numbers."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", whole_numbers("embedding").alias("vector"))
    return search(vectors, F.col("vec_id") % 50 == 0)
