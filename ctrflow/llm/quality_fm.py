"""Quality classifier: a factorisation machine over words, structure and metadata.

A document's features are its hashed words, binned statistics of its layout and
binned metadata columns. Every pair of features interacts through the product of
two short vectors; the sum over all pairs costs no more than one pass over the
features, as half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.batches import slices
from ctrflow.llm.tables import read_table

WORD_BUCKETS = 1 << 15
BINS = 16
_LINE_END = re.compile(r"[.!?…:;\"')\]]\s*$", re.MULTILINE)
#: What is counted in a text, relative to its size; each becomes one of BINS features.
STATISTICS = ("words", "distinct words", "word length", "symbols", "capitals", "exclamations", "digits",
              "separators", "lines", "repeated lines", "ended lines", "top word")


def _bin(share: float) -> int:
    """0 for none, then finer bins for small shares: a bin per factor of two."""
    return 0 if share <= 0 else int(min(BINS - 1, max(1, BINS - 1 + np.log2(min(share, 1.0)))))


def structure(text: str, counts: Counter) -> list[int]:
    """The bin of each of STATISTICS."""
    n, words = max(1, len(text)), max(1, counts.total())
    lines = [x for x in text.split("\n") if x.strip()]
    upper = len(re.findall(r"[A-ZÀ-ÖØ-Þ]", text))
    return [
        min(BINS - 1, int(np.log2(words))), min(BINS - 1, int(BINS * len(counts) / words)),
        min(BINS - 1, int(n / words)), _bin(sum(map(text.count, "#*$%&<>~^=@")) / n), _bin(upper / n),
        _bin(text.count("!") / words), _bin(len(re.findall("[0-9]", text)) / n), _bin(text.count("|") / words),
        _bin(len(lines) / words), _bin(1 - len(set(lines)) / max(1, len(lines))),
        min(BINS - 1, int(BINS * len(_LINE_END.findall(text)) / max(1, len(lines)))),
        _bin(max(counts.values(), default=0) / words),
    ]


class Features:
    """Turns texts into feature numbers and values; remembers the buckets of words it has seen."""

    def __init__(self, metadata: Sequence[str]) -> None:
        self.size = WORD_BUCKETS + BINS * (len(STATISTICS) + len(metadata))
        self.buckets: dict[bytes, int] = {}

    def __call__(self, texts: Sequence[str | None], metadata: Sequence[Sequence[float | None]]) -> tuple[np.ndarray, ...]:
        """Flat feature numbers and values, and the number of features of each text.

        Word features weigh 1 / sqrt(number of distinct words), others 1, so long texts aren't louder.
        """
        numbers, lengths, values = [], [], []
        if len(self.buckets) > 500_000:
            self.buckets.clear()
        known = self.buckets
        for i, text in enumerate(texts):
            text = text or ""
            counts = Counter(text.encode().lower().split())
            for w in itertools.filterfalse(known.__contains__, counts):
                known[w] = zlib.crc32(w) % WORD_BUCKETS
            other = structure(text, counts) + [
                0 if column[i] is None else min(BINS - 1, 1 + int(np.log2(1 + abs(column[i])))) for column in metadata]
            numbers.append(np.fromiter(map(known.__getitem__, counts), dtype=np.int64, count=len(counts)))
            numbers.append(WORD_BUCKETS + np.arange(len(other)) * BINS + other)
            lengths.append(len(counts) + len(other))
            values += [np.full(len(counts), 1 / np.sqrt(max(1, len(counts)))), np.ones(len(other))]
        return np.concatenate(numbers), np.concatenate(values), np.array(lengths)


@dataclass
class Machine:
    """Weights of a factorisation machine: bias, one weight and one short vector per feature."""

    bias: float
    linear: np.ndarray
    vectors: np.ndarray

    def parts(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each document, and the sum of its weighted vectors."""
        weighted = self.vectors[numbers] * values[:, None]
        sums = np.add.reduceat(weighted, starts)
        pairs = 0.5 * (sums ** 2 - np.add.reduceat(weighted ** 2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.linear[numbers] * values, starts) + pairs, sums

    def score(self, numbers: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.parts(numbers, values, np.cumsum(lengths) - lengths)[0]))


def fit(numbers: np.ndarray, values: np.ndarray, lengths: np.ndarray, labels: np.ndarray, size: int, rank: int = 8,
        epochs: int = 6, batch: int = 64, rate: float = 0.05, penalty: float = 1e-4, seed: int = 7) -> Machine:
    """AdaGrad on the log loss; both classes weigh the same."""
    random = np.random.default_rng(seed)
    m = Machine(0.0, np.zeros(size), random.normal(0, 0.01, (size, rank)))
    if not 0 < labels.mean() < 1:
        m.bias = 4.0 if labels.mean() else -4.0
        return m
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    starts, past = np.cumsum(lengths) - lengths, [1e-8, np.full(size, 1e-8), np.full((size, rank), 1e-8)]
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for docs in np.array_split(order, max(1, len(order) // batch)):
            n = lengths[docs]
            first = np.cumsum(n) - n
            at = np.repeat(starts[docs] - first, n) + np.arange(n.sum())
            x, v, owner = numbers[at], values[at], np.repeat(np.arange(len(docs)), n)
            odds, sums = m.parts(x, v, first)
            error = weight[docs] * (1 / (1 + np.exp(-odds)) - labels[docs]) / len(docs)
            used, where = np.unique(x, return_inverse=True)
            slope = (error[owner] * v)[:, None] * np.concatenate(
                [np.ones((len(x), 1)), sums[owner] - m.vectors[x] * v[:, None]], axis=1)
            total = np.zeros((len(used), rank + 1))
            np.add.at(total, where, slope)
            g1, g2 = total[:, 0] + penalty * m.linear[used], total[:, 1:] + penalty * m.vectors[used]
            past[0] += error.sum() ** 2
            past[1][used] += g1 ** 2
            past[2][used] += g2 ** 2
            m.bias -= rate * error.sum() / np.sqrt(past[0])
            m.linear[used] -= rate * g1 / np.sqrt(past[1][used])
            m.vectors[used] -= rate * g2 / np.sqrt(past[2][used])
    return m


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), max_rows: int = 6_000) -> Machine:
    """Fits the classifier on labelled documents: `labels` has doc_id and label (0 or 1; NULL rows are left out).

    Learns from at most `max_rows` labelled documents, those with the smallest
    hashes of their id. Only they reach the driver, one slice at a time.
    """
    chosen = (labels.where("label IS NOT NULL").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id")
    schema = "label int, numbers binary, values binary, lengths binary"

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(metadata)
        for part in slices(batches, "text"):
            numbers, values, lengths = features(part.column("text").to_pylist(), [part.column(c).to_pylist() for c in metadata])
            ends = np.cumsum(lengths)
            cut = [slice(a, b) for a, b in zip(ends - lengths, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("label").cast(pa.int32()), pa.array([numbers[c].astype("<u4").tobytes() for c in cut], pa.binary()),
                 pa.array([values[c].astype("<f4").tobytes() for c in cut], pa.binary()),
                 pa.array([np.array([n], "<u4").tobytes() for n in lengths], pa.binary())],
                names=["label", "numbers", "values", "lengths"])

    found = rows.select("doc_id", "text", "label", *metadata).sortWithinPartitions("doc_id").mapInArrow(prepare, schema).toArrow()
    size = Features(metadata).size
    if not found.num_rows:
        return Machine(0.0, np.zeros(size), np.zeros((size, 1)))
    numbers, values, lengths = (np.frombuffer(b"".join(found[c].to_pylist()), d)
                                for c, d in (("numbers", "<u4"), ("values", "<f4"), ("lengths", "<u4")))
    return fit(numbers.astype(np.int64), values.astype(float), lengths.astype(np.int64),
               found["label"].to_numpy().astype(float), size)


def score(docs: DataFrame, machine: Machine, metadata: Sequence[str] = ()) -> DataFrame:
    """Scores every whole text: `doc` (a struct of all input columns) and `score` from 0 to 1.

    A NULL text is scored as an empty one, NULL metadata as a value of its own.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                         F.col("text").alias("text"), *[F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)])
    small = Machine(machine.bias, machine.linear.astype(np.float32), machine.vectors.astype(np.float32))
    shared = docs.sparkSession.sparkContext.broadcast(small)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(metadata)
        for part in slices(batches, "text"):
            found = features(part.column("text").to_pylist(), [part.column(f"m{i}").to_pylist() for i in range(len(metadata))])
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(shared.value.score(*found).astype(float))],
                                             names=["doc", "score"])

    return packed.mapInArrow(run, f"doc {packed.schema['doc'].dataType.simpleString()}, score double")


def held_out(key: str, of: int, rest: int) -> Column:
    """True for the rows that are never learnt from: CRC-32 of the key as text, modulo `of`."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % of == rest


def _learn(docs: DataFrame, labels: DataFrame) -> Machine:
    return train(docs, labels.where(~held_out("doc_id", 4, 2)).withColumn("label", F.col("quality")), ["n_chars"])


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents scored at least `threshold` by a classifier learnt from `labels.quality`."""
    return score(docs, _learn(docs, labels), ["n_chars"]).where(F.col("score") >= threshold).select("doc.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every row of `documents`; a quarter of the ids is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "n_chars")
    scored = score(docs, _learn(docs, read_table(spark, root, "labels")), ["n_chars"])
    return scored.select("doc.doc_id", held_out("doc.doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
