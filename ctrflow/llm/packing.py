"""Mixture-controlled packing of documents into fixed-length training sequences.

Each source is a queue of tokens. Queues are served in grains by deficit round
robin: a queue earns credit in proportion to its share of every sequence and is
served when its credit covers the next grain; what is left carries over to the
next sequence. Which grain is served when depends only on the shares and queue
lengths, so the place of any grain is computed on its own: tasks need no order
among them, and credit carries across partitions as it does across sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.llm.batches import short_batches, slices
from ctrflow.llm.byte_pieces import byte_coder
from ctrflow.llm.tables import kept, read_table

END_ID = 1
#: Shares are kept as integers of this scale, so that places are exact at any corpus size.
SHARE_UNIT = 1 << 20


@dataclass(frozen=True)
class Schedule:
    """Where each token of each queue goes, from queue lengths and shares of the mixture."""

    tokens: np.ndarray
    shares: np.ndarray
    length: int
    grain: int

    def __post_init__(self) -> None:
        if self.length % self.grain or self.length & (self.length - 1):
            raise ValueError("the sequence length must be a power of two and a multiple of the grain")

    @property
    def weights(self) -> np.ndarray:
        return np.maximum(1, np.rint(self.shares / max(self.shares.sum(), 1e-12) * SHARE_UNIT)).astype(np.int64)

    def turn(self, queue: np.ndarray, k: np.ndarray) -> np.ndarray:
        """How many grains are served before grain k of a queue.

        Queue q is owed its grain k when its credit reaches k + 1/2 grains, at
        time (2k + 1) / weight; equal times go by queue number. Exhausted queues
        leave their turns to the others.
        """
        weights, grains = self.weights, self.tokens // self.grain
        due, own = 2 * k + 1, weights[queue]
        before = np.zeros(len(k), dtype=np.int64)
        for other, (weight, n) in enumerate(zip(weights.tolist(), grains.tolist(), strict=True)):
            earned = due * weight - own
            served = np.where(other < queue, earned // (2 * own) + 1, -(-earned // (2 * own)))
            before += np.clip(served, 0, n)
        return before

    def pieces(self, queue: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cuts documents, given as spans of their queues: (document, start in it, length, sequence, offset)."""
        first, last = start // self.grain, (start + length - 1) // self.grain
        n = np.where(length > 0, last - first + 1, 0)
        doc = np.repeat(np.arange(len(n)), n)
        k = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
        begin = np.maximum(start[doc], k * self.grain)
        size = np.minimum((start + length)[doc], (k + 1) * self.grain) - begin
        # Whole grains take turns; the rest of each queue, shorter than a grain, follows after all of them.
        whole, rest = self.tokens // self.grain, self.tokens % self.grain
        tail = whole.sum() * self.grain + (np.cumsum(rest) - rest)[queue[doc]]
        at = np.where(k < whole[queue[doc]], self.turn(queue[doc], k) * self.grain, tail) + begin - k * self.grain
        # The last tokens fill no sequence; they go into shorter ones whose lengths are powers of two.
        total = int(self.tokens.sum())
        full = total - total % self.length
        powers = [1 << b for b in reversed(range(self.length.bit_length())) if (total - full) >> b & 1]
        edges = full + np.cumsum([0, *powers])
        late = np.flatnonzero(at + size > full)
        if len(late):
            doc, begin, at, size = self._cut_at(edges, late, doc, begin, at, size)
        sequence = np.where(at < full, at // self.length, full // self.length + np.searchsorted(edges, at, side="right") - 1)
        origin = np.where(at < full, sequence * self.length, edges[np.clip(sequence - full // self.length, 0, len(edges) - 1)])
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (sequence[1:] != sequence[:-1]) | (at[1:] != at[:-1] + size[:-1])
        heads = np.flatnonzero(new)
        sizes = np.add.reduceat(size, heads) if len(heads) else size
        return doc[heads], (begin - start[doc])[heads], sizes, sequence[heads], (at - origin)[heads]

    @staticmethod
    def _cut_at(edges: np.ndarray, late: np.ndarray, doc: np.ndarray, begin: np.ndarray, at: np.ndarray,
                size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cuts the spans numbered `late` wherever an edge lies inside them."""
        inner = [edges[(edges > at[i]) & (edges < at[i] + size[i])] for i in late]
        n = np.ones(len(doc), dtype=np.int64)
        n[late] += [len(x) for x in inner]
        index = np.repeat(np.arange(len(doc)), n)
        place, end = at[index], (at + size)[index]
        for i, cuts in zip(late, inner, strict=True):
            where = n[:i].sum()
            place[where + 1:where + 1 + len(cuts)] = cuts
            end[where:where + len(cuts)] = cuts
        return doc[index], begin[index] + place - at[index], place, end - place


def encode_queues(docs: DataFrame, tokenizer: str, sources: list[str | None]) -> DataFrame:
    """Encodes whole texts and finds each document's start among its queue's tokens in its part of the table.

    Sources outside the list share the last queue.
    """
    number = {s: i for i, s in enumerate(sources)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, end = TaskContext.get().partitionId(), np.array([END_ID], dtype="<u4").tobytes()
        filled = [0] * (len(sources) + 1)
        for rows in slices(batches, "text"):
            ids = [x + end for x in byte_coder(tokenizer).encode([t or "" for t in rows.column("text").to_pylist()])]
            queues = [number.get(s, len(sources)) for s in rows.column("source").to_pylist()]
            starts = []
            for q, x in zip(queues, ids, strict=True):
                starts.append(filled[q])
                filled[q] += len(x) // 4
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([part] * len(ids), pa.int32()), pa.array(queues, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "part", "queue", "start", "ids"])

    return docs.select("doc_id", "source", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part int, queue int, start long, ids binary")


def pack(docs: DataFrame, tokenizer: str, shares: dict[str, float] | None = None, length: int = 2048,
         grain: int = 128, max_queues: int = 64) -> DataFrame:
    """Packs documents(doc_id, source, text) into sequences of `length` tokens without padding.

    Every sequence holds the sources in the given shares, to within a grain; by
    default in the shares they have of the corpus. A source that runs out leaves
    its turns to the others. Sources named in `shares` have queues of their own, then
    the largest, up to `max_queues` - 1 in all; the others share one, '*' in `shares`. Returns a row per piece: doc_id,
    doc_tokens, start, length, sequence_id, offset and ids.

    A NULL text is an empty one and gives the end id alone; NULL is a source like
    any other; repeated rows are packed each. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    named = [s for s in shares or {} if s not in ("*", None)]
    chosen = F.coalesce(F.col("source").isin(named), F.lit(None in (shares or {})))
    largest = docs.groupBy("source").count().orderBy(chosen.desc(), F.desc("count"), "source").limit(
        max(max_queues - 1, len(shares or {}))).collect()
    sources = [r["source"] for r in largest]
    with short_batches(spark):
        encoded = kept(spark, encode_queues(docs, tokenizer, sources), "packing-tokens")
    parts = kept(spark, encoded.groupBy("part", "queue").agg(
        F.sum(F.octet_length("ids") / 4).cast("long").alias("tokens")), "packing-parts")
    totals = np.zeros(len(sources) + 1, dtype=np.int64)
    for r in parts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect():
        totals[r["queue"]] = r["tokens"]
    wanted = totals if shares is None else np.array([shares.get(s, 0.0) for s in sources] + [shares.get("*", 0.0)])
    schedule = Schedule(totals, wanted.astype(float), length, grain)
    before = F.sum("tokens").over(Window.partitionBy("queue").orderBy("part")) - F.col("tokens")
    placed = encoded.join(parts.select("part", "queue", before.alias("before")), ["part", "queue"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "ids", 8 << 20):
            ids = rows.column("ids").to_pylist()
            sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            doc, start, n, sequence, offset = schedule.pieces(rows.column("queue").to_numpy().astype(np.int64),
                                                              rows.column("start").to_numpy(), sizes)
            cut = [ids[d][4 * a:4 * (a + k)] for d, a, k in zip(doc.tolist(), start.tolist(), n.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(doc)), pa.array(sizes[doc]), pa.array(start), pa.array(n),
                 pa.array(sequence), pa.array(offset), pa.array(cut, pa.binary())],
                names=["doc_id", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"])

    return placed.select("doc_id", "queue", (F.col("before") + F.col("start")).alias("start"), "ids").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, doc_tokens long, start long, length long, "
             "sequence_id long, offset long, ids binary")


def pack_texts(docs: DataFrame) -> DataFrame:
    """Packed pieces with a checksum of their ids instead of the ids."""
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Packs every row of `documents` into sequences of 2,048 tokens."""
    return pack_texts(read_table(spark, root, "documents"))
