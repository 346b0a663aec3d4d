"""Ranked lexical search without random access (NRA; Fagin, Lotem and Naor, 2001).

Documents are searched in blocks. Within a block each term has a list of its
documents, highest impact first. A search reads the lists of its terms side by
side and only forwards. What a document has collected so far is the least it
can score; that plus the next impact of every list in which it hasn't turned up
is the most. Reading ends when no document whose score is still open can reach
the best ones, so members, ties and scores are all final.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.llm.batches import slices
from ctrflow.llm.tables import kept, read_table

#: Bytes of search texts handled together; more are searched in several passes.
TEXTS_AT_ONCE = 4 << 20
#: Postings in one block, and entries read of each list before the first look at the scores.
BLOCK_POSTINGS, FIRST_READ = 1 << 20, 64
#: Letters and digits keep themselves, A-Z in lower case; other ASCII characters part the terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, in order and with repeats."""
    return (text or "").encode().translate(TERM_BYTES).split()


def forward_lists(docs: DataFrame, wanted: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): how many terms each document has, and how often each wanted one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            n, ends, flat, counts = [], [0], [], []
            for text in rows.column("text").to_pylist():
                words = terms(text)
                found = Counter(map(wanted.get, words))
                found.pop(None, None)
                n.append(len(words))
                flat += found.keys()
                counts += found.values()
                ends.append(len(flat))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


class Block:
    """Documents with a list for each term, sorted by impact, and their best matches for a search."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        order = np.lexsort((doc, -impact, term))
        self.ids, self.doc, self.impact = ids, doc[order], impact[order]
        found, starts = np.unique(term[order], return_index=True)
        self.lists = dict(zip(found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)], strict=True), strict=True))

    def best(self, search: list[tuple[int, int]], k: int, floor: int = 1) -> list[tuple[int, int]]:
        """(score, doc_id) of the k best with a score of at least `floor`; search: terms and how often each is asked for."""
        lists = [(*self.lists[t], times) for t, times in search if t in self.lists]
        least, read = np.zeros(len(self.ids), dtype=np.int64), [start for start, _, _ in lists]
        step = FIRST_READ
        while True:
            ahead, unseen = 0, np.zeros(len(self.ids), dtype=np.int64)
            for i, (start, end, times) in enumerate(lists):
                at, read[i] = read[i], min(end, read[i] + step)
                least[self.doc[at:read[i]]] += times * self.impact[at:read[i]]
                if read[i] < end:
                    coming = times * int(self.impact[read[i]])
                    ahead += coming
                    unseen[self.doc[start:read[i]]] -= coming
            bar = max(floor, int(np.partition(least, -k)[-k])) if len(least) >= k else floor
            most = least + unseen + ahead
            if not ((most > least) & (most >= bar)).any():
                top = np.flatnonzero(least >= bar)
                top = top[np.lexsort((self.ids[top], -least[top]))][:k]
                return list(zip(least[top].tolist(), self.ids[top].tolist(), strict=True))
            step *= 2


def _search_blocks(lists: DataFrame, searches: list[list[tuple[int, int]]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(search, doc_id, score): the k best documents of each task for each search."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        held, size = [], 0

        def block() -> Block:
            ids, n, sizes, term, count = (np.concatenate(x) for x in zip(*held, strict=True))
            doc = np.repeat(np.arange(len(ids)), sizes)
            length = 100 - 75 + 75 * n * n_docs // n_terms
            return Block(ids, doc, term, weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[doc])))

        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                rows = batch.slice(at, 1_000)
                term = rows.column("terms").flatten().to_numpy()
                held.append((rows.column("doc_id").to_numpy(), rows.column("n").to_numpy(),
                             rows.column("terms").value_lengths().to_numpy(), term, rows.column("counts").flatten().to_numpy()))
                size += len(term)
                if size >= BLOCK_POSTINGS:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in searches]
        for block in blocks(batches):
            for i, search in enumerate(searches):
                # The k-th score so far is the bar for every later block.
                found = block.best(search, k, best[i][-1][0] if len(best[i]) == k else 1)
                if found:
                    best[i] = sorted(best[i] + found, key=lambda x: (-x[0], x[1]))[:k]
        rows = [(i, d, s) for i, found in enumerate(best) for s, d in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int32(), pa.int64(), pa.int64()))],
                                         names=["search", "doc_id", "score"])

    return lists.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(run, "search int, doc_id long, score long")


def _groups(items: DataFrame) -> Iterator[list[tuple[int | None, str | None]]]:
    """Search texts in groups of about TEXTS_AT_ONCE bytes, fetched one part of the table at a time."""
    group, size = [], 0
    for item, text in items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        group.append((item, text))
        size += len(text or "")
        if size >= TEXTS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents of docs(doc_id, text) for each text of items(item_id, text): item_id, rank, doc_id, score.

    A term weighs more the fewer documents hold it, and counts less the more
    often it is repeated and the longer the document is. Scores are whole
    numbers; equal ones go by doc_id, and documents without a score are left out.

    NULL texts have no terms. Documents with a NULL doc_id count in the
    statistics but can't be ranked. Repeated documents are ranked each, repeated
    items once; different texts under one item_id are ranked each, under that id.
    Empty tables give no rows.
    """
    spark, results = docs.sparkSession, []
    for group in _groups(items):
        asked = [Counter(terms(text)) for _, text in group]
        wanted = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
        lists = kept(spark, forward_lists(docs, wanted), "term-lists")
        n_docs, n_terms = lists.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n_docs or not wanted:
            continue
        weights = np.zeros(len(wanted), dtype=np.int64)
        for term, df in lists.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        searches = [[(wanted[t], times) for t, times in a.items()] for a in asked]
        found = _search_blocks(lists, searches, weights, n_docs, n_terms, k)
        order = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(group)], "search int, item_id long")
        results.append(kept(spark, best.join(names, "search").select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for found in results:
        out = out.union(found)
    return out


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten best of all `documents` for each item of `benchmark`."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
