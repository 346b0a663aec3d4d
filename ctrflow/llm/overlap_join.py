"""Near-duplicate documents: an exact Jaccard join on word shingles by T-occurrence search.

Two sets with a Jaccard similarity of s share at least s times the larger one's
shingles. A search therefore merges the short inverted lists of a document,
keeps those that occur often enough to reach the required overlap with the help
of the long lists, and looks these few up in the long lists by binary search.

Before that, documents that cannot reach the overlap with any other leave, and
the rest fall into clusters that share rare shingles; only members of one
cluster can be linked. Documents with equal sets form one class throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.llm.batches import slices
from ctrflow.llm.components import components
from ctrflow.llm.tables import kept, read_table

#: Rows of two numbers that may be broadcast; a larger table is joined by shuffling.
BROADCAST_ROWS = 500_000
#: Documents of a cluster that one task indexes, and that it looks up in an index.
INDEXED, QUERIED = 2_000, 4_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, width: int, hashes: _WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles, A-Z in lower case.

    A text of fewer words than `width` has its whole word sequence as one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    codes = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    k = min(width, len(words))
    if not k:
        return codes.astype(np.int64)
    mixed = np.full(len(codes) - k + 1, k, dtype=np.uint64)
    for i in range(k):
        mixed = (mixed ^ codes[i:len(codes) - k + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def _at_least(n: str | Column, percent: int) -> Column:
    """The smallest overlap that a set of n shingles needs."""
    n = F.col(n) if isinstance(n, str) else n
    return F.ceil(n * percent / F.lit(100.0) - 1e-9).cast("int")


def shingled(docs: DataFrame, width: int, percent: int, whole: bool) -> DataFrame:
    """(doc_id, n, set_id, shingles) of each document.

    `shingles` holds the whole set, or else its smallest hashes: so many that
    two linked documents have more than a tenth of their shingles in common there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for rows in slices(batches, "text"):
            if len(hashes) > 400_000:
                hashes.clear()
            sets = [shingle_set(t, width, hashes) for t in rows.column("text").to_pylist()]
            n = np.array([len(s) for s in sets])
            cut = n if whole else np.minimum(n, n + (n * percent // -100) + n // 10 + 1)
            ends = np.concatenate([[0], np.cumsum(cut)]).astype(np.int32)
            flat = np.concatenate([s[:k] for s, k in zip(sets, cut, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n, pa.int32()),
                 pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int64()))],
                names=["doc_id", "n", "set_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n int, set_id long, shingles array<long>")


def only_in(rows: DataFrame, few: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Semi or anti join with a stored table; it is broadcast when it has few enough rows."""
    return rows.join(F.broadcast(few) if few.count() <= BROADCAST_ROWS else few, key, how)


def _likely_classes(heads: DataFrame, percent: int) -> DataFrame:
    """Classes whose smallest hashes turn up in enough other classes; all others have no link."""
    listed = heads.where("n > 0").select("set_id", F.explode("shingles").alias("shingle"))
    lone = (listed.groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
            .where("set_id = last").groupBy("set_id").agg(F.count("*").alias("lone")))
    classes = heads.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.size("shingles")).alias("listed"), F.min("n").alias("n"))
    needed = F.floor(_at_least("n", percent) / 10) + 1
    return classes.join(lone, "set_id", "left").where(
        F.col("listed") - F.coalesce("lone", F.lit(0)) >= needed).select("doc_id", "set_id")


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component): classes that share one of the rarest shingles that a link cannot do without."""
    listed = sets.select("set_id", "n", F.explode("shingles").alias("shingle"))
    common = listed.groupBy("shingle").agg(F.count("*").alias("lists")).where("lists > 1")
    shared = listed.join(common, "shingle")
    by_rarity = Window.partitionBy("set_id").orderBy("lists", "shingle")
    of_set = Window.partitionBy("set_id")
    # Shingles that no other class has come first in this order, and need no list.
    rare = shared.select("set_id", "shingle", "n", F.row_number().over(by_rarity).alias("place"),
                         F.count("*").over(of_set).alias("shared")).where(
        F.col("place") + F.col("n") - F.col("shared") <= F.col("n") - _at_least("n", percent) + 1)
    rare = kept(sets.sparkSession, rare.select("set_id", "shingle"), "rare-shingles")
    first = rare.groupBy("shingle").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b < last")
    return components(rare.join(first, "shingle").select(F.col("set_id").alias("a"), "b"))


class InvertedIndex:
    """Inverted lists over a few thousand sets, with a search for enough common shingles."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((owner, shingles))
        self.keys, self.starts, self.lengths = np.unique(shingles[order], return_index=True, return_counts=True)
        self.owner = owner[order]
        #: (list, set) as one number, sorted: where binary search looks.
        self.entries = np.repeat(np.arange(len(self.keys)), self.lengths) * len(sets) + self.owner

    def search(self, query: np.ndarray, percent: int, wanted: np.ndarray | None = None) -> np.ndarray:
        """The sets whose Jaccard similarity with `query` is at least `percent`; `wanted` narrows them down."""
        at = np.minimum(np.searchsorted(self.keys, query), len(self.keys) - 1)
        lists = at[self.keys[at] == query]
        least = -(-percent * len(query) // 100)
        if len(lists) < least:
            return np.zeros(0, dtype=np.int64)
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        n_long = max(0, least - 1 - least // 20)  # a twentieth of the overlap must come from the short lists
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        n = self.lengths[short]
        merged = self.owner[np.repeat(self.starts[short] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        counts = np.bincount(merged, minlength=len(self.sizes))
        enough = counts >= least - n_long
        if wanted is not None:
            enough &= wanted
        found = np.flatnonzero(enough)
        found = found[(100 * self.sizes[found] >= percent * len(query)) & (100 * len(query) >= percent * self.sizes[found])]
        if len(found) and n_long:
            probes = (long[:, None] * len(self.sizes) + found).ravel()
            spot = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
            counts[found] += (self.entries[spot] == probes).reshape(len(long), -1).sum(0)
        common = counts[found]
        return found[100 * common >= percent * (len(query) + self.sizes[found] - common)]


def _search(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between indexed members of a cluster and all its members, enough to join what is linked.

    members: cluster, set_id, shingles, indexed, settled (linked with the
    cluster's first member). A large cluster is cut into several indexes and
    several groups of queries, so a task holds at most a few thousand sets.
    """
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum(F.col("indexed").cast("int")) / INDEXED).cast("int").alias("indexes"),
        F.ceil(F.count("*") / QUERIED).cast("int").alias("groups")).where("indexes > 0")
    rows = members.join(sizes, "cluster")

    def spread(n: str) -> Column:
        return F.pmod(F.hash("set_id"), F.col(n))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    index = rows.where("indexed").select("cluster", spread("indexes").alias("part"), every("groups").alias("turn"),
                                         F.lit(False).alias("query"), "set_id", "settled", "shingles")
    queries = rows.select("cluster", every("indexes").alias("part"), spread("groups").alias("turn"),
                          F.lit(True).alias("query"), "set_id", "settled", "shingles")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets, settled, index, root = None, [], [], [], None, np.zeros(0)
        for batch in batches:
            out: list[tuple[int, int]] = []
            keys = zip(*(batch.column(c).to_pylist() for c in ("cluster", "part", "turn")), strict=True)
            shingles = batch.column("shingles")
            for i, (key, query, set_id, safe) in enumerate(zip(
                    keys, *(batch.column(c).to_pylist() for c in ("query", "set_id", "settled")), strict=True)):
                if key != group:
                    group, ids, sets, settled, index = key, [], [], [], None
                values = shingles[i].values.to_numpy()
                if not query:
                    ids.append(set_id)
                    sets.append(values)
                    settled.append(safe)
                    continue
                if not ids:
                    continue
                if index is None:
                    index, place = InvertedIndex(sets), {s: j for j, s in enumerate(ids)}
                    # What is known to be joined: a number per group of sets; -1 for the cluster's first member.
                    root = np.where(settled, -1, np.arange(len(ids)))
                own = root[place[set_id]] if set_id in place else -1 if safe else None
                found = index.search(values, percent, None if own is None else root != own)
                groups, heads = np.unique(root[found], return_index=True)
                out += [(set_id, ids[found[h]]) for h in heads]
                if len(groups) > 1 or own is not None and len(groups):
                    root[np.isin(root, groups)] = own if own is not None else groups[0]
            yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.int64()),
                                              pa.array([o[1] for o in out], pa.int64())], schema=schema)

    key = ["cluster", "part", "turn"]
    return (index.union(queries).repartition(*key).sortWithinPartitions(*key, "query", "set_id")
            .mapInArrow(run, "a long, b long"))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Joins documents whose word shingles have a Jaccard similarity of at least `percent` hundredths.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    by links. A text without words, or NULL, has no shingles and no links.
    Repeated rows have equal sets and so share a component. Shingles and sets
    are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    heads = kept(spark, shingled(docs, width, percent, whole=False), "shingle-heads")
    likely = kept(spark, _likely_classes(heads, percent), "likely-classes")
    first = likely.select("doc_id")
    sets = kept(spark, shingled(only_in(docs.select("doc_id", "text"), first, "doc_id"), width, percent, whole=True)
                .join(likely.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "shingle-sets")
    clusters = _clusters(sets, percent)
    members = kept(spark, sets.join(clusters, sets.set_id == clusters.node).select(
        F.col("component").alias("cluster"), "set_id", "shingles"), "cluster-members")
    # First against one member of each cluster, which settles most copies; then against those still open.
    once = kept(spark, _search(members.withColumns({"indexed": F.expr("set_id = cluster"), "settled": F.lit(False)}),
                               percent), "first-links")
    joined = once.select(F.col("a").alias("set_id"), F.lit(True).alias("linked")).distinct()
    state = F.coalesce("linked", F.col("set_id") == F.col("cluster"))
    twice = _search(members.join(joined, "set_id", "left").withColumns({"settled": state, "indexed": ~state}).drop("linked"),
                    percent)
    groups = components(once.union(twice))
    classes = heads.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    named = classes.join(groups, classes.set_id == groups.node, "left").select(
        "set_id", "first", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    of_class = named.join(smallest, "component").select("set_id", "component_id")
    return heads.select("doc_id", "n", F.when(F.col("n") > 0, F.col("set_id")).alias("set_id")).join(
        of_class, "set_id", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                                           F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keeps one row of each group of near duplicates: that with the smallest doc_id, a NULL one only if all are.

    Rows are told apart by a key of their own, so repeated, shared and NULL
    doc_ids neither save a copy nor cost a text without one. Texts without words
    have no near duplicates and all stay.
    """
    spark, key = docs.sparkSession, "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    rows = kept(spark, docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    found = link_documents(rows.select(F.col(key).alias("doc_id"), "text"), width, percent)
    groups = kept(spark, found.select(F.col("doc_id").alias(key), "component_id").join(
        rows.select(key, "doc_id"), key), "duplicate-groups")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    first = groups.groupBy("component_id").agg(F.min(order)[key].alias(key))
    dropped = kept(spark, groups.select(key).join(first, key, "left_anti"), "near-duplicates")
    return only_in(rows, dropped, key, "left_anti").select(docs.columns)


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of `documents`: shingles of four words, similarity 0.85."""
    return link_documents(read_table(spark, root, "documents"), width=4, percent=85)
