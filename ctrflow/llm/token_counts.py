"""Token counts of whole texts, with a cache of counts by content digest.

A text's count depends on its normalised content and on the tokenizer alone.
Digests of both are joined to the counts stored earlier; only distinct contents
without a stored count are encoded, once each, and then appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.batches import slices
from ctrflow.llm.overlap_join import only_in
from ctrflow.llm.tables import kept, read_table, scratch_root
from ctrflow.plans.storage import path_exists

#: Bytes of words whose counts a worker remembers, and words encoded in one call.
REMEMBERED, TOGETHER = 16 << 20, 20_000
COUNTS = "tokenizer string, content binary, n_tokens long"


class TokenCounter:
    """Counts tokens as the `tokenizers` library gives them for the file at `path`.

    Made for tokenizers that drop white space: no token reaches over it, so a
    text has as many tokens as its words, and each word is encoded once.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if len(self.tokenizer.encode(" \n", add_special_tokens=False)):
            raise ValueError("the tokenizer keeps white space, so words can't be counted one by one")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}
        self.held = 0

    def count(self, texts: list[str | None]) -> list[int]:
        words = [(t or "").encode().split() for t in texts]  # bytes split at ASCII white space only
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        new = list(set().union(*words) - self.known.keys())
        for at in range(0, len(new), TOGETHER):
            part = new[at:at + TOGETHER]
            encoded = self.tokenizer.encode_batch([w.decode() for w in part], add_special_tokens=False)
            self.known.update(zip(part, map(len, encoded), strict=True))
        self.held += sum(map(len, new))
        return [sum(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """One counter per Python worker, kept between tasks."""
    return TokenCounter(path)


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file and of the library version that reads it."""
    import tokenizers

    with open(path, "rb") as f:
        return hashlib.sha256(tokenizers.__version__.encode() + b"\n" + f.read()).hexdigest()


def normalised(text: Column) -> Column:
    """What texts with the same tokens have in common: white space as single spaces, A-Z in lower case.

    Case stays in texts that may spell a special token, and beside a dot above, which joins a capital I.
    """
    spaced = F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " "))
    lower = F.translate(spaced, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(text.rlike("<\\||̇"), spaced).otherwise(lower)


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """(content, n_tokens) of a tokenizer version; writers that ran side by side may have stored a content twice."""
    found = spark.read.schema(COUNTS).parquet(cache) if path_exists(spark, cache) else spark.createDataFrame([], COUNTS)
    return found.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def encode_misses(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(content, n_tokens) of texts, given with the digests of their contents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            distinct = dict(zip(rows.column("content").to_pylist(), rows.column("text").to_pylist(), strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(distinct), pa.binary()), pa.array(token_counter(tokenizer).count(list(distinct.values())), pa.int64())],
                names=["content", "n_tokens"])

    return docs.select("content", "text").mapInArrow(run, "content binary, n_tokens long").dropDuplicates(["content"])


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 2048) -> DataFrame:
    """Tokens of each whole text of docs(doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    `cache` is a folder that holds counts of earlier runs, or will; it may serve
    several tokenizers. No begin or end tokens are counted; special tokens
    spelled in a text count as one. A NULL text counts as empty, with no tokens.
    Repeated rows and NULL ids are returned as they are; an empty table gives no rows.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    content = F.unhex(F.sha2(normalised(F.coalesce("text", F.lit(""))), 256))
    # `pick` chooses among documents of equal content the one that is encoded.
    rows = docs.select("doc_id", "text", content.alias("content")).withColumn("pick", F.xxhash64("content", "doc_id"))
    keyed = kept(spark, rows.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                    "content", "pick"), "content-digests")
    contents = kept(spark, keyed.groupBy("content").agg(F.min("pick").alias("pick")), "distinct-contents")
    misses = kept(spark, contents.join(stored_counts(spark, cache, version), "content", "left_anti").select("pick"), "cache-misses")
    encode_misses(only_in(rows, misses, "pick"), tokenizer).select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)
    counts = kept(spark, contents.join(stored_counts(spark, cache, version), "content").select("content", "n_tokens"), "content-counts")
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Counts the tokens of every row of `documents`.

    Without a cache folder from earlier runs it starts a new one in the shared folder.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, root, "documents"), tokenizer, cache or scratch_root(spark, "token-counts"))
