"""One-hot vocabulary and sparse encoding of categorical samples.

The vocabulary numbers every (field, normalized value) pair of the training
rows, plus a 'null' entry per field, from 0 to V-1 without gaps, ordered by
field position and then by value (code-point order, which is Spark's binary
string order). Ids are dense and come from a global range sort (see
dense_index), so a field with many values is spread over many tasks.

Encoding looks every field's value up with one broadcast hash join per field,
all against the vocabulary keyed on a 64-bit hash of (field, value), which no two
entries share. Each join is map-side only, so the sample rows are never shuffled
and never need a row id. Every join of a task accounts for its own view of the
vocabulary: with numbers as keys that is what the entries take, with texts at
least a memory page of up to 64 MB. The vocabulary's size is checked first;
past the limit the joins fall back to shuffled joins.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.functions import columns as C
from ctrflow.sources.tables import KEY, Field

# Vocabularies up to this many entries are broadcast to the encoding joins
# (an entry is a few tens of bytes, so this stays well under a few hundred MB).
BROADCAST_MAX_ENTRIES = 5_000_000

VOCAB_COLUMNS = ["list_pos", "field", "code", "value", "feature_key", "feature_id"]


def field_values(rows: DataFrame, fields: Sequence[Field], pos_of) -> DataFrame:
    """(list_pos, field, code, value) for every row and field, values normalized."""
    return rows.select(F.inline(F.array(*[
        F.struct(F.lit(pos_of(f)).cast("int").alias("list_pos"), F.lit(f.name).alias("field"),
                 F.lit(f.code).alias("code"), C.normalize_category(F.col(f"`{f.name}`")).alias("value"))
        for f in fields])))


def null_slots(spark: SparkSession, fields: Sequence[Field], pos_of) -> DataFrame:
    return spark.createDataFrame([(pos_of(f), f.name, f.code, "null") for f in fields],
                                 "list_pos int, field string, code string, value string")


def dense_index(df: DataFrame, order: Sequence[str], out: str, partitions: int | None = None) -> DataFrame:
    """Adds `out` = 0..n-1 in the global order of `order` (ties must not occur).

    Rows are range-partitioned and sorted within partitions, so partition p
    holds the p-th slice of the order; a row's position within its partition
    comes from the lower bits of monotonically_increasing_id. A table of one
    row per partition turns those positions into global ids. No window or task
    ever sees more than one range.
    """
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "_mid", F.monotonically_increasing_id())
    # Range bounds come from sampling, so a recomputation could slice differently:
    # store the sorted slices once and let both uses below read the same rows.
    ranged = _materialize(ranged)
    pid = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranged.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + local).cast("long")).drop("_mid", "_pid", "_off"))


def _materialize(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    from ctrflow.plans import storage

    path = storage.scratch_root(spark, "dense_index")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def number_entries(entries: DataFrame) -> DataFrame:
    """Dense ids 0..V-1 ordered by (list_pos, value)."""
    numbered = dense_index(entries, ["list_pos", "value"], "feature_id")
    return numbered.select(
        F.col("list_pos").cast("int"), "field", "code", "value",
        C.feature_key(F.col("code"), F.col("value")).alias("feature_key"), "feature_id")


def build_vocabulary(train: DataFrame, fields: Sequence[Field], pos_of=lambda f: f.list_pos) -> DataFrame:
    """Vocabulary of the given training rows (already cut to the day) over `fields`."""
    rows = train.where(C.valid_key(KEY))
    values = field_values(rows, fields, pos_of).distinct()
    entries = values.unionByName(null_slots(train.sparkSession, fields, pos_of)).distinct()
    return number_entries(entries)


def _lookup_key(pos, value, seed: int):
    return F.xxhash64(F.lit(seed), pos.cast("int"), value)


def _lookup_seed(vocab: DataFrame) -> int:
    """The first seed that gives every entry a lookup key of its own."""
    return next(seed for seed in itertools.count() if vocab.groupBy(
        _lookup_key(F.col("list_pos"), F.col("value"), seed).alias("_key")).count().where("count > 1").isEmpty())


def encode(rows: DataFrame, vocab: DataFrame, fields: Sequence[Field], pos_of=lambda f: f.list_pos,
           keep: Sequence[str] = (), vocab_size: int | None = None) -> DataFrame:
    """Adds feat_ids: one id per field in the given order; unseen values get the field's 'null' id.

    Every field probes the same build side, keyed on a hash of (field position, value).
    The lookups are one SQL statement, so the plan is analyzed once instead of
    once per added join. `vocab` should be a stored (read back) vocabulary.
    """
    spark = rows.sparkSession
    null_ids = {r["list_pos"]: r["feature_id"] for r in
                vocab.where(F.col("value") == "null").select("list_pos", "feature_id").collect()}
    if vocab_size is None:
        vocab_size = vocab.count()
    tag = uuid.uuid4().hex[:12]
    rows_view, vocab_view, seed = f"_encode_rows_{tag}", f"_encode_vocab_{tag}", _lookup_seed(vocab)
    keep = list(keep)
    rows.select(*[F.col(f"`{c}`").alias(f"_keep{j}") for j, c in enumerate(keep)],
                *[_lookup_key(F.lit(pos_of(f)), C.normalize_category(F.col(f"`{f.name}`")), seed).alias(f"_k{i}")
                  for i, f in enumerate(fields)]).createOrReplaceTempView(rows_view)
    vocab.select(_lookup_key(F.col("list_pos"), F.col("value"), seed).alias("_key"),
                 "feature_id").createOrReplaceTempView(vocab_view)
    hint = ""
    if vocab_size <= BROADCAST_MAX_ENTRIES:
        hint = "/*+ BROADCAST(" + ", ".join(f"v{i}" for i in range(len(fields))) + ") */"
    ids = ", ".join(f"coalesce(v{i}.feature_id, CAST({int(null_ids[pos_of(f)])} AS BIGINT))"
                    for i, f in enumerate(fields))
    joins = " ".join(f"LEFT JOIN {vocab_view} v{i} ON r._k{i} = v{i}._key" for i in range(len(fields)))
    outs = ", ".join([*[f"r._keep{j} AS `{c}`" for j, c in enumerate(keep)], f"array({ids}) AS feat_ids"])
    try:
        return spark.sql(f"SELECT {hint} {outs} FROM {rows_view} r {joins}")
    finally:
        # The statement is analyzed already; the views are no longer needed.
        spark.catalog.dropTempView(rows_view)
        spark.catalog.dropTempView(vocab_view)
