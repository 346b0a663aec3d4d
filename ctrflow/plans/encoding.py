"""Vocabulary building, publishing and sample encoding jobs.

The day's vocabulary is built once, stored as a snapshot partition
(pt = yyyyMMdd) and read back, so every encoding join reads the stored table
instead of recomputing it. Encoded rows are stored as Parquet first; the
LibSVM text is written from that table, so the encoding runs once per job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.functions import columns as C
from ctrflow.operators import vocabulary as V
from ctrflow.plans import dates as D
from ctrflow.plans import storage as S
from ctrflow.plans.snapshots import SnapshotTable, table_root
from ctrflow.sources import libsvm as LS
from ctrflow.sources import sample_text as ST
from ctrflow.sources.tables import KEY, LABEL, FieldSpec, load_field_spec, read_table

VOCAB_TABLE = "vocabulary"
DOC_TABLE = "vocabulary_documents"
ENCODED_TABLE = "encoded_samples"
LIBSVM_ROOT = "libsvm"
DEFAULT_MODEL_KEY = "deep_fm_ctr_v001"

log = logging.getLogger(__name__)


def _run_date(spark: SparkSession, root: str, run_date: str | None) -> str:
    return run_date or D.latest_run_date_from_samples(read_table(spark, root, "sample_train"))


def _day_rows(spark: SparkSession, root: str, table: str, run_date: str) -> DataFrame:
    return read_table(spark, root, table).where(F.col("pt") == F.lit(D.dashed(run_date)))


def day_vocabulary(spark: SparkSession, root: str, run_date: str, spec: FieldSpec | None = None,
                   store_root: str | None = None) -> DataFrame:
    """Builds the vocabulary of day D, stores it as snapshot pt = yyyyMMdd and returns the stored rows."""
    spec = spec or load_field_spec(spark, root)
    vocab = V.build_vocabulary(_day_rows(spark, root, "sample_train", run_date), spec.active)
    store_root = store_root or S.output_root(spark, VOCAB_TABLE)
    S.overwrite_partition(vocab, store_root, "pt", D.compact(run_date))
    return spark.read.parquet(S.partition_path(store_root, "pt", D.compact(run_date))).select(*V.VOCAB_COLUMNS)


def build_vocabulary(spark: SparkSession, root: str, run_date: str | None = None,
                     store_root: str | None = None) -> DataFrame:
    """The day's global one-hot vocabulary over the model fields."""
    return day_vocabulary(spark, root, _run_date(spark, root, run_date), store_root=store_root)


def vocabulary_size(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Model dimensions of the day's vocabulary: entries, fields and the largest id."""
    run_date = _run_date(spark, root, run_date)
    vocab = day_vocabulary(spark, root, run_date)
    return vocab.agg(
        F.count(F.lit(1)).alias("feature_size"),
        F.count_distinct("list_pos").cast("int").alias("field_size"),
        F.max("feature_id").alias("max_id"),
    ).select(F.lit(D.compact(run_date)).alias("pt"), "feature_size", "field_size", "max_id")


# -- serving documents -----------------------------------------------------------------

def serving_documents(vocab: DataFrame, spec: FieldSpec, run_date: str, model_key: str) -> DataFrame:
    """The dated and the 'last' serving document of a vocabulary.

    Serving loads a document as one map, so each holds the whole vocabulary in one row.
    """
    codes = [f.code for f in spec.active]
    entry = F.struct(C.escape_key(F.col("feature_key")).alias("k"), F.col("feature_id").alias("v"))
    doc = vocab.agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("one_hot_dict"),
        F.count(F.lit(1)).alias("feature_size"),
    )
    ids = F.array(F.lit(f"{model_key}_onehot_dict_{D.compact(run_date)}"), F.lit(f"{model_key}_onehot_dict_last"))
    return doc.select(
        F.explode(ids).alias("_id"), "one_hot_dict", "feature_size",
        F.lit(len(codes)).alias("field_size"),
        F.array(*[F.lit(c) for c in codes]).alias("feature_id_collect"),
        F.lit(model_key).alias("modelKey"), F.lit(D.compact(run_date)).alias("pt"),
    )


def upsert_documents(docs: DataFrame, store: SnapshotTable) -> DataFrame:
    """Upserts a day's few documents by _id, all in one step, and returns them as stored; others stay as they are."""
    path = S.scratch_root(docs.sparkSession, DOC_TABLE)
    docs.write.parquet(path)
    written = docs.sparkSession.read.schema(docs.schema).parquet(path)
    ids = [r["_id"] for r in written.select("_id").collect()]
    store.change({i: written.where(F.col("_id") == i) for i in ids})
    return store.read(*ids)


def publish_vocabulary(spark: SparkSession, root: str, run_date: str | None = None,
                       model_key: str = DEFAULT_MODEL_KEY, store_root: str | None = None) -> DataFrame:
    """Publishes the day's vocabulary as a dated and a 'last' document, upserted by _id."""
    run_date = _run_date(spark, root, run_date)
    spec = load_field_spec(spark, root)
    docs = serving_documents(day_vocabulary(spark, root, run_date, spec), spec, run_date, model_key)
    return upsert_documents(docs, SnapshotTable(spark, store_root or table_root(spark, DOC_TABLE, root)))


# -- encoding ------------------------------------------------------------------------------

def encode_rows(rows: DataFrame, vocab: DataFrame, spec_fields, pos_of=lambda f: f.list_pos,
                keep=(KEY,)) -> DataFrame:
    """(keep..., label, feat_ids, line) for every row; none dropped."""
    enc = V.encode(rows.withColumn("_label", F.col(LABEL)), vocab, spec_fields, pos_of,
                   keep=[*keep, "_label"])
    return enc.select(*keep, F.coalesce(F.col("_label"), F.lit("")).alias("label"), "feat_ids",
                      C.libsvm_line(F.col("_label"), F.col("feat_ids")).alias("line"))


def encoded_day(spark: SparkSession, root: str, run_date: str, out_root: str | None = None,
                vocab: DataFrame | None = None) -> DataFrame:
    """Encodes train ('tr') and test ('va') rows of day D with the day's vocabulary (built
    and stored unless given), stores them, writes the LibSVM text of both splits for
    the day, and returns the stored rows."""
    spec = load_field_spec(spark, root)
    vocab = vocab if vocab is not None else day_vocabulary(spark, root, run_date, spec)
    parts = []
    for table, split in (("sample_train", "tr"), ("sample_test", "va")):
        enc = encode_rows(_day_rows(spark, root, table, run_date), vocab, spec.active)
        parts.append(enc.withColumn("split", F.lit(split)))
    encoded = parts[0].unionByName(parts[1])
    out_root = out_root or S.output_root(spark, ENCODED_TABLE)
    day_path = S.partition_path(out_root, "pt", D.compact(run_date))
    encoded.write.mode("overwrite").partitionBy("split").parquet(day_path)
    stored = spark.read.parquet(day_path)
    for split in ("tr", "va"):
        LS.write_lines(stored.where(F.col("split") == split), libsvm_path(out_root, run_date, split))
    return stored.select("split", KEY, "label", "feat_ids", "line")


def libsvm_path(out_root: str, run_date: str, split: str) -> str:
    return f"{out_root.rstrip('/')}/{LIBSVM_ROOT}/{D.compact(run_date)}/{split}"


def encode_samples(spark: SparkSession, root: str, run_date: str | None = None,
                   out_root: str | None = None) -> DataFrame:
    """The day's train and test samples as one id per model field, with LibSVM lines."""
    return encoded_day(spark, root, _run_date(spark, root, run_date), out_root)


def read_libsvm(spark: SparkSession, root: str, run_date: str | None = None,
                out_root: str | None = None) -> DataFrame:
    """Encodes day D, reads its written LibSVM text back and returns the accepted lines.

    Lines without a numeric label or without exactly field_size pairs are
    rejected, and their number per split and reason is logged as a warning.
    """
    run_date = _run_date(spark, root, run_date)
    out_root = out_root or S.output_root(spark, ENCODED_TABLE)
    encoded_day(spark, root, run_date, out_root)
    field_size = len(load_field_spec(spark, root).active)
    parsed = read_written_libsvm(spark, out_root, run_date, field_size)
    for r in libsvm_rejections(parsed).collect():
        log.warning("split %s: %s lines rejected (%s)", r["split"], r["rejected"], r["reason"])
    return parsed.where(F.col("reason").isNull()).select("split", "label", "feat_ids", "feat_vals")


def read_written_libsvm(spark: SparkSession, out_root: str, run_date: str, field_size: int) -> DataFrame:
    parts = [LS.read_libsvm(spark, libsvm_path(out_root, run_date, s), field_size).withColumn("split", F.lit(s))
             for s in ("tr", "va")]
    return parts[0].unionByName(parts[1])


def libsvm_rejections(parsed: DataFrame) -> DataFrame:
    """Rejected lines per split and reason."""
    return parsed.where(F.col("reason").isNotNull()).groupBy("split", "reason").agg(
        F.count(F.lit(1)).alias("rejected"))


def encode_sample_files(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Encodes every exported sample text file into its own LibSVM file.

    Valid lines (60 tab-separated fields after one trailing '\\r' is removed, label
    '0' or '1') are encoded with the vocabulary of the file's day; invalid lines
    are quarantined with their path and reason. The files lie in the folder
    `libsvm` of `out_root`, named such as tr0_20261102, with lines in the order
    of the export.
    """
    spec = load_field_spec(spark, root)
    columns = read_table(spark, root, "sample_train").columns
    lines = read_table(spark, root, "sample_tsv").select(
        "path", "line", F.col("_metadata.file_path").alias("_part"), F.col("_metadata.row_index").alias("_row"))
    parsed = ST.parse_lines(lines, columns).withColumn("_split", ST.path_split()).withColumn("_day", ST.path_day())
    out_root = out_root or S.output_root(spark, "sample_file_encoding")
    parsed.where(F.col("reason").isNotNull() | (F.col("_split") == "") | (F.col("_day") == "")).select(
        "path", "line", F.coalesce(F.col("reason"), F.lit("path has no split or day")).alias("reason")
    ).write.mode("overwrite").parquet(f"{out_root}/quarantine")
    valid = parsed.where(F.col("reason").isNull() & (F.col("_split") != "") & (F.col("_day") != ""))
    files = lines.select("path").distinct().withColumn("_split", ST.path_split()).where(F.col("_split") != "")
    ranks = files.select(
        "path", F.when(F.col("_split") == "train", "tr").otherwise("va").alias("split"),
        (F.dense_rank().over(Window.partitionBy("_split").orderBy("path")) - 1).cast("int").alias("file_no"))
    days = [r["_day"] for r in valid.select("_day").distinct().collect()]
    encoded = None
    for day in sorted(days):
        vocab = day_vocabulary(spark, root, day, spec)
        enc = encode_rows(valid.where(F.col("_day") == day), vocab, spec.active, keep=("path", "_part", "_row"))
        enc = enc.withColumn("_day", F.lit(D.compact(day)))
        encoded = enc if encoded is None else encoded.unionByName(enc)
    if encoded is None:
        return spark.createDataFrame([], "path string, split string, file_no int, label string, "
                                         "feat_ids array<bigint>, line string")
    out = encoded.join(F.broadcast(ranks), "path").withColumn(
        "file_name", F.concat(F.col("split"), F.col("file_no").cast("string"), F.lit("_"), F.col("_day")))
    stored_path = f"{out_root}/encoded"
    out.write.mode("overwrite").parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    S.write_named_texts(stored, f"{out_root}/libsvm", "file_name", "line", ["_part", "_row"])
    return stored.select("path", "split", "file_no", "label", "feat_ids", "line")


def encode_all_table_fields(spark: SparkSession, root: str, run_date: str | None = None,
                            out_root: str | None = None) -> DataFrame:
    """Earlier encoding: all table features except position, in table column order."""
    run_date = _run_date(spark, root, run_date)
    spec = load_field_spec(spark, root)
    fields = [f for f in spec.by_table if f.name != "position"]

    def pos_of(f):
        return f.table_pos

    vocab_rows = V.build_vocabulary(_day_rows(spark, root, "sample_train", run_date), fields, pos_of)
    out_root = out_root or S.output_root(spark, "table_field_encoding")
    vocab_path = S.partition_path(f"{out_root}/vocabulary", "pt", D.compact(run_date))
    vocab_rows.write.mode("overwrite").parquet(vocab_path)
    vocab = spark.read.parquet(vocab_path)
    enc = encode_rows(_day_rows(spark, root, "sample_test", run_date), vocab, fields, pos_of)
    enc_path = S.partition_path(f"{out_root}/encoded", "pt", D.compact(run_date))
    enc.write.mode("overwrite").parquet(enc_path)
    stored = spark.read.parquet(enc_path)
    LS.write_lines(stored, f"{out_root}/{LIBSVM_ROOT}/{D.compact(run_date)}/va")
    return stored.select(KEY, "label", "feat_ids", "line")


# -- vocabulary health -------------------------------------------------------------------

def vocabulary_coverage(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Share of test and served values the day's vocabulary does not know, per field."""
    run_date = _run_date(spark, root, run_date)
    spec = load_field_spec(spark, root)
    vocab = day_vocabulary(spark, root, run_date, spec)
    keys = D.run_keys(run_date)
    test = read_table(spark, root, "sample_test").where(F.col("pt") == keys["sample_pt"])
    served = read_table(spark, root, "serve_log").where(F.col("pt") == keys["serve_pt"])
    values = V.field_values(test, spec.active, lambda f: f.list_pos).withColumn("source", F.lit("test")).unionByName(
        V.field_values(served, spec.active, lambda f: f.list_pos).withColumn("source", F.lit("served")))
    known = vocab.select("list_pos", "value", F.lit(True).alias("_known"))
    if vocab.count() <= V.BROADCAST_MAX_ENTRIES:
        known = F.broadcast(known)
    joined = values.join(known, ["list_pos", "value"], "left")
    out = joined.groupBy("source", "field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value") == "null").alias("null_rows"),
        F.count_if(F.col("_known").isNull()).alias("unseen_rows"),
    )
    return out.select("source", "field", F.col("rows").cast("long"), F.col("null_rows").cast("long"),
                      F.col("unseen_rows").cast("long"),
                      F.try_divide(F.col("unseen_rows"), F.col("rows")).alias("unseen_rate"))


def vocabulary_changes(spark: SparkSession, root: str) -> DataFrame:
    """Entries added and removed between consecutive daily vocabularies, per field."""
    spec = load_field_spec(spark, root)
    train = read_table(spark, root, "sample_train").where(C.valid_key(KEY))
    fields = spec.active
    values = train.select("pt", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("field"), C.normalize_category(F.col(f"`{f.name}`")).alias("value"))
        for f in fields])))
    pts = read_table(spark, root, "sample_train").select("pt").distinct()
    slots = pts.select("pt", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("field"), F.lit("null").alias("value")) for f in fields])))
    entries = values.unionByName(slots).distinct()
    order = pts.select("pt", F.lag("pt").over(Window.orderBy("pt")).alias("previous_pt"))
    order = order.where(F.col("previous_pt").isNotNull())
    cur = entries.join(F.broadcast(order), "pt").withColumn("_cur", F.lit(True))
    prev = entries.withColumnRenamed("pt", "previous_pt").join(F.broadcast(order), "previous_pt").withColumn(
        "_prev", F.lit(True))
    both = cur.join(prev, ["pt", "previous_pt", "field", "value"], "full")
    out = both.groupBy("pt", "previous_pt", "field").agg(
        F.count_if(F.col("_cur").isNotNull()).alias("entries"),
        F.count_if(F.col("_cur").isNotNull() & F.col("_prev").isNull()).alias("added"),
        F.count_if(F.col("_cur").isNull() & F.col("_prev").isNotNull()).alias("removed"),
    )
    return out.select("pt", "previous_pt", "field", *[F.col(c).cast("long") for c in ("entries", "added", "removed")])


def served_unseen_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per serving day d and model field: served rows, and how many carry a normalized value
    missing from the vocabulary the model of day d+1 is built from (samples of day d).

    A rising share flags upstream id changes before they reach training. Served values
    are counted per (day, field, value) before the join, so the join sees each distinct
    value once per day however many rows carry it.
    """
    spec = load_field_spec(spark, root)
    fields = spec.active
    train = read_table(spark, root, "sample_train").where(C.valid_key(KEY))
    vocab = train.select(C.serving_day_of_sample_pt(F.col("pt")).alias("d"), F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("field"), C.normalize_category(F.col(f"`{f.name}`")).alias("value"))
        for f in fields]))).distinct().withColumn("_known", F.lit(True))
    served = read_table(spark, root, "serve_log").select(F.col("pt").alias("d"), F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("field"), C.normalize_category(F.col(f"`{f.name}`")).alias("value"))
        for f in fields])))
    counts = served.groupBy("d", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(vocab, ["d", "field", "value"], "left")
    out = joined.groupBy("d", "field").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when((F.col("_known").isNull()) & (F.col("value") != "null"), F.col("n")).otherwise(0)).alias(
            "unseen_rows"),
        F.count_if(F.col("_known").isNull() & (F.col("value") != "null")).alias("unseen_values"))
    return out.select(F.col("d").alias("sample_date"), "field", F.col("rows").cast("long"),
                      F.col("unseen_rows").cast("long"), F.col("unseen_values").cast("long"),
                      F.try_divide(F.col("unseen_rows"), F.col("rows")).alias("unseen_rate"))
