"""Click models on weighted features: historical click rates enter as numbers, not as categories.

A rate such as `media_stat_ctr` has one vocabulary entry, whose value in a row is
the rate itself; every other field has an entry per category, with the value 1.
The value multiplies the entry's weight and embedding throughout the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.models import deepfm as DF
from ctrflow.models import network as N
from ctrflow.operators import vocabulary as V
from ctrflow.plans import dates as D
from ctrflow.plans import modeling as MO
from ctrflow.plans import storage as S
from ctrflow.sources.tables import KEY, LABEL, Field, load_field_spec, read_table

RATE_SUFFIX = "_stat_ctr"


def feature_value(field: Field) -> Column:
    """A rate as a number, 0 when it isn't a finite one; 1 for every other field."""
    if not field.name.endswith(RATE_SUFFIX):
        return F.lit(1.0)
    number = F.col(f"`{field.name}`").try_cast("double")
    return F.when(F.abs(number) < float("inf"), number).otherwise(0.0)


def with_values(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Adds feat_vals and empties the rates, which leaves each rate its 'null' entry alone in the vocabulary."""
    rates = [f.name for f in fields if f.name.endswith(RATE_SUFFIX)]
    return rows.withColumn("feat_vals", F.array(*map(feature_value, fields))).withColumns(
        {name: F.lit(None).cast("string") for name in rates})


def weighted_vocabulary(spark: SparkSession, train: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """The vocabulary of the given training rows, stored and read back."""
    path = S.scratch_root(spark, "weighted_vocabulary")
    V.build_vocabulary(with_values(train, fields), fields).write.parquet(path)
    return spark.read.parquet(path)


def encode_weighted(rows: DataFrame, vocab: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., label, feat_vals, feat_ids) of every row, stored and read back."""
    named = with_values(rows, fields).withColumn("label", F.col(LABEL))
    encoded = V.encode(named, vocab, fields, keep=[*keep, "label", "feat_vals"])
    path = S.scratch_root(rows.sparkSession, "weighted_samples")
    encoded.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def train_weighted_deepfm(spark: SparkSession, root: str, cfg: DF.TrainConfig | None = None) -> DataFrame:
    """Trains a batch-normalised model on all sample partitions and scores every test row.

    Returns (pt, imp_id, label, prob). The model is saved with its normalisation
    averages; validation loss and AUC are logged after each pass.
    """
    cfg = cfg or DF.TrainConfig(batch_norm=True)
    fields = load_field_spec(spark, root).active
    train = read_table(spark, root, "sample_train")
    vocab = weighted_vocabulary(spark, train, fields)
    tr = encode_weighted(train, vocab, fields)
    va = encode_weighted(read_table(spark, root, "sample_test"), vocab, fields, keep=("pt", KEY))
    checkpoints = S.scratch_root(spark, "weighted_checkpoints")
    result = DF.train(spark, tr, vocab.count(), len(fields), cfg, valid_rows=va, model_dir=checkpoints, resume=False)
    MO.store_model(MO.model_table(spark, root), MO.params_table(spark, result.params), [f.code for f in fields], "weighted")
    return DF.predictions(va, result.params, keep=("pt", KEY, "label"))


def evaluate_weighted_deepfm(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Loss, penalty and AUC of the batch-normalised stand-in model on the day's test rows, for each loss and penalty.

    The rows are scored once; all four combinations are read off the stored scores.
    """
    run_date = run_date or D.latest_run_date_from_samples(read_table(spark, root, "sample_train"))
    fields = load_field_spec(spark, root).active
    train, test = (read_table(spark, root, t).where(F.col("pt") == D.dashed(run_date)) for t in ("sample_train", "sample_test"))
    vocab = weighted_vocabulary(spark, train, fields)
    size, kind = vocab.count(), N.StandIn(v=256, hidden=128, output=64, batch_norm=True)
    scores = DF.stored(DF.score(encode_weighted(test, vocab, fields), ["label"], stand_in=(size, len(fields), MO.FACTORS),
                                vals_col="feat_vals", kind=kind))
    penalties = MO.stand_in_penalty(spark, size, kind=kind)
    parts = [
        DF.evaluate(scores, MO.L2 * penalties[reg], loss).select(
            F.lit(loss).alias("loss_type"), F.lit(reg).alias("reg_type"), "rows", "data_loss",
            F.lit(MO.L2 * penalties[reg]).alias("penalty"), "loss", "auc")
        for loss in ("log_loss", "square_loss") for reg in ("l2", "l1")
    ]
    return reduce(DataFrame.unionByName, parts)
