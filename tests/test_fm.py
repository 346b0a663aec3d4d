"""The plain factorization machine ranks clicks it has not seen."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ctrflow.models import fm
from ctrflow.operators import vocabulary
from ctrflow.plans import encoding
from ctrflow.sources.tables import load_field_spec, read_table


def test_held_out_auc(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.1"
    fields = load_field_spec(spark, root).active
    train, test = read_table(spark, root, "sample_train"), read_table(spark, root, "sample_test")
    vocabulary.build_vocabulary(train, fields, lambda f: f.list_pos).write.parquet(f"{tmp_path}/vocabulary")
    known = spark.read.parquet(f"{tmp_path}/vocabulary")
    offsets = [r[1] for r in sorted(known.groupBy("list_pos").agg(F.min("feature_id")).collect())]
    for name, rows in (("train", train), ("test", test)):
        encoding.encode_rows(rows, known, fields, keep=("imp_id",)).write.parquet(f"{tmp_path}/{name}")
    encoded = spark.read.parquet(f"{tmp_path}/train")
    assert encoded.count() >= 20_000
    model = fm.train_fm(encoded, offsets, num_partitions=8)
    scored = fm.score_fm(model, spark.read.parquet(f"{tmp_path}/test"), offsets, ["label"])
    assert scored.where("prob > 0 AND prob < 1").count() == scored.count()
    rated = scored.where("label IN ('0', '1')").withColumn("y", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="prob", numBins=0).evaluate(rated)
    print("held-out AUC", auc)
    assert auc >= 0.60
