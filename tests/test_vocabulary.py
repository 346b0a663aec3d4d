from pyspark.sql import functions as F

from ctrflow.functions import columns as C
from ctrflow.operators import vocabulary as V
from ctrflow.sources.tables import Field

FIELDS = [Field("os", "f1", "device", 2, 0), Field("city", "f2", "place", 3, 1)]
SCHEMA = "ctr_label string, imp_id string, os string, city string"


def _vocab(spark):
    train = spark.createDataFrame(
        [("1", "k1", "iOS", "A.B"), ("0", "k2", "ios", ""), ("0", "k3", "Android", None),
         ("1", "b", "Broken", "Key"), ("0", None, "Nokey", "Row")], SCHEMA)
    return V.build_vocabulary(train, FIELDS)


def test_vocabulary_golden(spark):
    vocab = {r.feature_key: r.feature_id for r in _vocab(spark).collect()}
    assert vocab == {"f1_android": 0, "f1_ios": 1, "f1_null": 2, "f2_a.b": 3, "f2_null": 4}


def test_encoding_maps_unseen_values_to_null_and_keeps_every_row(spark):
    vocab = _vocab(spark)
    rows = spark.createDataFrame([("1", "t1", "Other", "a.b"), (None, "b", "IOS", None)], SCHEMA)
    enc = V.encode(rows, vocab, FIELDS, keep=["imp_id", "ctr_label"])
    out = {r.imp_id: r for r in enc.select("imp_id", "feat_ids",
                                           C.libsvm_line(F.col("ctr_label"), F.col("feat_ids")).alias("line")).collect()}
    assert out["t1"].feat_ids == [2, 3] and out["t1"].line == "1 2:1 3:1"
    assert out["b"].feat_ids == [1, 4] and out["b"].line == " 1:1 4:1"


def test_ids_are_dense_and_fields_contiguous(spark):
    rows = [(str(i % 2), f"k{i}", f"v{i % 13}", f"c{i % 5}") for i in range(200)]
    vocab = V.build_vocabulary(spark.createDataFrame(rows, SCHEMA), FIELDS).collect()
    ids = sorted(r.feature_id for r in vocab)
    assert ids == list(range(len(vocab)))
    for pos in (0, 1):
        f = sorted(r.feature_id for r in vocab if r.list_pos == pos)
        assert f == list(range(f[0], f[0] + len(f)))
    assert sum(1 for r in vocab if r.value == "null") == 2


def test_escaped_keys(spark):
    df = spark.createDataFrame([("f2_a.b.c",)], "k string").select(C.escape_key("k").alias("e"))
    assert df.collect()[0].e == "f2_a@#_@b@#_@c"


def test_dense_index_follows_the_global_order(spark):
    import random

    rng = random.Random(1)
    keys = [(rng.randrange(5), f"v{rng.randrange(10**6):07d}") for _ in range(3000)]
    keys = sorted(set(keys))
    shuffled = keys[:]
    rng.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "list_pos int, value string").repartition(9)
    got = sorted((r.idx, r.list_pos, r.value) for r in V.dense_index(df, ["list_pos", "value"], "idx", 7).collect())
    assert [(i, p, v) for i, (p, v) in enumerate(keys)] == got


def test_encoding_looks_values_up_by_number(spark, capsys):
    """With texts as keys each of the joins takes a memory page of its own, however small the vocabulary."""
    V.encode(spark.createDataFrame([("1", "t1", "ios", "a.b")], SCHEMA), _vocab(spark), FIELDS).explain()
    keys = [line for line in capsys.readouterr().out.splitlines() if "HashedRelationBroadcastMode" in line]
    assert keys and all("bigint" in line.split("HashedRelationBroadcastMode")[1].split("]")[0] for line in keys)
