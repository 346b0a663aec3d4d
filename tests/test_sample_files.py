"""Encoded sample files carry their exact names and keep the order of the exported lines."""

import os

from pyspark.sql import functions as F

from ctrflow.plans import encoding, storage


def test_named_texts(spark, tmp_path):
    rows = spark.range(2000).select(
        F.concat(F.lit("tr"), (F.col("id") % 3).cast("string"), F.lit("_20261102")).alias("name"),
        F.concat(F.lit("line "), F.col("id").cast("string")).alias("line"), "id")
    folder = str(tmp_path / "texts")
    for start in (0, 1000):  # the second run replaces the files of the first
        storage.write_named_texts(rows.where(F.col("id") >= start).repartition(7), folder, "name", "line", ["id"])
        names = sorted(f for f in os.listdir(folder) if not f.startswith((".", "_")))
        assert names == ["tr0_20261102", "tr1_20261102", "tr2_20261102"]
        for n, name in enumerate(names):
            with open(f"{folder}/{name}") as f:
                assert f.read().splitlines() == [f"line {i}" for i in range(start, 2000) if i % 3 == n]
        assert not [f for f in os.listdir(folder) if f.startswith("_parts")]


def test_encoded_files_follow_the_export(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = encoding.encode_sample_files(spark, root, str(tmp_path))
    exported = spark.read.parquet(f"{root}/sample_tsv.parquet").select("path", "line").toPandas()
    encoded = out.toPandas()
    assert len(encoded)
    for (path, split, number), rows in encoded.groupby(["path", "split", "file_no"]):
        day = path.split("stat_date=")[1][:10].replace("-", "")
        with open(f"{tmp_path}/libsvm/{split}{number}_{day}") as f:
            written = f.read().splitlines()
        assert sorted(written) == sorted(rows["line"])
        valid = [x for x in exported[exported["path"] == path]["line"]
                 if x is not None and len(x.removesuffix("\r").split("\t")) == 60 and x[:2] in ("0\t", "1\t")]
        assert [x[0] for x in written] == [x[0] for x in valid]
