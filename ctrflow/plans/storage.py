"""Where jobs keep their outputs, and the table sinks.

Outputs live under the session's checkpoint folder (`spark.checkpoint.dir`),
the shared folder a cluster names for durable intermediate data, so a lost
executor never takes a written table with it. Each application gets its own
folder there; a rerun within the application replaces the same partitions.

Sinks replace whole partitions with Spark's writer. Dropping a partition
deletes a folder, which is only ever done inside a table folder this process
created itself.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_CREATED_ROOTS: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, else the shared warehouse folder."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir; the jobs keep their tables there")
    return d.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def output_root(spark: SparkSession, name: str) -> str:
    """A table folder for job `name` in this application, created by this process."""
    app = re.sub(r"[^A-Za-z0-9_.-]", "_", spark.sparkContext.applicationId)
    root = f"{checkpoint_root(spark)}/ctrflow/{app}/{name}"
    if root not in _CREATED_ROOTS and path_exists(spark, root):
        # An earlier process made it; keep its contents and write beside them.
        root = f"{root}-{uuid.uuid4().hex[:8]}"
    _CREATED_ROOTS.add(root)
    return root


def scratch_root(spark: SparkSession, name: str, parent: str | None = None) -> str:
    """A fresh folder for one run of a job (never reused), by default in the shared checkpoint folder."""
    root = f"{parent or checkpoint_root(spark) + '/ctrflow-scratch'}/{name}-{uuid.uuid4().hex[:12]}"
    _CREATED_ROOTS.add(root)
    return root


def created_here(path: str) -> bool:
    path = path.rstrip("/")
    return any(path == r or path.startswith(r + "/") for r in _CREATED_ROOTS)


def delete_created(spark: SparkSession, path: str) -> bool:
    """Deletes a folder inside a table folder this process created; refuses anything else."""
    if not created_here(path):
        raise PermissionError(f"refusing to delete {path}: not created by this process")
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    return bool(fs.delete(p, True))


def partition_path(root: str, key: str, value: str) -> str:
    return f"{root.rstrip('/')}/{key}={value}"


def overwrite_partition(df: DataFrame, root: str, key: str, value: str) -> str:
    """Replaces partition key=value of a Parquet table with df (static overwrite)."""
    path = partition_path(root, key, value)
    out = df.drop(key) if key in df.columns else df
    out.write.mode("overwrite").parquet(path)
    return path


def overwrite_partitions(df: DataFrame, root: str, key: str) -> str:
    """Replaces exactly the partitions present in df (dynamic overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(root))
    return root


def overwrite_table(df: DataFrame, root: str) -> str:
    """Replaces an unpartitioned table."""
    df.write.mode("overwrite").parquet(root)
    return root


def write_named_texts(lines: DataFrame, folder: str, name: str, line: str, order: list[str]) -> None:
    """Writes one text file per value of column `name`, called exactly that, with its lines in `order`.

    A file is sorted and written by one task, which spills to disk, and gets its
    name only after Spark has committed all files; so a retried task leaves
    nothing behind. Files of the same names are replaced, others stay.
    """
    spark = lines.sparkSession
    parts = scratch_root(spark, "_parts", folder)
    (lines.select(name, line, *order).repartition(name).sortWithinPartitions(name, *order).select(name, line)
     .write.partitionBy(name).option("maxRecordsPerFile", 0).text(parts))
    hadoop = spark._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(hadoop.Path(parts).toUri(), spark._jsc.hadoopConfiguration())
    rename = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    fs, _ = _fs(spark, parts)
    for value in list_partitions(spark, parts, name):
        written = [f.getPath() for f in fs.listStatus(hadoop.Path(partition_path(parts, name, value)))]
        if len(written) != 1:
            raise RuntimeError(f"{value} was written as {len(written)} files")
        context.rename(written[0], hadoop.Path(f"{folder}/{value}"), replace)
    delete_created(spark, parts)


def list_partitions(spark: SparkSession, root: str, key: str) -> list[str]:
    """Values of the key=value folders directly under a table folder."""
    if not path_exists(spark, root):
        return []
    fs, p = _fs(spark, root)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(key + "="):
            out.append(name.split("=", 1)[1])
    return sorted(out)
