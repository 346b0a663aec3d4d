"""Input tables and intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ctrflow.plans.storage import scratch_root
from ctrflow.sources.tables import read_table

__all__ = ["kept", "read_table", "scratch_root"]


def kept(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Writes `frame` to the shared checkpoint folder and reads it back.

    Later steps then start from durable files: a lost executor costs a re-read,
    never the work before it, and values that a retry could change are fixed.
    """
    path = scratch_root(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
