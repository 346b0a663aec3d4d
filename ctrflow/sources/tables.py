"""Reading the input tables and the field specification.

Every table is one Parquet dataset named after the table under a root folder.
Reads declare only the columns a job needs; Catalyst prunes the rest from the
scan and pushes the partition filters down as Parquet predicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = "imp_id"
LABEL = "ctr_label"
SERVE_SCORE = "pre_ctr"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the dataset under `root`."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Field:
    name: str
    code: str
    family: str
    table_pos: int
    list_pos: int | None


@dataclass(frozen=True)
class FieldSpec:
    """The 56 coded features: names, codes, column positions and model order.

    The specification is a fixed table of one row per feature; it sizes the
    plans (which columns to unpivot, in which order), so it is read on the
    driver once per job. It never grows with the data.
    """

    fields: tuple[Field, ...]

    @property
    def by_table(self) -> list[Field]:
        return sorted(self.fields, key=lambda f: f.table_pos)

    @property
    def active(self) -> list[Field]:
        """Model fields in model (list) order."""
        return sorted((f for f in self.fields if f.list_pos is not None), key=lambda f: f.list_pos)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.by_table]


def load_field_spec(spark: SparkSession, root: str) -> FieldSpec:
    rows = (
        read_table(spark, root, "field_spec")
        .select("field", "code", "family", "table_pos", "list_pos")
        .collect()
    )
    if len(rows) > 10_000:
        raise ValueError("field_spec is a feature list, not a data table")
    return FieldSpec(
        tuple(
            Field(r["field"], r["code"], r["family"], int(r["table_pos"]),
                  None if r["list_pos"] is None else int(r["list_pos"]))
            for r in rows
        )
    )


def sample_tables(spark: SparkSession, root: str) -> DataFrame:
    """Train and test samples in one frame with a `split` column ('train' / 'test')."""
    train = read_table(spark, root, "sample_train").withColumn("split", F.lit("train"))
    test = read_table(spark, root, "sample_test").withColumn("split", F.lit("test"))
    return train.unionByName(test)
