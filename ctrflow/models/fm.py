"""Plain factorization-machine click model with Spark MLlib's FMClassifier.

Each field's id is turned into a one-hot block by OneHotEncoder and the blocks
are concatenated by VectorAssembler, so the sparse feature vectors are built
on the JVM. MLlib reads every row for every batch it draws, so each step uses
the gradient of all rows instead: nothing is left out, and the work grows with
the rows. The solver moves a weight by about the step size however rare its
value is; few small steps keep rare values from being learnt by heart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def field_columns(df: DataFrame, offsets: Sequence[int], ids_col: str = "feat_ids") -> DataFrame:
    """Adds one 0-based index column per field: the field's id minus the field's first id."""
    return df.select("*", *[(F.col(ids_col)[i] - F.lit(off)).cast("double").alias(f"_f{i}")
                            for i, off in enumerate(offsets)])


def fm_pipeline(n_fields: int, factor_size: int, step_size: float, steps: int, seed: int) -> Pipeline:
    inputs = [f"_f{i}" for i in range(n_fields)]
    onehot = OneHotEncoder(inputCols=inputs, outputCols=[f"_o{i}" for i in range(n_fields)],
                           dropLast=False, handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"_o{i}" for i in range(n_fields)], outputCol="features")
    fm = FMClassifier(featuresCol="features", labelCol="y", factorSize=factor_size, stepSize=step_size,
                      maxIter=steps, initStd=0.001, solver="adamW", seed=seed)
    return Pipeline(stages=[onehot, assemble, fm])


def train_fm(train: DataFrame, offsets: Sequence[int], factor_size: int = 4, step_size: float = 0.003,
             steps: int = 30, num_partitions: int = 60, seed: int = 42) -> PipelineModel:
    """Fits the FM pipeline on all rows with feat_ids and a 0/1 label text."""
    rows = field_columns(train, offsets).withColumn("y", F.col("label").try_cast("double")).where(
        F.col("y").isin(0.0, 1.0))
    return fm_pipeline(len(offsets), factor_size, step_size, steps, seed).fit(rows.repartition(num_partitions))


def score_fm(model: PipelineModel, rows: DataFrame, offsets: Sequence[int], keep: Sequence[str]) -> DataFrame:
    scored = model.transform(field_columns(rows, offsets))
    return scored.select(*keep, vector_to_array("probability")[1].alias("prob"))
