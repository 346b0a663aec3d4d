"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame, which is stored
and read back as the next stage's documents. All stages but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ctrflow.llm import line_rules, overlap_join, packing, quality_fm
from ctrflow.llm.tables import kept, read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality_fm.keep_good_documents(docs, read_table(spark, root, "labels"))


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes failing lines out of the texts and drops documents that fail the quality rules."""
    return line_rules.keep_clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: five-word shingles, similarity 0.8."""
    return overlap_join.keep_one_of_each(docs, width=5, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the remaining documents into training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over `documents`, each stored before the next begins."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = kept(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
