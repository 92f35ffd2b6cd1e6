"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a table of their own,
so a lost executor costs one stage at most. ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import language, near_duplicates, packing, personal_data, quality_rules
from meterflow.plans.tables import table_path
from meterflow.session import fresh_subdir


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents without a language: NULL texts and texts without a letter."""
    model = language.fit_language_model(docs.where(~language.is_held_out("doc_id")))
    known = language.identify_languages(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return known.select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops short, repetitive and junk texts, by rules learned from the labels."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(table_path(base_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of equal or similar ones."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Places the documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces.

    The tables between the stages go to fresh folders below the shared folder.
    """
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_subdir(spark, f"corpus-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
