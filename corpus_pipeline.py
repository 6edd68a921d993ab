"""A training corpus from raw documents, stage by stage.

Texts in no known language go, one text of each group of near duplicates stays,
secrets are masked, sources are mixed to their target weights, and the mix is
packed into full training sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulake.llm.common import documents
from cumulake.llm.jaccard import without_near_duplicates
from cumulake.llm.language import in_known_language
from cumulake.llm.mixing import mixed_documents
from cumulake.llm.packing import pack_documents, sequences
from cumulake.llm.secrets import without_secrets
from cumulake.sinks.workspace import new_workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return in_known_language(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return sequences(pack_documents(docs))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``root``; the result is the packed sequences with their token ids."""
    docs, folder = documents(spark, root), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
