"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder
of the tables, and returns documents; the last returns the sequences.
``run`` applies them in turn, storing what each stage keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import language_id, mixing, packing, simhash_golay
from starwright.sources.runs import scratch_root


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language; fill in missing language labels.

    Without any label to learn from, all texts with a letter are kept as they are.
    """
    model = language_id.learn(docs, language_id.public_pieces())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns}
    columns["lang"] = F.coalesce("row.lang", "lang_pred")
    return found.select(*[column.alias(name) for name, column in columns.items()])


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_golay.without_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often, or as little, as its weight asks."""
    return mixing.mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token sequences whose lengths are powers of two."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("source mix", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    root = scratch_root(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, folder)
        kept.write.parquet(f"{root}/{i}")
        docs = spark.read.schema(kept.schema).parquet(f"{root}/{i}")
    return docs
