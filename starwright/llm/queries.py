"""The corpus operators over a folder of tables, each stored as ``<name>.parquet``.

Every function takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import (
    language_id,
    mixing,
    ngram_trie,
    packing,
    rp_forest,
    secret_scan,
    simhash_golay,
    token_alignment,
    url_model,
    warc,
)
from starwright.sources.runs import scratch_root

URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a tenth of them is not learned from."""
    return ngram_trie.score_texts(read(spark, folder, "documents"), language_id.fold(F.col("doc_id"), 10) == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of sources by weight takes of every document."""
    docs = read(spark, folder, "documents")
    mixed = mixing.mix(docs.select("doc_id", "source", "text"), mixing.word_count(F.col("text")), keep=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, normalise the archives, and list the records read back."""
    root = scratch_root(spark, "warc")
    archives = warc.write_archives(read(spark, folder, "pages"), f"{root}/received")
    normalised = warc.normalise(archives, f"{root}/normalised")
    records = warc.read_archives(normalised, f"{root}/normalised", payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is not learned from."""
    docs = read(spark, folder, "documents").withColumn("held_out", language_id.fold(F.col("doc_id"), 5) == 0)
    model = language_id.learn(docs.where(~F.col("held_out")), language_id.public_pieces())
    found = language_id.identify(docs, model, keep=["doc_id", "held_out"])
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_golay.near_duplicates(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return rp_forest.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 2048 tokens that hold all documents."""
    return packing.piece_digests(packing.pack(read(spark, folder, "documents")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the character models."""
    return url_model.judge_urls(read(spark, folder, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the secrets in every document, also of those under layers of encoding."""
    return secret_scan.secret_digests(secret_scan.find_secrets(read(spark, folder, "documents")))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.alignment_digests(token_alignment.align(read(spark, folder, "documents")))
