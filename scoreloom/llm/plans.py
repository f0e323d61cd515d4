"""Predefined jobs over the standard tables ``documents``, ``labels``, ``embeddings`` and ``pages``."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm import bpe
from scoreloom.llm.embeddings import find_near_duplicate_vectors
from scoreloom.llm.language import LanguageModel, fit_language_model, identify_languages
from scoreloom.llm.licenses import scan_licenses
from scoreloom.llm.minhash import find_near_duplicates
from scoreloom.llm.packing import tokenize_and_chunk, pack_sequences
from scoreloom.llm.passages import remove_duplicate_passages
from scoreloom.llm.quality import QualityModel, classify_quality, fit_quality
from scoreloom.llm.vocabulary import Vocabulary, read_tokens, get_tokenizer_path
from scoreloom.llm.warc import (
    assemble_captures,
    read_warc,
    resolve_revisits,
    write_warc,
)
from scoreloom.runtime.workspace import materialize, new_workspace_path, staging
from scoreloom.sources.tables import repartition_if_small

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}.parquet"
    return repartition_if_small(spark.read.parquet(path), path)


def held_out() -> Column:
    """Flag the holdout set: the third of the documents excluded from training and reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def train_language_model(docs: DataFrame) -> LanguageModel:
    return fit_language_model(
        docs.where(~held_out()), read_tokens(get_tokenizer_path(MULTILINGUAL_RANKS))
    )


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train with ``n_chars`` as the only metadata, since scores should not depend on source or language."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return fit_quality(docs, labels.where(~held_out()), metadata=["n_chars"])


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum replacing its token ids."""
    vocabulary = Vocabulary.from_json(get_tokenizer_path(TRAINING_TOKENIZER))
    chunks = tokenize_and_chunk(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a factorization machine fitted on the labels."""
    docs = read_table(spark, folder, "documents")
    return classify_quality(docs, train_quality_model(docs, folder)).select(
        "doc_id", held_out(), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return build_sequence_layout(read_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    vocabulary = Vocabulary.from_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    return bpe.encode(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def language_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "word_share")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the license texts and notices in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC, read the captures back, and resolve each revisit record to its original payload."""
    warc_path = new_workspace_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), warc_path, datetime.now(UTC))
    with staging(spark) as stage:
        captures = assemble_captures(stage(read_warc(spark, warc_path).drop("payload")))
        captures = materialize(
            captures.selectExpr(
                "capture_id",
                "CAST(get(metadata, 0).headers['page-id'] AS BIGINT) AS page_id",
                """struct(response.record_type, response.refers_to, response.payload_bytes, response.payload_digest)
                   AS response""",
            )
        )
    return resolve_revisits(captures).selectExpr(
        "page_id",
        "coalesce(original.response, response).payload_bytes AS payload_bytes",
        "coalesce(original.response, response).payload_digest AS payload_digest",
        "response.record_type",
        "original.page_id AS refers_to",
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{folder}/embeddings.parquet")
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    deduplicated = remove_duplicate_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    removed_chars = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated.withColumn("removed_chars", removed_chars)
