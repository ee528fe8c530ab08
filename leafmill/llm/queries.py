"""Queries that run each operator on its full input table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.llm import (
    chats,
    decontamination,
    licenses,
    pieces,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from leafmill.llm.inputs import read_corpus, tokenizer_file
from leafmill.sources.locations import output_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
END_ID = 0
PIECE_MODEL_FILE = "piece_bpe_32k.model"

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

CHAIN_CATEGORIES = ("spam", "toxic")
REJECTED_CATEGORIES = ("toxic",)

SHARDS = 24
SHARD_DIMENSIONS = ("source", "lang", "n_chars")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    return licenses.scan_licenses(read_corpus(spark, data_dir, "documents"))


def stored_token_ids(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all documents to Huffman-coded token files, then read back each one's offset, token count and checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    output_dir = output_folder(spark, out, "tokens")
    token_files.write_token_files(
        docs, output_dir, tokenizer_file(BYTE_BPE_FILE), END_ID
    )
    tokens_df = token_files.read_token_files(output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates and earlier snapshots of conversations, and render the rest as ChatML."""
    return chats.format_chats(read_corpus(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its group of near-duplicates."""
    groups_df = simhash.find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is rejected as toxic."""
    docs = read_corpus(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, fit_chain_from_labels(docs, data_dir), REJECTED_CATEGORIES
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and text with non-prose lines removed."""
    return quality.assess_quality(read_corpus(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages that occur in the documents, with their positions and edit distances."""
    docs, benchmark_df = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark_df)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    return encode_with_digests(read_corpus(spark, data_dir, "documents")).drop("ids")


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count and clustered by source, language and length."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    return sharding.assign_shards(metadata_df, SHARD_DIMENSIONS, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
        *SHARD_DIMENSIONS,
    )


def fit_chain_from_labels(docs: DataFrame, data_dir: str) -> toxicity.ClassifierChain:
    """Train a classifier chain on the documents using the ``labels`` table. Low-quality text is labelled as spam."""
    labels_df = read_corpus(docs.sparkSession, data_dir, "labels").withColumn(
        "spam", 1 - F.col("quality")
    )
    return toxicity.fit_chain(docs, labels_df, CHAIN_CATEGORIES)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and the packed SentencePiece ``ids`` per document."""
    encoded_df = pieces.encode_pieces(
        docs, tokenizer_file(PIECE_MODEL_FILE), packed=True, with_decoded=True
    )
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded_df.select("doc_id", "n_tokens", *digests, "ids")
