"""Corpus preprocessing pipeline: drop toxic, low-quality, duplicate and contaminated documents, then tokenize.

Each stage takes the session, the output of the previous stage, and the corpus table directory. All stages process the
full text and return an empty DataFrame for empty input. All but the last preserve every input column, regardless of
its name or null values.
"""

from pyspark.sql import DataFrame, SparkSession

from leafmill.llm import decontamination, quality, queries, simhash, toxicity
from leafmill.llm.inputs import read_corpus
from leafmill.sources.staging import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the classifier chain on the labelled documents and drop documents classified as toxic.

    Null text is scored as empty, duplicate rows get the same result, and a probability of exactly 0.5 is kept.
    """
    return toxicity.drop_toxic(
        docs, queries.fit_chain_from_labels(docs, sf_dir), queries.REJECTED_CATEGORIES
    )


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are short, repetitive or lose too much text in cleaning.

    Null and empty texts are dropped, duplicate rows get the same result, and documents exactly at a threshold are kept.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each connected component.

    Null and empty texts form one group, duplicate rows collapse to one, and all rows with a null id are kept.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item.

    Null and empty texts are kept, duplicate rows get the same result, and a passage at the edit distance limit matches.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, with digests of the ids and of the decoded text.

    Returns one row per input row. Null or empty text encodes to just the BOS and EOS ids.
    """
    return queries.encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", clean_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
