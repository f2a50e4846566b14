"""Jobs over the tables of a folder, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm import exact_dedup, mixing, near_vectors, passages, quality, ranked_search, set_join, token_counts, token_files, tokens, toxicity, warc


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.mix_documents(read(spark, tables_dir, "documents"))


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids in the token files."""
    return token_files.token_file_report(read(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 % or more."""
    return set_join.link_similar(read(spark, tables_dir, "documents"), n=4, threshold=85)


def near_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.98 or more."""
    return near_vectors.link_vectors(read(spark, tables_dir, "embeddings"), cosine=0.98)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality.rate_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity.rate_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.copy_report(read(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lengths and digests of every document's ids and of the text decoded from them."""
    return tokens.token_digests(read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    return passages.passage_report(read(spark, tables_dir, "documents"))


def derived_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and plain-text records of all pages."""
    return warc.derive_records(read(spark, tables_dir, "pages"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item by a lexical score."""
    return ranked_search.rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=50)


def token_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"))
