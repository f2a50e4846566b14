"""A corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import exact_dedup, mixing, quality, set_join, tokens
from postpulse.storage import run_folder, write_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject; one without an id stays."""
    ratings = quality.rate_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = ratings.where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles with a similarity of 0.8 or more."""
    # Ids may be null or repeated, so rows are linked by numbers of their own; written, so that a row keeps its number.
    rows = write_table(docs.withColumn("_row", F.monotonically_increasing_id()), f"{run_folder(spark, 'near-copies')}/rows")
    groups = set_join.link_similar(rows.select(F.col("_row").alias("doc_id"), "text"), n=5, threshold=80).withColumnRenamed("doc_id", "_row")
    # The smallest id stays; a row without id only if no other has one.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"), "_row")
    stays = groups.join(rows.select("_row", order.alias("order")), "_row").groupBy("component_id").agg(F.min("order")["_row"].alias("_row"))
    dropped = groups.join(stays, "_row", "left_anti").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(docs, mixing.mix_documents(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return tokens.encode(docs)


STAGES = [
    ("quality", keep_good_text),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
