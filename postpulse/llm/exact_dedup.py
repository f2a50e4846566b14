"""Exact deduplication as a stream with keyed state on disk.

Texts are equal when they are identical after A-Z became a-z. Fingerprints of
the documents run through a streaming query whose state never expires: for each
digest it keeps the number of copies, the stable identifier of the copy that
stays (the largest ``doc_id``) and a locator of its content (the row's place in
the scan). The state lives in RocksDB and its checkpoints in the shared folder,
so a lost executor costs one micro-batch at most.

A repeated digest is only a hit. The full texts of all hits are compared before
the answer counts; should two texts share a digest, they are told apart by
their bytes.

A null text counts as empty. Of rows that share ``doc_id`` and text, one stays.
A null ``doc_id`` is smaller than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.storage import run_folder, write_table

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.streaming.internal.stateStore.partitions"
#: Fingerprints for each partition of the state, which costs some megabytes of its own.
STATE_ROWS = 500_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def text_digest(text: Column) -> Column:
    """The SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return F.sha2(normalised(text).cast("binary"), 256)


@contextmanager
def state_on_disk(spark: SparkSession, rows: int) -> Iterator[None]:
    """Streaming queries started inside keep their state in RocksDB, in partitions that suit ``rows``."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = {PROVIDER: ROCKSDB, PARTITIONS: str(min(most, max(spark.sparkContext.defaultParallelism, -(-rows // STATE_ROWS))))}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def track_copies(fingerprints: DataFrame) -> DataFrame:
    """Running groups of a stream of ``digest``, ``doc_id`` and ``locator``: the copy that stays and the number of copies."""
    return fingerprints.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size"))


def run_tracking(spark: SparkSession, landed: str, root: str, files_per_batch: int = 1000) -> DataFrame:
    """Run all landed fingerprints through ``track_copies`` and return the final groups.

    Called again with the same folders, it goes on with files that are new.
    """
    table = spark.read.parquet(landed)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files_per_batch).parquet(landed)
    updates = f"{root}/updates"

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={number}")

    with state_on_disk(spark, table.count()):
        track_copies(stream).writeStream.outputMode("update").option("checkpointLocation", f"{root}/state").trigger(availableNow=True).foreachBatch(save).start().awaitTermination()
    # Both values only grow, so the last update of a digest is the largest.
    return spark.read.parquet(updates).groupBy("digest").agg(F.max("keep").alias("keep"), F.max("group_size").alias("group_size"))


def find_copies(docs: DataFrame, digest=text_digest) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of its text."""
    spark, root = docs.sparkSession, run_folder(docs.sparkSession, "exact-dedup")
    prints = docs.select("doc_id", digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("locator"))
    landed = write_table(prints, f"{root}/fingerprints")
    if landed.isEmpty():
        return landed.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    groups = write_table(run_tracking(spark, f"{root}/fingerprints", root), f"{root}/groups")
    answer = landed.join(groups, "digest")

    # Hits: compare whole texts. Copies are merged before the shuffle, however many there are.
    hits = answer.where("group_size > 1").select(F.col("doc_id").alias("hit"), "digest").distinct()
    texts = docs.select("doc_id", digest(F.col("text")).alias("digest"), normalised(F.col("text")).alias("content"))
    same_row = F.col("doc_id").eqNullSafe(F.col("hit")) & (texts["digest"] == hits["digest"])
    contents = texts.join(hits, same_row).select("doc_id", texts["digest"], "content")
    clashes = write_table(
        contents.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("n")).groupBy("digest").agg(F.count("n").alias("texts")).where("texts > 1").select("digest"),
        f"{root}/clashes",
    )
    if not clashes.isEmpty():
        answer = tell_apart(docs, digest, landed, answer, clashes)
    return answer.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("keep.locator") == F.col("locator")).alias("kept"), "digest")


def tell_apart(docs: DataFrame, digest, landed: DataFrame, answer: DataFrame, clashes: DataFrame) -> DataFrame:
    """Regroup the rows of digests that several texts share by the texts themselves."""
    rows = (
        docs.select("doc_id", digest(F.col("text")).alias("digest"), normalised(F.col("text")).alias("content"), F.monotonically_increasing_id().alias("locator"))
        .join(clashes, "digest")
    )
    groups = rows.groupBy("digest", "content").agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    apart = rows.join(groups, ["digest", "content"]).select("digest", "doc_id", "locator", "keep", "group_size")
    return answer.join(clashes, "digest", "left_anti").select(apart.columns).unionByName(apart)


def copy_report(docs: DataFrame) -> DataFrame:
    """``find_copies`` with the digest named ``text_sha256``."""
    return find_copies(docs).withColumnRenamed("digest", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text."""
    stay = find_copies(docs).where("kept").select(F.col("doc_id").alias("_stays"), F.col("digest").alias("_stays_digest"))
    marked = docs.withColumn("_own_digest", text_digest(F.col("text")))
    joined = marked.join(stay, F.col("doc_id").eqNullSafe(F.col("_stays")) & (F.col("_own_digest") == F.col("_stays_digest")))
    return joined.dropDuplicates(["doc_id", "_own_digest"]).select(*docs.columns)
