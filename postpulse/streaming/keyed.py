"""A table of the newest row per key, kept by a stream without stream state.

Every micro-batch writes its changes as a segment: per key its newest row, and
whether the key was deleted. Reading merges segments: the newest row wins and a
deletion holds for good, whatever order the changes came in.

So that a reader never merges many segments, every ``FAN`` segments of one level
are merged into one of the next, like carries in a number of that base. Which
segments exist follows from the number of the micro-batch alone. A repeated
micro-batch therefore writes the same segments again, and a row is rewritten as
often as the number of micro-batches has digits. Merged segments are left where
they are; they can be removed once no reader uses them. They are divided by a hash
of the key, so that a few keys are found without reading all rows.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN = 8


def segments(batches: int, fan: int = FAN) -> list[tuple[int, int]]:
    """First and last micro-batch of the segments that hold the first ``batches`` micro-batches."""
    out, start, width = [], 0, 1
    while width * fan <= batches:
        width *= fan
    while start < batches:
        while start + width > batches:
            width //= fan
        out.append((start, start + width - 1))
        start += width
    return out


class KeyedTable:
    """The newest row of each ``key`` by ``order``, a column that compares as rows should; deleted keys stay away."""

    def __init__(self, spark, folder: str, key: str, order: str, buckets: int = 16):
        self.spark, self.folder, self.key, self.order = spark, folder, key, order
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def newest(self, changes: DataFrame) -> DataFrame:
        """One row per key from rows of ``key``, ``order``, ``row`` (a struct, null for a deletion) and ``deleted``."""
        merged = changes.groupBy(self.key).agg(
            F.max_by("row", self.order).alias("row"), F.max(self.order).alias(self.order), F.bool_or("deleted").alias("deleted"))
        # A deleted key needs no row any more.
        return merged.withColumn("row", F.when(~F.col("deleted"), F.col("row")))

    def _path(self, first: int, last: int) -> str:
        return os.path.join(self.folder, "segments", f"{first:012d}-{last:012d}")

    def changes(self, first: int, last: int) -> DataFrame:
        """A segment's rows with the ``bucket`` of their key."""
        rows = self.spark.read.parquet(self._path(last, last))
        if last > first:
            # A merged segment without rows has no files to tell its columns.
            return self.spark.read.schema(rows.schema.add("bucket", "integer")).parquet(self._path(first, last))
        return rows.withColumn("bucket", self.bucket)

    def _read(self, parts: list[tuple[int, int]]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.changes(*part) for part in parts])

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changes (one row per key, see :meth:`newest`) and the merges that are due after it."""
        changes.write.mode("overwrite").parquet(self._path(batch_id, batch_id))
        width = FAN
        while (batch_id + 1) % width == 0:
            first = batch_id + 1 - width
            parts = [(start, start + width // FAN - 1) for start in range(first, batch_id + 1, width // FAN)]
            merged = self.newest(self._read(parts)).withColumn("bucket", self.bucket)
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(self._path(first, batch_id))
            width *= FAN
        # Two slots in turn, so that one is whole whenever the other is being replaced.
        (self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("last"))
         .write.mode("overwrite").parquet(os.path.join(self.folder, "latest", f"slot={batch_id % 2}")))

    def rows_before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """The rows that ``keys`` had before a micro-batch; reads only the parts of merged segments that can hold them."""
        if not batch_id:
            return self.newest(self.changes(0, 0).limit(0))
        buckets = [r["bucket"] for r in keys.select(self.bucket.alias("bucket")).distinct().collect()]
        return self.newest(self._read(segments(batch_id)).where(F.col("bucket").isin(buckets)).join(keys, self.key, "left_semi"))

    def current(self) -> DataFrame:
        """``key``, ``order`` and the columns of the newest row, for every key that was not deleted."""
        last = self.spark.read.parquet(os.path.join(self.folder, "latest")).agg(F.max("last")).first()[0]
        rows = self.newest(self._read(segments(last + 1)))
        return rows.where(~F.col("deleted")).select(self.key, self.order, "row.*")
