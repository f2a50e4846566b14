"""Connected components of links between rows, in a table that no single task holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.storage import run_folder, write_table


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a[i]`` and ``b[i]`` for all i; a group's label is its smallest member."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return labels
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(further := labels[labels], labels):
            labels = further


def contract(links: DataFrame) -> DataFrame:
    """Fewer links with the same components: each task ties the nodes it sees to the smallest one they reach there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [np.column_stack([b.column("a").to_numpy(), b.column("b").to_numpy()]) for b in batches]
        if ends:
            ids, at = np.unique(np.concatenate(ends), return_inverse=True)
            at = at.reshape(-1, 2)
            labels = merge(np.arange(len(ids)), at[:, 0], at[:, 1])
            tied = labels != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[labels[tied]])], ["a", "b"])

    return links.select("a", "b").mapInArrow(run, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) for each end of ``links`` (``a``, ``b``).

    Each round sends every node to its first neighbour, or itself if it comes
    first: by id in even rounds, by a hash in odd ones, so that no order of ids
    makes many rounds. The images of linked nodes are linked or equal and stay
    within their component; the rounds go on with the smaller graph of images
    until no link is left.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    edges = write_table(contract(links), f"{folder}/links-0")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(steps)

        def rank(end: str, by_hash: int = turn % 2) -> Column:
            return F.struct((F.xxhash64(end) if by_hash else F.col(end)).alias("rank"), F.col(end).alias("b"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = write_table(
            both.groupBy("a").agg(F.min(rank("b")).alias("best")).select(F.col("a").alias("id"), F.least("best", rank("a"))["b"].alias("to")), f"{folder}/step-{turn}"
        )
        image = edges
        for end in ("a", "b"):
            image = image.join(step.select(F.col("id").alias(end), F.col("to").alias(f"{end}_to")), end)
        edges = write_table(contract(image.select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).where("a <> b")), f"{folder}/links-{turn + 1}")
        steps.append(step)
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    roots = steps.pop().withColumnRenamed("to", "root")
    while steps:
        later = roots.withColumnRenamed("id", "to")
        roots = steps.pop().join(later, "to", "left").select("id", F.coalesce("root", "to").alias("root"))
    roots = write_table(roots, f"{folder}/roots")
    smallest = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return write_table(roots.join(smallest, "root").select("id", "component_id"), f"{folder}/members")
